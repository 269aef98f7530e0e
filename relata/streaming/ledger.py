"""Exactly-once outputs for ``foreachBatch`` sinks, append-only.

Structured Streaming may run a micro-batch again after a failure: the batch
is recomputed from the checkpoint with the same ``batch_id`` and the same
input. A sink must therefore make a second run of a batch harmless. The
ledger does this without deleting or overwriting anything:

* each run of a batch appends its rows under ``batch_id=<id>/attempt=<run>``;
* only after every output of the run is written, one row
  ``(batch_id, attempt)`` is appended to ``_commits``;
* a batch that already has a commit is skipped;
* readers keep, per batch, the rows of its first committed attempt, so a
  half-written attempt from a crashed run is never read.

All of this is ordinary Parquet appends and joins, so it works on any file
system the cluster shares.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


class BatchLedger:
    """Append-only, exactly-once storage for the outputs of a streaming query."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _read(self, spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        try:
            reader = spark.read.schema(schema) if schema is not None else spark.read
            return reader.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing written yet

    def commits(self, spark: SparkSession) -> DataFrame:
        """The first committed attempt of every committed batch."""
        found = self._read(spark, self.commits_path, COMMIT_SCHEMA)
        if found is None:
            found = spark.createDataFrame([], COMMIT_SCHEMA)
        return found.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        return not self.commits(spark).where(F.col("batch_id") == F.lit(batch_id)).isEmpty()

    def fixed(self, first: DataFrame) -> DataFrame:
        """The rows of ``first`` as given when the ledger was first used; later values are ignored."""
        spark = first.sparkSession
        path = f"{self.root}/_fixed"
        if self._read(spark, path, first.schema) is None:
            first.write.parquet(path)
        return self._read(spark, path, first.schema)

    def write(self, batch_id: int, outputs: dict[str, DataFrame]) -> None:
        """Append every output of one run of a batch, then commit the run."""
        if not outputs:
            return
        spark = next(iter(outputs.values())).sparkSession
        attempt = f"a{uuid.uuid4().hex}"
        for name, df in outputs.items():
            (
                df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .withColumn("attempt", F.lit(attempt))
                .write.mode("append").partitionBy("batch_id", "attempt")
                .parquet(f"{self.root}/{name}")
            )
        spark.createDataFrame([(int(batch_id), attempt)], COMMIT_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.commits_path)

    def read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """Rows of output ``name`` from committed attempts only, with ``batch_id``."""
        full = T.StructType(list(schema.fields) + list(COMMIT_SCHEMA.fields))
        data = self._read(spark, f"{self.root}/{name}", full)
        if data is None:
            data = spark.createDataFrame([], full)
        return data.join(self.commits(spark), ["batch_id", "attempt"], "left_semi").drop("attempt")
