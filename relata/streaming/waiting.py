"""New characters that nobody has welcomed in time, from two streams that arrive separately.

Characters and welcome sessions are joined as both come in. The state keeps each
side only as long as the other may still bring its partner: a character for the
days that a welcome may take, a welcome until no character so early can arrive.
When a character's time is up without a partner, it is reported once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relata.streaming.jobs import file_reader, start_stream
from relata.streaming.ledger import BatchLedger

WAITING_DAYS = 30
LATE_DAYS = 14
_FORGOTTEN = "char_id bigint, arrived_at timestamp_ntz"


def forgotten_newcomers_stream(
    spark: SparkSession, sessions: DataFrame, source: str, out: str, checkpoint: str,
    days: int = WAITING_DAYS, late_days: int = LATE_DAYS, available_now: bool = True, max_files_per_trigger: int | None = None,
    arrivals: str = "new_characters*", appearances: str = "onboarded_appearances*",
) -> StreamingQuery:
    """Report characters that appear in none of ``sessions`` until ``days`` after their arrival.

    ``arrivals`` and ``appearances`` name the two kinds of files in ``source``.
    Time is what the rows say: a character's time is up once both streams have
    moved ``late_days`` beyond it. Rows that arrive later than that are ignored.
    An appearance in a session without a date welcomes nobody.
    """
    arrived = (
        file_reader(spark, spark.createDataFrame([], _FORGOTTEN).schema, max_files_per_trigger, arrivals)
        .parquet(source)
        .withColumn("arrival", F.col("arrived_at").cast("timestamp"))  # watermarks need an instant
        .withWatermark("arrival", f"{late_days} days")
    )
    appeared = file_reader(
        spark, spark.createDataFrame([], "char_id bigint, session_id bigint").schema, max_files_per_trigger, appearances
    ).parquet(source)
    dates = sessions.where(F.col("game_date").isNotNull()).select("session_id", F.col("game_date").cast("timestamp").alias("welcomed_at"))
    welcomed = (
        appeared.join(dates, "session_id").select(F.col("char_id").alias("welcomed_id"), "welcomed_at").withWatermark("welcomed_at", f"{late_days} days")
    )
    # Sessions have a date but no hour, so one may seem to start up to a day before its character arrived.
    in_time = F.expr(f"welcomed_at > arrival - INTERVAL 1 DAY AND welcomed_at <= arrival + INTERVAL {days} DAYS")
    paired = arrived.join(welcomed, (F.col("char_id") == F.col("welcomed_id")) & in_time, "left_outer")
    forgotten = paired.where(F.col("welcomed_id").isNull()).select("char_id", "arrived_at")
    ledger = BatchLedger(out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch.sparkSession, batch_id):
            # Spark updates the state as a batch is read, so a batch that runs again must be read as well.
            batch.write.format("noop").mode("overwrite").save()
        else:
            ledger.write(batch_id, {"forgotten": batch})

    return start_stream(forgotten, sink, checkpoint, available_now)


def read_forgotten_newcomers(spark: SparkSession, out: str) -> DataFrame:
    """Characters reported so far; one that arrived several times at the same moment is one row."""
    return BatchLedger(out).read(spark, "forgotten", spark.createDataFrame([], _FORGOTTEN).schema).select("char_id", "arrived_at").distinct()
