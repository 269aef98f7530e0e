"""What each document filter removes, for every order in which the filters may run.

Filters that look at one document alone are judged as it arrives. The filter for
repeats is not: a document repeats another only if the same text has a smaller
id anywhere in the corpus, and that one may arrive later. Files are therefore
read as a stream. Its state holds, per text, the smallest id so far; when a
smaller one arrives, the former holder's entry is taken back from the counters
and entered again as a repeat. A document enters the counters under its mask,
one bit for each filter it fails, and the effect of any order follows from them.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from relata.session import fresh_dir
from relata.streaming.ledger import BatchLedger

COUNTERS = "part string, mask int, good boolean, toxic boolean, n bigint"
NO_ID = (1 << 63) - 1
TEXTS_PER_STATE = 256
MOST_BATCHES = 16

def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one text that count alike as one, so that a text with very many copies is few rows to its state."""
    for batch in batches:
        first = batch.groupby("text_key")["doc_id"].transform("min")
        batch = batch.assign(first_id=first, n_first=(batch["doc_id"] == first).astype("int64"), n=1)
        keys = ["bucket", "text_key", "part", "mask", "good", "toxic", "first_id"]
        yield batch.groupby(keys, as_index=False, sort=False)[["n", "n_first"]].sum()


_ARRIVALS = ["text_key", "part", "mask", "good", "toxic", "first_id", "n", "n_first"]


def _keep_first(repeat_bit: int):
    """The state function: turns arriving documents into changes of the counters.

    The state of a few hundred texts is one value, as calling Python for each
    text would take longer than judging it. It holds per text the smallest id
    and how the rows with that id count.
    """

    def update(_: Any, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = json.loads(state.get[0]) if state.exists else {}
        changes: Counter = Counter()
        for frame in frames:
            for text, part, mask, good, toxic, first_id, n, n_first in zip(*(frame[c].tolist() for c in _ARRIVALS)):
                changes[part, mask | repeat_bit, good, toxic] += n
                smallest, rows = held.get(text, (None, []))
                if smallest is None or first_id < smallest:
                    for *key, count in rows:
                        _move(changes, key, repeat_bit, -count)
                    held[text] = smallest, rows = first_id, []
                if first_id == smallest:
                    rows.append((part, mask, good, toxic, n_first))
                    _move(changes, rows[-1][:4], repeat_bit, n_first)
        state.update((json.dumps(held),))
        yield pd.DataFrame([(*key, n) for key, n in changes.items() if n], columns=["part", "mask", "good", "toxic", "n"])

    return update


def _move(changes: Counter, key: Sequence, repeat_bit: int, n: int) -> None:
    """Counts ``n`` documents as first of their text instead of as repeats."""
    part, mask, good, toxic = key
    changes[part, mask | repeat_bit, good, toxic] -= n
    changes[part, mask, good, toxic] += n


def count_failures(
    spark: SparkSession,
    path: str,
    labels: DataFrame,
    filters: Mapping[str, Column],
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Reads all files of ``path`` that have not been counted and updates the counters below ``out``.

    ``filters`` maps the name of each filter, in the order of mask bits, to the
    condition under which ``text`` (never NULL) fails. The repeats filter comes
    after them, as the highest bit. A batch takes ``files_per_batch``; by default
    two for every core, or more so that there are at most ``MOST_BATCHES``.

    The state grows with the number of distinct texts, by about 100 bytes each.
    Where that exceeds the executors' memory, let the session keep state in
    RocksDB. Repeated rows of one id count as often as they occur; none repeats
    another. Rows without an id repeat any document of the same text that has one.
    """
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())]
    flags = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    stored = fresh_dir(spark, "flags")
    flags.where(F.col("good") | F.col("toxic")).write.parquet(stored)

    ledger = BatchLedger(out)
    table = spark.read.parquet(path)
    buckets = ledger.fixed(table.agg((F.count("*") / TEXTS_PER_STATE + 1).cast("bigint").alias("buckets"))).first()[0]
    n_files = files_per_batch or max(2 * spark.sparkContext.defaultParallelism, -(-len(table.inputFiles()) // MOST_BATCHES))
    # As a pattern, the path may name a file as well as a folder.
    files = f"{path[:-1]}[{path[-1]}]"
    arriving = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", n_files).parquet(files)
    judged = (
        arriving.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", "part", F.md5("text").alias("text_key"), reduce(Column.bitwiseOR, bits, F.lit(0)).alias("mask"))
        .join(spark.read.parquet(stored), "doc_id", "left")
        .select(
            F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
            *["part", "text_key", "mask", F.pmod(F.xxhash64("text_key"), F.lit(buckets)).alias("bucket")],
            *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
        )
        .mapInPandas(_combine, "bucket bigint, text_key string, part string, mask int, good boolean, toxic boolean, first_id bigint, n bigint, n_first bigint")
    )
    changes = judged.groupBy("bucket").applyInPandasWithState(
        _keep_first(1 << len(filters)), COUNTERS, "held string", "update", GroupStateTimeout.NoTimeout
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch.sparkSession, batch_id):
            # Spark updates the state as a batch is read, so a batch that runs again must be read as well.
            batch.write.format("noop").mode("overwrite").save()
        else:
            ledger.write(batch_id, {"counters": batch.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))})

    writer = changes.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def read_counters(spark: SparkSession, out: str) -> DataFrame:
    """Documents per part, mask and labels, over all batches counted so far."""
    schema = spark.createDataFrame([], COUNTERS).schema
    changes = BatchLedger(out).read(spark, "counters", schema)
    return changes.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))


def order_effects(counters: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step in it; ``names`` has one letter per mask bit.

    ``kept`` are left after the step and ``removed`` go in it. ``redundant``
    fail its filter but have gone earlier, ``unique_fails`` fail no other.
    ``good_lost`` and ``toxic_lost`` are the labelled among the removed.
    ``shapley`` adds up what the filter removes over all orders: of a document
    that fails m filters, each removes it in one m-th of them. Parts without
    documents have no rows.
    """
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "own": 1 << names.index(name), "prior": sum(1 << names.index(f) for f in order[:i])}
        for order in permutations(names)
        for i, name in enumerate(order)
    ]
    schema = "array<struct<filter_order string, step int, own int, prior int>>"
    table = counters.withColumn("at", F.explode(F.from_json(F.lit(json.dumps(steps)), schema))).select("*", "at.*")
    mask, own, prior = F.col("mask"), F.col("own"), F.col("prior")
    fails, gone = mask.bitwiseAND(own) != 0, mask.bitwiseAND(prior) != 0

    def documents(condition: Column, count: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, count).otherwise(0)).cast("bigint")

    return table.groupBy("part", "filter_order", "step").agg(
        documents(~fails & ~gone).alias("kept"),
        documents(fails & ~gone).alias("removed"),
        documents(fails & gone).alias("redundant"),
        documents(mask == own).alias("unique_fails"),
        documents(fails & ~gone & F.col("good")).alias("good_lost"),
        documents(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        documents(fails, F.col("n") * (factorial(len(names)) / F.bit_count(mask)).cast("bigint")).alias("shapley"),
    )
