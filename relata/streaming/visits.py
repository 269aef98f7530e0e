"""Visits to the site, kept up to date as its events arrive in any order.

Time is cut into cells as long as the pause that ends a visit. Events in one
cell always belong together, and two cells of a visitor can only be linked if
they are neighbours. Each batch therefore adds to a small row per visitor and
cell: the first and last event and the number of events. Reading links the
cells. No event is ever too late, as no cell is ever closed, and a visitor with
very many events has no more rows than there are cells.

A visit counts each event id once, however often it arrives. Spark's state knows
which ids have been counted and when. The few that were recorded at several
times may lie in several visits and are therefore kept one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relata.session import shared_dir
from relata.streaming.jobs import file_reader, start_stream
from relata.streaming.ledger import BatchLedger

PAUSE_SECONDS = 30 * 60
EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
_CELLS = "user_id bigint, cell timestamp_ntz, first timestamp_ntz, last timestamp_ntz, events bigint, purchases bigint"
_MARK = "struct<ts: timestamp_ntz, purchase: boolean>"
_MOVED = f"user_id bigint, event_id bigint, counted {_MARK}, marks array<{_MARK}>"


def _cell(ts: str, pause_seconds: int) -> Column:
    return F.window(ts, f"{pause_seconds} seconds")["start"]


def _number(flag: str) -> Column:
    return F.col(flag).cast("bigint")


def site_visits_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, pause_seconds: int = PAUSE_SECONDS,
    available_now: bool = True, max_files_per_trigger: int | None = None, pattern: str | None = None,
) -> StreamingQuery:
    """Maintain visits as event files arrive in ``source``; ``read_site_visits`` gives them after every batch.

    Rows without a visitor or a time don't count, and repeated rows change
    nothing. Read with the ``pause_seconds`` that the stream was started with.
    """
    reader = file_reader(spark, spark.createDataFrame([], EVENTS).schema, max_files_per_trigger, pattern)
    mark = F.struct("ts", F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("purchase"))
    known = (
        reader.parquet(source)
        .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .withColumns({"mark": mark, "batch_time": F.current_timestamp()})  # the same time if the batch runs again
        .groupBy("user_id", "event_id")
        .agg(
            F.min(F.struct("batch_time", "mark")).alias("first"),
            F.max("batch_time").alias("latest"),
            F.collect_set("mark").alias("marks"),
        )
    )
    ledger = BatchLedger(out)
    shared_dir(spark)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Read before the check below, as reading is what updates the state.
        events = batch.checkpoint()
        if ledger.is_committed(batch.sparkSession, batch_id):
            return
        counted = events.where(F.col("first.batch_time") == F.col("latest")).select(
            "user_id", "first.mark.ts", F.lit(1).alias("events"), _number("first.mark.purchase").alias("purchases")
        )
        # Every time widens its cell, also one at which an event is not counted.
        seen = events.select("user_id", F.explode("marks").alias("mark")).select(
            "user_id", "mark.ts", F.lit(0).alias("events"), F.lit(0).alias("purchases")
        )
        cells = counted.unionByName(seen).withColumn("cell", _cell("ts", pause_seconds)).groupBy("user_id", "cell").agg(
            F.min("ts").alias("first"), F.max("ts").alias("last"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases")
        )
        moved = events.where(F.size("marks") > 1).select("user_id", "event_id", F.col("first.mark").alias("counted"), "marks")
        ledger.write(batch_id, {"cells": cells, "moved": moved})

    return start_stream(known, sink, checkpoint, available_now, "update")


def read_site_visits(spark: SparkSession, out: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """The current visits kept by ``site_visits_stream``: visitor, first and last event, numbers of events and purchases."""
    ledger = BatchLedger(out)
    written = ledger.read(spark, "cells", spark.createDataFrame([], _CELLS).schema)
    cells = written.groupBy("user_id", "cell").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases")
    )
    # A visitor has at most one row per cell here, however many events there were.
    in_time = Window.partitionBy("user_id").orderBy("cell")
    pause = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(pause_seconds))
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_time) > pause, F.lit(True))
    linked = cells.withColumn("begins", begins).withColumn("visit", F.sum(_number("begins")).over(in_time))

    moved = (
        ledger.read(spark, "moved", spark.createDataFrame([], _MOVED).schema)
        .groupBy("user_id", "event_id")
        .agg(F.max_by(F.struct("counted", "marks"), "batch_id").alias("event"))
    )
    visit_of = linked.select("user_id", "cell", "visit")
    present = (
        moved.select("user_id", "event_id", F.explode("event.marks").alias("mark"))
        .select("user_id", "event_id", "mark.*", _cell("mark.ts", pause_seconds).alias("cell"))
        .join(visit_of, ["user_id", "cell"])
        .groupBy("user_id", "event_id", "visit")
        .agg(F.lit(1).alias("events"), F.max(_number("purchase")).alias("purchases"))
    )
    counted = (
        moved.select("user_id", "event_id", "event.counted.*", _cell("event.counted.ts", pause_seconds).alias("cell"))
        .join(visit_of, ["user_id", "cell"])
        .select("user_id", "event_id", "visit", F.lit(-1).alias("events"), (-_number("purchase")).alias("purchases"))
    )
    corrections = present.unionByName(counted).select("user_id", "visit", "events", "purchases")
    parts = linked.select("user_id", "visit", "first", "last", "events", "purchases").unionByName(corrections, allowMissingColumns=True)
    return parts.groupBy("user_id", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases")
    ).drop("visit")
