"""As-of join: each row with the latest earlier row of another table in the same group.

Both tables are merged and range-partitioned on (group, time), so a group that
holds a third of all rows is spread over many slices. Within a slice a running
window carries the last row seen; where a slice has none before a row, the last
one of the group's earlier slices is taken from a table with one row per group
and slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.session import shared_dir


def latest_before(
    left: DataFrame,
    right: DataFrame,
    group: Sequence[str],
    time: str,
    prefix: str,
    prefer: Sequence[Column] = (),
    slices: int | None = None,
) -> DataFrame:
    """``left`` with the columns of the latest row of ``right`` that is strictly earlier, named with ``prefix``.

    Both tables have the ``group`` and ``time`` columns. Of several rows of
    ``right`` at the latest time, that with the greatest ``prefer``, expressions
    over its columns, is taken. Rows of ``left`` without an earlier row get
    NULLs; so do those with a NULL time or group, and such rows of ``right``
    match nothing. Every row of ``left`` is returned once.
    """
    spark = left.sparkSession
    shared_dir(spark)  # the checkpoint below needs the shared folder
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in (*group, time)])
    keys = [F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]
    groups = [f"_g{i}" for i in range(len(group))]
    found_type = f"struct<{', '.join(f'`{f.name}`: {f.dataType.simpleString()}' for f in right.schema)}>"

    # At equal times the rows of the left table come first, so that they see only what is strictly earlier.
    order = ["_time", "_side", "_prefer"]
    rank = F.struct(*prefer, F.lit(0).alias("_none"))
    earlier = right.where(complete).select(
        *keys, F.col(time).alias("_time"), F.lit(1).alias("_side"), rank.alias("_prefer"), _row(right).alias("_right")
    )
    merged = (
        left.where(complete)
        .select(*keys, F.col(time).alias("_time"), F.lit(0).alias("_side"), _row(left).alias("_left"))
        .unionByName(earlier, allowMissingColumns=True)
    )
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = merged.repartitionByRange(n, *groups, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()

    so_far = Window.partitionBy(*groups, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seen = ranged.withColumn("_found", F.last("_right", ignorenulls=True).over(so_far)).where(F.col("_side") == 0)
    # One row per group and slice: the last row of the right table in it, carried on to the later slices.
    lasts = ranged.groupBy(*groups, "_slice").agg(F.max_by("_right", F.when(F.col("_side") == 1, F.struct(*order))).alias("_last"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*groups, "_slice", F.last("_last", ignorenulls=True).over(before).alias("_carried"))

    inside = seen.where(F.col("_found").isNotNull()).select("_left", "_found")
    across = seen.where(F.col("_found").isNull()).join(carried, [*groups, "_slice"]).select("_left", F.col("_carried").alias("_found"))
    unmatched = left.where(~complete).select(_row(left).alias("_left"), F.lit(None).cast(found_type).alias("_found"))
    return (
        inside.unionByName(across)
        .unionByName(unmatched)
        .select("_left.*", *[F.col("_found")[c].alias(prefix + c) for c in right.columns])
    )


def _row(table: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in table.columns])
