"""Differences between two versions of a table, repeated rows counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.operators.expand import repeat_rows

CHANGE = "change"


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every distinct row whose number of copies differs, with ``change``: its copies in ``new`` minus those in ``old``.

    Rows are equal if all columns are, NULL being equal to NULL. Both versions
    have the same columns. Copies are added up before anything is shuffled.
    """
    signed = new.withColumn(CHANGE, F.lit(1)).unionByName(old.withColumn(CHANGE, F.lit(-1)))
    return signed.groupBy(*old.columns).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) != 0)


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """``old`` after ``changes``: the new version, copies included, in any order.

    Changes that take away more copies than there are leave none.
    """
    counted = old.withColumn(CHANGE, F.lit(1)).unionByName(changes).groupBy(*old.columns).agg(F.sum(CHANGE).alias("_copies"))
    return repeat_rows(counted, "_copies")
