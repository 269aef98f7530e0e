"""Word columns shared by the operators that match word sequences."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything in ASCII that is neither letter nor digit separates words.
WORD_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
HASH_BUCKETS = 1 << 20


def word_array(text: Column) -> Column:
    """The words of a text in order, in their own case; empty for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAPS), "")


def lower_ascii(text: Column) -> Column:
    """A to Z as a to z, every other character unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def drop_most_others(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` has no equal in ``wanted``; a join must drop the rest.

    Both sides are compared by a hash of few enough values that sending them
    to every task is safe whatever the size of ``wanted``.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(HASH_BUCKETS))
    return rows.withColumn("_bucket", bucket).join(
        F.broadcast(wanted.select(bucket.alias("_bucket")).distinct()), "_bucket", "left_semi"
    ).drop("_bucket")
