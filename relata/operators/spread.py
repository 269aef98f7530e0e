"""Dealing the rows of large tables out to tasks of bounded size.

Spark merges small shuffle partitions until they hold a number of compressed
bytes. Rows of a few integers compress so well that one task then gets many
millions of them, and grouping them takes gigabytes of its memory.
``even_parts`` gives a number of partitions by rows instead, for an explicit
``repartition``. It suits keys that no single value dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PART = 500_000


def even_parts(*tables: DataFrame, rows: int = ROWS_PER_PART) -> int:
    """Partitions for all rows of ``tables`` together at about ``rows`` each, at least one per core."""
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, -(-sum(t.count() for t in tables) // rows))
