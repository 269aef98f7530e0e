"""Display masking of text columns, as native column expressions.

``mask(s, keep, symbol)`` keeps the first and last ``keep`` characters of
``s`` and writes ``symbol`` once for every character in between. Characters
are Unicode code points. When the text is shorter than twice ``keep`` the
two ends overlap and both are written in full, so ``abc`` with ``keep=2``
becomes ``abbc``: this is display masking, not anonymisation. NULL stays
NULL and an empty string stays empty.

Everything is built from ``left``, ``repeat`` and ``right``, so masking runs
inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask(value: ColumnOrName, keep: int = 2, symbol: str = "*") -> Column:
    """Hide the middle of a text column, keeping ``keep`` characters at each end."""
    if keep < 0:
        raise ValueError("keep must be zero or more")
    s = _col(value)
    k = F.lit(keep)
    hidden = F.greatest(F.char_length(s) - F.lit(2 * keep), F.lit(0))
    return F.concat(F.left(s, k), F.repeat(F.lit(symbol), hidden), F.right(s, k))


def mask_when(value: ColumnOrName, condition: Column | None, keep: int = 2, symbol: str = "*") -> Column:
    """Mask only on rows where ``condition`` is true; other rows keep the value."""
    s = _col(value)
    if condition is None:
        return mask(s, keep, symbol)
    return F.when(condition, mask(s, keep, symbol)).otherwise(s)


def mask_columns(
    df: DataFrame,
    columns: list[str] | tuple[str, ...],
    keep: int = 2,
    symbol: str = "*",
    when: Column | str | None = None,
) -> DataFrame:
    """Publish ``df`` with the chosen columns masked, on all rows or where ``when`` holds.

    Column order and row count are unchanged. ``when`` may be a Column or a
    SQL expression; rows where it is false or NULL keep their values.
    """
    cond = F.expr(when) if isinstance(when, str) else when
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.withColumns({c: mask_when(c, cond, keep, symbol) for c in columns})


def register_mask_function(spark: SparkSession, name: str = "secret_subsuffix") -> None:
    """Let SQL text of this session call ``mask`` as ``name(text, keep, symbol)``; the last two may be left out."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, k INT DEFAULT 2, c STRING DEFAULT '*')
        RETURNS STRING
        RETURN concat(left(s, k), repeat(c, greatest(char_length(s) - 2 * k, 0)), right(s, k))
    """)
