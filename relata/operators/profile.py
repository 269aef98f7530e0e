"""Profiles of tables: what every column holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """A row per column: ``table_name, column_name, nulls, distinct_values, lowest, highest, max_length``.

    The table is read once. ``distinct_values`` is exact and leaves NULL out.
    ``lowest`` and ``highest`` compare values by their type, text by code
    points, and are written as text; ``max_length`` counts the code points of
    text columns. All three are NULL where a column has no value, and
    ``max_length`` also for other types. Empty text is a value.
    """
    measures = []
    for field in table.schema.fields:
        column = table[f"`{field.name}`"]
        length = F.max(F.length(column)) if isinstance(field.dataType, T.StringType) else F.lit(None)
        measures.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.count_if(column.isNull()).alias("nulls"),
                F.count_distinct(column).alias("distinct_values"),
                F.min(column).cast("string").alias("lowest"),
                F.max(column).cast("string").alias("highest"),
                length.cast("int").alias("max_length"),
            )
        )
    return table.agg(F.array(*measures).alias("columns")).select(F.inline("columns"))


def column_profile_sql(columns: dict[str, dict[str, bool]]) -> str:
    """The profile in DuckDB's SQL, given for every table its columns and whether each holds text."""
    return "\nUNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS nulls,
       count(DISTINCT {c}) AS distinct_values, min({c})::VARCHAR AS lowest, max({c})::VARCHAR AS highest,
       {f"max(length({c}))::INTEGER" if text else "NULL::INTEGER"} AS max_length FROM {table}"""
        for table, named in columns.items()
        for c, text in named.items()
    )
