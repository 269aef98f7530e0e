"""Validated loads and the largest consistent part of a set of related tables.

``validated_load`` checks every declared rule in bulk and writes the tables,
parents first, only when no rule is broken. ``consistent_subset`` instead
keeps what can be kept: it drops bad rows and then rows whose parent was
dropped. Foreign keys here form no cycle, so taking tables parents first
reaches the fixed point in one pass: when a table is processed, all of its
parents are final. Kept tables are written and read back before their
children use them, which also cuts the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.operators.changes import _topological
from relata.operators.expand import repeat_rows
from relata.operators.integrity import REPORT_SCHEMA, trimmed_length, violation_report
from relata.sources.tables import TableSpec


def validated_load(
    spark: SparkSession, specs: dict[str, TableSpec], tables: dict[str, DataFrame], out: str
) -> DataFrame:
    """Report violations per declared rule; write the tables to ``out`` only when all counts are zero.

    The report has one row per rule, so collecting it to decide is bounded
    by the number of rules, not by the data.
    """
    rows = violation_report(specs, tables).collect()
    if all(r["violations"] == 0 for r in rows):
        for name in _topological(specs):
            tables[name].select(*specs[name].columns).write.mode("errorifexists").parquet(f"{out.rstrip('/')}/{name}")
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _first_reason(spec: TableSpec) -> Column:
    """The first per-row rule a row breaks, or NULL."""
    reason = F.lit(None).cast("string")
    checks: list[tuple[str, Column]] = []
    required = spec.columns if not spec.entity else spec.required()
    if required:
        checks.append(("not_null", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])))
    for c, n in spec.max_length:
        checks.append(("max_length", F.coalesce(trimmed_length(c) > F.lit(n), F.lit(False))))
    for chk in spec.checks:
        checks.append(("check", F.coalesce(~F.expr(chk.condition), F.lit(False))))
    for name, cond in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return reason


def _orphan_reason(df: DataFrame, spec: TableSpec, kept: dict[str, DataFrame]) -> DataFrame:
    """Add ``_orphan``: the first reference column naming no kept parent row, or NULL.

    Kept parents hold each key once, so the join repeats no row. They are
    looked up by hash, which spares sorting ``df``.
    """
    reason = F.lit(None).cast("string")
    flagged = df
    marks = []
    for i, fk in enumerate(spec.foreign_keys):
        if fk.parent not in kept:
            continue
        keys = kept[fk.parent].select(F.col(fk.parent_key).alias(fk.column)).withColumn(f"_ok{i}", F.lit(True))
        flagged = flagged.join(keys.hint("shuffle_hash"), fk.column, "left")
        marks.append((i, fk.column))
    for i, column in reversed(marks):
        bad = F.col(column).isNotNull() & F.col(f"_ok{i}").isNull()
        reason = F.when(bad, F.lit(f"orphan {column}")).otherwise(reason)
    return flagged.withColumn("_orphan", reason).drop(*[f"_ok{i}" for i, _ in marks])


def read_decided(spark: SparkSession, spec: TableSpec, root: str, status: str) -> DataFrame:
    """The ``kept`` or ``dropped`` rows of one table written by ``consistent_subset`` under ``root``."""
    schema = T.StructType(list(spec.schema.fields) + [
        T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())
    ])
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{spec.name}").where(F.col("status") == status)


def _judged_entities(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Each distinct row with its ``_copies`` and the ``_reason`` it drops regardless of other tables, or NULL."""
    keys = list(spec.primary_key)
    distinct = df.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_copies"))
    # Few keys conflict, so Spark can usually broadcast them.
    conflicts = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("_variants")).where(F.col("_variants") > 1)
    conflict = F.when(F.col("_variants").isNotNull(), F.lit("key_conflict"))
    return distinct.join(conflicts, keys, "left").withColumn(
        "_reason", F.coalesce(conflict, _first_reason(spec))
    ).drop("_variants")


def _outcome(reason: Column, copies: Column) -> Column:
    """What happens to a number of copies of one row."""
    return F.struct(reason.cast("string").alias("reason"), copies.cast("bigint").alias("_n"))


def consistent_subset(
    spark: SparkSession, specs: dict[str, TableSpec], tables: dict[str, DataFrame], out: str
) -> DataFrame:
    """Keep the largest rule-abiding part of the tables; write kept and dropped rows under ``out``.

    Entity tables: exact copies count once, a key held by differing rows
    drops all of them, rows breaking a NULL, length or check rule drop (every
    copy, under that rule; only copies of kept rows drop as ``repeat``).
    Bridge tables: rows with a NULL drop, repeats stay. Rows whose non-NULL
    reference names no kept parent drop as well. Each table's rows are
    decided in one pass and written once to ``out/<table>``, partitioned by
    ``status`` (``kept`` or ``dropped``) with the ``reason`` a row dropped
    (see ``read_decided``). Returns (table_name, rows_kept, rows_dropped).
    """
    root = out.rstrip("/")
    kept: dict[str, DataFrame] = {}
    summary = []
    for name in _topological(specs):
        spec = specs[name]
        df = tables[name].select(*spec.columns)
        cols = spec.columns
        if spec.entity and spec.primary_key:
            judged = _orphan_reason(_judged_entities(df, spec), spec, kept)
            reason = F.coalesce("_reason", "_orphan")
            kept_once = F.array(_outcome(F.lit(None), F.lit(1)), _outcome(F.lit("repeat"), F.col("_copies") - 1))
            outcomes = F.when(reason.isNull(), kept_once).otherwise(F.array(_outcome(reason, F.col("_copies"))))
            decided = repeat_rows(judged.select(*cols, F.inline(outcomes)), "_n")
        else:
            flagged = df.withColumn("reason", _first_reason(spec))
            checked = _orphan_reason(flagged.where(F.col("reason").isNull()), spec, kept)
            decided = flagged.where(F.col("reason").isNotNull()).unionByName(
                checked.select(*cols, F.col("_orphan").alias("reason"))
            )
        status = F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("dropped"))
        decided = decided.withColumn("status", status)
        decided.write.partitionBy("status").mode("errorifexists").parquet(f"{root}/{name}")
        kept[name] = read_decided(spark, spec, root, "kept").select(*cols)
        given = tables[name].agg(F.count(F.lit(1)).alias("given"))
        kept_count = kept[name].select(F.count(F.lit(1))).scalar()
        summary.append(
            given.select(
                F.lit(name).alias("table_name"),
                kept_count.cast("bigint").alias("rows_kept"),
                (F.col("given") - kept_count).cast("bigint").alias("rows_dropped"),
            )
        )
    return reduce(DataFrame.unionAll, summary)


def violation_report_sql(specs: dict[str, TableSpec]) -> str:
    """The violation report as DuckDB SQL over views named after the tables."""
    parts = []
    for name, spec in specs.items():
        if spec.primary_key:
            keys = ", ".join(spec.primary_key)
            nulls = " OR ".join(f"{k} IS NULL" for k in spec.primary_key)
            parts.append(
                f"SELECT '{name}', 'primary_key', '{','.join(spec.primary_key)}', coalesce(sum(n), 0) "
                f"FROM (SELECT count(*) AS n FROM {name} GROUP BY {keys} HAVING count(*) > 1 OR bool_or({nulls}))"
            )
        for fk in spec.foreign_keys:
            parts.append(
                f"SELECT '{name}', 'foreign_key', '{fk.column}', count(*) FROM {name} t "
                f"WHERE t.{fk.column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_key} = t.{fk.column})"
            )
        for c in spec.not_null:
            parts.append(f"SELECT '{name}', 'not_null', '{c}', count(*) FROM {name} WHERE {c} IS NULL")
        for c, n in spec.max_length:
            parts.append(
                f"SELECT '{name}', 'max_length', '{c}', count(*) FROM {name} WHERE length(rtrim({c}, ' ')) > {n}"
            )
        for chk in spec.checks:
            parts.append(f"SELECT '{name}', 'check', '{chk.column}', count(*) FROM {name} WHERE NOT ({chk.condition})")
    body = "\nUNION ALL\n".join(parts)
    return (
        "SELECT col0 AS table_name, col1 AS rule, col2 AS column_name, col3::BIGINT AS violations FROM ("
        + body.replace("SELECT '", "SELECT '", 1)
        + ") AS r(col0, col1, col2, col3)"
    )
