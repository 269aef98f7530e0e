"""Headerless CSV exchange of the club tables.

Export: one folder per table, columns in schema order, no header, flags as
1/0, dates as yyyy-MM-dd, NULL as an empty unquoted field, text kept exactly
(leading and trailing spaces included), fields with a comma, quote or line
break quoted with doubled inner quotes, UTF-8.

Load: by column position into the declared schema, never inferred. Flags are
read as integers and must be 0 or 1; any malformed line - wrong field count,
bad number, bad date, bad flag - fails the whole load (``FAILFAST``).
Quoted fields may span lines, so files are read whole, one task per file; the
exporter writes one file per partition, which keeps the load parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.sources.tables import TableSpec

_WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

_READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",  # an unquoted empty field is NULL anyway; quoted ones are empty text
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "true",
}


def _exchange_column(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.BooleanType):
        return F.col(field.name).cast("int").alias(field.name)
    return F.col(field.name)


def export_table(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Write ``df`` as headerless CSV in the exchange format; ``path`` must not exist yet."""
    df.select(*[_exchange_column(f) for f in spec.schema.fields]).write.options(**_WRITE_OPTIONS).mode(
        "errorifexists"
    ).csv(path)


def _wire_schema(spec: TableSpec) -> T.StructType:
    """The schema as it is on the wire: flags are integers there."""
    return T.StructType([
        T.StructField(f.name, T.IntegerType() if isinstance(f.dataType, T.BooleanType) else f.dataType, True)
        for f in spec.schema.fields
    ])


def _flag(name: str) -> Column:
    c = F.col(name)
    return (
        F.when(c.isNull(), F.lit(None).cast("boolean"))
        .when(c == 1, F.lit(True))
        .when(c == 0, F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit(f"bad flag in {name}: "), c.cast("string"))))
        .alias(name)
    )


def load_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read a headerless CSV export of one table into its declared schema."""
    raw = spark.read.options(**_READ_OPTIONS).schema(_wire_schema(spec)).csv(path)
    return raw.select(*[
        _flag(f.name) if isinstance(f.dataType, T.BooleanType) else F.col(f.name)
        for f in spec.schema.fields
    ])


def export_tables(tables: dict[str, DataFrame], specs: dict[str, TableSpec], root: str) -> dict[str, str]:
    """Export each table to ``root/<name>``; returns the folder of each."""
    paths = {}
    for name, spec in specs.items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        export_table(tables[name], spec, paths[name])
    return paths


def load_tables(spark: SparkSession, specs: dict[str, TableSpec], paths: dict[str, str]) -> dict[str, DataFrame]:
    """Load each exported table, parents first as the specs list them."""
    return {name: load_table(spark, spec, paths[name]) for name, spec in specs.items()}
