"""Publishing tables and views in Spark's catalog.

``publish_namespace`` resets one database holding a set of tables. It drops
a database that it created itself, which carries the property
``relata.publisher``; any other database of that name is left alone and the
job fails, unless the caller says that it may be replaced. Only catalog entries
go: the files of earlier tables stay where they are. A new database is given a
fresh location below the shared folder.

``publish_views`` stores reports as views, for the session or in a database.
They are SQL text over the table files, so each query reads the files that are
there when it runs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.session import fresh_dir
from relata.sources.tables import ALL_SPECS

OWNER_PROPERTY = "relata.publisher"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _owned_by_us(spark: SparkSession, database: str) -> bool:
    rows = spark.sql(f"DESCRIBE DATABASE EXTENDED {database}").collect()
    text = " ".join(str(r[1]) for r in rows if r[0] in ("Properties", "Database Properties"))
    return OWNER_PROPERTY in text


def _drop_entries(spark: SparkSession, database: str) -> None:
    """Drop a database with everything in it from the catalog, leaving all its files.

    Dropping a managed table would delete its files, so a database that holds one is refused.
    """
    managed = [t.name for t in spark.catalog.listTables(database) if t.tableType == "MANAGED"]
    if managed:
        raise RuntimeError(f"dropping database {database} would delete the files of {', '.join(managed)}; drop these tables first")
    # Spark deletes the folder of a dropped database, so it is first given an empty one.
    spark.sql(f"ALTER DATABASE {database} SET LOCATION '{fresh_dir(spark, f'dropped-{database}')}'")
    spark.sql(f"DROP DATABASE {database} CASCADE")


def publish_namespace(spark: SparkSession, database: str, tables: dict[str, DataFrame], replace_any: bool = False) -> DataFrame:
    """Drop ``database`` if this library made it, create it afresh and save ``tables`` in it.

    With ``replace_any`` a database made by anyone is replaced, unless that
    would delete files: see ``_drop_entries``.

    Returns (table_name, rows) with every row count read back from the
    database. Running it twice leaves the same tables as running it once.
    """
    db = _check_name(database)
    if spark.catalog.databaseExists(db):
        if not replace_any and not _owned_by_us(spark, db):
            raise RuntimeError(f"database {db} exists and was not created by this library; not dropping it")
        _drop_entries(spark, db)
    location = fresh_dir(spark, f"db-{db}")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{location}' WITH DBPROPERTIES ('{OWNER_PROPERTY}' = 'true')")
    counts = []
    for name, df in tables.items():
        _check_name(name)
        df.write.format("parquet").option("path", f"{location}/{name}").saveAsTable(f"{db}.{name}")
        counts.append(
            spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(name).alias("table_name"), "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionAll(c)
    return out


def over_files(sql: str, folder: str) -> str:
    """``sql`` with every table it names read from ``folder/<table>.parquet`` at the time it runs."""
    named = [t for t in ALL_SPECS if re.search(rf"\b{t}\b", sql)]
    paths = {t: f"{folder.rstrip('/')}/{t}.parquet".replace("`", "``") for t in named}
    return "WITH " + ",\n".join(f"{t} AS (SELECT * FROM parquet.`{path}`)" for t, path in paths.items()) + f"\n{sql}"


def publish_views(spark: SparkSession, views: dict[str, str], database: str | None = None) -> DataFrame:
    """Create or replace a view per name and SQL text; returns (view_name, rows) read through the views.

    Views last as long as the session, or, given a ``database``, as long as
    that database, which is created if absent; other contents of it stay.
    Lasting views are counted from another session.
    """
    if not views:
        raise ValueError("no views to publish")
    kind, prefix, reader = "TEMPORARY VIEW", "", spark
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(database)}")
        kind, prefix, reader = "VIEW", f"{database}.", spark.newSession()
    counts = []
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE {kind} {prefix}{_check_name(name)} AS {sql}")
        counts.append((name, reader.table(f"{prefix}{name}").count()))
    return spark.createDataFrame(counts, "view_name string, rows bigint")
