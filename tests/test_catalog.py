"""Resetting databases in the catalog."""

import os

import pytest

from relata import jobs
from relata.plans import club
from relata.sources.catalog import over_files
from helpers import duck_for, rows


def test_publishing_again_keeps_earlier_files(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = jobs.club_namespace_publish(spark, folder, database="club_again").collect()
    files = [f.removeprefix("file://").removeprefix("file:") for f in spark.table("club_again.club_players").inputFiles()]
    spark.sql("CREATE VIEW club_again.leftover AS SELECT 1 AS n")
    assert jobs.club_namespace_publish(spark, folder, database="club_again").collect() == first
    assert files and all(map(os.path.exists, files))
    assert "leftover" not in {t.name for t in spark.catalog.listTables("club_again")}


def test_databases_of_others(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    spark.sql(f"CREATE DATABASE theirs LOCATION '{scratch}/theirs'")
    spark.sql("CREATE TABLE theirs.kept USING parquet AS SELECT 1 AS n")
    for replace_any in (False, True):
        with pytest.raises(RuntimeError):
            jobs.club_namespace_publish(spark, folder, database="theirs", replace_any=replace_any)
        assert spark.table("theirs.kept").count() == 1
    spark.sql("DROP TABLE theirs.kept")
    assert jobs.club_namespace_publish(spark, folder, database="theirs", replace_any=True).count() == 6
    assert os.path.isdir(f"{scratch}/theirs")


def test_view_of_missing_owners_has_the_rows_of_its_report(spark, data_root):
    con = duck_for(f"{data_root}/sf0.001")
    view = jobs.report_views()["game_masters"]
    assert "EXCEPT" not in view  # would mask and compare every attendee
    assert rows(con.sql(view).fetchall()) == rows(con.sql(club.OWNERS_NOT_ATTENDING_SQL).fetchall())


def test_visits_view_does_not_sort_attendance(spark, data_root):
    sql = over_files(jobs.report_views()["visits"], f"{data_root}/sf0.001")
    plan = spark.sql(sql)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" in plan
