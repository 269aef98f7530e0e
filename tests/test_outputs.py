"""What jobs write or publish, read back by path or name."""

import os
import uuid

import pytest

from relata import jobs
from relata.operators import cleaning
from relata.plans import synthetic
from relata.sources import catalog
from relata.sources.tables import CLUB_SPECS, load_club


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_views_read_files_added_later(spark, folder, scratch):
    load_club(spark, folder).players.limit(5).write.parquet(f"{scratch}/club_players.parquet")
    view = {"all_players": catalog.over_files("SELECT * FROM club_players", scratch)}
    database = f"views_{uuid.uuid4().hex}"
    assert [r.rows for r in catalog.publish_views(spark, view).collect()] == [5]
    assert [r.rows for r in catalog.publish_views(spark, view, database).collect()] == [5]
    load_club(spark, folder).players.limit(2).write.mode("append").parquet(f"{scratch}/club_players.parquet")
    assert spark.table("all_players").count() == 7
    assert spark.newSession().table(f"{database}.all_players").count() == 7


def test_lasting_views_equal_the_session_views(spark, folder):
    database = f"views_{uuid.uuid4().hex}"
    lasting = jobs.lasting_views(spark, folder, database).collect()
    assert lasting == jobs.publish_views(spark, folder).collect() == jobs.lasting_views(spark, folder, database).collect()


def test_onboarding_writes_the_grown_tables(spark, folder, scratch):
    club = load_club(spark, folder)
    n = jobs.onboard_characters(spark, folder, out=f"{scratch}/out").count()
    for name, before in (("club_characters", club.characters), ("club_sessions", club.sessions), ("character_in_session", club.appearances)):
        after = spark.read.parquet(f"{scratch}/out/{name}")
        assert after.columns == before.columns and after.count() == before.count() + n
        assert before.exceptAll(after).isEmpty()


def test_clean_tables_are_accepted(spark, folder, scratch):
    specs = {"club_campaigns": CLUB_SPECS["club_campaigns"]}
    rows = spark.createDataFrame([(1, "Made-up campaign", "book", True)], specs["club_campaigns"].schema)
    report = cleaning.validated_load(spark, specs, {"club_campaigns": rows}, f"{scratch}/accepted")
    assert report.where("violations > 0").isEmpty()
    assert spark.read.parquet(f"{scratch}/accepted/club_campaigns").collect() == rows.collect()


def test_permitted_delete_writes_the_products_left(spark, folder, scratch):
    assert jobs.delete_restrict(spark, folder, "id = -1", f"{scratch}/out").isEmpty()
    left = spark.read.parquet(f"{scratch}/out/shop_products")
    assert left.count() == spark.read.parquet(f"{folder}/shop_products.parquet").count()


def test_no_appearances_when_none_are_asked_for(spark, folder):
    club = load_club(spark, folder)
    assert synthetic.generate_appearances(club.sessions, club.characters, 0, 0).isEmpty()
