"""Jobs whose result SQL cannot state exactly, checked by brute force, error bounds or laws."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata import jobs
from relata.sources.tables import CLUB_SPECS


def _table_rows(folder, name):
    return [tuple(r.values()) for r in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()]


def _columns(folder, name):
    return pq.read_schema(os.path.join(folder, f"{name}.parquet")).names


# --- largest consistent subset, by a plain Python fixed point ----------------------

ENTITY_KEYS = {"club_campaigns": "campaign_id", "club_players": "player_id",
               "club_characters": "char_id", "club_sessions": "session_id"}
LIMITS = {"campaign_name": 90, "full_name": 50, "story_book": 200, "char_sheet": 200}
REFERENCES = [
    ("club_characters", "player_id", "club_players"),
    ("club_sessions", "campaign_id", "club_campaigns"),
    ("character_in_session", "char_id", "club_characters"),
    ("character_in_session", "session_id", "club_sessions"),
    ("player_in_session", "player_id", "club_players"),
    ("player_in_session", "session_id", "club_sessions"),
]


def _row_ok(table, row):
    for col, value in row.items():
        optional = table == "club_characters" and col == "player_id"
        if value is None and not optional:
            return False
        if col in LIMITS and value is not None and len(value.rstrip(" ")) > LIMITS[col]:
            return False
    if table == "club_sessions" and row["session_num"] < 0:
        return False
    return True


def brute_force_subset(folder):
    kept = {}
    given = {}
    for table in CLUB_SPECS:
        cols = _columns(folder, table)
        rows = [dict(zip(cols, r)) for r in _table_rows(folder, table)]
        given[table] = len(rows)
        if table in ENTITY_KEYS:
            key = ENTITY_KEYS[table]
            distinct = {tuple(r.items()) for r in rows}
            variants = {}
            for r in distinct:
                variants.setdefault(dict(r)[key], []).append(dict(r))
            rows = [v[0] for v in variants.values() if len(v) == 1]
        kept[table] = [r for r in rows if _row_ok(table, r)]
    changed = True
    while changed:
        changed = False
        for child, col, parent in REFERENCES:
            keys = {r[ENTITY_KEYS[parent]] for r in kept[parent]}
            left = [r for r in kept[child] if r[col] is None or r[col] in keys]
            if len(left) != len(kept[child]):
                kept[child], changed = left, True
    return {t: (len(kept[t]), given[t] - len(kept[t])) for t in CLUB_SPECS}


# --- repeating counted rows -----------------------------------------------------------


# --- numbering without one task per group -------------------------------------------


# --- approximate reports, against exact counts --------------------------------------

def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_approx_campaign_attendees_within_bounds(spark, data_root, sub):
    folder = os.path.join(data_root, sub)
    exact = dict(_duck(folder).execute("""
        SELECT s.campaign_id, count(DISTINCT ps.player_id)
        FROM player_in_session ps JOIN club_sessions s ON s.session_id = ps.session_id
        GROUP BY s.campaign_id HAVING count(ps.player_id) > 0""").fetchall())
    got = {r["campaign_id"]: r["attendees"] for r in jobs.approx_campaign_attendees(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_approx_top_characters_within_bounds(spark, data_root, sub):
    folder = os.path.join(data_root, sub)
    exact = dict(_duck(folder).execute("""
        SELECT char_id, count(*) / (SELECT count(char_id) FROM character_in_session)
        FROM character_in_session WHERE char_id IS NOT NULL GROUP BY char_id""").fetchall())
    got = {r["char_id"]: r["share"] for r in jobs.approx_top_characters(spark, folder).collect()}
    assert {k for k, v in exact.items() if v >= 0.01} <= set(got)
    assert all(exact[k] >= 0.005 for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in got)


def test_approx_top_characters_finds_a_character_holding_a_third(spark, data_root, scratch):
    # Made-up appearances: character 7 holds a third of all rows, the rest are spread thin.
    rows = [(7, s, False) for s in range(1000)] + [(100 + i % 400, i, False) for i in range(2000)]
    folder = f"{scratch}/tables"
    for t in [*CLUB_SPECS, "new_characters"]:
        if t != "character_in_session":
            spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet")).write.parquet(
                f"{folder}/{t}.parquet")
    spark.createDataFrame(rows, CLUB_SPECS["character_in_session"].schema).write.parquet(
        f"{folder}/character_in_session.parquet")
    got = {r["char_id"]: r["share"] for r in jobs.approx_top_characters(spark, folder).collect()}
    assert set(got) == {7}
    assert abs(got[7] - 1 / 3) <= 0.1 / 3


# --- generators ---------------------------------------------------------------------

def test_generate_sessions_laws_and_repeatability(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = jobs.generate_sessions(spark, folder, lo=5, hi=16, seed=11).collect()
    campaigns = {r[0] for r in _table_rows(folder, "club_campaigns") if r[0] is not None}
    by_campaign = {}
    for r in first:
        assert None not in tuple(r)
        by_campaign.setdefault(r["campaign_id"], []).append(r)
    assert set(by_campaign) == campaigns
    for rows in by_campaign.values():
        rows.sort(key=lambda r: r["session_num"])
        assert 5 <= len(rows) <= 16
        assert [r["session_num"] for r in rows] == list(range(len(rows)))
        dates = [r["game_date"] for r in rows]
        assert dates == sorted(dates)
        assert str(dates[0]) >= "2000-01-01" and str(dates[-1]) <= "2021-12-31"
    ordered = sorted(first, key=lambda r: (r["campaign_id"], r["session_num"]))
    assert [r["session_id"] for r in ordered] == list(range(len(first)))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = jobs.generate_sessions(spark, folder, lo=5, hi=16, seed=11).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_generate_characters_and_appearances(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    players = {r[0] for r in _table_rows(folder, "club_players")}
    chars = jobs.generate_characters(spark, folder, n=30, npcs=7, seed=3).collect()
    assert len(chars) == 37 and len({r["char_id"] for r in chars}) == 37
    assert sum(r["player_id"] is None for r in chars) == 7
    assert all(r["player_id"] in players for r in chars if r["player_id"] is not None)
    apps = jobs.generate_appearances(spark, folder, lo=3, hi=10, seed=3).collect()
    sessions = {r[0] for r in _table_rows(folder, "club_sessions")}
    counts = {}
    for r in apps:
        counts[r["session_id"]] = counts.get(r["session_id"], 0) + 1
    assert set(counts) == sessions
    assert all(3 <= c <= 10 for c in counts.values())


# --- catalog ------------------------------------------------------------------------

def test_namespace_publish_is_rerunnable(spark, data_root):
    folder = os.path.join(data_root, "odd")
    first = sorted(map(tuple, jobs.club_namespace_publish(spark, folder, database="club_rerun").collect()))
    second = sorted(map(tuple, jobs.club_namespace_publish(spark, folder, database="club_rerun").collect()))
    assert first == second
    expected = sorted((t, len(_table_rows(folder, t))) for t in CLUB_SPECS)
    assert first == expected
    for t in CLUB_SPECS:
        assert spark.table(f"club_rerun.{t}").schema == T.StructType(
            [T.StructField(f.name, f.dataType, True) for f in CLUB_SPECS[t].schema.fields])
    assert spark.table("club_rerun.club_players").agg(F.count(F.lit(1))).first()[0] == dict(expected)["club_players"]
