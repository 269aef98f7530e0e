"""Physical plans of the reports: no Python, no pairs of all rows, no fact table in one task, scans pruned."""

import os

import pytest

from relata import jobs
from relata.operators.cleaning import _orphan_reason
from relata.operators.spread import even_parts
from relata.sources.tables import CLUB_SPECS, load_club

REPORTS = [
    "weekend_players", "finished_campaigns", "campaign_finishers", "characters_per_player",
    "campaign_last_session", "player_profile", "player_visits", "owners_not_attending", "game_masters",
    "top_players_by_visits", "distinct_campaign_finishers", "player_distinct_sessions", "campaign_summary",
    "character_usage", "session_roster", "player_campaigns", "campaign_retention", "inactive_players",
    "unused_characters", "session_gaps", "renumber_sessions", "npc_flag_audit", "attendance_mismatch",
    "duplicate_player_names", "distinct_bridge_rows", "approx_campaign_attendees", "approx_top_characters",
    "table_row_counts", "mask_columns", "masked_weekend_players", "masked_character_sheets",
    "masked_campaign_names", "masked_session_dates", "purchase_frequency", "customer_products",
    "customer_min_price", "min_price_matches", "cheapest_per_customer", "daily_revenue", "daily_revenue_change",
    "revenue_by_product_type", "monthly_revenue", "order_totals", "customer_spend", "customer_first_orders",
    "unsold_products", "shared_emails", "check_primary_key", "check_foreign_key", "check_not_null",
    "check_predicate", "check_max_length", "delete_where", "assign_keys", "continue_sequence",
    "generate_players", "generate_campaigns", "generate_sessions", "generate_characters",
    "generate_appearances", "derive_npc_flag", "derive_attendance",
]

# Operators that mean Python per row, or every pair of rows.
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

# Reports whose single-partition step runs on data already reduced to a bounded size:
# one row per sales date, the k top rows, or a sorted final result.
SINGLE_PARTITION_OK = {"daily_revenue_change", "top_players_by_visits"}

# Reports that group nearly unique pairs, which must not pile up in tasks sized by compressed bytes.
DEALT_OUT = [
    "character_usage",
    "monthly_revenue",
    "attendance_mismatch",
    "approx_campaign_attendees",
    "player_campaigns",
    "customer_spend",
]

# Reports that look up keys without sorting the rows that hold them.
LOOKED_UP = [
    "npc_flag_audit",
    "check_foreign_key",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_and_no_all_pairs(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert [op for op in FORBIDDEN if op in plan] == []


@pytest.mark.parametrize("name", REPORTS)
def test_no_window_over_a_single_partition(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    lines = plan.splitlines()
    windows = [i for i, line in enumerate(lines) if "Window [" in line]
    for i in windows:
        feeding = "\n".join(lines[i:i + 4])
        # Running totals over the per-slice row counts of range numbering: one row per slice.
        if "_slice_rows" in lines[i]:
            continue
        if "SinglePartition" in feeding:
            assert name in SINGLE_PARTITION_OK, f"{name}: window over one partition\n{feeding}"


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = _plan(jobs.weekend_players(spark, folder))
    assert "PushedFilters: [IsNotNull(holiday_player), EqualTo(holiday_player,true)]" in plan
    assert "ReadSchema: struct<full_name:string,holiday_player:boolean>" in plan
    plan = _plan(jobs.daily_revenue(spark, folder))
    assert "ReadSchema: struct<product_id:bigint,order_id:bigint,quantity:bigint>" in plan


@pytest.mark.parametrize("name", DEALT_OUT)
def test_large_tables_are_dealt_out_by_rows(spark, folder, name):
    assert "REPARTITION_BY_NUM" in _plan(getattr(jobs, name)(spark, folder))


@pytest.mark.parametrize("name", LOOKED_UP)
def test_lookups_do_not_sort(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "ShuffledHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_parts_grow_with_the_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    assert even_parts(spark.range(10)) == cores
    assert even_parts(spark.range(1000), spark.range(1), rows=10) == max(cores, 101)


def test_pairs_in_an_order_need_no_second_shuffle(spark, folder):
    assert "Exchange hashpartitioning(order_id" not in _plan(jobs.bought_together(spark, folder))


def test_kept_parents_are_looked_up_without_sorting(spark, folder):
    tables = load_club(spark, folder).as_dict()
    plan = _plan(_orphan_reason(tables["player_in_session"], CLUB_SPECS["player_in_session"], tables))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
