"""One entry point per named job: ``job(spark, folder, **params) -> DataFrame``.

``folder`` holds the tables as ``<name>.parquet``. Jobs that must write take
``out``, a folder that must not exist yet; when it is omitted they write to a
fresh folder below the session's shared checkpoint folder. Jobs that write
return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.masking import mask_columns as _mask_columns, register_mask_function
from relata.operators import changes, cleaning, integrity, profile, versions
from relata.plans import club as club_plans
from relata.plans import activity, masked, onboarding, sales, selling, sharing, shop as shop_plans, site, synthetic
from relata.session import fresh_dir
from relata.sources import catalog, csv
from relata.sources.tables import CLUB_SPECS, NEW_CHARACTERS, SHOP_SPECS, ALL_SPECS, load_club, load_shop, read_table
from relata.streaming import jobs as streams, visits, waiting

# A full name held by several players in the club's sample data; lookups by
# this name exercise namesakes.
DEFAULT_PLAYER_NAME = "Kalo Kakaov"
ONLINE_COURSES = 1
# For trying out the shareable copy; whoever knows the secret can recover the keys.
SAMPLE_SECRET = "not a secret"


_PROFILED = {**CLUB_SPECS, **SHOP_SPECS}


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out.rstrip("/") if out else fresh_dir(spark, label)


def _count(df: DataFrame, label_col: str, label: str, value_col: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(value_col)).select(
        F.lit(label).alias(label_col), value_col
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, frames)


# --- club reports ---------------------------------------------------------------

def weekend_players(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.weekend_players(load_club(spark, folder))


def finished_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.finished_campaigns(load_club(spark, folder))


def campaign_finishers(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.campaign_finishers(load_club(spark, folder))


def characters_per_player(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.characters_per_player(load_club(spark, folder))


def campaign_last_session(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.campaign_last_session(load_club(spark, folder))


def player_profile(spark: SparkSession, folder: str, name: str = DEFAULT_PLAYER_NAME) -> DataFrame:
    return club_plans.player_profile(load_club(spark, folder), name)


def player_visits(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.player_visits(load_club(spark, folder))


def owners_not_attending(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.owners_not_attending(load_club(spark, folder))


def game_masters(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.game_masters(load_club(spark, folder))


def top_players_by_visits(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return club_plans.top_players_by_visits(load_club(spark, folder), k)


def distinct_campaign_finishers(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.distinct_campaign_finishers(load_club(spark, folder))


def player_distinct_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.player_distinct_sessions(load_club(spark, folder))


def campaign_summary(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.campaign_summary(load_club(spark, folder))


def character_usage(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.character_usage(load_club(spark, folder))


def club_activity(spark: SparkSession, folder: str, days: int = activity.ACTIVE_DAYS) -> DataFrame:
    return activity.club_activity(load_club(spark, folder), days)


def competing_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return activity.competing_campaigns(load_club(spark, folder))


def player_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.player_campaigns(load_club(spark, folder))


def campaign_retention(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.campaign_retention(load_club(spark, folder))


def session_roster(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.session_roster(load_club(spark, folder))


def inactive_players(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.inactive_players(load_club(spark, folder))


def unused_characters(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.unused_characters(load_club(spark, folder))


def session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.session_gaps(load_club(spark, folder))


def renumber_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.renumber_sessions(load_club(spark, folder))


def npc_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.npc_flag_audit(load_club(spark, folder))


def attendance_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.attendance_mismatch(load_club(spark, folder))


def duplicate_player_names(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.duplicate_player_names(load_club(spark, folder))


def distinct_bridge_rows(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.distinct_bridge_rows(load_club(spark, folder))


def approx_campaign_attendees(spark: SparkSession, folder: str) -> DataFrame:
    return club_plans.approx_campaign_attendees(load_club(spark, folder))


def approx_top_characters(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    return club_plans.approx_top_characters(load_club(spark, folder), min_share)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every club and shop table as given, repeats included."""
    return _union([_count(read_table(spark, folder, n), "table_name", n, "rows") for n in ALL_SPECS])


# --- masking --------------------------------------------------------------------

def mask_columns(
    spark: SparkSession, folder: str, columns: tuple[str, ...] = ("name", "email"),
    keep: int = 2, symbol: str = "*", when: str | None = None,
) -> DataFrame:
    return _mask_columns(load_shop(spark, folder).customers.select("id", "name", "email"), columns, keep, symbol, when)


def masked_weekend_players(spark: SparkSession, folder: str) -> DataFrame:
    return masked.masked_weekend_players(load_club(spark, folder))


def masked_character_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return masked.masked_character_sheets(load_club(spark, folder))


def shareable_club_copy(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET, out: str | None = None
) -> DataFrame:
    """Write a copy of the club for outsiders to ``out``, as a folder of tables; return the owner's key list.

    The key list is not part of the copy. Pass a secret of your own and keep it.
    """
    club = load_club(spark, folder)
    root = _out(spark, out, "shareable-club")
    for name, table in sharing.shareable_tables(club, secret).items():
        table.write.parquet(f"{root}/{name}.parquet")
    return sharing.key_list(club, secret)


def masked_campaign_names(spark: SparkSession, folder: str) -> DataFrame:
    return masked.masked_campaign_names(load_club(spark, folder))


def masked_session_dates(spark: SparkSession, folder: str) -> DataFrame:
    return masked.masked_session_dates(load_club(spark, folder))


# --- shop reports ---------------------------------------------------------------

def purchase_frequency(spark: SparkSession, folder: str, type_id: int = ONLINE_COURSES) -> DataFrame:
    return shop_plans.purchase_frequency(load_shop(spark, folder), type_id)


def customer_products(spark: SparkSession, folder: str, type_id: int = ONLINE_COURSES) -> DataFrame:
    return shop_plans.customer_products(load_shop(spark, folder), type_id)


def customer_min_price(spark: SparkSession, folder: str, type_id: int = ONLINE_COURSES) -> DataFrame:
    return shop_plans.customer_min_price(load_shop(spark, folder), type_id)


def min_price_matches(spark: SparkSession, folder: str, type_id: int = ONLINE_COURSES) -> DataFrame:
    return shop_plans.min_price_matches(load_shop(spark, folder), type_id)


def cheapest_per_customer(spark: SparkSession, folder: str, type_id: int = ONLINE_COURSES) -> DataFrame:
    return shop_plans.cheapest_per_customer(load_shop(spark, folder), type_id)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return shop_plans.daily_revenue(load_shop(spark, folder))


def daily_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    return shop_plans.daily_revenue_change(load_shop(spark, folder))


def revenue_by_product_type(spark: SparkSession, folder: str) -> DataFrame:
    return shop_plans.revenue_by_product_type(load_shop(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return shop_plans.monthly_revenue(load_shop(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return shop_plans.order_totals(load_shop(spark, folder))


def customer_first_orders(spark: SparkSession, folder: str) -> DataFrame:
    return shop_plans.customer_first_orders(load_shop(spark, folder))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return shop_plans.customer_spend(load_shop(spark, folder))


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    return shop_plans.unsold_products(load_shop(spark, folder))


def shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    return shop_plans.shared_emails(load_shop(spark, folder))


def bought_together(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return selling.bought_together(load_shop(spark, folder), k)


def customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    return selling.customer_scores(load_shop(spark, folder))


def order_value_percentiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write a summary of order values per day, and read each month's median and 95th percentile from them."""
    path = f"{_out(spark, out, 'order-values')}/daily"
    selling.daily_order_values(load_shop(spark, folder)).write.parquet(path)
    return selling.order_value_percentiles(spark.read.parquet(path), F.trunc("date", "month"))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return selling.revenue_forecast(load_shop(spark, folder))


def sales_facts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean sales table, and beside it the lines it leaves out with their reason."""
    shop, root = load_shop(spark, folder), _out(spark, out, "sales")
    sales.rejected_lines(shop).write.parquet(f"{root}/rejected_lines")
    sales.sales_facts(shop).write.parquet(f"{root}/sales_facts")
    return spark.read.parquet(f"{root}/sales_facts")


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_subtotals(sales.sales_facts(load_shop(spark, folder)))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_cohorts(load_shop(spark, folder))


# --- integrity ------------------------------------------------------------------

def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What every column of the club and shop tables holds, before any rule is applied."""
    return _union([profile.column_profile(read_table(spark, folder, name), name) for name in _PROFILED])


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_primary_key(load_club(spark, folder).players, ["player_id"])


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    club = load_club(spark, folder)
    return integrity.check_foreign_key(club.appearances, "char_id", club.characters, "char_id")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    sessions = load_club(spark, folder).sessions
    return integrity.check_not_null(sessions, ["session_id", "campaign_id", "game_date", "session_num"])


def check_predicate(spark: SparkSession, folder: str) -> DataFrame:
    spec = CLUB_SPECS["club_sessions"].checks[0]
    return integrity.check_predicate(load_club(spark, folder).sessions, spec.name, spec.condition)


def check_max_length(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    players = load_club(spark, folder).players
    return integrity.check_max_length(players, "full_name", limit, keep=["player_id", "full_name"])


def club_validated_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    tables = load_club(spark, folder).as_dict()
    return cleaning.validated_load(spark, CLUB_SPECS, tables, _out(spark, out, "club-load"))


def shop_validated_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    tables = load_shop(spark, folder).as_dict()
    return cleaning.validated_load(spark, SHOP_SPECS, tables, _out(spark, out, "shop-load"))


def consistent_subset(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    tables = load_club(spark, folder).as_dict()
    return cleaning.consistent_subset(spark, CLUB_SPECS, tables, _out(spark, out, "club-subset"))


# --- table changes --------------------------------------------------------------

def insert_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the arriving ownerless characters to the character table and write it."""
    club = load_club(spark, folder)
    target = f"{_out(spark, out, 'insert-rows')}/club_characters"
    changes.insert_rows(club.characters, changes.new_ownerless_characters(club.new_characters)).write.parquet(target)
    return spark.read.schema(CLUB_SPECS["club_characters"].schema).parquet(target)


def insert_with_lookup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Insert arriving owned characters, owners resolved by exact name; ambiguous names rejected."""
    club = load_club(spark, folder)
    root = _out(spark, out, "insert-lookup")
    inserted, rejected = changes.owned_character_inserts(club.new_characters, club.players)
    inserted.write.parquet(f"{root}/inserted")
    rejected.write.parquet(f"{root}/rejected")
    written = spark.read.schema(CLUB_SPECS["club_characters"].schema).parquet(f"{root}/inserted")
    changes.insert_rows(club.characters, written).write.parquet(f"{root}/club_characters")
    return written


def update_where(
    spark: SparkSession, folder: str, name: str = DEFAULT_PLAYER_NAME, value: bool = True, out: str | None = None
) -> DataFrame:
    """Set the weekend flag of players with ``name``; write the table to a new location."""
    target = f"{_out(spark, out, 'update-players')}/club_players"
    players = load_club(spark, folder).players
    changes.update_where(players, F.col("full_name") == F.lit(name), {"holiday_player": F.lit(value)}).write.parquet(target)
    return spark.read.schema(CLUB_SPECS["club_players"].schema).parquet(target)


def delete_where(spark: SparkSession, folder: str, name: str = DEFAULT_PLAYER_NAME) -> DataFrame:
    return changes.delete_where(load_club(spark, folder).players, F.col("full_name") == F.lit(name))


def delete_cascade(
    spark: SparkSession, folder: str, name: str = DEFAULT_PLAYER_NAME, out: str | None = None
) -> DataFrame:
    """Delete players named ``name`` with their characters, appearances and attendance."""
    tables = load_club(spark, folder).as_dict()
    root = _out(spark, out, "delete-cascade")
    kept, _ = changes.delete_cascade(tables, "club_players", F.col("full_name") == F.lit(name), CLUB_SPECS)
    rows = []
    for table, df in kept.items():
        df.write.parquet(f"{root}/{table}")
        left = spark.read.schema(CLUB_SPECS[table].schema).parquet(f"{root}/{table}").select(F.count(F.lit(1))).scalar()
        rows.append(
            tables[table].agg(F.count(F.lit(1)).alias("given")).select(
                F.lit(table).alias("table_name"),
                (F.col("given") - left).cast("bigint").alias("rows_removed"),
                left.cast("bigint").alias("rows_kept"),
            )
        )
    return _union(rows)


def delete_restrict(
    spark: SparkSession, folder: str, condition: str = "price = 0", out: str | None = None
) -> DataFrame:
    """Order lines blocking the delete of matching products; deletes only when there are none."""
    tables = load_shop(spark, folder).as_dict()
    blockers = changes.delete_blockers(tables, "shop_products", condition, SHOP_SPECS)
    lines = blockers["shop_order_lines.product_id"]
    if all(b.isEmpty() for b in blockers.values()):
        target = f"{_out(spark, out, 'delete-restrict')}/shop_products"
        changes.delete_where(tables["shop_products"], condition).write.parquet(target)
    return lines


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    club = load_club(spark, folder)
    keyed = changes.assign_keys(
        changes.first_arrivals(club.new_characters), club.characters, "char_id", ["first_arrival", "char_id"]
    )
    return keyed.select("char_id", "new_key")


def continue_sequence(spark: SparkSession, folder: str) -> DataFrame:
    club = load_club(spark, folder)
    return changes.continue_sequence(club.campaigns, club.sessions, "campaign_id", "session_num", "next_session_num")


def record_changes(old: DataFrame, new: DataFrame, out: str | None = None) -> DataFrame:
    """Write what changed from ``old`` to ``new``, and ``old`` with those changes applied; return the changes."""
    spark = old.sparkSession
    root = _out(spark, out, "changes")
    versions.table_changes(old, new).write.parquet(f"{root}/changes")
    written = spark.read.parquet(f"{root}/changes")
    versions.apply_changes(old, written).write.parquet(f"{root}/current")
    return written


# --- onboarding -----------------------------------------------------------------

def onboard_characters(
    spark: SparkSession, folder: str, campaign_id: int = onboarding.WELCOME_CAMPAIGN,
    as_of: dt.date | str | None = None, out: str | None = None,
) -> DataFrame:
    """Welcome session and appearance per arriving character; the grown tables are written under ``out``."""
    club = load_club(spark, folder)
    root = _out(spark, out, "onboard")
    plan = onboarding.onboard_characters(club, campaign_id=campaign_id, as_of=as_of)
    plan.rows.write.parquet(f"{root}/onboarded")
    written = spark.read.schema(streams.ONBOARD_SCHEMA).parquet(f"{root}/onboarded")
    changes.insert_rows(club.characters, plan.characters).write.parquet(f"{root}/club_characters")
    changes.insert_rows(club.sessions, written).write.parquet(f"{root}/club_sessions")
    changes.insert_rows(club.appearances, written).write.parquet(f"{root}/character_in_session")
    return written


def onboarding_latency(
    spark: SparkSession, folder: str, campaign_id: int = onboarding.WELCOME_CAMPAIGN
) -> DataFrame:
    """Days from each new character's arrival to its welcome session."""
    sessions, appearances = (
        spark.read.parquet(f"{folder}/{name}.parquet") for name in ("onboarded_sessions", "onboarded_appearances")
    )
    return onboarding.onboarding_latency(load_club(spark, folder).new_characters, sessions, appearances, campaign_id)


def _stream_dirs(spark: SparkSession, out: str | None, label: str) -> tuple[str, str]:
    root = _out(spark, out, label)
    return f"{root}/output", f"{root}/checkpoint"


def onboard_stream(
    spark: SparkSession, folder: str, campaign_id: int = onboarding.WELCOME_CAMPAIGN,
    as_of: dt.date | str | None = None, out: str | None = None,
) -> DataFrame:
    """Run the onboarding stream over the arriving characters until caught up; return its result."""
    club = load_club(spark, folder)
    output, checkpoint = _stream_dirs(spark, out, "onboard-stream")
    streams.onboard_stream(
        spark, club, folder, output, checkpoint, campaign_id, as_of, pattern=f"{NEW_CHARACTERS.name}.parquet"
    ).awaitTermination()
    return streams.read_onboarded(spark, output)


def daily_revenue_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    shop = load_shop(spark, folder)
    output, checkpoint = _stream_dirs(spark, out, "revenue-stream")
    streams.daily_revenue_stream(
        spark, shop, folder, output, checkpoint, pattern="shop_order_lines.parquet"
    ).awaitTermination()
    return streams.read_daily_revenue(spark, output)


def player_visits_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    club = load_club(spark, folder)
    output, checkpoint = _stream_dirs(spark, out, "visits-stream")
    streams.player_visits_stream(
        spark, club, folder, output, checkpoint, pattern="player_in_session.parquet"
    ).awaitTermination()
    return streams.read_player_visits(spark, output)


def new_character_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    club = load_club(spark, folder)
    output, checkpoint = _stream_dirs(spark, out, "quarantine-stream")
    streams.new_character_quarantine(
        spark, club, folder, output, checkpoint, pattern=f"{NEW_CHARACTERS.name}.parquet"
    ).awaitTermination()
    return streams.read_decisions(spark, output)


def owner_suggestions(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    club = load_club(spark, folder)
    return onboarding.owner_suggestions(club.new_characters, club.players, max_edits)


def forgotten_newcomers(spark: SparkSession, folder: str, days: int = waiting.WAITING_DAYS, out: str | None = None) -> DataFrame:
    """Run the stream of new characters that no session welcomed in time until caught up; return its result."""
    sessions = spark.read.parquet(f"{folder}/onboarded_sessions.parquet").dropDuplicates(["session_id"])
    output, checkpoint = _stream_dirs(spark, out, "forgotten-newcomers")
    waiting.forgotten_newcomers_stream(spark, sessions, folder, output, checkpoint, days).awaitTermination()
    return waiting.read_forgotten_newcomers(spark, output)


# --- site visitors ---------------------------------------------------------------

def _events(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/events.parquet")


def purchase_sources(spark: SparkSession, folder: str) -> DataFrame:
    return site.purchase_sources(_events(spark, folder))


def site_visits(spark: SparkSession, folder: str, pause_seconds: int = visits.PAUSE_SECONDS, out: str | None = None) -> DataFrame:
    """Run the stream of visits over the site's events until caught up; return its result."""
    output, checkpoint = _stream_dirs(spark, out, "site-visits")
    visits.site_visits_stream(
        spark, folder, output, checkpoint, pause_seconds, pattern="events.parquet"
    ).awaitTermination()
    return visits.read_site_visits(spark, output, pause_seconds)


# --- exchange and publishing ---------------------------------------------------

def club_csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the six club tables as headerless CSV; count the rows written by reading them back."""
    club = load_club(spark, folder).as_dict()
    paths = csv.export_tables(club, CLUB_SPECS, _out(spark, out, "club-csv"))
    return _union([
        _count(csv.load_table(spark, CLUB_SPECS[n], p), "table_name", n, "rows_written") for n, p in paths.items()
    ])


def club_csv_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the club tables, then load the export with declared types; rows loaded per table."""
    club = load_club(spark, folder).as_dict()
    root = _out(spark, out, "club-csv")
    return load_club_csv(spark, csv.export_tables(club, CLUB_SPECS, f"{root}/csv"), f"{root}/tables")


def load_club_csv(spark: SparkSession, paths: dict[str, str], out: str) -> DataFrame:
    """Load exported club tables into typed tables below ``out``; rows loaded per table.

    Every field is parsed, so any malformed line fails the load.
    """
    for name, df in csv.load_tables(spark, CLUB_SPECS, paths).items():
        df.write.parquet(f"{out}/{name}")
    return _union([_count(spark.read.parquet(f"{out}/{n}"), "table_name", n, "rows_loaded") for n in CLUB_SPECS])


def club_namespace_publish(spark: SparkSession, folder: str, database: str = "club", replace_any: bool = False) -> DataFrame:
    """Reset a database to hold the club tables; ``replace_any`` also takes over one that this library did not make."""
    return catalog.publish_namespace(spark, database, load_club(spark, folder).as_dict(), replace_any)


def report_views() -> dict[str, str]:
    """The SQL of the nine published report views, by view name."""
    return {
        "players_only_with_id_on_holidays": masked.MASKED_WEEKEND_PLAYERS_SQL,
        "characters_shadowed_sheets": masked.MASKED_CHARACTER_SHEETS_SQL,
        "is_not_done_campaign": masked.MASKED_CAMPAIGN_NAMES_SQL,
        "secret_session": masked.MASKED_SESSION_DATES_SQL,
        "game_masters": club_plans.OWNERS_NOT_ATTENDING_VIEW_SQL,
        "visits": club_plans.PLAYER_VISITS_SQL,
        "customer_to_product": shop_plans.customer_products_sql(ONLINE_COURSES),
        "most_chip": shop_plans.customer_min_price_sql(ONLINE_COURSES),
        "sayels_for_day": shop_plans.DAILY_REVENUE_SQL,
    }


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Name the report views for this session; they read the tables' current files."""
    return catalog.publish_views(spark, {n: catalog.over_files(sql, folder) for n, sql in report_views().items()})


def lasting_views(spark: SparkSession, folder: str, database: str = "reports") -> DataFrame:
    """Store the report views in a database, where later sessions find them."""
    views = {n: catalog.over_files(sql, folder) for n, sql in report_views().items()}
    return catalog.publish_views(spark, views, database)


def mask_in_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Player names masked by SQL text that calls the masking function, with and without its defaults."""
    register_mask_function(spark)
    return spark.sql(
        """SELECT player_id, secret_subsuffix(full_name) AS masked,
                  secret_subsuffix(full_name, 3) AS masked_three, secret_subsuffix(full_name, 3, '#') AS masked_hash
           FROM {players}""",
        players=load_club(spark, folder).players,
    )


# --- synthetic data -------------------------------------------------------------

def generate_players(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """A synthetic player for every distinct player id of the given players."""
    return synthetic.generate_players(load_club(spark, folder).players, seed)


def generate_campaigns(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """A synthetic campaign for every distinct campaign id of the given campaigns."""
    return synthetic.generate_campaigns(load_club(spark, folder).campaigns, seed)


def generate_sessions(spark: SparkSession, folder: str, lo: int = 5, hi: int = 16, seed: int = 7) -> DataFrame:
    return synthetic.generate_sessions(load_club(spark, folder).campaigns, lo, hi, seed)


def generate_characters(spark: SparkSession, folder: str, n: int = 30, npcs: int = 7, seed: int = 7) -> DataFrame:
    return synthetic.generate_characters(spark, load_club(spark, folder).players, n, npcs, seed)


def generate_appearances(spark: SparkSession, folder: str, lo: int = 3, hi: int = 10, seed: int = 7) -> DataFrame:
    club = load_club(spark, folder)
    return synthetic.generate_appearances(club.sessions, club.characters, lo, hi, seed)


def derive_npc_flag(spark: SparkSession, folder: str) -> DataFrame:
    club = load_club(spark, folder)
    return synthetic.derive_npc_flag(club.appearances, club.characters)


def derive_attendance(spark: SparkSession, folder: str) -> DataFrame:
    club = load_club(spark, folder)
    return synthetic.derive_attendance(club.appearances, club.characters)


def generate_club_dataset(spark: SparkSession, folder: str, seed: int = 7, out: str | None = None) -> DataFrame:
    """A synthetic club the size of the given one, written parents first; rows per table."""
    club = load_club(spark, folder)
    sizes = club.characters.agg(
        F.count(F.col("player_id")).alias("owned"),
        F.count(F.when(F.col("player_id").isNull(), 1)).alias("npcs"),
    ).first()
    tables = synthetic.generate_club_dataset(
        spark, club.players, club.campaigns, int(sizes["owned"]), int(sizes["npcs"]), seed
    )
    root = _out(spark, out, "synthetic-club")
    counts = []
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}")
        counts.append(_count(spark.read.parquet(f"{root}/{name}"), "table_name", name, "rows"))
    return _union(counts)


# --- SQL stating the results of the jobs above (DuckDB, views named after the tables)

def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _counts_sql(names: list[str], label: str, value: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS {label}, count(*)::BIGINT AS {value} FROM {n}" for n in names
    )


TABLE_ROW_COUNTS_SQL = _counts_sql(list(ALL_SPECS), "table_name", "rows")
CLUB_CSV_EXPORT_SQL = _counts_sql(list(CLUB_SPECS), "table_name", "rows_written")
CLUB_CSV_LOAD_SQL = _counts_sql(list(CLUB_SPECS), "table_name", "rows_loaded")
CLUB_NAMESPACE_PUBLISH_SQL = _counts_sql(list(CLUB_SPECS), "table_name", "rows")

CHECK_PRIMARY_KEY_SQL = """
SELECT player_id, count(*)::BIGINT AS occurrences FROM club_players
GROUP BY player_id HAVING player_id IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT char_id, session_id, is_npc FROM character_in_session cs
WHERE char_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM club_characters c WHERE c.char_id = cs.char_id)
"""

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT session_id, campaign_id, game_date, session_num, '{c}' AS column_name FROM club_sessions WHERE {c} IS NULL"
    for c in ("session_id", "campaign_id", "game_date", "session_num")
)

CHECK_PREDICATE_SQL = """
SELECT session_id, campaign_id, game_date, session_num, 'session_num_limit' AS rule
FROM club_sessions WHERE NOT (session_num >= 0)
"""

CHECK_MAX_LENGTH_SQL = """
SELECT player_id, full_name, length(rtrim(full_name, ' '))::INTEGER AS name_length
FROM club_players WHERE length(rtrim(full_name, ' ')) > 50
"""


def column_profile_sql() -> str:
    return profile.column_profile_sql(
        {name: {f.name: f.dataType.simpleString() == "string" for f in spec.schema} for name, spec in _PROFILED.items()}
    )


def update_where_sql(name: str = DEFAULT_PLAYER_NAME, value: bool = True) -> str:
    return f"""
SELECT player_id, full_name,
       CASE WHEN full_name = {_quote(name)} THEN {str(value).lower()} ELSE holiday_player END AS holiday_player
FROM club_players
"""


def delete_where_sql(name: str = DEFAULT_PLAYER_NAME) -> str:
    return f"SELECT * FROM club_players WHERE full_name IS NULL OR full_name <> {_quote(name)}"


def delete_cascade_sql(name: str = DEFAULT_PLAYER_NAME) -> str:
    gone_players = f"(SELECT player_id FROM club_players WHERE full_name = {_quote(name)})"
    gone_chars = f"(SELECT char_id FROM club_characters WHERE player_id IN {gone_players})"

    def part(table: str, test: str) -> str:
        return (
            f"SELECT '{table}' AS table_name, "
            f"sum(CASE WHEN {test} THEN 1 ELSE 0 END)::BIGINT AS rows_removed, "
            f"sum(CASE WHEN {test} THEN 0 ELSE 1 END)::BIGINT AS rows_kept FROM {table}"
        )

    return "\nUNION ALL\n".join([
        part("club_players", f"player_id IN {gone_players}"),
        part("club_characters", f"player_id IN {gone_players}"),
        part("character_in_session", f"char_id IN {gone_chars}"),
        part("player_in_session", f"player_id IN {gone_players}"),
    ])


DELETE_RESTRICT_SQL = """
SELECT product_id, order_id, quantity FROM shop_order_lines
WHERE product_id IN (SELECT id FROM shop_products WHERE price = 0)
"""

INSERT_ROWS_SQL = """
SELECT char_id, player_id, char_sheet FROM club_characters
UNION ALL
SELECT DISTINCT char_id, NULL::BIGINT AS player_id, char_sheet FROM new_characters WHERE owner_name IS NULL
"""

INSERT_WITH_LOOKUP_SQL = """
WITH c AS (SELECT DISTINCT char_id, owner_name, char_sheet FROM new_characters WHERE owner_name IS NOT NULL),
n AS (SELECT full_name, count(DISTINCT player_id) AS ids, min(player_id) AS pid
      FROM club_players WHERE full_name IS NOT NULL GROUP BY full_name)
SELECT c.char_id, CASE WHEN n.ids = 1 THEN n.pid END AS player_id, c.char_sheet
FROM c LEFT JOIN n ON n.full_name = c.owner_name
WHERE coalesce(n.ids, 0) <= 1
"""

ASSIGN_KEYS_SQL = """
WITH a AS (SELECT char_id, min(arrived_at) AS first_arrival FROM new_characters GROUP BY char_id)
SELECT char_id,
       ((SELECT coalesce(max(char_id), 0) FROM club_characters)
        + row_number() OVER (ORDER BY first_arrival, char_id))::BIGINT AS new_key
FROM a
"""

CONTINUE_SEQUENCE_SQL = """
SELECT c.campaign_id, (coalesce(max(s.session_num), 0) + 1)::BIGINT AS next_session_num
FROM (SELECT DISTINCT campaign_id FROM club_campaigns) c
LEFT JOIN club_sessions s ON s.campaign_id = c.campaign_id
GROUP BY c.campaign_id
"""

PLAYER_VISITS_STREAM_SQL = """
SELECT ps.player_id, count(*)::BIGINT AS visits
FROM player_in_session ps JOIN club_sessions s ON s.session_id = ps.session_id
GROUP BY ps.player_id
"""

NEW_CHARACTER_QUARANTINE_SQL = """
WITH amb AS (SELECT full_name FROM club_players WHERE full_name IS NOT NULL
             GROUP BY full_name HAVING count(DISTINCT player_id) >= 2),
r AS (SELECT *, row_number() OVER (PARTITION BY char_id ORDER BY arrived_at) AS rn FROM new_characters),
d AS (SELECT char_id, arrived_at,
             CASE WHEN rn > 1 THEN 'replay'
                  WHEN owner_name IN (SELECT full_name FROM amb) THEN 'ambiguous_owner'
                  WHEN length(rtrim(char_sheet, ' ')) > 200 THEN 'sheet_too_long' END AS reason
      FROM r)
SELECT char_id, arrived_at, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM d
"""


def publish_views_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{v}' AS view_name, count(*)::BIGINT AS rows FROM ({sql}) AS t" for v, sql in report_views().items()
    )
