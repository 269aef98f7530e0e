"""Masked publications of club and shop columns.

Each function returns the rows a published view shows: sensitive text has its
middle hidden by ``relata.functions.masking.mask``. Where a listing unites
masked and clear rows, both come from one scan with a conditional mask and a
single ``distinct``, instead of two scans and a union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.functions.masking import mask, mask_columns
from relata.sources.tables import Club, Shop


def masked_weekend_players(club: Club) -> DataFrame:
    """Weekend players' names with the middle hidden, keeping two characters at each end."""
    return club.players.where(F.col("holiday_player")).select(mask("full_name", 2).alias("masked_name"))


def _mask_sql(expr: str, keep: int) -> str:
    return f"left({expr}, {keep}) || repeat('*', greatest(length({expr}) - {2 * keep}, 0)) || right({expr}, {keep})"


MASKED_WEEKEND_PLAYERS_SQL = f"SELECT {_mask_sql('full_name', 2)} AS masked_name FROM club_players WHERE holiday_player"


def masked_character_sheets(club: Club) -> DataFrame:
    """Every character with its sheet link masked, keeping ten characters at each end."""
    return club.characters.select("char_id", "player_id", mask("char_sheet", 10).alias("masked_sheet"))


MASKED_CHARACTER_SHEETS_SQL = (
    f"SELECT char_id, player_id, {_mask_sql('char_sheet', 10)} AS masked_sheet FROM club_characters"
)


def masked_campaign_names(club: Club) -> DataFrame:
    """All campaign names, masked (keep 2) where the campaign is not finished; repeats removed after masking."""
    shown = F.when(F.col("is_done"), F.col("campaign_name")).otherwise(mask("campaign_name", 2))
    return club.campaigns.where(F.col("is_done").isNotNull()).select(shown.alias("campaign_name")).distinct()


MASKED_CAMPAIGN_NAMES_SQL = f"""
SELECT {_mask_sql('campaign_name', 2)} AS campaign_name FROM club_campaigns WHERE is_done = false
UNION
SELECT campaign_name FROM club_campaigns WHERE is_done = true
"""


def _date_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def masked_session_dates(club: Club) -> DataFrame:
    """Distinct (campaign, date text) pairs; dates of unfinished campaigns masked, keeping 2."""
    campaigns = club.campaigns.where(F.col("is_done").isNotNull()).select("campaign_id", "campaign_name", "is_done")
    text = _date_text(F.col("game_date"))
    shown = F.when(F.col("is_done"), text).otherwise(mask(text, 2))
    return (
        club.sessions.select("campaign_id", "game_date")
        .join(campaigns, "campaign_id")
        .select("campaign_name", shown.alias("game_date"))
        .distinct()
    )


MASKED_SESSION_DATES_SQL = f"""
SELECT c.campaign_name, {_mask_sql("CAST(s.game_date AS STRING)", 2)} AS game_date
FROM club_sessions s JOIN club_campaigns c ON c.campaign_id = s.campaign_id WHERE c.is_done = false
UNION
SELECT c.campaign_name, CAST(s.game_date AS STRING) AS game_date
FROM club_sessions s JOIN club_campaigns c ON c.campaign_id = s.campaign_id WHERE c.is_done = true
"""


MASKED_CUSTOMERS_SQL = f"""
SELECT id, {_mask_sql('name', 2)} AS name, {_mask_sql('email', 2)} AS email FROM shop_customers
"""
