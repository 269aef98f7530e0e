"""Repeatable synthetic club data of any size.

Every random choice is ``draw(seed, tag, keys..., n)``: the xxHash64 of the
seed, a tag naming the choice and the row's keys, reduced modulo n. A value
therefore depends only on the seed and the row, never on partitioning or
task order, so the same seed yields the same tables on any cluster.

Tables are generated parents first. Sizes come from the tables the jobs read
(ids of existing players, campaigns, sessions and characters), so the work
grows with them. Ranges of the generated values follow the club's exchange
files: 5-16 sessions per campaign numbered from 0 in date order, dates in
2000-2021, 3-10 appearances per session drawn with replacement, NPCs as
characters without owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.ordering import number_rows

FIRST_DAY = "2000-01-01"
DAYS = 8036  # 2000-01-01 .. 2021-12-31 inclusive

# Invented name parts for generated players (Latin and Cyrillic).
FIRST_NAMES = ["Arin", "Bela", "Corin", "Dara", "Elvo", "Fenn", "Gala", "Hiro",
               "Ирма", "Кира", "Лев", "Мира", "Нико", "Оля", "Рин", "Тая"]
LAST_NAMES = ["Ashdown", "Brightwater", "Coldridge", "Dunmere", "Evenfall", "Fairholt",
              "Морозов", "Ветрова", "Снегирёв", "Ясенева", "Полесов", "Зорина"]
# Invented campaign title parts and character sheet links.
TITLE_ADJECTIVES = ["Silent", "Broken", "Golden", "Hollow", "Crimson", "Last"]
TITLE_NOUNS = ["Crown", "Harbor", "Forest", "Oath", "Lantern", "Tower", "Road"]
SHEET_LINKS = [f"https://sheets.example.org/pc/{k}.png" for k in range(1, 9)]


def draw(seed: int, tag: str, keys: list[Column], n: int | Column) -> Column:
    """A repeatable pseudo-random integer in [0, n) for the row identified by ``keys``."""
    bound = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), *keys), bound.cast("bigint"))


def _pick(values: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def generate_players(ids: DataFrame, seed: int = 7) -> DataFrame:
    """Players for the given ``player_id`` values: a random full name and a fair-coin weekend flag."""
    pid = [F.col("player_id")]
    return ids.where(F.col("player_id").isNotNull()).select("player_id").distinct().select(
        "player_id",
        F.concat_ws(" ", _pick(FIRST_NAMES, draw(seed, "first", pid, len(FIRST_NAMES))),
                    _pick(LAST_NAMES, draw(seed, "last", pid, len(LAST_NAMES)))).alias("full_name"),
        (draw(seed, "weekend", pid, 2) == 1).alias("holiday_player"),
    )


def generate_campaigns(ids: DataFrame, seed: int = 7) -> DataFrame:
    """Campaigns for the given ``campaign_id`` values: a title, a book link, a third finished."""
    cid = [F.col("campaign_id")]
    return ids.where(F.col("campaign_id").isNotNull()).select("campaign_id").distinct().select(
        "campaign_id",
        F.format_string("The %s %s", _pick(TITLE_ADJECTIVES, draw(seed, "adj", cid, len(TITLE_ADJECTIVES))),
                        _pick(TITLE_NOUNS, draw(seed, "noun", cid, len(TITLE_NOUNS)))).alias("campaign_name"),
        F.format_string("https://books.example.org/%d", F.col("campaign_id")).alias("story_book"),
        (F.pmod(F.col("campaign_id"), F.lit(6)) < 2).alias("is_done"),
    )


def generate_sessions(campaigns: DataFrame, lo: int = 5, hi: int = 16, seed: int = 7) -> DataFrame:
    """lo..hi sessions per distinct campaign, numbered from 0 in date order; ids 0..N-1.

    A campaign's dates are drawn as one bounded array (at most ``hi``
    values), sorted, and exploded with their positions, so no window over a
    campaign is needed. Session ids follow (campaign_id, session_num) through
    ``number_rows``.
    """
    if not 0 <= lo <= hi:
        raise ValueError("need 0 <= lo <= hi")
    cid = F.col("campaign_id")
    count = F.lit(lo) + draw(seed, "sessions", [cid], hi - lo + 1)
    days = F.transform(
        F.sequence(F.lit(0), (count - 1).cast("int")),
        lambda i: draw(seed, "day", [cid, i], DAYS).cast("int"),
    )
    per_campaign = campaigns.select("campaign_id").distinct().where(count > 0).select(
        "campaign_id", F.array_sort(days).alias("days")
    )
    rows = per_campaign.select(
        "campaign_id", F.posexplode("days").alias("session_num", "day")
    ).select(
        "campaign_id",
        F.date_add(F.lit(FIRST_DAY).cast("date"), F.col("day")).alias("game_date"),
        F.col("session_num").cast("bigint").alias("session_num"),
    )
    numbered = number_rows(rows, ["campaign_id", "session_num"], start=0, name="session_id")
    return numbered.select("session_id", "campaign_id", "game_date", "session_num")


def _indexed(df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Distinct non-NULL ``key`` values numbered 0..K-1 in key order, and K as a scalar subquery."""
    distinct = df.where(F.col(key).isNotNull()).select(key).distinct()
    numbered = number_rows(distinct, [key], start=0, name="_idx")
    return numbered, distinct.select(F.count(F.lit(1))).scalar()


def generate_characters(
    spark: SparkSession, players: DataFrame, n: int = 30, npcs: int = 7, seed: int = 7
) -> DataFrame:
    """n owned characters with a uniformly drawn existing owner and one of 8 sheet links, then NPCs.

    Owners are drawn by index into the numbered distinct player ids, an
    equi-join on a uniformly drawn index, so no owner is hot by design.
    """
    owners, count = _indexed(players, "player_id")
    owned = spark.range(n).select(F.col("id").alias("char_id")).withColumn(
        "_idx", draw(seed, "owner", [F.col("char_id")], count)
    )
    owned = owned.join(owners, "_idx").select(
        "char_id", "player_id",
        _pick(SHEET_LINKS, draw(seed, "sheet", [F.col("char_id")], len(SHEET_LINKS))).alias("char_sheet"),
    )
    extras = spark.range(n, n + npcs).select(
        F.col("id").alias("char_id"),
        F.lit(None).cast("bigint").alias("player_id"),
        F.format_string("https://sheets.example.org/npc/%d.png", F.col("id")).alias("char_sheet"),
    )
    return owned.unionByName(extras)


def derive_npc_flag(appearances: DataFrame, characters: DataFrame) -> DataFrame:
    """Each appearance's NPC flag from its character's ownership; NULL for an unknown character."""
    flags = characters.select("char_id", F.col("player_id").isNull().alias("is_npc"))
    return appearances.select("char_id", "session_id").join(flags, "char_id", "left").select(
        "char_id", "session_id", "is_npc"
    )


DERIVE_NPC_FLAG_SQL = """
SELECT cs.char_id, cs.session_id,
       CASE WHEN c.char_id IS NULL THEN NULL ELSE c.player_id IS NULL END AS is_npc
FROM character_in_session cs LEFT JOIN club_characters c ON c.char_id = cs.char_id
"""


def derive_attendance(appearances: DataFrame, characters: DataFrame) -> DataFrame:
    """(player_id, session_id) per appearance of an owned character; repeats kept."""
    owners = characters.where(F.col("player_id").isNotNull()).select("char_id", "player_id")
    return appearances.select("char_id", "session_id").join(owners, "char_id").select("player_id", "session_id")


DERIVE_ATTENDANCE_SQL = """
SELECT c.player_id, cs.session_id
FROM character_in_session cs JOIN club_characters c ON c.char_id = cs.char_id
WHERE c.player_id IS NOT NULL
"""


def generate_appearances(
    sessions: DataFrame, characters: DataFrame, lo: int = 3, hi: int = 10, seed: int = 7
) -> DataFrame:
    """lo..hi appearances per distinct session, characters drawn uniformly with replacement."""
    if not 0 <= lo <= hi:
        raise ValueError("need 0 <= lo <= hi")
    chars, count = _indexed(characters, "char_id")
    sid = F.col("session_id")
    size = (F.lit(lo) + draw(seed, "cast", [sid], hi - lo + 1)).cast("int")
    slots = (
        sessions.select("session_id").distinct()
        .withColumn("_size", size).where(F.col("_size") > 0)
        .select("session_id", F.explode(F.sequence(F.lit(1), F.col("_size"))).alias("slot"))
    )
    drawn = slots.withColumn("_idx", draw(seed, "pick", [sid, F.col("slot")], count))
    picked = drawn.join(chars, "_idx").select("char_id", "session_id")
    return derive_npc_flag(picked, characters)


def generate_club_dataset(
    spark: SparkSession,
    players: DataFrame,
    campaigns: DataFrame,
    characters: int,
    npcs: int,
    seed: int = 7,
) -> dict[str, DataFrame]:
    """A related club data set, parents first, sized by the given id frames and counts."""
    gen_players = generate_players(players, seed)
    gen_campaigns = generate_campaigns(campaigns, seed)
    gen_sessions = generate_sessions(gen_campaigns, seed=seed)
    gen_characters = generate_characters(spark, gen_players, characters, npcs, seed)
    gen_appearances = generate_appearances(gen_sessions, gen_characters, seed=seed)
    return {
        "club_campaigns": gen_campaigns,
        "club_players": gen_players,
        "club_characters": gen_characters,
        "club_sessions": gen_sessions,
        "character_in_session": gen_appearances,
        "player_in_session": derive_attendance(gen_appearances, gen_characters),
    }
