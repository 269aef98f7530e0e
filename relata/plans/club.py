"""Club reports: attendance, characters and campaigns.

Every report is a function from the club's DataFrames to a DataFrame and is
written so that it keeps working when one player, character or campaign holds
a large share of the rows:

* bridge rows are aggregated by their own keys before they meet a dimension,
  so a hot key is collapsed by map-side partial aggregation rather than
  shuffled row by row;
* joins are equi-joins left to Spark's planner, which broadcasts a side only
  when its measured size is under the broadcast threshold and otherwise
  shuffles, and whose adaptive execution splits skewed partitions;
* no report uses a window partitioned by a group that can grow with the data.

Each ``*_SQL`` constant is the same report written for DuckDB over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.functions.masking import mask
from relata.operators.ordering import number_rows, with_previous
from relata.operators.spread import even_parts
from relata.sources.tables import Club


def _bigint(c: Column) -> Column:
    return c.cast("bigint")


# --- simple listings ---------------------------------------------------------

def weekend_players(club: Club) -> DataFrame:
    """Names of players willing to play at weekends, repeats kept."""
    return club.players.where(F.col("holiday_player")).select("full_name")


WEEKEND_PLAYERS_SQL = "SELECT full_name FROM club_players WHERE holiday_player"


def finished_campaigns(club: Club) -> DataFrame:
    """Names of finished campaigns."""
    return club.campaigns.where(F.col("is_done")).select("campaign_name")


FINISHED_CAMPAIGNS_SQL = "SELECT campaign_name FROM club_campaigns WHERE is_done"


def campaign_finishers(club: Club) -> DataFrame:
    """One row per attendance record in a session of a finished campaign."""
    done = club.campaigns.where(F.col("is_done")).select("campaign_id", "campaign_name")
    sessions = club.sessions.select("session_id", "campaign_id").join(done, "campaign_id")
    return (
        club.attendance.select("session_id", "player_id")
        .join(sessions, "session_id")
        .join(club.players.select("player_id", "full_name"), "player_id")
        .select("campaign_name", "full_name")
    )


CAMPAIGN_FINISHERS_SQL = """
SELECT c.campaign_name, p.full_name
FROM club_campaigns c
JOIN club_sessions s ON s.campaign_id = c.campaign_id
JOIN player_in_session ps ON ps.session_id = s.session_id
JOIN club_players p ON p.player_id = ps.player_id
WHERE c.is_done
"""


def characters_per_player(club: Club) -> DataFrame:
    """Characters per owner, most first; every joined player row counts."""
    owned = (
        club.characters.where(F.col("player_id").isNotNull())
        .groupBy("player_id").agg(F.count(F.lit(1)).alias("owned"))
    )
    return (
        club.players.select("player_id", "full_name")
        .join(owned, "player_id")
        .groupBy("player_id", "full_name")
        .agg(_bigint(F.sum("owned")).alias("num_of_character"))
        .select("player_id", F.col("full_name").alias("player_name"), "num_of_character")
        .orderBy(F.desc("num_of_character"), F.asc("player_id"), F.asc_nulls_first("player_name"))
    )


CHARACTERS_PER_PLAYER_SQL = """
SELECT p.player_id, p.full_name AS player_name, count(*)::BIGINT AS num_of_character
FROM club_players p JOIN club_characters c ON c.player_id = p.player_id
GROUP BY p.player_id, p.full_name
ORDER BY num_of_character DESC, p.player_id
"""


def campaign_last_session(club: Club) -> DataFrame:
    """Highest session number and latest date of each campaign with sessions."""
    last = club.sessions.groupBy("campaign_id").agg(
        F.max("session_num").alias("len_of_session"),
        F.max("game_date").alias("last_session_was"),
    )
    return (
        club.campaigns.select("campaign_id", "campaign_name")
        .join(last, "campaign_id")
        .select("campaign_id", "campaign_name", "len_of_session", "last_session_was")
    )


CAMPAIGN_LAST_SESSION_SQL = """
SELECT c.campaign_id, c.campaign_name, m.len_of_session, m.last_session_was
FROM club_campaigns c
JOIN (SELECT campaign_id, max(session_num) AS len_of_session, max(game_date) AS last_session_was
      FROM club_sessions GROUP BY campaign_id) m ON m.campaign_id = c.campaign_id
"""


def player_profile(club: Club, name: str) -> DataFrame:
    """A named player's character sheets with the player's weekend flag."""
    named = club.players.where(F.col("full_name") == F.lit(name))
    return (
        named.join(club.characters.select("player_id", "char_sheet"), "player_id")
        .select("full_name", "char_sheet", "holiday_player")
    )


def player_profile_sql(name: str) -> str:
    quoted = name.replace("'", "''")
    return f"""
SELECT p.full_name, c.char_sheet, p.holiday_player
FROM club_players p JOIN club_characters c ON c.player_id = p.player_id
WHERE p.full_name = '{quoted}'
"""


# --- attendance --------------------------------------------------------------

def _session_multiplicity(club: Club) -> DataFrame:
    """(session_id, copies): how many club_sessions rows each session id has."""
    return club.sessions.groupBy("session_id").agg(F.count(F.lit(1)).alias("copies"))


def _records_per_player(club: Club) -> DataFrame:
    """(player_id, visits): attendance records joined to every session row."""
    pairs = club.attendance.groupBy("session_id", "player_id").agg(F.count(F.lit(1)).alias("records"))
    return (
        pairs.join(_session_multiplicity(club), "session_id")
        .groupBy("player_id")
        .agg(_bigint(F.sum(F.col("records") * F.col("copies"))).alias("visits"))
    )


def player_visits(club: Club) -> DataFrame:
    """Attendance records per player, most first; records, not distinct sessions."""
    return (
        club.players.select("player_id", "full_name")
        .join(_records_per_player(club), "player_id")
        .groupBy("player_id", "full_name")
        .agg(_bigint(F.sum("visits")).alias("visits"))
        .orderBy(F.desc("visits"), F.asc("player_id"), F.asc_nulls_first("full_name"))
    )


PLAYER_VISITS_SQL = """
SELECT /*+ SHUFFLE_HASH(s, p) */ p.player_id, p.full_name, count(*)::BIGINT AS visits
FROM club_sessions s
JOIN player_in_session ps ON ps.session_id = s.session_id
JOIN club_players p ON p.player_id = ps.player_id
GROUP BY p.player_id, p.full_name
ORDER BY visits DESC, p.player_id
"""


def top_players_by_visits(club: Club, k: int = 10) -> DataFrame:
    """The k players with the most attendance records, ranked 1..k."""
    top = _records_per_player(club).orderBy(F.desc("visits"), F.asc("player_id")).limit(k)
    rank = Window.orderBy(F.desc("visits"), F.asc("player_id"))
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "player_id", "visits")


def top_players_by_visits_sql(k: int = 10) -> str:
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ps.player_id) AS INTEGER) AS rank,
         ps.player_id, count(*)::BIGINT AS visits
  FROM player_in_session ps JOIN club_sessions s ON s.session_id = ps.session_id
  GROUP BY ps.player_id) t
WHERE rank <= {int(k)}
"""


def distinct_campaign_finishers(club: Club) -> DataFrame:
    """Each distinct player who attended a finished campaign, once per campaign."""
    done = club.campaigns.where(F.col("is_done")).select("campaign_id", "campaign_name")
    pairs = (
        club.attendance.select("session_id", "player_id")
        .join(club.sessions.select("session_id", "campaign_id"), "session_id")
        .join(done.select("campaign_id"), "campaign_id", "left_semi")
        .select("campaign_id", "player_id")
        .distinct()
    )
    return (
        pairs.join(done, "campaign_id")
        .join(club.players.select("player_id", "full_name"), "player_id")
        .select("campaign_id", "campaign_name", "player_id", "full_name")
        .distinct()
    )


DISTINCT_CAMPAIGN_FINISHERS_SQL = """
SELECT DISTINCT c.campaign_id, c.campaign_name, p.player_id, p.full_name
FROM club_campaigns c
JOIN club_sessions s ON s.campaign_id = c.campaign_id
JOIN player_in_session ps ON ps.session_id = s.session_id
JOIN club_players p ON p.player_id = ps.player_id
WHERE c.is_done
"""


def player_distinct_sessions(club: Club) -> DataFrame:
    """Distinct existing sessions each player attended, 0 for none."""
    known = club.sessions.select("session_id").distinct()
    counts = (
        club.attendance.select("player_id", "session_id").distinct()
        .join(known, "session_id", "left_semi")
        .groupBy("player_id").agg(F.count(F.lit(1)).alias("sessions"))
    )
    return (
        club.players.select("player_id").distinct()
        .join(counts, "player_id", "left")
        .select("player_id", _bigint(F.coalesce("sessions", F.lit(0))).alias("sessions"))
    )


PLAYER_DISTINCT_SESSIONS_SQL = """
SELECT p.player_id, count(DISTINCT s.session_id)::BIGINT AS sessions
FROM (SELECT DISTINCT player_id FROM club_players) p
LEFT JOIN player_in_session ps ON ps.player_id = p.player_id
LEFT JOIN (SELECT DISTINCT session_id FROM club_sessions) s ON s.session_id = ps.session_id
GROUP BY p.player_id
"""


def inactive_players(club: Club) -> DataFrame:
    """Distinct players with no attendance record at all."""
    attended = club.attendance.select("player_id").distinct()
    return club.players.select("player_id").distinct().join(attended, "player_id", "left_anti")


INACTIVE_PLAYERS_SQL = """
SELECT DISTINCT player_id FROM club_players p
WHERE NOT EXISTS (SELECT 1 FROM player_in_session ps WHERE ps.player_id = p.player_id)
"""


# --- campaigns, characters and sessions -------------------------------------

def campaign_summary(club: Club) -> DataFrame:
    """Per campaign: sessions, first and last date, distinct players, appearances and NPC ones."""
    sess = club.sessions.select("campaign_id", "session_id").distinct()
    dated = club.sessions.groupBy("campaign_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )
    players = (
        club.attendance.select("session_id", "player_id").distinct()
        .join(sess, "session_id")
        .groupBy("campaign_id").agg(F.count_distinct("player_id").alias("players"))
    )
    per_session = club.appearances.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count(F.when(F.col("is_npc"), 1)).alias("npc_appearances"),
    )
    shown = (
        per_session.join(sess, "session_id")
        .groupBy("campaign_id")
        .agg(F.sum("appearances").alias("appearances"), F.sum("npc_appearances").alias("npc_appearances"))
    )
    zero = F.lit(0)
    return (
        club.campaigns.select("campaign_id").distinct()
        .join(dated, "campaign_id", "left")
        .join(players, "campaign_id", "left")
        .join(shown, "campaign_id", "left")
        .select(
            "campaign_id",
            _bigint(F.coalesce("sessions", zero)).alias("sessions"),
            "first_date",
            "last_date",
            _bigint(F.coalesce("players", zero)).alias("players"),
            _bigint(F.coalesce("appearances", zero)).alias("appearances"),
            _bigint(F.coalesce("npc_appearances", zero)).alias("npc_appearances"),
        )
    )


CAMPAIGN_SUMMARY_SQL = """
WITH sess AS (SELECT DISTINCT campaign_id, session_id FROM club_sessions),
dated AS (SELECT campaign_id, count(DISTINCT session_id) AS sessions,
                 min(game_date) AS first_date, max(game_date) AS last_date
          FROM club_sessions GROUP BY campaign_id),
pl AS (SELECT s.campaign_id, count(DISTINCT ps.player_id) AS players
       FROM player_in_session ps JOIN sess s ON s.session_id = ps.session_id GROUP BY s.campaign_id),
ap AS (SELECT s.campaign_id, count(*) AS appearances,
              count(*) FILTER (WHERE cs.is_npc) AS npc_appearances
       FROM character_in_session cs JOIN sess s ON s.session_id = cs.session_id GROUP BY s.campaign_id)
SELECT c.campaign_id,
       coalesce(d.sessions, 0)::BIGINT AS sessions, d.first_date, d.last_date,
       coalesce(pl.players, 0)::BIGINT AS players,
       coalesce(ap.appearances, 0)::BIGINT AS appearances,
       coalesce(ap.npc_appearances, 0)::BIGINT AS npc_appearances
FROM (SELECT DISTINCT campaign_id FROM club_campaigns) c
LEFT JOIN dated d ON d.campaign_id = c.campaign_id
LEFT JOIN pl ON pl.campaign_id = c.campaign_id
LEFT JOIN ap ON ap.campaign_id = c.campaign_id
"""


def character_usage(club: Club) -> DataFrame:
    """Per character: appearances, distinct sessions, first and last date played."""
    parts = even_parts(club.appearances)
    pairs = club.appearances.select("char_id", "session_id").repartition(parts, "session_id").groupBy("char_id", "session_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    dates = club.sessions.select("session_id", "game_date").repartition(parts, "session_id").groupBy("session_id").agg(
        F.min("game_date").alias("d_min"), F.max("game_date").alias("d_max")
    )
    usage = (
        pairs.join(dates.hint("shuffle_hash"), "session_id", "left")
        .groupBy("char_id")
        .agg(
            F.sum("rows").alias("appearances"),
            F.count(F.lit(1)).alias("sessions"),
            F.min("d_min").alias("first_played"),
            F.max("d_max").alias("last_played"),
        )
    )
    zero = F.lit(0)
    return (
        club.characters.select("char_id")
        .join(usage, "char_id", "left")
        .select(
            "char_id",
            _bigint(F.coalesce("appearances", zero)).alias("appearances"),
            _bigint(F.coalesce("sessions", zero)).alias("sessions"),
            "first_played",
            "last_played",
        )
    )


CHARACTER_USAGE_SQL = """
SELECT c.char_id,
       count(cs.session_id)::BIGINT AS appearances,
       count(DISTINCT cs.session_id)::BIGINT AS sessions,
       min(s.game_date) AS first_played, max(s.game_date) AS last_played
FROM club_characters c
LEFT JOIN character_in_session cs ON cs.char_id = c.char_id
LEFT JOIN (SELECT DISTINCT session_id, game_date FROM club_sessions) s ON s.session_id = cs.session_id
GROUP BY c.char_id
"""


def player_campaigns(club: Club) -> DataFrame:
    """Each player's attendance per campaign: sessions, records, first and last date.

    One row per (player_id, campaign_id) with at least one attendance record
    in a session of that campaign: ``sessions`` distinct sessions attended,
    ``records`` attendance rows (repeats counted, session copies not),
    ``first_date`` and ``last_date`` over the attended sessions' non-NULL
    dates. Attendance is dealt out by session and counted per (session, player)
    before it meets the sessions. Each pair then stands once per campaign, so
    the final aggregation only counts rows and is partial before its shuffle.
    """
    parts = even_parts(club.attendance)
    pairs = club.attendance.where(F.col("player_id").isNotNull()).repartition(parts, "session_id").groupBy("session_id", "player_id").agg(
        F.count(F.lit(1)).alias("records")
    )
    dated = club.sessions.select("session_id", "campaign_id", "game_date").repartition(parts, "session_id")
    sessions = dated.distinct().groupBy("session_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("dates"), F.min("game_date").alias("first"), F.max("game_date").alias("last")
    )
    return (
        pairs.join(sessions.hint("shuffle_hash"), "session_id")
        .groupBy("player_id", "campaign_id")
        .agg(
            _bigint(F.count(F.lit(1))).alias("sessions"),
            _bigint(F.sum(F.col("records") * F.col("dates"))).alias("records"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
    )


PLAYER_CAMPAIGNS_SQL = """
SELECT ps.player_id, s.campaign_id,
       count(DISTINCT ps.session_id)::BIGINT AS sessions, count(*)::BIGINT AS records,
       min(s.game_date) AS first_date, max(s.game_date) AS last_date
FROM player_in_session ps
JOIN (SELECT DISTINCT session_id, campaign_id, game_date FROM club_sessions) s ON s.session_id = ps.session_id
WHERE ps.player_id IS NOT NULL
GROUP BY ps.player_id, s.campaign_id
"""


def campaign_retention(club: Club) -> DataFrame:
    """How many of a campaign's first-session attendees attend each of its sessions.

    A campaign's sessions are its distinct club_sessions rows; the first is
    the earliest by game_date (NULL dates last), then session_id. The cohort
    is the distinct players attending that first session. One row per
    session of a campaign with a non-empty cohort: ``attendees`` distinct
    players of the session, ``retained`` those of them in the cohort,
    ``cohort`` its size and ``share`` = retained / cohort.

    The first session is a partial ``min`` per campaign, so a campaign with a
    third of all sessions is combined map-side; the cohort is matched by an
    equi-join on (campaign_id, player_id).
    """
    sessions = club.sessions.select("session_id", "campaign_id", "game_date").distinct()
    firsts = sessions.groupBy("campaign_id").agg(
        F.min(F.struct(F.col("game_date").isNull(), F.col("game_date"), F.col("session_id"))).alias("_first")
    ).select("campaign_id", F.col("_first.session_id").alias("first_session"))
    pairs = (
        club.attendance.where(F.col("player_id").isNotNull())
        .select("session_id", "player_id").distinct()
        .join(sessions.select("session_id", "campaign_id").distinct(), "session_id")
    )
    cohort = (
        pairs.join(firsts, (pairs.campaign_id == firsts.campaign_id) & (pairs.session_id == firsts.first_session))
        .select(pairs.campaign_id, pairs.player_id, F.lit(True).alias("_in_cohort"))
    )
    sizes = cohort.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("cohort"))
    per_session = (
        pairs.join(cohort, ["campaign_id", "player_id"], "left")
        .groupBy("campaign_id", "session_id")
        .agg(
            _bigint(F.count(F.lit(1))).alias("attendees"),
            _bigint(F.count("_in_cohort")).alias("retained"),
        )
    )
    return (
        sessions.select("campaign_id", "session_id").distinct()
        .join(sizes, "campaign_id")
        .join(per_session, ["campaign_id", "session_id"], "left")
        .select(
            "campaign_id", "session_id",
            F.coalesce("attendees", F.lit(0)).cast("bigint").alias("attendees"),
            F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
            _bigint(F.col("cohort")).alias("cohort"),
            (F.coalesce("retained", F.lit(0)) / F.col("cohort").cast("double")).alias("share"),
        )
    )


CAMPAIGN_RETENTION_SQL = """
WITH sessions AS (SELECT DISTINCT session_id, campaign_id, game_date FROM club_sessions),
firsts AS (SELECT campaign_id, session_id AS first_session FROM (
             SELECT campaign_id, session_id,
                    row_number() OVER (PARTITION BY campaign_id
                                       ORDER BY game_date ASC NULLS LAST, session_id) AS rn
             FROM sessions) WHERE rn = 1),
pairs AS (SELECT DISTINCT ps.session_id, ps.player_id, s.campaign_id
          FROM player_in_session ps JOIN (SELECT DISTINCT session_id, campaign_id FROM sessions) s
            ON s.session_id = ps.session_id
          WHERE ps.player_id IS NOT NULL),
cohort AS (SELECT p.campaign_id, p.player_id FROM pairs p
           JOIN firsts f ON f.campaign_id = p.campaign_id AND f.first_session = p.session_id),
sizes AS (SELECT campaign_id, count(*) AS cohort FROM cohort GROUP BY campaign_id)
SELECT s.campaign_id, s.session_id,
       (SELECT count(*) FROM pairs p WHERE p.campaign_id = s.campaign_id AND p.session_id = s.session_id)::BIGINT
         AS attendees,
       (SELECT count(*) FROM pairs p JOIN cohort c ON c.campaign_id = p.campaign_id AND c.player_id = p.player_id
         WHERE p.campaign_id = s.campaign_id AND p.session_id = s.session_id)::BIGINT AS retained,
       z.cohort::BIGINT AS cohort,
       (SELECT count(*) FROM pairs p JOIN cohort c ON c.campaign_id = p.campaign_id AND c.player_id = p.player_id
         WHERE p.campaign_id = s.campaign_id AND p.session_id = s.session_id) / z.cohort::DOUBLE AS share
FROM (SELECT DISTINCT campaign_id, session_id FROM sessions) s
JOIN sizes z ON z.campaign_id = s.campaign_id
"""


def session_roster(club: Club) -> DataFrame:
    """Per session: distinct attending players, appearing characters and NPCs."""
    players = (
        club.attendance.select("session_id", "player_id").distinct()
        .groupBy("session_id").agg(F.count(F.lit(1)).alias("players"))
    )
    chars = (
        club.appearances.select("session_id", "char_id", F.coalesce(F.col("is_npc"), F.lit(False)).alias("npc"))
        .groupBy("session_id", "char_id").agg(F.max("npc").alias("npc"))
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("characters"), F.count(F.when(F.col("npc"), 1)).alias("npcs"))
    )
    zero = F.lit(0)
    return (
        club.sessions.select("session_id").distinct()
        .join(players, "session_id", "left")
        .join(chars, "session_id", "left")
        .select(
            "session_id",
            _bigint(F.coalesce("players", zero)).alias("players"),
            _bigint(F.coalesce("characters", zero)).alias("characters"),
            _bigint(F.coalesce("npcs", zero)).alias("npcs"),
        )
    )


SESSION_ROSTER_SQL = """
SELECT s.session_id,
       (SELECT count(DISTINCT player_id) FROM player_in_session ps WHERE ps.session_id = s.session_id)::BIGINT AS players,
       (SELECT count(DISTINCT char_id) FROM character_in_session cs WHERE cs.session_id = s.session_id)::BIGINT AS characters,
       (SELECT count(DISTINCT char_id) FROM character_in_session cs
         WHERE cs.session_id = s.session_id AND cs.is_npc)::BIGINT AS npcs
FROM (SELECT DISTINCT session_id FROM club_sessions) s
"""


def unused_characters(club: Club) -> DataFrame:
    """Characters that never appeared in any session."""
    seen = club.appearances.select("char_id").distinct()
    return club.characters.select("char_id", "player_id", "char_sheet").join(seen, "char_id", "left_anti")


UNUSED_CHARACTERS_SQL = """
SELECT char_id, player_id, char_sheet FROM club_characters c
WHERE NOT EXISTS (SELECT 1 FROM character_in_session cs WHERE cs.char_id = c.char_id)
"""


def session_gaps(club: Club) -> DataFrame:
    """Days since the same campaign's previous dated session."""
    dated = club.sessions.where(F.col("game_date").isNotNull()).distinct()
    paired = with_previous(dated, ["game_date", "session_id"], ["campaign_id"], ["game_date"])
    return paired.select(
        "session_id",
        "campaign_id",
        "game_date",
        F.datediff("game_date", "prev_game_date").cast("int").alias("gap_days"),
    )


SESSION_GAPS_SQL = """
SELECT session_id, campaign_id, game_date,
       CAST(game_date - lag(game_date) OVER (PARTITION BY campaign_id ORDER BY game_date, session_id) AS INTEGER)
         AS gap_days
FROM (SELECT DISTINCT * FROM club_sessions WHERE game_date IS NOT NULL)
"""


def renumber_sessions(club: Club) -> DataFrame:
    """Number each campaign's sessions from zero in date order (NULL dates last)."""
    distinct = club.sessions.distinct()
    numbered = number_rows(
        distinct,
        [F.col("game_date").asc_nulls_last(), F.col("session_id").asc()],
        ["campaign_id"],
        start=0,
        name="new_session_num",
    )
    return numbered.select(
        "session_id", "campaign_id", "game_date",
        F.col("session_num").alias("old_session_num"), "new_session_num",
    )


RENUMBER_SESSIONS_SQL = """
SELECT session_id, campaign_id, game_date, session_num AS old_session_num,
       (row_number() OVER (PARTITION BY campaign_id ORDER BY game_date ASC NULLS LAST, session_id) - 1)::BIGINT
         AS new_session_num
FROM (SELECT DISTINCT * FROM club_sessions)
"""


# --- consistency between the two bridges --------------------------------------

def _owner_records(club: Club) -> DataFrame:
    """(session_id, player_id) of the owner of each non-NPC appearance, repeats kept."""
    played = club.appearances.where(F.col("is_npc") == F.lit(False)).select("char_id", "session_id")
    owners = club.characters.where(F.col("player_id").isNotNull()).select("char_id", "player_id")
    # Looking owners up by hash spares sorting the appearances.
    return played.join(owners.hint("shuffle_hash"), "char_id").select("session_id", "player_id")


def _owned_appearances(club: Club) -> DataFrame:
    """Distinct (session_id, player_id) of owners of non-NPC appearances."""
    return _owner_records(club).distinct()


def npc_flag_audit(club: Club) -> DataFrame:
    """Appearance rows whose NPC flag is NULL or disagrees with the character's ownership."""
    expected = club.characters.select("char_id", F.col("player_id").isNull().alias("expected_npc"))
    return (
        club.appearances.join(expected.hint("shuffle_hash"), "char_id")  # spares sorting the appearances
        .where(F.col("is_npc").isNull() | (F.col("is_npc") != F.col("expected_npc")))
        .select("char_id", "session_id", "is_npc", "expected_npc")
    )


NPC_FLAG_AUDIT_SQL = """
SELECT cs.char_id, cs.session_id, cs.is_npc, (c.player_id IS NULL) AS expected_npc
FROM character_in_session cs JOIN club_characters c ON c.char_id = cs.char_id
WHERE cs.is_npc IS NULL OR cs.is_npc <> (c.player_id IS NULL)
"""


def attendance_mismatch(club: Club) -> DataFrame:
    """Per session, owners missing from attendance and attendees owning no appearing character."""
    owners = _owner_records(club).select("*", F.lit(True).alias("owns"), F.lit(False).alias("attends"))
    attendees = club.attendance.select("session_id", "player_id", F.lit(False).alias("owns"), F.lit(True).alias("attends"))
    people = (
        owners.unionAll(attendees)
        .repartition(even_parts(club.appearances, club.attendance), "session_id")
        .groupBy("session_id", "player_id")
        .agg(F.max("owns").alias("owns"), F.max("attends").alias("attends"))
    )
    # Records without a session agree with nothing.
    agreed = F.col("owns") & F.col("attends") & F.col("session_id").isNotNull()
    return (
        people.groupBy("session_id")
        .agg(
            F.count_if(F.col("owns") & ~agreed).alias("owners_not_attending"),
            F.count_if(F.col("attends") & ~agreed).alias("attendees_without_character"),
        )
        .where((F.col("owners_not_attending") > 0) | (F.col("attendees_without_character") > 0))
        .select(
            "session_id",
            _bigint(F.col("owners_not_attending")).alias("owners_not_attending"),
            _bigint(F.col("attendees_without_character")).alias("attendees_without_character"),
        )
    )


ATTENDANCE_MISMATCH_SQL = """
WITH a AS (SELECT DISTINCT cs.session_id, c.player_id
           FROM character_in_session cs JOIN club_characters c ON c.char_id = cs.char_id
           WHERE cs.is_npc = false AND c.player_id IS NOT NULL),
b AS (SELECT DISTINCT session_id, player_id FROM player_in_session),
u AS (SELECT coalesce(a.session_id, b.session_id) AS session_id,
             a.player_id IS NOT NULL AS in_a, b.player_id IS NOT NULL AS in_b
      FROM a FULL JOIN b ON a.session_id = b.session_id AND a.player_id = b.player_id)
SELECT session_id,
       count(*) FILTER (WHERE in_a AND NOT in_b)::BIGINT AS owners_not_attending,
       count(*) FILTER (WHERE in_b AND NOT in_a)::BIGINT AS attendees_without_character
FROM u GROUP BY session_id
HAVING count(*) FILTER (WHERE in_a AND NOT in_b) > 0 OR count(*) FILTER (WHERE in_b AND NOT in_a) > 0
"""


def _masked_session_people(pairs: DataFrame, club: Club) -> DataFrame:
    """(player_id, masked_name, session_id, session_num) for distinct (session, player) pairs."""
    sessions = club.sessions.select("session_id", "session_num").distinct()
    players = club.players.select("player_id", mask("full_name", 3).alias("masked_name")).distinct()
    return (
        pairs.join(sessions, "session_id")
        .join(players, "player_id")
        .select("player_id", "masked_name", "session_id", "session_num")
        .distinct()
    )


def _owner_and_attendee_pairs(club: Club) -> tuple[DataFrame, DataFrame]:
    """Distinct (session_id, player_id) of owners of non-NPC appearances, and of attendees."""
    owners = _owned_appearances(club)
    attendees = club.attendance.select("session_id", "player_id").distinct()
    return owners, attendees


def _people_missing_from(pairs: DataFrame, other: DataFrame, club: Club) -> DataFrame:
    """``pairs`` absent from ``other``, with masked names and session numbers.

    Both sides would expand a pair into the same (player_id, masked_name,
    session_id, session_num) rows, so the set difference of the expanded
    rows is the expansion of the difference of the pairs. The difference is
    an anti join on two integer keys; only its result is expanded.
    """
    return _masked_session_people(pairs.join(other, ["session_id", "player_id"], "left_anti"), club)


def _by_session(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.asc("session_id"), F.asc("player_id"), F.asc_nulls_first("masked_name"), F.asc_nulls_first("session_num")
    )


def owners_not_attending(club: Club) -> DataFrame:
    """Owners of a non-NPC appearance with no attendance record for that session (masked, keep 3)."""
    owners, attendees = _owner_and_attendee_pairs(club)
    return _by_session(_people_missing_from(owners, attendees, club))


def game_masters(club: Club) -> DataFrame:
    """Attendees who own no non-NPC character appearing in the session (masked, keep 3)."""
    owners, attendees = _owner_and_attendee_pairs(club)
    return _by_session(_people_missing_from(attendees, owners, club))


_MASK3_SQL = "left(p.full_name, 3) || repeat('*', greatest(length(p.full_name) - 6, 0)) || right(p.full_name, 3)"

_OWNERS_SQL = f"""
SELECT DISTINCT p.player_id, {_MASK3_SQL} AS masked_name, s.session_id, s.session_num
FROM club_sessions s
JOIN character_in_session cs ON cs.session_id = s.session_id AND cs.is_npc = false
JOIN club_characters c ON c.char_id = cs.char_id
JOIN club_players p ON p.player_id = c.player_id
"""

_ATTENDEES_SQL = f"""
SELECT DISTINCT p.player_id, {_MASK3_SQL} AS masked_name, s.session_id, s.session_num
FROM club_sessions s
JOIN player_in_session ps ON ps.session_id = s.session_id
JOIN club_players p ON p.player_id = ps.player_id
"""

OWNERS_NOT_ATTENDING_SQL = f"({_OWNERS_SQL}) EXCEPT ({_ATTENDEES_SQL}) ORDER BY session_id"
# The same rows for a published view: masking and removing repeats only once attendees are gone.
OWNERS_NOT_ATTENDING_VIEW_SQL = f"""
SELECT /*+ SHUFFLE_HASH(c, s, p) */ DISTINCT p.player_id, {_MASK3_SQL} AS masked_name, s.session_id, s.session_num
FROM character_in_session cs
JOIN club_characters c ON c.char_id = cs.char_id AND cs.is_npc = false
ANTI JOIN player_in_session ps ON ps.session_id = cs.session_id AND ps.player_id = c.player_id
JOIN club_sessions s ON s.session_id = cs.session_id
JOIN club_players p ON p.player_id = c.player_id
ORDER BY session_id
"""
GAME_MASTERS_SQL = f"({_ATTENDEES_SQL}) EXCEPT ({_OWNERS_SQL}) ORDER BY session_id"


def duplicate_player_names(club: Club) -> DataFrame:
    """Full names held by two or more distinct player ids."""
    return (
        club.players.where(F.col("full_name").isNotNull())
        .select("full_name", "player_id").distinct()
        .groupBy("full_name").agg(_bigint(F.count(F.lit(1))).alias("players"))
        .where(F.col("players") >= 2)
    )


DUPLICATE_PLAYER_NAMES_SQL = """
SELECT full_name, count(DISTINCT player_id)::BIGINT AS players
FROM club_players WHERE full_name IS NOT NULL
GROUP BY full_name HAVING count(DISTINCT player_id) >= 2
"""


def distinct_bridge_rows(club: Club) -> DataFrame:
    """Each distinct (char_id, session_id, is_npc) appearance once; NULL flags compare equal."""
    return club.appearances.select("char_id", "session_id", "is_npc").distinct()


DISTINCT_BRIDGE_ROWS_SQL = "SELECT DISTINCT char_id, session_id, is_npc FROM character_in_session"


# --- estimates -----------------------------------------------------------------

def approx_campaign_attendees(club: Club, relative_error: float = 0.02) -> DataFrame:
    """Estimated distinct attendees per campaign, from HyperLogLog++ sketches.

    A sketch takes kilobytes, so attendance is dealt out by campaign first: each
    task holds the sketches of its own campaigns instead of some of them all.
    ``relative_error`` is the sketch's standard error.
    """
    parts = even_parts(club.attendance)
    sess = club.sessions.select("session_id", "campaign_id").repartition(parts, "session_id").distinct()
    return (
        club.attendance.select("session_id", "player_id").repartition(parts, "session_id")
        .join(sess.hint("shuffle_hash"), "session_id")
        .repartition(parts, "campaign_id")
        .groupBy("campaign_id")
        .agg(F.approx_count_distinct("player_id", relative_error).cast("double").alias("attendees"))
    )


def approx_top_characters(club: Club, min_share: float = 0.01) -> DataFrame:
    """Characters holding at least ``min_share`` of all appearances, with their shares.

    Counting per character with map-side partial aggregation costs no more
    than a frequency sketch and gives exact shares, so the estimate is exact.
    """
    known = club.appearances.where(F.col("char_id").isNotNull())
    total = known.select(F.count(F.lit(1))).scalar()
    return (
        known.groupBy("char_id").agg(F.count(F.lit(1)).alias("n"))
        .select("char_id", (F.col("n") / total.cast("double")).alias("share"))
        .where(F.col("share") >= F.lit(min_share))
    )
