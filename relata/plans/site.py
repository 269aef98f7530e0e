"""Reports on the visitors of the shop's site, from its table of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.operators.asof import latest_before

PURCHASE_SOURCES_SQL = """
SELECT p.event_id, p.user_id, p.ts, s.event_id AS source_id, s.event_type AS source_type, s.ts AS source_ts
FROM (
    SELECT DISTINCT event_id, user_id, ts FROM events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL
) p
LEFT JOIN (
    SELECT p.event_id AS purchase_id, p.user_id, p.ts AS purchase_ts, e.event_id, e.event_type, e.ts,
           row_number() OVER (PARTITION BY p.event_id, p.user_id, p.ts ORDER BY e.ts DESC, e.event_id, e.event_type) AS n
    FROM events p JOIN events e ON e.user_id = p.user_id AND e.ts < p.ts
    WHERE p.event_type = 'purchase' AND e.event_type IN ('view', 'click')
) s ON s.n = 1 AND s.purchase_id = p.event_id AND s.user_id = p.user_id AND s.purchase_ts = p.ts
"""

SITE_VISITS_SQL = """
WITH dated AS (SELECT user_id, ts, event_id, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM dated
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts, begins DESC ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id) AS events,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) AS purchases
FROM numbered GROUP BY user_id, visit
"""


def purchase_sources(events: DataFrame) -> DataFrame:
    """Every purchase with its visitor's latest view or click before it, which probably led to it.

    Purchases that differ in nothing but their other columns count once. Of
    several views and clicks at the same moment, that with the smallest id is
    taken, and a click before a view. Events without a visitor or a time don't count.
    """
    dated = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    purchases = dated.where(F.col("event_type") == "purchase").select("event_id", "user_id", "ts").distinct()
    sources = dated.where(F.col("event_type").isin("view", "click")).select(
        "user_id", "ts", F.col("event_id").alias("id"), F.col("event_type").alias("type")
    )
    first_of_equals = [F.bitwise_not("id").alias("by_id"), (F.col("type") == "click").alias("by_type")]
    found = latest_before(purchases, sources, ["user_id"], "ts", "source_", first_of_equals)
    return found.select("event_id", "user_id", "ts", "source_id", "source_type", "source_ts")
