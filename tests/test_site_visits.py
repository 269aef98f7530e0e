"""Visits from a stream that is stopped, restarted and fed late and repeated events, against a plain computation."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from relata.streaming.visits import read_site_visits, site_visits_stream

START = dt.datetime(2024, 3, 30, 22)
PAUSE = 600


def plain_visits(events):
    """Visits of the distinct events, walking through each visitor's events in time."""
    visits = []
    rows = sorted({(u, t, e, k == "purchase") for e, t, u, k in events if u is not None and t is not None})
    for user, ts, event, purchase in rows:
        if not visits or visits[-1][0] != user or (ts - visits[-1][2]).total_seconds() > PAUSE:
            visits.append([user, ts, ts, set(), set()])
        visits[-1][2] = ts
        visits[-1][3].add(event)
        if purchase:
            visits[-1][4].add(event)
    return sorted((u, a, b, len(e), len(p)) for u, a, b, e, p in visits)


def test_visits_after_every_batch(spark, scratch):
    rng = random.Random(5)
    # Made-up events: visitor 1 has most, ids come back at other times or as other types, gaps of exactly the pause occur.
    events = [
        (
            rng.randrange(150),
            None if rng.random() < 0.03 else START + dt.timedelta(seconds=rng.randrange(0, 60_000, 300)),
            rng.choice([1, 1, 1, 2, 3, None]),
            rng.choice(["view", "purchase", "Purchase", None]),
        )
        for _ in range(240)
    ]
    events += events[:40]
    arrived, source = [], f"{scratch}/source"
    os.makedirs(source)
    for i in range(3):
        some = events[i::3]
        arrived += some
        columns = zip(("event_id", "ts", "user_id", "event_type"), zip(*some), (pa.int64(), pa.timestamp("us"), pa.int64(), pa.string()))
        pq.write_table(pa.table({n: pa.array(v, t) for n, v, t in columns}), f"{source}/events-{i}.parquet")
        site_visits_stream(spark, source, f"{scratch}/out", f"{scratch}/progress", PAUSE, pattern="events-*").awaitTermination()
        got = read_site_visits(spark, f"{scratch}/out", PAUSE).collect()
        assert sorted(map(tuple, got)) == plain_visits(arrived)


def test_no_events(spark, scratch):
    assert read_site_visits(spark, f"{scratch}/out").collect() == []
