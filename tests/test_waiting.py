"""Characters nobody welcomed, over several runs of the stream, against a plain computation."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from relata.streaming.waiting import forgotten_newcomers_stream, read_forgotten_newcomers

START = dt.datetime(2024, 1, 1, 12)


def test_forgotten_newcomers(spark, scratch):
    rng = random.Random(4)
    # Made-up arrivals over 90 days, one an hour apart at most; character i is welcomed in session i, late or never.
    arrivals = {i: START + dt.timedelta(days=i * 0.6, hours=1) for i in range(150)}
    waits = {i: rng.choice([0, 1, 3, 9, 12, None]) for i in arrivals}
    dates = {i: (arrivals[i] + dt.timedelta(days=w)).date() for i, w in waits.items() if w is not None}
    sessions = spark.createDataFrame([(i, d) for i, d in dates.items()] + [(999, None)], "session_id bigint, game_date date")
    source = f"{scratch}/source"
    os.makedirs(source)
    for part in range(3):
        some = list(arrivals)[part * 50 : part * 50 + 50]
        table = {"char_id": some + some[:9], "arrived_at": pa.array([arrivals[i] for i in some + some[:9]], pa.timestamp("us"))}
        pq.write_table(pa.table(table), f"{source}/new_characters-{part}.parquet")
        held = [i for i in some if i in dates]
        pq.write_table(pa.table({"char_id": held + some[:1], "session_id": held + [999]}), f"{source}/onboarded_appearances-{part}.parquet")
        forgotten_newcomers_stream(spark, sessions, source, f"{scratch}/out", f"{scratch}/progress", days=10, late_days=5).awaitTermination()
        got = {r.char_id: r.arrived_at for r in read_forgotten_newcomers(spark, f"{scratch}/out").collect()}
        seen = list(arrivals)[: part * 50 + 50]
        latest = min(max(arrivals[i] for i in seen), dt.datetime.combine(max(dates[i] for i in seen if i in dates), dt.time()))
        up = latest - dt.timedelta(days=15)
        # A session's date stands for its first moment, so the tenth day after an arrival at noon is still in time.
        late = {i for i in seen if i not in dates or dt.datetime.combine(dates[i], dt.time()) > arrivals[i] + dt.timedelta(days=10)}
        assert got == {i: arrivals[i] for i in late if arrivals[i] < up}
    assert len(got) > 20
