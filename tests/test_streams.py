"""Streams stopped and restarted part-way, with replays and a crashed batch, against batch results."""

import dataclasses
import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from relata.sources.tables import NEW_CHARACTERS
from relata.streaming import (
    BatchLedger,
)

AS_OF = "2024-05-01"


def _arrivals(spark):
    # Made-up arriving characters: 11 and 12 arrive twice in one file, 10 again in a later file,
    # 14 names an owner nobody has and 15 carries a sheet over the length limit.
    t = dt.datetime(2024, 1, 1)
    files = [
        [(10, None, "sheet-10", t), (11, None, "sheet-11", t + dt.timedelta(minutes=1)),
         (11, None, "sheet-11", t + dt.timedelta(minutes=1))],
        [(12, None, "sheet-12", t + dt.timedelta(minutes=2)), (12, None, "sheet-12", t + dt.timedelta(minutes=2)),
         (13, None, "sheet-13", t + dt.timedelta(minutes=3))],
        [(10, None, "sheet-10", t), (14, "Nobody Anywhere", "sheet-14", t + dt.timedelta(minutes=4)),
         (15, None, "x" * 201 + "   ", t + dt.timedelta(minutes=5))],
    ]
    return [spark.createDataFrame(rows, NEW_CHARACTERS.schema) for rows in files]


def _drop(df, source, i):
    """Write ``df`` as one Parquet file directly inside ``source``, as an arriving file would be."""
    os.makedirs(source, exist_ok=True)
    pq.write_table(pa.Table.from_pandas(df.toPandas(), schema=_arrow(df), preserve_index=False),
                   f"{source}/part-{i}.parquet")


def _arrow(df):
    return pa.schema([pa.field(f.name, _ARROW[f.dataType.typeName()]) for f in df.schema.fields])


_ARROW = {"long": pa.int64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us"),
          "boolean": pa.bool_(), "date": pa.date32()}


def _without_last_commit(checkpoint, copy):
    """A copy of a stream's checkpoint as a crash just before the end of its last batch leaves it."""
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    lost = {str(last), f".{last}.crc"}
    return shutil.copytree(
        checkpoint, copy, ignore=lambda folder, names: lost & set(names) if folder.endswith("/commits") else set()
    )


def test_batch_ledger_keeps_one_committed_attempt(spark, scratch):
    ledger = BatchLedger(f"{scratch}/ledger")
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    ledger.write(0, {"t": df})
    assert ledger.is_committed(spark, 0)
    assert not ledger.is_committed(spark, 1)
    ledger.write(0, {"t": df})  # a second run of the same batch, both committed
    got = ledger.read(spark, "t", df.schema).collect()
    assert [(r["a"], r["b"], r["batch_id"]) for r in got] == [(1, 2, 0)]
