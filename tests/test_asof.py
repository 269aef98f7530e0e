"""As-of join against comparing every pair of rows."""

import random

import pytest
from pyspark.sql import functions as F

from relata.operators.asof import latest_before


@pytest.mark.parametrize("slices", [1, 7])
def test_latest_earlier_row(spark, slices):
    rng = random.Random(slices)
    # Group 1 holds most rows; times, groups and whole rows repeat, and some are missing.
    def pick(values, rare):
        return None if rng.random() < 0.05 else values[0] if rng.random() < rare else rng.choice(values)

    left = [(pick([1, 2, 3], 0.8), pick(range(60), 0), i % 40) for i in range(300)]
    right = [(pick([1, 2, 4], 0.8), pick(range(60), 0), rng.randrange(5)) for _ in range(300)]
    got = latest_before(
        spark.createDataFrame(left, "g int, t int, v int"), spark.createDataFrame(right, "g int, t int, v int"),
        ["g"], "t", "r_", [F.col("v")], slices,
    ).collect()
    want = []
    for g, t, v in left:
        earlier = [r for r in right if None not in (g, t, r[1]) and r[0] == g and r[1] < t]
        want.append((g, t, v, *max(earlier, key=lambda r: r[1:], default=(None, None, None))))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_sides(spark):
    rows, none = spark.createDataFrame([(1, 2)], "g int, t int"), spark.createDataFrame([], "g int, t int")
    assert [tuple(r) for r in latest_before(rows, none, ["g"], "t", "r_").collect()] == [(1, 2, None, None)]
    assert latest_before(none, rows, ["g"], "t", "r_").collect() == []
