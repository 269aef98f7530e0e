"""Similar names against measuring every pair."""

import random

import pytest

from relata.operators.similar import similar_texts, sought_segments


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_all_similar_pairs_are_found(spark, max_edits):
    rng = random.Random(max_edits)
    left, right = ([None, ""] + ["".join(rng.choice("abЖ𝄞 ") for _ in range(rng.randint(0, 9))) for _ in range(150)] for _ in range(2))
    tables = [spark.createDataFrame([(t,) for t in texts], "name string") for texts in (left, right)]
    want = {(a, b, edits(a, b)) for a in left for b in right if None not in (a, b) and edits(a, b) <= max_edits}
    got = [tuple(r) for r in similar_texts(*tables, max_edits).collect()]
    assert sorted(got) == sorted(want)


def test_texts_are_sought_by_few_segments(spark):
    # Two edits leave 5 places to look in texts of the same size, 4 at one character more or less and 3 at two.
    texts = spark.createDataFrame([("abcdefghijklmnopqrstuvwxyz",)], "left_text string")
    assert sought_segments(texts, 2).count() == 5 + 2 * 4 + 2 * 3
