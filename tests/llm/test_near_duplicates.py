import random

import xxhash

from relata.llm.components import connected_components
from relata.llm.near_duplicates import fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text, k):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)})
    for gap in "\t\n\r\x0b\x0c":
        words = words.replace(gap, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over fingerprints at most two bits apart, by comparing all pairs."""
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprint_matches_plain_bit_votes(odd_docs):
    rng = random.Random(1)
    texts = [r.text for r in odd_docs.collect()] + [
        " ".join(rng.choice(["ab", "Cd", "é", "x1", "the"]) for _ in range(n)) for n in range(1, 40)
    ]
    for text in texts:
        got = fingerprint(text.encode() if text is not None else None, 3)
        assert got % (1 << 64) == plain_fingerprint(text, 3)


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for family in range(12):
        base = [rng.choice(words) for _ in range(400)]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(400)] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows), None), (len(rows) + 1, "")]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 2).collect()}
    want = plain_groups([(i, plain_fingerprint(t, 3)) for i, t in rows])
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(rows)


def test_links_are_exactly_the_close_pairs(spark):
    rng = random.Random(3)
    values = set()
    for _ in range(15):
        seed = rng.getrandbits(64)
        for _ in range(12):
            values.add(seed ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), 2).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert {(r.a, r.b) for r in links} == want and len(links) == len(want)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}


def test_odd_and_empty_tables(spark, odd_docs):
    got = near_duplicates(odd_docs, 3, 2).collect()
    assert len(got) == odd_docs.count()
    groups = {r.doc_id: r.component_id for r in got}
    assert groups[0] == groups[1] == groups[2] == groups[9] == 0
    assert near_duplicates(odd_docs.limit(0), 3, 2).count() == 0
