import random
import re

from relata.llm.decontamination import contamination


def words_of(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(docs, items, n=10):
    found = []
    for doc_id, text in docs:
        words, hit, ids = words_of(text), set(), set()
        for item_id, item in items:
            item = words_of(item)
            windows = [item[i : i + n] for i in range(max(1, len(item) - n + 1))] if item else []
            for w in windows:
                for at in range(len(words) - len(w) + 1):
                    if words[at : at + len(w)] == w:
                        hit.update(range(at, at + len(w)))
                        ids.add(str(item_id))
        found.append((doc_id, len(words), len(hit), sorted(ids)))
    return found


def run(spark, docs, items):
    got = contamination(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    )
    return [(r.doc_id, r.n_words, r.n_hit, list(r.item_ids)) for r in got.collect()]


def test_matches_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "É", "é", "b2", "Rare", "rare", "x"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))

    items = [(i, text(rng.choice([1, 2, 5, 9, 10, 11, 14]))) for i in range(30)] + [(30, None), (31, "?!"), (32, "of")]
    docs = [(i, text(rng.randint(0, 60)) + (rng.choice(items)[1] or "") + " " + text(5)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "..."), (5, "x x x"), docs[0]]
    key = lambda r: (r[0], r[1], r[2], r[3])
    assert sorted(run(spark, docs, items), key=key) == sorted(plain(docs, items), key=key)


def test_other_case_of_accented_letters_is_another_word(spark):
    assert run(spark, [(1, "ÉTÉ chaud"), (2, "été CHAUD")], [(1, "été chaud")]) == [(1, 2, 0, []), (2, 2, 2, ["1"])]


def test_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "one two three")], "item_id bigint, text string")
    assert contamination(odd_docs.limit(0), items).count() == 0
    clean = contamination(odd_docs, items.limit(0)).collect()
    assert len(clean) == odd_docs.count() and not any(r.n_hit for r in clean)
    assert contamination(odd_docs, items).where("n_hit > 0").count() == 3


def test_long_text_is_searched_without_broadcast_joins(spark):
    rng = random.Random(8)
    words = [f"w{rng.randint(0, 3000)}" for _ in range(100_000)]
    items = [(i, " ".join(words[at : at + 12])) for i, at in enumerate(range(0, 99_000, 3000))] + [(99, "w1 w2 w3 w4 never")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = run(spark, [(1, " ".join(words)), (2, "w1 w2")], items)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(got) == [(1, 100_000, 33 * 12, sorted(str(i) for i in range(33))), (2, 2, 0, [])]
