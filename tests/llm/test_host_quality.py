import random

import pytest

from relata.llm.host_quality import host_failure_rates, judge_by_host, measure


def plain(text):
    text = text or ""
    for gap in "\t\r\x0b\x0c":
        text = text.replace(gap, " ")
    words = text.replace("\n", " ").split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if line.strip(" ")]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered)


def test_measures_match_plain_counting():
    rng = random.Random(7)
    for n in range(150):
        text = "".join(rng.choice(["a", "é", "日本", "#x|", "b"]) + rng.choice([" ", " ", "\n", "\t "]) for _ in range(n))
        assert measure(text.encode()) == plain(text)
    assert measure(None) == plain(None)


def test_rates_shrink_towards_the_common_rate(spark):
    rows = [("bad", i < 900) for i in range(1000)] + [("new", True)] * 2
    rows += [(f"h{h}", i < 10) for h in range(9) for i in range(100)]
    rates = {r.host: r.failure_rate for r in host_failure_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert 0.85 < rates["bad"] < 0.9
    assert 0.1 < rates["h0"] < 0.2
    assert rates["h0"] < rates["new"] < 1


def test_small_hosts_are_shrunk_by_the_true_prior(spark):
    rng = random.Random(1)
    rows = [(h, rng.random() < rate) for h in range(3000) for rate in [rng.betavariate(2, 2)] for _ in range(2)]
    rates = host_failure_rates(spark.createDataFrame(rows, "host int, failed boolean"))
    failed = {h: sum(f for _, f in rows[2 * h : 2 * h + 2]) for h in range(3000)}
    for r in rates.collect():
        assert abs(r.failure_rate - (2 + failed[r.host]) / 6) < 0.03


def test_equal_hosts_get_the_common_rate(spark):
    rows = [(h, i < 5) for h in "ab" for i in range(10)]
    rates = host_failure_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()
    assert [r.failure_rate for r in rates] == [0.5, 0.5]


def test_only_a_bad_host_loses_clean_documents(spark):
    clean = " ".join(f"word{i}" for i in range(30))
    rows = [(i, clean if i % 10 == 0 else "short", "bad") for i in range(200)]
    rows += [(1000 + i, clean if i % 10 else "short", f"h{i % 4}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r.doc_id for r in judge_by_host(docs).where("kept").collect()}
    assert kept == {1000 + i for i in range(200) if i % 10}


def test_odd_and_empty_tables(spark, odd_docs):
    got = judge_by_host(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert all(r.base_failed and not r.kept for r in got if r.n_words < 20)
    assert judge_by_host(odd_docs.limit(0)).count() == 0
