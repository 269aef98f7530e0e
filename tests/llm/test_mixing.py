import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from relata.llm.mixing import mix_sources, repetition_rates


@pytest.fixture()
def docs(spark):
    source = F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 50 == 1, "small").otherwise("mid")
    return spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), source.alias("source"))


def test_sources_reach_their_weights(docs):
    weights = {"big": 1.0, "small": 3.0}
    got = Counter(r.source for r in mix_sources(docs, weights, seed=7).collect())
    total = sum(got.values())
    assert set(got) == {"big", "small"}
    assert abs(total - 6000) < 5 * math.sqrt(6000 * 60)
    assert abs(got["small"] / total - 0.75) < 0.03


def test_copies_follow_the_poisson_distribution(docs):
    rate = repetition_rates(docs, "source", {"mid": 2.0, "big": 1.0}).where("source = 'mid'").first().rate
    ids = [r.doc_id for r in docs.where("source = 'mid'").collect()]
    copies = Counter(r.doc_id for r in mix_sources(docs, {"mid": 2.0, "big": 1.0}).where("source = 'mid'").collect())
    seen = Counter(copies[i] for i in ids)
    for k in range(4):
        expected = len(ids) * math.exp(-rate) * rate**k / math.factorial(k)
        assert abs(seen[k] - expected) < 5 * math.sqrt(expected)


def test_rates_beyond_one_draw(docs):
    small = docs.where("source = 'small'")
    rare = docs.limit(3000).withColumn("source", F.when(F.col("doc_id") == 5, "one").otherwise("rest"))
    assert abs(mix_sources(rare, {"one": 1.0}).count() - 3000) < 5 * math.sqrt(3000)
    assert abs(mix_sources(small).count() - small.count()) < 5 * math.sqrt(small.count())


def test_same_seed_same_mixture_in_mixed_order(docs):
    first = [r.doc_id for r in mix_sources(docs, seed=1).collect()]
    assert sorted(first) == sorted(r.doc_id for r in mix_sources(docs, seed=1).collect())
    assert sorted(first) != sorted(r.doc_id for r in mix_sources(docs, seed=2).collect())
    rising = sum(a < b for a, b in zip(first, first[1:]))
    assert 0.4 < rising / len(first) < 0.6


def test_documents_without_an_id_draw_on_their_own(docs):
    nameless = docs.limit(2000).select(F.lit(None).cast("bigint").alias("doc_id"), F.concat("text", "doc_id").alias("text"), "source")
    for seed in range(3):
        copies = Counter(r.text for r in mix_sources(nameless, seed=seed).collect())
        assert abs(sum(copies.values()) - 2000) < 400 and len(set(copies.values())) > 2


def test_odd_and_empty_tables(odd_docs):
    mixed = mix_sources(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert set(mixed.collect()) <= set(odd_docs.collect())
    assert mix_sources(odd_docs.limit(0)).count() == 0
    assert mix_sources(odd_docs, {"elsewhere": 1.0}).count() == 0
    with pytest.raises(ValueError):
        mix_sources(odd_docs, {})
