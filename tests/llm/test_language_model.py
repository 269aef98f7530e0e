import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from relata.llm import language_model
from relata.llm.language_model import LARGEST_DISCOUNTED, score_documents, score_with_model

SCHEMA = "doc_id bigint, text string"


class PlainKatz:
    """The same model from dictionaries, evaluated word by word."""

    def __init__(self, texts, order):
        self.order, self.words = order, Counter(word for words in texts for word in words)
        self.after_history = defaultdict(Counter)
        for words in texts:
            padded = ["<start>"] * (order - 1) + words
            for at, word in enumerate(words, order - 1):
                for n in range(1, order):
                    self.after_history[tuple(padded[at - n : at])][word] += 1
        self.total = sum(self.words.values())
        self.word_kept = self.discounts(self.words.values())
        self.kept = {
            n: self.discounts([c for h, after in self.after_history.items() if len(h) == n for c in after.values()])
            for n in range(1, order)
        }

    @staticmethod
    def discounts(counts):
        times = Counter(counts)
        kept = {0: 0}
        for r in range(1, LARGEST_DISCOUNTED + 1):
            turing = (r + 1) * times[r + 1] / times[r] if times[r] else 0
            kept[r] = turing if 0 < turing < r else r - 0.5
        lost = LARGEST_DISCOUNTED - kept[LARGEST_DISCOUNTED]
        return lambda n: kept[n] if n in kept else n - lost

    @cache
    def after(self, history, word):
        if not history:
            if word in self.words:
                return self.word_kept(self.words[word]) / self.total
            return 1 - sum(self.word_kept(n) for n in self.words.values()) / self.total
        seen = self.after_history.get(history)
        if not seen:
            return self.after(history[1:], word)
        n, kept = sum(seen.values()), self.kept[len(history)]
        if word in seen:
            return kept(seen[word]) / n
        left = 1 - sum(kept(c) for c in seen.values()) / n
        return left / (1 - sum(self.after(history[1:], w) for w in seen)) * self.after(history[1:], word)

    def score(self, words):
        padded, n = ["<start>"] * (self.order - 1) + words, self.order - 1
        return sum(math.log10(self.after(tuple(padded[i : i + n]), word)) for i, word in enumerate(words))


def tokens(text):
    return [*(text or "").lower().split(), "\n"]


@pytest.mark.parametrize("block_chars, order", [(language_model.BLOCK_CHARS, 2), (900, 2), (900, 3), (3000, 4)])
def test_scores_match_a_plain_model_that_adds_up_to_one(spark, monkeypatch, block_chars, order):
    monkeypatch.setattr(language_model, "BLOCK_CHARS", block_chars)
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    rows = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 40)))) for i in range(90)]
    rows += [(90, None), (92, ""), (94, "never seen W0 w1"), (96, "w0 w1 w2"), (96, "w0 w1 w2"), (97, "w3 w3")]
    rows = [(i, t) for i, t in rows if i % 4 or i > 80 or "w50" not in (t or "")]
    model = PlainKatz([tokens(t) for i, t in rows if i % 4], order)
    for history in [("<start>",) * (order - 1), ("w0",), ("w7",), ("unheard",), ("w0", "w1")[: order - 1]]:
        assert math.isclose(sum(model.after(history, w) for w in [*model.words, "unheard"]), 1)
    got = score_documents(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 4 == 0, order=order).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    distinct = len(model.words)
    for doc_id, text in rows:
        words, r = tokens(text), by_id[doc_id]
        want = model.score(words)
        base = sum(math.log10((model.words[w] + 1) / (model.total + distinct + 1)) for w in words)
        assert math.isclose(r.score, want, rel_tol=1e-9) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in model.words for w in words), model.total)


def test_odd_empty_and_unlearned_tables(spark, odd_docs):
    got = score_documents(odd_docs, F.col("doc_id") % 2 == 0).collect()
    assert len(got) == odd_docs.count() and all(math.isfinite(r.score) and r.score <= 0 for r in got)
    assert score_documents(odd_docs.limit(0), F.lit(False)).count() == 0
    assert {(r.score, r.train_tokens) for r in score_documents(odd_docs, F.lit(True)).collect()} == {(0.0, 0)}


def test_saved_model_scores_other_documents(spark, monkeypatch, scratch):
    monkeypatch.setattr(language_model, "BLOCK_CHARS", 700)
    rng = random.Random(12)
    texts = [" ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randint(0, 30))) for _ in range(120)]
    old, new = list(enumerate(texts[:80])), [*enumerate(texts[80:]), (None, None), (7, "never seen a b")]
    score_documents(spark.createDataFrame(old, SCHEMA), F.lit(False), order=3, save_to=f"{scratch}/model")
    model = PlainKatz([tokens(t) for _, t in old], 3)
    got = score_with_model(spark.createDataFrame(new, SCHEMA), f"{scratch}/model").collect()
    want = sorted(model.score(tokens(t)) for _, t in new)
    assert [round(r.score, 9) for r in sorted(got, key=lambda r: r.score)] == [round(w, 9) for w in want]
    assert {r.train_tokens for r in got} == {model.total}

    score_documents(spark.createDataFrame([], SCHEMA), F.lit(False), save_to=f"{scratch}/empty")
    assert {r.score for r in score_with_model(spark.createDataFrame(new, SCHEMA), f"{scratch}/empty").collect()} == {0.0}
