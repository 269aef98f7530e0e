import hashlib
import os
import random
from collections import Counter

import pytest

from relata.llm.alignment import TokenAligner, align_tokens

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up parts of texts: gaps of all kinds, characters that take several tokens, strings of special tokens.
PARTS = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "\x1c", "it's", "Wörter", "日本", "𝄞", "é", "</s>", "<|endoftext|>", "<0x0A>", "12", "!?", "a", "▁"]


@pytest.fixture(scope="module")
def aligner():
    return TokenAligner(A, B)


def plain_alignment(aligner, text):
    """Links and groups of one whole text by comparing all token pairs, byte by byte."""
    whole = " " + (text or "")
    tokens = []
    for ids, spelled in (
        (aligner.a.encode(whole, add_special_tokens=False).ids, aligner.a_bytes),
        (aligner.b.encode(text or ""), aligner.b_bytes),
    ):
        at, side = 0, []
        for i in ids:
            side.append((i, at, at + len(spelled[i])))
            at += len(spelled[i])
        tokens.append(side)
        if not text or b"".join(spelled[i] for i in ids) != whole.encode():
            return [], [], [], ""
    a, b = tokens
    links = [(i, j) for i, start, end in a for j, first, last in b if start < last and first < end]
    cuts = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = [
        "|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in tokens)
        for low, high in zip([0, *cuts], cuts)
    ]
    return [i for i, *_ in a], [i for i, *_ in b], links, ";".join(groups)


def test_pieces_align_like_whole_texts(aligner):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    some = 0
    for text, got in zip(texts, aligner.align_texts(texts)):
        a, b, links, groups = plain_alignment(aligner, text)
        assert (got is None) == (not a), repr(text)
        if got:
            some += 1
            assert (got.groups, got.n_a, got.n_b, len(got.pairs) // 8) == (groups, len(a), len(b), len(links)), repr(text)
    assert 1500 < some < 3000


def test_spans_are_only_needed_where_a_tokenizer_changes_the_text():
    aligner, asked = TokenAligner(A, B), []

    class Recorder:
        def encode(self, text, **options):
            asked.append(options)
            return model.encode(text, **options)

    model, aligner.b = aligner.b, Recorder()
    # Made-up texts; the model changes signs of the second one.
    for text, spans in (("Some plain words, and zwölf more.", False), ("some of\ufb01ce words\u2026 and a \u2581 sign", True)):
        asked.clear()
        got = aligner.align_texts([text])[0]
        assert ({"return_type": "proto"} in asked) == spans
        a, b, links, groups = plain_alignment(TokenAligner(A, B), text)
        assert (got.groups, got.n_a, got.n_b) == (groups, len(a), len(b)) if a else got is None


@pytest.mark.parametrize("pairs_per_block", [12, 1 << 21])
def test_counts_cover_all_documents(spark, odd_docs, aligner, pairs_per_block):
    docs = odd_docs.where("length(text) < 1000 or text is null")
    rows, links = align_tokens(docs, A, B, pairs_per_block=pairs_per_block)
    plain = {r.doc_id: plain_alignment(aligner, r.text) for r in docs.collect()}
    counts = Counter(link for r in docs.collect() for link in plain[r.doc_id][2])
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert {(r.a_id, r.b_id): (r.n, r.best) for r in links.collect()} == {
        (a, b): (n, n == highest[b]) for (a, b), n in counts.items()
    }
    got = rows.collect()
    assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in docs.collect())
    for r in got:
        a, b, pairs, groups = plain[r.doc_id]
        assert (r.n_a, r.n_b, r.n_links, r.groups) == (len(a), len(b), len(pairs), groups)
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.count_sum == sum(counts[p] for p in pairs)
        assert r.n_best == sum(counts[p] == highest[p[1]] for p in pairs)


def test_digests_and_no_documents(odd_docs, aligner):
    one = odd_docs.where("doc_id = 3").select("doc_id", "text").distinct()
    digest = align_tokens(one, A, B, digest_groups=True)[0].first().groups
    assert digest == hashlib.sha256(plain_alignment(aligner, "a")[3].encode()).hexdigest()
    assert align_tokens(odd_docs.limit(0), A, B)[0].collect() == []
