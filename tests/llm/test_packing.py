import os
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from relata.llm.packing import document_vectors, hilbert_key, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_the_curve_visits_every_cell_in_single_steps():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
        keys = hilbert_key(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_every_id_is_packed_once_and_sequences_are_full(spark, odd_docs):
    tokenizer = Tokenizer.from_file(PATH)
    for slice_tokens in (700, 1 << 25):
        rows = pack_documents(odd_docs, PATH, sequence_tokens=64, slice_tokens=slice_tokens).collect()
        rows.sort(key=lambda r: (r.sequence_id, r.offset))
        at, open_document, packed = 0, None, []
        for r in rows:
            assert (r.sequence_id, r.offset) == divmod(at, 64) and r.length == len(r.token_ids) // 4 > 0
            if open_document is None:
                open_document = (r.doc_id, r.doc_tokens, [])
            assert (r.doc_id, r.doc_tokens, r.start) == (*open_document[:2], len(open_document[2]))
            open_document[2].extend(np.frombuffer(bytes(r.token_ids), "<u4").tolist())
            if len(open_document[2]) == r.doc_tokens:
                packed.append((r.doc_id, open_document[2]))
                open_document = None
            at += r.length
        want = [(d.doc_id, tokenizer.encode(d.text or "", add_special_tokens=False).ids + [1]) for d in odd_docs.collect()]
        assert open_document is None and sorted(packed) == sorted(want)


def test_alike_documents_are_neighbours(spark):
    words = {"sea": "ship wave harbour sail storm anchor", "farm": "cow barn field tractor hay plough", "code": "loop array class string compile debug"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[k].split(), 60)), k) for i, k in enumerate(list(words) * 30)]
    kinds = {i: k for i, _, k in rows}
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, kind string"), PATH).collect()
    order = [kinds[r.doc_id] for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)) if r.start == 0]
    assert sum(a != b for a, b in zip(order, order[1:])) < 20  # about 60 in random order


def test_documents_without_words_lie_at_the_middle():
    assert np.allclose(document_vectors([np.array([], "<u2")]), 0)


def test_no_documents(odd_docs):
    assert pack_documents(odd_docs.limit(0), PATH).collect() == []
