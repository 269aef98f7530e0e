import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from relata.llm.token_records import frame, masked_crc32, read_token_records, unframe, write_token_records

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_records_round_trip(spark, odd_docs, scratch, tokenizer):
    docs = odd_docs.repartition(5)
    index = write_token_records(docs, PATH, f"{scratch}/out")
    got = read_token_records(index, f"{scratch}/out").orderBy("start").collect()
    want = sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert [r.doc_id for r in got] == [i for i, _ in want]
    start = 0
    for r, (_, text) in zip(got, want):
        ids = np.frombuffer(bytes(r.token_ids), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert r.start == start
        start += len(ids)


def test_some_records_in_any_order(spark, odd_docs, scratch):
    index = write_token_records(odd_docs, PATH, f"{scratch}/out")
    whole = {r.start: r.token_ids for r in read_token_records(index, f"{scratch}/out").collect()}
    some = read_token_records(index.where("doc_id % 4 = 1"), f"{scratch}/out").collect()
    assert 0 < len(some) < len(whole) and all(whole[r.start] == r.token_ids for r in some)


def test_records_keep_the_order_of_rows(odd_docs, scratch):
    rows = odd_docs.repartition(3).checkpoint()
    index = write_token_records(rows, PATH, f"{scratch}/out", sort_by_id=False)
    written = [r.doc_id for r in read_token_records(index, f"{scratch}/out").orderBy("start").collect()]
    assert written == [r.doc_id for r in rows.collect()] != sorted(written)


def test_empty_table(odd_docs, scratch):
    index = write_token_records(odd_docs.limit(0), PATH, f"{scratch}/out")
    assert read_token_records(index, f"{scratch}/out").count() == 0


def test_damaged_records_are_refused():
    record = frame(b"abcd")
    assert unframe(record) == b"abcd" and len(record) == 20
    for at in range(len(record)):
        with pytest.raises(ValueError):
            unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :])
    with pytest.raises(ValueError):
        unframe(record[:7])
    assert masked_crc32(b"") == 0xA282EAD8
