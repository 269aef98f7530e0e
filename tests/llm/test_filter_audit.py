import os
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from relata.llm import jobs


def plain_audit(docs, labels):
    """The audit worked out document by document, running the filters in every order."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    failed, parts = [], sorted({lang or "" for *_, lang in docs})
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < i,
        }
        failed.append((lang or "", {f for f, yes in fails.items() if yes}, labels.get(i, (0, 0))))
    counts = {(p, "".join(o), s): Counter() for p in parts for o in permutations("ABCDE") for s in range(1, 6)}
    removed = Counter()
    for part, fails, (quality, toxic) in failed:
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                row = counts[part, "".join(order), step]
                if name in fails:
                    row["redundant" if gone else "removed"] += 1
                    row["unique_fails"] += len(fails) == 1
                    row["good_lost"] += not gone and quality == 1
                    row["toxic_lost"] += not gone and toxic == 1
                    removed[part, name] += not gone
                    gone = True
                row["kept"] += not gone
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {k: (*(row[c] for c in columns), removed[k[0], k[1][k[2] - 1]]) for k, row in counts.items()}


@pytest.fixture()
def corpus(scratch):
    """Invented documents in several files, the smallest id of a text in the last one."""
    long = " ".join(f"word{i}" for i in range(250))
    docs = [
        (90, long, "en"), (91, long + " $", "en"), (92, "SHORT and loud", "de"), (93, None, None), (94, "", ""),
        (50, long, "de"), (51, "same " * 300, "en"), (52, "SHORT and loud", "en"), (52, "SHORT and loud", "en"),
        (10, long, None), (11, "same " * 300, "de"), (12, "Élan * " * 200, "en"), (13, "", "en"), (14, long + "\n", "en"),
    ]
    labels = [(90, 1, 0), (50, 1, 1), (52, 0, 1), (11, None, 1), (12, 1, None), (14, 1, 0)]
    os.makedirs(f"{scratch}/documents.parquet")
    for i, some in enumerate((docs[:5], docs[5:9], docs[9:])):
        table = pa.table({n: pa.array(v, t) for n, v, t in zip(("doc_id", "text", "lang"), zip(*some), (pa.int64(), pa.string(), pa.string()))})
        pq.write_table(table, f"{scratch}/documents.parquet/part-{i}.parquet")
        os.utime(f"{scratch}/documents.parquet/part-{i}.parquet", (1e9 + i, 1e9 + i))
    flags = pa.table({"doc_id": [i for i, *_ in labels], "quality": pa.array([q for _, q, _ in labels]), "toxic": pa.array([t for *_, t in labels])})
    pq.write_table(flags, f"{scratch}/labels.parquet")
    return scratch, docs, {i: (q, t) for i, q, t in labels}


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_audit_matches_running_the_filters(spark, corpus, files_per_batch):
    folder, docs, labels = corpus
    got = jobs.filter_interactions(spark, folder, files_per_batch).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == plain_audit(docs, labels)


def test_single_file_and_no_documents(spark, corpus, scratch):
    folder, *_ = corpus
    for name, rows in (("one", 2), ("none", 0)):
        os.makedirs(f"{scratch}/{name}")
        table = pq.read_table(f"{folder}/documents.parquet/part-0.parquet").slice(0, rows)
        pq.write_table(table, f"{scratch}/{name}/documents.parquet")
        pq.write_table(pq.read_table(f"{folder}/labels.parquet"), f"{scratch}/{name}/labels.parquet")
        assert jobs.filter_interactions(spark, f"{scratch}/{name}").count() == 600 * bool(rows)
