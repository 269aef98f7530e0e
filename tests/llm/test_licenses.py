import random
import re

import pytest

from relata.llm.licenses import NOTICES, PHRASES, Template, license_labels, license_spans


def words_of(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_phrases_match_plain_search(spark):
    rng = random.Random(9)
    parts = ["under the", "MIT", "License", "Apache", "version 2", "CC", "by-nc", "by", "NC", "mit license", "of", "É"]
    rows = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choice(parts) for _ in range(rng.randint(0, 40)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "cc by nc cc by nc"), (202, "cc by nc")]
    got = license_labels(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = []
    for doc_id, text in rows:
        words, places = words_of(text), []
        for phrase in PHRASES:
            p = words_of(phrase.text)
            places += [(at, phrase.label) for at in range(len(words)) if words[at : at + len(p)] == p]
        starts, labels = [at for at, _ in places], ",".join(sorted({label for _, label in places}))
        want.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), labels))
    key = lambda r: (r[0], r[1])
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted(want, key=key)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got if r.labels)


def test_notices_with_changes_are_found_and_others_are_not(spark):
    notice = next(t for t in NOTICES if t.label == "bsd").text.split()
    changed = notice[:9] + ["any", "kind", "of"] + notice[9:]
    scattered = [w for i in range(0, len(notice), 3) for w in [*notice[i : i + 3], *(f"w{i}{j}" for j in range(9))]]
    rows = [(1, " ".join(["intro"] * 7 + changed)), (2, " ".join(scattered)), (3, " ".join(notice[:6]))]
    found = license_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.label, r.first, r.last) for r in found] == [(1, "bsd", 7, 7 + len(changed) - 1)]


def test_short_notices_in_other_wordings(spark):
    texts = {
        "licensed under the GNU General Public License v3.0": "gpl-3",
        "It is licensed under the GNU General Public License (GPL), version 3 or later": "gpl-3",
        "licensed under the Creative Commons Attribution-ShareAlike License": "cc-by-sa",
        "licensed under the GNU General Public License, version 2": "",
        "licensed under the GNU Lesser General Public License, version 3": "",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike license": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.labels for r in license_labels(docs).collect()} == dict(enumerate(texts.values()))


def test_related_licences_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    texts = {
        gnu.format(""): "gpl",
        gnu.format("Lesser "): "lgpl",
        gnu.format("Affero "): "agpl",
        gnu.format("Library "): "",
        "licensed under a Creative Commons Attribution License.": "cc-by",
        "is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "licensed under a Creative Commons Attribution Share Alike license": "cc-by-sa",
        "licensed under a Creative Commons Attribution-NoDerivatives license": "",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "",
        "licensed under a Creative Commons Attribution-NonCommercial": "",
        "licensed under a Creative Commons license": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.labels for r in license_labels(docs).collect()} == dict(enumerate(texts.values()))


def test_every_notice_is_found_as_itself(spark):
    docs = spark.createDataFrame([(i, f"Some words first. {t.text}. Others follow.") for i, t in enumerate(NOTICES)], "doc_id int, text string")
    assert {r.doc_id: r.labels for r in license_labels(docs).collect()} == {i: t.label for i, t in enumerate(NOTICES)}


def test_odd_tables_and_short_templates(spark, odd_docs):
    assert license_labels(odd_docs).count() == odd_docs.count()
    assert license_labels(odd_docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        license_spans(odd_docs, [Template("x", "two words")])
