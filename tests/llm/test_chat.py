import hashlib
import random

import pytest
from pyspark.sql import functions as F

from relata.llm.chat import conversation_summary, escape, format_conversations, parse_conversations, unescape

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture()
def turns(spark):
    """Made-up chat turns, assembled from control strings and what could be mistaken for them."""
    rng = random.Random(8)
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "<\\/s>", "[\\\\INST] ", "\n", "hi", "é$1", "/s>", "INST]", " "]
    roles = ["user", "assistant", "system", "odd\nrole</s>", "", None, "a b+%"]
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 6)):
            text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 7)))
            rows.append((conv, turn, rng.choice(roles), rng.choice([text, text, text, None])))
    return rows


def test_turns_come_back_exactly(spark, turns):
    formatted = format_conversations(spark.createDataFrame(turns, SCHEMA).repartition(4))
    got = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in parse_conversations(formatted).collect()}
    want = {}
    for conv, _, role, text in turns:
        want.setdefault(conv, []).append((role or "", text or ""))
    assert got == want


def test_texts_hold_no_control_string(spark, turns):
    for r in format_conversations(spark.createDataFrame(turns, SCHEMA)).collect():
        n_turns = sum(t[0] == r.conv_id for t in turns)
        assert r.formatted.count("</s>") == r.formatted.count("[INST]") == n_turns
        assert "<s>" not in r.formatted and "[/INST]" not in r.formatted


def test_only_conflicting_text_is_escaped(spark):
    texts = ["plain \\ text < [x]", "</s>"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = rows.select(escape(F.col("text")).alias("e"), unescape(escape(F.col("text"))).alias("u")).collect()
    assert [r.e for r in got] == [texts[0], "<\\/s>"] and [r.u for r in got] == texts


def test_summary_matches_the_source(spark, turns):
    for r in conversation_summary(spark.createDataFrame(turns, SCHEMA)).collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == r.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_repeated_rows_long_text_and_empty_table(spark):
    rows = [(1, 0, "user", "x" * 100_000)] * 2 + [(2, None, "user", "a")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("rendered", F.lit(1))
    assert {r.conv_id: r.n_turns for r in conversation_summary(df).collect()} == {1: 2, 2: 1}
    assert conversation_summary(df.limit(0)).count() == 0


def test_other_text_is_refused(spark):
    with pytest.raises(Exception, match="not a chat transcript"):
        parse_conversations(spark.createDataFrame([(1, "hello</s>")], "conv_id int, formatted string")).collect()
