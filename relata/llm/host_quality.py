"""Quality rules judged per host.

Each document is measured on its own. How often documents fail the rules is
then counted per host, and each host's rate is shrunk towards the rate common
to all hosts: the hosts' rates are taken to follow a beta distribution fitted
to them, so a host with few documents stays near the average and only a host
with much evidence is condemned. The verdict is joined back to its documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.session import shared_dir

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MAX_SYMBOLS_PER_WORD = 0.1
_SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))  # gaps, and all but the first byte of a character
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in windows that occur at least twice in the text, their first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(window):
        keys = keys * _FACTOR + codes[i : i + n]
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    starts = times[which] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += starts
    edges[window:] -= starts
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The values of ``_MEASURES`` for a UTF-8 text; all zero for NULL."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_COUNTED)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measures(text: Column) -> Column:
    """``measure`` of a string column as a struct."""

    @F.pandas_udf(", ".join(f"{name} bigint" for name in _MEASURES))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=_MEASURES, dtype="int64")

    return measured(text.cast("binary"))


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """``host``, ``n_docs``, ``failure_rate`` from ``judged(host, failed)``, shrunk by an empirical beta prior.

    The prior's mean is the share of all documents that fail; its strength
    comes from how much more the hosts' rates differ than chance alone makes
    them. Hosts that differ by no more than chance all get the common rate.
    """
    hosts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("bigint")).alias("n_failed")
    )
    total = hosts.agg(F.sum("n_docs").alias("all_docs"), (F.sum("n_failed") / F.sum("n_docs")).alias("mean"))
    with_mean = hosts.join(F.broadcast(total))
    rate = F.col("n_failed") / F.col("n_docs")
    spread = with_mean.agg(
        F.first("mean").alias("common"),
        (F.sum(F.col("n_docs") * (rate - F.col("mean")) ** 2) / F.sum("n_docs")).alias("seen"),
        (F.count(F.lit(1)) / F.sum("n_docs")).alias("hosts_per_doc"),
    )
    # The rates of hosts with few documents differ by chance, which also hides part of their true spread.
    by_chance = F.col("common") * (1 - F.col("common"))
    between = (F.col("seen") - by_chance * F.col("hosts_per_doc")) / F.nullif(1 - F.col("hosts_per_doc"), F.lit(0.0))
    strength = F.when(between > 0, F.greatest(by_chance / between - 1, F.lit(0.0)))
    shrunk = (F.col("n_failed") + F.col("common") * strength) / (F.col("n_docs") + strength)
    return hosts.join(F.broadcast(spread)).select("host", "n_docs", F.coalesce(shrunk, "common").alias("failure_rate"))


def judge_by_host(
    docs: DataFrame,
    max_failure_rate: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Measures, rule failures and verdict of every document.

    ``base_failed`` marks texts that are too short or repeat themselves too
    much. A document counts against its host when it fails so or has too many
    symbols. ``kept`` is false for documents with ``base_failed`` and for all
    documents of hosts whose shrunk failure rate exceeds ``max_failure_rate``.

    One row per input row. NULL and empty texts have no words and fail.
    Documents without a host are judged together. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    measured = docs.select(
        F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"), measures(F.col(text_column)).alias("m")
    ).select("doc_id", "host", "m.*")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    judged = (
        measured.withColumn("base_failed", base_failed)
        .withColumn("failed", F.col("base_failed") | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words")))
        .checkpoint()
    )
    rates = host_failure_rates(judged).checkpoint().withColumnRenamed("host", "of_host")
    return judged.join(rates, judged["host"].eqNullSafe(rates["of_host"])).select(
        "doc_id",
        *_MEASURES,
        "base_failed",
        (~F.col("base_failed") & (F.col("failure_rate") <= max_failure_rate)).alias("kept"),
        "failure_rate",
    )
