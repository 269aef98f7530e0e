"""Near-duplicate groups by SimHash fingerprints, searched through pivot distance tables.

Every text becomes a 64-bit fingerprint of its word shingles. The Hamming
distances from each distinct fingerprint to a fixed set of reference
fingerprints are computed once. By the triangle inequality two fingerprints
that differ in ``max_bits`` bits cannot have distances to any reference that
differ by more, so a pair whose largest coordinate difference exceeds
``max_bits`` is discarded without comparing it, and only survivors are verified.

Pairs are proposed without comparing everything with everything: cut into
``max_bits + 3`` blocks, two linked fingerprints agree on at least three
blocks, so they meet on one of the choices of three equal blocks. Copies with
one fingerprint are a single row in this search, however many there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.llm.components import connected_components
from relata.session import shared_dir

FINGERPRINT_BITS = 64
HASH_SEED = 42
_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer; zero when it has no word.

    A to Z count as a to z; words are separated by ASCII white space. A bit is
    set when more than half of all shingles, repeats included, have it set in
    their XXH64 hash. A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = (ends - lengths)[:n].tolist(), ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, n)
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(n, 8)
    votes = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` of a string column, in Arrow batches."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def _references(count: int) -> list[int]:
    """Fixed, well spread reference fingerprints."""
    return [int(np.uint64(xxhash.xxh64_intdigest(f"reference {i}", HASH_SEED)).astype(np.int64)) for i in range(count)]


def _block_masks(blocks: int, equal: int) -> list[int]:
    """Signed 64-bit masks, one for every choice of ``equal`` of the blocks."""
    edges = [FINGERPRINT_BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), equal):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def fingerprint_links(prints: DataFrame, max_bits: int, references: int = 16) -> DataFrame:
    """All pairs ``(a, b)``, ``a < b``, of distinct ``fingerprint`` values at most ``max_bits`` apart."""
    masks = _block_masks(max_bits + 3, 3)
    table = prints.select("fingerprint").distinct().select(
        "fingerprint",
        F.array(*[F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(r))).cast("tinyint") for r in _references(references)]).alias("distances"),
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "blocks"),
    )
    left, right = table.alias("l"), table.alias("r")
    near_by_references = [
        F.abs(F.col("l.distances")[i] - F.col("r.distances")[i]) <= max_bits for i in range(references)
    ]
    condition = (
        (F.col("l.choice") == F.col("r.choice"))
        & (F.col("l.blocks") == F.col("r.blocks"))
        & (F.col("l.fingerprint") < F.col("r.fingerprint"))
    )
    for near in near_by_references:
        condition &= near
    verified = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= max_bits
    return (
        left.join(right, condition & verified)
        .select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int,
    max_bits: int,
    references: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id``, ``fingerprint`` (bigint), ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over
    links, the document's own included. One row per input row, repeated rows
    included. NULL, empty and blank texts have fingerprint zero and are linked
    like any other. A row without an id takes part in the search and has a
    NULL group only when no linked document has an id. Other input columns are
    ignored, so their names do not matter.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(
        F.col(id_column).alias("doc_id"),
        fingerprint_column(F.col(text_column), shingle_words).alias("fingerprint"),
    ).checkpoint()
    links = fingerprint_links(prints, max_bits, references)
    groups = connected_components(links)
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = smallest.join(groups, smallest["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    heads = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(heads, "component").select("fingerprint", "component_id").checkpoint()
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")
