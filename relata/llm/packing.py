"""Packing documents into training sequences so that alike documents share one.

Every document's token ids are hashed into a vector, which a fixed projection
takes to a few dimensions. Places along a Hilbert curve through that space
order the documents: neighbours on the curve are close in space. The documents
are then laid end to end in that order and cut into sequences, so only the very
last one is not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relata.llm.encoding import text_encoder
from relata.session import fresh_dir

HASH_SIZE = 1 << 10
DIMENSIONS, BITS = 4, 11
SPREAD_BITS = 63 - DIMENSIONS * BITS
SLICE_TOKENS = 1 << 23
MAX_SLICES = 10_000  # their bounds pass through Spark's driver
_TEXTS_TOGETHER = 500
_CUTS_TOGETHER = 2_000


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of cells (rows of coordinates below ``2**bits``), by Skilling's method."""
    x = cells.T.astype(np.uint64)
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        below = np.uint64((1 << level) - 1)
        for i in range(len(x)):
            upper = (x[i] >> np.uint64(level) & one).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> np.uint64(level) & one, np.uint64((1 << level) - 1), np.uint64(0))
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << one | (row >> np.uint64(level) & one)
    return key.astype(np.int64)


def document_vectors(token_ids: list[np.ndarray]) -> np.ndarray:
    """A point with coordinates from -1 to 1 per document; alike documents are close, empty ones at 0."""
    direction = np.random.default_rng(0).standard_normal((HASH_SIZE, DIMENSIONS))
    counts = np.zeros((len(token_ids), HASH_SIZE))
    for row, ids in zip(counts, token_ids):
        row += np.bincount(ids.astype(np.uint32) * np.uint32(2654435761) >> np.uint32(22), minlength=HASH_SIZE)
    weights = np.log1p(counts)
    length = np.linalg.norm(weights, axis=1, keepdims=True)
    # einsum stays in this thread, while a matrix product may start others beside the task's own core.
    return np.einsum("ij,jk->ik", weights / np.maximum(length, 1e-9), direction / np.linalg.norm(direction, axis=0))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_tokens: int = SLICE_TOKENS,
) -> DataFrame:
    """The pieces of all documents: ``doc_id, start, length, token_ids, doc_tokens, sequence_id, offset``.

    A piece holds ``length`` ids of a document of ``doc_tokens``, from its id
    number ``start`` on, and stands at ``offset`` in its sequence. ``token_ids``
    are packed as unsigned 32-bit little-endian integers. ``end_id`` follows
    each document's own ids. Sequences have ``sequence_tokens`` ids, except the
    last, which a reader pads.

    Rows come in slices of about ``slice_tokens`` ids, more in very large
    corpora, each slice in order. NULL
    texts are empty: they hold the end id alone. Every row is a document, also
    if its id is missing or repeated; copies lie side by side. Other columns
    are left out.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_path)
        end = encoder.pack([end_id])
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_TOGETHER):
                part = batch.iloc[at : at + _TEXTS_TOGETHER]
                packed = [ids + end for ids in encoder.encode(part["text"].tolist())]
                points = document_vectors([np.frombuffer(ids, f"<u{encoder.id_bytes}") for ids in packed])
                cells = np.clip((points + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1)
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "place": hilbert_key(cells, BITS) << SPREAD_BITS | part["spread"].to_numpy(),
                        "ids": packed,
                        "id_bytes": encoder.id_bytes,
                        "n": [len(ids) // encoder.id_bytes for ids in packed],
                    }
                )

    # The lowest bits differ between documents at one point, so that many copies can be told apart.
    spread = F.shiftrightunsigned(F.xxhash64(id_column), 64 - SPREAD_BITS)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"), spread.alias("spread"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    stored = fresh_dir(spark, "packing")
    columns = f"doc_id {id_type}, place bigint, ids binary, id_bytes int, n bigint"
    texts.mapInPandas(encode, columns).write.option("compression", "zstd").parquet(stored)
    encoded = spark.read.parquet(stored)

    total = encoded.agg(F.sum("n")).first()[0] or 0
    n_slices = min(MAX_SLICES, max(1, -(-total // slice_tokens)))
    shares = [i / n_slices for i in range(1, n_slices)]
    bounds = encoded.agg(F.percentile_approx("place", shares, 20 * n_slices)).first()[0] if shares else []
    edges = np.asarray(bounds, np.int64)

    @F.pandas_udf("int")
    def slice_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, place.to_numpy(), "right"))

    sliced = encoded.withColumn("slice", slice_of("place"))
    before = F.sum("size").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = sliced.groupBy("slice").agg(F.sum("n").alias("size")).select("slice", F.coalesce(before, F.lit(0)).alias("slice_start"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text_encoder.cache_clear()  # a reused worker needs the memory of its pieces now
        at = None
        for batch in batches:
            pieces = []
            for doc_id, ids, width, first in zip(batch["doc_id"], batch["ids"], batch["id_bytes"], batch["slice_start"]):
                at = int(first) if at is None else at
                data = np.frombuffer(ids, f"<u{width}").astype("<u4")
                start = 0
                while start < len(data):
                    length = min(len(data) - start, sequence_tokens - at % sequence_tokens)
                    token_ids = data[start : start + length].tobytes()
                    pieces.append((doc_id, start, length, token_ids, len(data), at // sequence_tokens, at % sequence_tokens))
                    start, at = start + length, at + length
                    if len(pieces) == _CUTS_TOGETHER:
                        yield pd.DataFrame(pieces, columns=names)
                        pieces = []
            yield pd.DataFrame(pieces, columns=names)

    names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    types = (id_type, "bigint", "bigint", "binary", "bigint", "bigint", "bigint")
    return (
        sliced.join(starts, "slice")
        .repartitionById(n_slices, F.col("slice"))
        .sortWithinPartitions("place", "doc_id", "ids")
        .select("doc_id", "ids", "id_bytes", "slice_start")
        .mapInPandas(cut, ", ".join(f"{n} {t}" for n, t in zip(names, types)))
    )
