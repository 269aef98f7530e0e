"""Token ids as length-delimited binary records with an offset index.

A shard file is a sequence of records, one per document:

    length of the data   8 bytes, unsigned, little-endian
    masked CRC-32 of the length   4 bytes
    data: the document's token ids, 2 or 4 bytes each, little-endian
    masked CRC-32 of the data   4 bytes

A masked checksum is the CRC-32 rotated right by 15 bits plus a constant, so
that checksums stored inside checked data do not weaken the outer one. Shards
follow one another in document order. The index, a Parquet table beside them,
has a row per record with its file and byte range, so records can be read in
any order, by any number of readers.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.encoding import text_encoder

MASK_DELTA = 0xA282EAD8
HEADER_BYTES, CHECKSUM_BYTES = 12, 4
INDEX_COLUMNS = "shard int, path string, offset bigint, length bigint, tokens_before bigint, n_tokens bigint, id_bytes int"
_ENCODE_TOGETHER = 500


def masked_crc32(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record holding ``data``."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc32(length)), data, struct.pack("<I", masked_crc32(data))))


def unframe(record: bytes) -> bytes:
    """The data of one record; raises ``ValueError`` if a length or checksum is wrong."""
    if len(record) < HEADER_BYTES + CHECKSUM_BYTES:
        raise ValueError("record is cut short")
    length, length_crc = struct.unpack_from("<QI", record)
    data = record[HEADER_BYTES:-CHECKSUM_BYTES]
    if length_crc != masked_crc32(record[:8]) or length != len(data):
        raise ValueError("record has a wrong length")
    if struct.unpack_from("<I", record, HEADER_BYTES + length)[0] != masked_crc32(data):
        raise ValueError("record data do not match their checksum")
    return data


def _storage(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, which without a scheme lies where Spark would look for it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.FileSystem.from_uri(hadoop.makeQualified(path).toUri().toString())


def write_token_records(
    docs: DataFrame,
    tokenizer_path: str,
    out: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    sort_by_id: bool = True,
) -> DataFrame:
    """Encodes every text, writes records below ``out`` and returns the index.

    Records are in ascending id order, or, without ``sort_by_id``, in the order
    of the rows as Spark reads them, such as the random one of a mixture.

    ``out`` is a new folder that all executors reach, as a path or URI; shards
    go to ``out/records``, the index to ``out/index``. ``end_id`` follows each
    document's own ids. A repeated attempt at a task writes files of its own,
    and the index names only those of the attempt that counted.

    One record per row. NULL texts are empty: their record holds the end id
    alone. When sorted, rows without an id come first and rows that share one
    are ordered by their text. The strings of special tokens in a text become
    those tokens, as the tokenizer has it. Other columns are left out.
    """
    target, folder = _storage(docs.sparkSession, out)
    records = f"{folder}/records"
    target.create_dir(records, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_path)
        end = encoder.pack([end_id])
        shard = TaskContext.get().partitionId()
        path = f"{records}/{shard:06d}-{uuid.uuid4().hex}.bin"
        offset = before = 0
        stream = None
        for batch in batches:
            for at in range(0, len(batch), _ENCODE_TOGETHER):
                part = batch.iloc[at : at + _ENCODE_TOGETHER]
                framed = [frame(ids + end) for ids in encoder.encode(part["text"].tolist())]
                stream = stream or target.open_output_stream(path)
                stream.write(b"".join(framed))
                lengths = np.fromiter(map(len, framed), np.int64, len(framed))
                tokens = (lengths - HEADER_BYTES - CHECKSUM_BYTES) // encoder.id_bytes
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "shard": shard,
                        "path": path,
                        "offset": offset + np.cumsum(lengths) - lengths,
                        "length": lengths,
                        "tokens_before": before + np.cumsum(tokens) - tokens,
                        "n_tokens": tokens,
                        "id_bytes": encoder.id_bytes,
                    }
                )
                offset += int(lengths.sum())
                before += int(tokens.sum())
        if stream:
            stream.close()

    ordered = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    if sort_by_id:
        order = ("doc_id", F.xxhash64("text"))
        ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)
    id_type = ordered.schema["doc_id"].dataType.simpleString()
    ordered.mapInPandas(write, f"doc_id {id_type}, {INDEX_COLUMNS}").write.parquet(f"{out}/index")
    return docs.sparkSession.read.parquet(f"{out}/index")


def read_token_records(index: DataFrame, out: str) -> DataFrame:
    """``doc_id``, ``start``, ``token_ids`` of the indexed records, read from their files and verified.

    ``token_ids`` are packed as unsigned 32-bit little-endian integers.
    ``index`` may be any selection of index rows; ``start`` counts the ids of
    all records before, over the whole of ``out``. A damaged record fails the
    job.
    """
    shards = index.sparkSession.read.parquet(f"{out}/index").groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(earlier, F.lit(0)).alias("shard_start"))
    source, _ = _storage(index.sparkSession, out)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, rows in batch.sort_values(["path", "offset"]).groupby("path", sort=False):
                with source.open_input_file(path) as file:
                    for at in range(0, len(rows), _ENCODE_TOGETHER):
                        part = rows.iloc[at : at + _ENCODE_TOGETHER]
                        data = [unframe(file.read_at(n, at)) for at, n in zip(part["offset"].tolist(), part["length"].tolist())]
                        ids = [np.frombuffer(d, f"<u{w}").astype("<u4").tobytes() for d, w in zip(data, part["id_bytes"])]
                        yield pd.DataFrame({"doc_id": part["doc_id"], "start": part["start"], "token_ids": ids})

    readers = max(1, shards.count())
    placed = index.join(starts, "shard").withColumn("start", F.col("shard_start") + F.col("tokens_before"))
    id_type = index.schema["doc_id"].dataType.simpleString()
    return placed.repartition(readers, "path").mapInPandas(
        read, f"doc_id {id_type}, start bigint, token_ids binary"
    )
