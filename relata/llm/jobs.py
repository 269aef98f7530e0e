"""Corpus jobs: ``job(spark, folder) -> DataFrame`` over the tables in a folder.

Each applies one operator to a whole table and condenses its result to a row
per document or conversation: counts, positions and digests that identify the
output without repeating it.
"""

from __future__ import annotations

import os
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm import alignment, decontamination, filter_audit, host_quality, language, language_model, licenses, mixing, near_duplicates as simhash, packing, secrets, token_records
from relata.session import fresh_dir, shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
END_ID = 0


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part set aside for testing; documents without an id do."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(True))


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def default_tokenizer() -> str:
    return _tokenizer("byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token records and checks what the files hold: position, length and checksum."""
    out = fresh_dir(spark, "token-records")
    index = token_records.write_token_records(_table(spark, folder, "documents"), default_tokenizer(), out, END_ID)
    return token_summary(token_records.read_token_records(index, out))


def token_summary(records: DataFrame) -> DataFrame:
    return records.select(
        "doc_id",
        "start",
        F.expr("cast(octet_length(token_ids) / 4 as bigint)").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that repeat benchmark passages, and which items they come from."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every possible secret in the documents and whether the filter takes it for one; the value only as a digest.

    Findings in the documents with an even checksum teach the filter, labelled by how the text introduces them.
    """
    shared_dir(spark)
    docs = _table(spark, folder, "documents")
    found = secrets.candidates(docs).checkpoint()
    labelled = found.where(~_held_out(2, 1)).withColumn("is_secret", secrets.rule_label())
    scanned = secrets.filter_findings(found, secrets.train_filter(labelled, secrets.learn_dictionary(docs)))
    return scanned.select("doc_id", "place", F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")


def balanced_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated so that every source supplies the same amount of text, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    profiles = language.learn_profiles(docs.where(~_held_out(3, 1)))
    found = docs.select(
        "doc_id", _held_out(3, 1).alias("held_out"), language.predicted_language(F.col("text"), profiles).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether it is kept, given how its host's documents do."""
    return host_quality.judge_by_host(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and notices in every document."""
    return licenses.license_labels(_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a language model learned from six sevenths of them."""
    return language_model.score_documents(_table(spark, folder, "documents"), _held_out(7, 2))


def audit_conditions() -> dict[str, Column]:
    """When a text fails: A too short, B repetitive, C many capitals, D holds markup signs."""
    text = F.col("text")
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, ascii_uppercase, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """What five document filters remove in every order, by language; the fifth (E) removes repeats of a text."""
    out = fresh_dir(spark, "filter-audit")
    conditions = audit_conditions()
    filter_audit.count_failures(
        spark,
        f"{folder}/documents.parquet",
        _table(spark, folder, "labels"),
        conditions,
        f"{out}/counters",
        f"{out}/checkpoint",
        files_per_batch,
    ).awaitTermination()
    return filter_audit.order_effects(filter_audit.read_counters(spark, f"{out}/counters"), "".join(conditions) + "E")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens beside alike ones: where each piece lies, and its checksum."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and a SentencePiece model line up in every document."""
    documents = _table(spark, folder, "documents")
    aligned, _ = alignment.align_tokens(documents, default_tokenizer(), _tokenizer("piece_bpe_32k.model"), digest_groups=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
