"""From raw documents to token files, in five stages.

Every stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns what it wrote. ``run`` applies them in order
and stores each stage's result, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm import decontamination, jobs, language, mixing, near_duplicates, token_records
from relata.session import fresh_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognisable language: those without text or without a letter.

    Without any labelled document there are no languages to compare with, and
    every text with a letter stays.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = language.predicted_language(docs["text"], profiles)
    return docs.where(found["lang"] != language.UNDETERMINED)


def _keyed(docs: DataFrame) -> DataFrame:
    """``row`` (the whole document), ``text`` and ``key``, which only rows with the same id and text share.

    Ids may be missing or repeated. Keys sort by id, those without one last.
    """
    key = F.struct(docs["doc_id"].isNull().alias("no_id"), docs["doc_id"], F.md5(docs["text"].cast("binary")).alias("text_md5"))
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs["text"], key.alias("key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every near-duplicate group: that with the smallest id, or any if none has an id."""
    keyed = _keyed(docs)
    groups = near_duplicates.near_duplicates(keyed, jobs.SHINGLE_WORDS, jobs.MAX_BITS, id_column="key")
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that contain a benchmark passage, each judged by its own text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed = _keyed(docs)
    found = decontamination.contamination(keyed, benchmark, id_column="key")
    return keyed.join(found.where("n_hit > 0").select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that every source supplies the same amount of text, in random order."""
    return mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the documents as token records, in the order they have, and returns what the files hold."""
    out = fresh_dir(spark, "token-records")
    index = token_records.write_token_records(docs, jobs.default_tokenizer(), out, jobs.END_ID, sort_by_id=False)
    return jobs.token_summary(token_records.read_token_records(index, out))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", balance_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written below the session's shared folder and read again."""
    out = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
