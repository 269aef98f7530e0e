"""Finding benchmark passages in documents by a prefix-filtered containment join.

Each benchmark item becomes windows of consecutive words. A document contains
a window only if it contains every one of its words, the rarest included, so
the rarest word alone is the necessary prefix to join on; how rare a word is
comes from counting it in all documents. Where a document has that word, its
offset in the window fixes the only possible start. Starts outside the text
are discarded by position and length. What remains is verified word by word
against the words around the place, which travel with it: no more than two
windows' worth, however long the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.llm.words import drop_most_others, lower_ascii, word_array
from relata.session import shared_dir


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows: ``window`` (words, lower case), ``phrase`` (joined by spaces), ``item_ids`` (strings)."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), word_array(lower_ascii(F.col("text"))).alias("words"))
    last_start = F.greatest(F.size("words") - window_words, F.lit(0))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", "words", F.explode(F.sequence(F.lit(0), last_start)).alias("start"))
        .select("item_id", F.slice("words", F.col("start") + 1, window_words).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("phrase", F.concat_ws(" ", "window"))
    )


def _with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds each window's rarest word over all documents (``rare``) and its offset in the window (``at``)."""
    places = windows.select("phrase", F.posexplode("window").alias("at", "word")).withColumn("rare", F.lower("word"))
    words = docs.select(F.explode(word_array(F.col("text"))).alias("word")).select(F.lower("word").alias("rare"))
    counts = drop_most_others(words, places, "rare").groupBy("rare").agg(F.count(F.lit(1)).alias("n"))
    rarest = (
        places.join(counts, "rare", "left")
        .groupBy("phrase")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "rare", "at")).alias("first"))
    )
    return windows.join(rarest, "phrase").where("first.n > 0").select(
        "phrase", F.size("window").alias("length"), "item_ids", "first.rare", "first.at"
    )


def _covered(spans: Column) -> Column:
    """Words inside any of the sorted ``(start, end)`` spans, each counted once."""
    zero = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reached"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], seen["reached"]), F.lit(0))
        return F.struct(
            (seen["covered"] + new).alias("covered"), F.greatest(seen["reached"], span["end"]).alias("reached")
        )

    return F.aggregate(spans, zero, add, lambda seen: seen["covered"])


def contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """How much of every document is benchmark text: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``.

    ``items`` has ``item_id`` and ``text``. A window is ``window_words``
    consecutive words of an item; a shorter item is one window. ``n_hit``
    counts document words inside any occurrence of any window, and
    ``item_ids`` lists the items these belong to, as sorted strings.

    One row per document row. Words are compared in ASCII lower case. NULL
    and wordless texts contain nothing, and such items occur nowhere; items
    without an id add hits but no entry in ``item_ids``. Rows that repeat an
    id are judged each by its own text. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    windows = _with_rarest_word(_windows(items, window_words).checkpoint(), docs).checkpoint()
    text_key = F.xxhash64("text").alias("text_key")
    place, start = F.col("place"), F.col("place") - F.col("at")
    first_near = F.greatest(place - (window_words - 1), F.lit(0))
    places = docs.select("doc_id", text_key, word_array(F.col("text")).alias("words")).select(
        "doc_id", "text_key", "words", F.posexplode("words").alias("place", "word")
    )
    places = drop_most_others(places.withColumn("rare", F.lower("word")), windows, "rare").select(
        "doc_id",
        "text_key",
        "place",
        "rare",
        F.size("words").alias("n_words"),
        first_near.alias("first_near"),
        F.slice("words", first_near + 1, 2 * window_words - 1).alias("near"),
    )
    inside = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    found = F.concat_ws(" ", F.slice("near", F.greatest(start - F.col("first_near"), F.lit(0)) + 1, F.col("length")))
    hits = (
        places.join(windows, "rare")
        .where(inside & (lower_ascii(found) == F.col("phrase")))
        .groupBy("doc_id", "text_key")
        .agg(
            F.collect_set(F.struct(start.alias("start"), (start + F.col("length")).alias("end"))).alias("spans"),
            F.collect_set("item_ids").alias("item_ids"),
        )
        .select(
            F.col("doc_id").alias("hit_id"),
            F.col("text_key").alias("hit_key"),
            _covered(F.array_sort("spans")).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"),
        )
    )
    sizes = docs.select("doc_id", text_key, F.size(word_array(F.col("text"))).cast("bigint").alias("n_words"))
    same = sizes["doc_id"].eqNullSafe(hits["hit_id"]) & (sizes["text_key"] == hits["hit_key"])
    return sizes.join(hits, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
