"""Similarity join on text: pairs within a few edits of each other, found without comparing all pairs.

A text cut into ``max_edits + 1`` segments keeps at least one of them whole under
``max_edits`` edits. Going from the left, the first segment that has seen fewer edits
than segments so far is one: segment i, counted from 0, then has at most i edits
before it and ``max_edits`` - i behind it, and these bound how far it has moved. Texts
are therefore joined on equal segments at such places, and only those pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sought_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Per ``left_text`` the ``key`` of every segment by which a text at most ``max_edits`` away can be found."""
    n = max_edits + 1
    return (
        texts.select("left_text", F.explode(F.expr(f"sequence(greatest(length(left_text) - {max_edits}, 0), length(left_text) + {max_edits})")).alias("size"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("i"))
        .selectExpr("*", f"i * size div {n} AS start", f"(i + 1) * size div {n} - i * size div {n} AS width")
        .select("*", F.explode(F.expr("sequence(-i, i)")).alias("moved"))
        .where(f"abs(length(left_text) - size - moved) <= {max_edits} - i")
        .where("start + moved >= 0 AND start + moved + width <= length(left_text)")
        .select("left_text", F.expr("struct(size, i, substring(left_text, 1 + start + moved, width) AS part)").alias("key"))
    )


def similar_texts(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """``left_text``, ``right_text`` and ``distance`` for all pairs of the one-column tables at most ``max_edits`` apart.

    The distance counts code points to insert, delete or replace. Repeated
    texts count once; NULLs match nothing.
    """
    n = max_edits + 1
    a = left.toDF("left_text").where(F.col("left_text").isNotNull()).distinct()
    b = right.toDF("right_text").where(F.col("right_text").isNotNull()).distinct()
    # Segment i of a text of some size starts behind i * size div n characters.
    segment = f"struct(size, i, substring(right_text, 1 + i * size div {n}, (i + 1) * size div {n} - i * size div {n}) AS part)"
    stored = b.withColumn("size", F.length("right_text")).select(
        "right_text", F.explode(F.expr(f"transform(sequence(0, {max_edits}), i -> {segment})")).alias("key")
    )
    pairs = sought_segments(a, max_edits).join(stored, "key").select("left_text", "right_text").distinct()
    return pairs.withColumn("distance", F.levenshtein("left_text", "right_text", max_edits)).where(F.col("distance") >= 0)
