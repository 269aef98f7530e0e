"""Mixing sources to target weights by Poisson replication.

A source that should make up more of the mixture than it does now gets a mean
repetition rate above one, another a rate below one. Every document draws its
number of copies from the Poisson distribution with its source's rate, by
inverting the distribution at a uniform number hashed from the document and a
seed; the same documents and seed always give the same mixture. Copies are then
spread over the whole output in random order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.session import shared_dir

# A larger rate is drawn as a sum of equal smaller ones, so exp(-rate) stays a normal number.
_LARGEST_DRAW = 100.0
_HASH_RANGE = float(2**64)


def repetition_rates(docs: DataFrame, source_column: str, weights: Mapping[str, float] | None = None) -> DataFrame:
    """``source``, ``rate``: the mean copies per document that bring each source to its weight.

    Weights are relative shares of the output's text; without any, all
    sources weigh the same. A source that ``weights`` does not name has weight
    zero. The expected amount of text stays that of the input. Documents
    without a source form a source of their own.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    if weights is None:
        weight: Column = F.lit(1.0)
    elif not weights:
        raise ValueError("weights must name at least one source")
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.try_element_at(named, F.col("source")), F.lit(0.0)).cast("double")
    weighed = sizes.withColumn("weight", weight)
    total = weighed.agg(F.sum("size").alias("text"), F.sum("weight").alias("weights"))
    return weighed.join(F.broadcast(total)).select(
        "source",
        F.when(F.col("weight") > 0, F.col("weight") / F.col("weights") * F.col("text") / F.col("size"))
        .otherwise(0.0)
        .alias("rate"),
    )


def _distribution(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for a Poisson rate up to ``_LARGEST_DRAW``.

    It ends far enough out that the rest is below the resolution of a double.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    first = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))

    def extend(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), first, extend, lambda done: done["sums"])


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    seed: int = 0,
    source_column: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """``docs`` repeated towards the target weights and shuffled; the columns are those of ``docs``.

    See ``repetition_rates`` for the weights. Copies are whole rows. A row
    repeated in the input draws the same number of copies each time, but rows
    that share an id or have none are told apart by their text. NULL and
    empty texts take part with their source. An empty table stays empty.
    Column names beside those named are free: rows travel as one value.
    """
    shared_dir(docs.sparkSession)
    rates = repetition_rates(docs, source_column, weights).where("rate > 0")
    draws = F.ceil(F.col("rate") / _LARGEST_DRAW).cast("int")
    rates = rates.select(
        F.col("source").alias("of_source"), draws.alias("draws"), _distribution(F.col("rate") / draws).alias("sums")
    ).checkpoint()
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    document = F.xxhash64(rows["row"][id_column], rows["row"]["text"])

    def copies(draw: Column) -> Column:
        uniform = F.xxhash64(document, F.lit(seed), draw) / _HASH_RANGE + 0.5
        return F.size(F.filter("sums", lambda s: s < uniform))

    count = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda n, draw: n + copies(draw))
    order = F.xxhash64(document, F.lit(seed), F.lit("order"), "copy")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.join(rates, rows["row"][source_column].eqNullSafe(rates["of_source"]))
        .select("row", count.alias("copies"))
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("order", order)
        .repartition(parts, "order")
        .sortWithinPartitions("order")
        .select("row.*")
    )
