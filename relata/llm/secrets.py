"""Finding secrets in documents: a wide search, then a random forest that removes false findings.

Every long word is a candidate, and so is a shorter one after a credential's
name. Names are cut off the values assigned to them, so ``api_key=...`` and
``{"token": "..."}`` give the value alone. The forest sees its length, which
kinds of characters follow one another in it, how much of it consists of
words frequent in the documents, what the document's path says and which words
stand beside it. It learns from findings that people have labelled or, without
those, ``rule_label``.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 12
MIN_NAMED_LENGTH = 4
MAX_FINDINGS = 20_000
NEIGHBOUR_FEATURES = 64
DICTIONARY_WORDS = 2_000
_QUOTES = r"^[\"'`(\[{<]+|[\"'`)\]}>.,;:!?|]+$"
_KINDS = "aA0-"  # lower case, upper case, digit, anything else
# How names of credentials end: DB_PASSWORD, client-secret, apiKey, token2.
_CREDENTIAL = (
    r"(?:(?i:token|secret|password|passwd|passphrase|passcode|pwd|credentials?|bearer|authorization|apikey)"
    r"|(?<![A-Za-z])(?i:key|pass)|(?<=[a-z])(?:Key|Pass))[0-9_]*"
)
_SIGN = r"(?::=|=>|=|:(?!//))"
# Quotes, escaped ones too, but not the apostrophe inside a word; a bracket closed behind one belongs to the name.
_QUOTE_MARKS = r"(?=[\\\"'`])(?:(?<![A-Za-z0-9])\\*[\"'`]|\\*[\"'`](?![A-Za-z0-9]))\]?"
# A name with its sign and no space before the value. What follows a sign is a value, so only a credential's name is cut off there.
_ASSIGNED_NAME = (
    rf"(?:&|(?<![^\s{{(\[<,;?|]))(?=[\w.$-]++[:=])((?:[\w.$-]*{_CREDENTIAL}|(?<![:=]\s{{0,3}})[A-Za-z_$][\w.$-]*){_SIGN})(?=[^\s=:>,;)\]}}])"
)
# What rule_label goes by: names near a value that make it suspicious, and harmless values and names.
_CREDENTIAL_NEAR = "(?i)token|secret|pass|pwd|key|credential|auth|bearer"
# The possessive *+ keeps Java from going one call deeper for every part of a long value.
_HARMLESS_VALUE = (
    r"^(?:[\p{L}&&[^\p{Ll}]]?[\p{Ll}\p{Lo}\p{M}]+(?:[-'’,.;:!?/][\p{Ll}\p{Lo}\p{M}]+)*+|[-+0-9.,:/]+|[\w.+-]+@[\w-]+(?:\.[\w-]+)+)\W*$"
)
_HARMLESS_NAME = r"(?i)(?:id|uuid|guid|hash|sha-?[0-9]*|md5|checksum|digest|commit|revision|version|url|href|path|file|date|number) *[=:]$"


class SecretFilter(NamedTuple):
    """A fitted forest and the dictionary its features use."""

    forest: PipelineModel
    dictionary: list[str]


def follows_credential_name(before: Column, assigned: bool = False) -> Column:
    """Whether the words ``before`` a value end in a credential's name, and with ``assigned`` in one with ``=`` or ``:``."""
    end = rf"[\])]*\s*{_SIGN}$" if assigned else r"(?:[^A-Za-z0-9]*|\s+(?:is|was):?)$"
    return F.array_join(before, " ").rlike(_CREDENTIAL + end)


def candidates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source"
) -> DataFrame:
    """Words that may be secrets: ``doc_id``, ``place`` (word from 0), ``value``, ``before``, ``after``, ``path``.

    Words end at white space, at quotes and behind the sign that assigns a
    value to a name. Those of ``MIN_LENGTH`` characters count, unless they
    repeat a single one, and after a credential's name those of
    ``MIN_NAMED_LENGTH``. ``before`` and ``after`` hold up to two neighbouring
    words. ``value`` has no enclosing quotes or punctuation. Every occurrence
    is a row; NULL and blank texts have none. Other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce(text_column, F.lit("")), _QUOTE_MARKS, " ")
    words = F.array_remove(F.split(F.regexp_replace(text, _ASSIGNED_NAME, " $1 "), r"\s+"), "")
    place = F.col("place")
    before = F.slice("words", F.greatest(place - 1, F.lit(1)), F.least(place, F.lit(2)))

    def long_enough(word: str) -> Column:
        named = F.col("names_any") & (F.length(word) >= MIN_NAMED_LENGTH) & follows_credential_name(before)
        return ((F.length(word) >= MIN_LENGTH) & ~F.col(word).rlike(r"^(.)\1*+$")) | named

    return (
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.col(path_column).alias("path"),
            words.alias("words"),
            F.coalesce(F.col(text_column).rlike(_CREDENTIAL), F.lit(False)).alias("names_any"),
        )
        .select("doc_id", "path", "words", "names_any", F.posexplode("words").alias("place", "word"))
        .where(long_enough("word"))
        .withColumn("value", F.regexp_replace("word", _QUOTES, ""))
        .where(long_enough("value"))
        .select(
            "doc_id",
            "place",
            "value",
            before.alias("before"),
            F.slice("words", place + 2, 2).alias("after"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
    )


def rule_label() -> Column:
    """Of the rows of ``candidates``: true for a secret, false for a harmless finding, NULL for an unclear one.

    A value assigned to a credential's name is a secret. Without such a name
    near it, an ordinary word, a number, a mail address or a value assigned to
    a name such as ``commit`` or ``id`` is harmless.
    """
    before = F.array_join("before", " ")
    harmless = ~before.rlike(_CREDENTIAL_NEAR) & (F.col("value").rlike(_HARMLESS_VALUE) | before.rlike(_HARMLESS_NAME))
    return F.when(follows_credential_name(F.col("before"), assigned=True), True).when(harmless, False)


def learn_dictionary(docs: DataFrame, text_column: str = "text", n_words: int = DICTIONARY_WORDS) -> list[str]:
    """The ``n_words`` most frequent words of all texts, in lower case; of equally frequent ones the first by spelling.

    Words are runs of three letters or more, so NULL and blank texts have none.
    """
    words = docs.select(F.explode(F.split(text_column, r"\P{L}+")).alias("word")).where(F.length("word") >= 3)
    counts = words.groupBy(F.lower("word").alias("word")).count()
    return [row["word"] for row in counts.orderBy(F.desc("count"), "word").limit(n_words).collect()]


def _features(found: DataFrame, dictionary: list[str]) -> tuple[DataFrame, list[str]]:
    parts = F.split("value", r"\P{L}+|(?<=\p{Ll})(?=\p{Lu})")
    known = F.array_join(F.filter(parts, lambda part: F.lower(part).isin(dictionary)), "")
    kinds = F.regexp_replace("value", "[a-z]", "a")
    for pattern, kind in (("[A-Z]", "A"), ("[0-9]", "0"), ("[^aA0]", "-")):
        kinds = F.regexp_replace(kinds, pattern, kind)
    length = F.length("value").cast("double")

    def share(count: Column) -> Column:
        return count / length

    named = {
        "f_length": length,
        "f_dictionary": share(F.length(known)),
        "f_slashes": share(F.regexp_count("value", F.lit(r"[/\\.]"))),
        "f_test_path": F.lower("path").rlike("test|example|sample|doc").cast("double"),
    }
    for i, (a, b) in enumerate(product(_KINDS, repeat=2)):
        named[f"f_step_{i}"] = share(F.regexp_count("kinds", F.lit(f"{a}(?={b})")))
    words = F.concat(
        F.transform("before", lambda w: F.concat(F.lit("<"), F.lower(w))),
        F.transform("after", lambda w: F.concat(F.lit(">"), F.lower(w))),
        F.array(F.concat(F.lit("/"), "path")),
    )
    return found.withColumn("kinds", kinds).withColumns(named | {"neighbours": words}), list(named)


def _drawn(findings: DataFrame, wanted: int, seed: int) -> DataFrame:
    """``wanted`` rows by the order of their hashes, or all if there are fewer.

    Most rows go before sorting, so that one task can sort the others.
    """
    draw = F.xxhash64("value", "doc_id", "place", F.lit(seed))
    one_in = max(findings.count() // (2 * wanted), 1)
    return findings.where(F.pmod(draw, F.lit(one_in)) == 0).orderBy(draw, "value", "doc_id", "place").limit(wanted)


def train_filter(
    findings: DataFrame, dictionary: list[str], max_findings: int = MAX_FINDINGS, seed: int = 0
) -> SecretFilter | None:
    """A forest fitted to labelled ``findings``: the columns of ``candidates`` and ``is_secret``.

    At most ``max_findings`` of them are used, half of each kind, chosen by a
    hash of value, id and place. Secrets are rare, so both kinds weigh the same
    in total. Findings without a label teach nothing. None if there are not both secret
    and harmless ones, as nothing can then be told apart.
    """
    secret, harmless = (_drawn(findings.where(kind), max_findings // 2, seed) for kind in ("is_secret", "not is_secret"))
    chosen = secret.unionByName(harmless).withColumn("label", F.col("is_secret").cast("double")).checkpoint()
    counts = {row["label"]: row["count"] for row in chosen.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    chosen = chosen.withColumn("weight", F.when(F.col("is_secret"), counts[0.0] / counts[1.0]).otherwise(1.0))
    table, names = _features(chosen, dictionary)
    steps = [
        HashingTF(inputCol="neighbours", outputCol="neighbour_counts", numFeatures=NEIGHBOUR_FEATURES),
        VectorAssembler(inputCols=[*names, "neighbour_counts"], outputCol="features"),
        RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed, featureSubsetStrategy="onethird", weightCol="weight"),
    ]
    return SecretFilter(Pipeline(stages=steps).fit(table), dictionary)


def filter_findings(found: DataFrame, model: SecretFilter | None) -> DataFrame:
    """``found`` with ``probability`` of being a secret and ``is_secret``; without a model all count as secrets."""
    if model is None:
        return found.withColumns({"probability": F.lit(1.0), "is_secret": F.lit(True)})
    table, _ = _features(found, model.dictionary)
    scored = model.forest.transform(table).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(*found.columns, "probability", (F.col("probability") > 0.5).alias("is_secret"))
