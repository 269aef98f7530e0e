"""Language identification by rank-order n-gram profiles.

A language's profile is the ranking of its most frequent letter n-grams over
all training documents; a document is ranked the same way. The out-of-place
distance adds, over the document's n-grams, how far each one's rank is from
its rank in the profile, counting an absent n-gram as the longest distance.
The language with the smallest distance is the prediction.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PROFILE_SIZE = 400
_LETTER_BITS = 18  # every letter and mark of Unicode has a code point below 2**18
_MERGE_AT = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Per code point its lower-case letter, or 0 for what is neither letter nor combining mark."""
    table = np.zeros(0x110000, np.int64)
    for point in range(1 << _LETTER_BITS):
        char = chr(point)
        if char.isalpha() or unicodedata.category(char)[0] == "M":
            lower = char.lower()
            table[point] = ord(lower[0])
    return table


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes, ascending, and counts of all one- to three-letter n-grams of a text.

    Words are runs of letters; an n-gram may start or end with the gap beside
    its word but never spans one. Texts without letters or marks have no n-gram.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    letters = np.zeros(len(points) + 2, np.int64)
    letters[1:-1] = _letters()[points]
    first, middle, last = letters[:-2], letters[1:-1], letters[2:]
    inside = middle > 0
    one = middle[inside]
    pairs = ((letters[:-1] << _LETTER_BITS) | letters[1:])[(letters[:-1] > 0) | (letters[1:] > 0)]
    triples = ((first[inside] << 2 * _LETTER_BITS) | (one << _LETTER_BITS) | last[inside])
    size_tag = 1 << 3 * _LETTER_BITS
    return np.unique(np.concatenate([one, pairs | size_tag, triples | 2 * size_tag]), return_counts=True)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, at = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    return codes, np.bincount(at, np.concatenate([n for _, n in parts]), len(codes)).astype(np.int64)


def _count_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """n-gram counts per language of one partition; holds each language's distinct n-grams."""
    held: dict[str, list] = {}
    waiting: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            grams = gram_counts(text)
            held.setdefault(lang, []).append(grams)
            waiting[lang] = waiting.get(lang, 0) + len(grams[0])
            if waiting[lang] > _MERGE_AT:
                held[lang], waiting[lang] = [_merged(held[lang])], 0
    for lang, parts in held.items():
        codes, counts = _merged(parts)
        yield pd.DataFrame({"lang": lang, "gram": codes, "n": counts})


@dataclass
class LanguageProfiles:
    """Ranks of the profiles' n-grams: ``ranks[i, j]`` is that of ``grams[i]`` in ``languages[j]``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest out-of-place distance, and 1 minus its share of the largest possible.

        Equal distances go to the language that sorts first.
        """
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        codes, counts = gram_counts(text)
        top = codes[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        places = np.where((self.grams[at] == top)[:, None], self.ranks[at], -1)
        out_of_place = np.where(places < 0, self.size, np.abs(places - np.arange(len(top))[:, None]))
        distances = out_of_place.sum(axis=0)
        best = int(np.argmin(distances))
        return self.languages[best], 1 - float(distances[best]) / (self.size * len(top))


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Profiles of all languages in ``labelled(text, lang)``; rows with a NULL language teach nothing.

    Counting covers every row. Only the ``size`` most frequent n-grams of each
    language reach the driver; equal counts rank by code.
    """
    counted = (
        labelled.select("text", "lang")
        .where(F.col("lang").isNotNull())
        .mapInPandas(_count_by_language, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("place", place).where(F.col("place") <= size).select("lang", "gram", "place").toPandas()
    languages = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), -1)
    ranks[np.searchsorted(grams, top["gram"]), np.searchsorted(languages, top["lang"]) if len(top) else []] = top["place"] - 1
    return LanguageProfiles(languages, grams, ranks, size)


def predicted_language(text: Column, profiles: LanguageProfiles) -> Column:
    """A struct ``lang, score`` for a text column.

    Reads nothing but the text. NULL texts and texts without a letter are
    ``und`` with score 0, as is every text when no language was learned.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.closest(t) for t in texts], columns=["lang", "score"])

    return predict(text)
