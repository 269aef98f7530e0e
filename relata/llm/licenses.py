"""Finding licence texts in documents by voting on alignment diagonals.

Every run of ``GRAM_WORDS`` words of every document is joined to the places
where licence templates have the same words. A match votes for the diagonal on
which it lies, the word of the document at which the template would start.
An exact template needs all votes on one diagonal. A longer notice may have
words added or missing, which shifts the rest of it to a neighbouring diagonal;
neighbours are merged. One changed word breaks up to ``GRAM_WORDS`` runs, so a
span needs only the votes that the allowed changes leave. Its words are then
aligned with the template's, and it is accepted when enough of them are found
in order in a stretch of text not much longer than the template.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.llm.words import lower_ascii, word_array

GRAM_WORDS = 3


@dataclass(frozen=True)
class Template:
    """A licence text; ``exact`` ones must occur word for word.

    Others may differ in some words, but not in those that tell licences
    apart: all of ``needs`` must be there and none of ``unlike``, also not
    right after the text.
    """

    label: str
    text: str
    exact: bool = False
    unlike: tuple[str, ...] = ()
    needs: tuple[str, ...] = ()


PHRASES = (
    Template("mit", "under the MIT License", exact=True),
    Template("apache-2", "Apache License, Version 2", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
)

_RESTRICTED = ("noncommercial", "commercial", "noderivatives", "noderivs", "derivatives", "derivs")
_ALIKE = ("sharealike", "share", "alike")

NOTICES = (
    Template("gpl-3", "licensed under the GNU General Public License, version 3", unlike=("lesser", "library", "affero")),
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", unlike=("lesser", "library", "affero")),
    Template("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", needs=("lesser",)),
    Template("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation", needs=("affero",)),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("cc-by", "licensed under a Creative Commons Attribution license", unlike=_RESTRICTED + _ALIKE, needs=("attribution",)),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", unlike=_RESTRICTED + _ALIKE, needs=("attribution",)),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution ShareAlike license", unlike=_RESTRICTED, needs=("attribution", "sharealike")),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution Share Alike license", unlike=_RESTRICTED, needs=("attribution", "alike")),
    Template("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("epl-2", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("zlib", "In no event will the authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose"),
)


def _template_words(template: Template) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", template.text.lower())
    if len(words) < GRAM_WORDS:
        raise ValueError(f"a template needs at least {GRAM_WORDS} words: {template.text!r}")
    return words


def _aligned(template: list[str], text: list[str]) -> tuple[int, int, int]:
    """How many words of ``template`` occur in ``text`` in order, and the places of the first and last of them.

    Of several alignments with as many words, the one that ends first and then starts last.
    """
    above = [(0, 0)] * (len(template) + 1)
    best = (0, 0, -1)
    for place, word in enumerate(text):
        row = [(0, 0)]
        for i, wanted in enumerate(template):
            found = max(row[i], above[i + 1])
            if word == wanted:
                n, start = above[i]
                found = max(found, (n + 1, start if n else place))
            row.append(found)
        above = row
        if row[-1][0] > best[0]:
            best = (*row[-1], place)
    return best


def _verified(template: Column, text: Column, templates: Sequence[Template]) -> Column:
    """A struct ``n_found, first, last`` for the stretch of text around a span; ``n_found`` is 0 for another licence.

    Versions count as their number, so ``v3`` is ``3``, and must be there.
    """
    wanted = [_template_words(t) for t in templates]
    unlike, needs = [set(t.unlike) for t in templates], [set(t.needs) for t in templates]

    @F.pandas_udf("n_found int, first int, last int")
    def verify(numbers: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for number, text in zip(numbers, texts):
            words = [re.sub(r"^v(?=[0-9]+$)", "", w) for w in text.split(" ")]
            n, first, last = _aligned(wanted[number], words)
            span = set(words[first : last + 1])
            versions = {w for w in wanted[number] if w.isdigit() and int(w)}
            same = versions | needs[number] <= span and unlike[number].isdisjoint(words[first : last + 1 + GRAM_WORDS])
            rows.append((n if same else 0, first, last))
        return pd.DataFrame(rows, columns=["n_found", "first", "last"])

    return verify(template, text)


def license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    min_share: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every licence text found: ``doc_id``, ``text_key``, ``label``, ``exact``, ``first``, ``last``, ``share``.

    ``first`` is the word at which the template starts, counted from 0, and
    ``last`` the last matching word. ``share`` is how many of the template's
    words are there, 1 for exact ones and at least ``min_share`` for others.
    ``text_key`` tells apart the texts of rows that repeat an id. Documents
    without a licence text, NULL texts among them, have no row.
    """
    grams, sizes = [], []
    for number, template in enumerate(templates):
        words = _template_words(template)
        n_grams = len(words) - GRAM_WORDS + 1
        max_shift = 0 if template.exact else len(words) // 4 + 1
        changes = 0 if template.exact else max(1, int(round((1 - min_share) * len(words), 6)))
        sizes.append((number, template.label, template.exact, len(words), max(1, n_grams - GRAM_WORDS * changes), changes, max_shift))
        grams += [(" ".join(words[i : i + GRAM_WORDS]), number, i, len(words), max_shift) for i in range(n_grams)]
    spark = docs.sparkSession
    places = spark.createDataFrame(grams, "gram string, template int, at int, length int, reach int").withColumn(
        "code", F.xxhash64(*[F.element_at(F.split("gram", " "), i + 1) for i in range(GRAM_WORDS)])
    )
    about = spark.createDataFrame(sizes, "template int, label string, exact boolean, n_words int, min_votes int, changes int, max_shift int")

    rolled = F.xxhash64(*[F.lower(F.get("words", F.col("place") + i)) for i in range(GRAM_WORDS)])
    diagonal = F.col("place") - F.col("at")
    around = F.greatest(diagonal - F.col("reach"), F.lit(0))
    diagonals = (
        docs.select(
            F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_key"), word_array(F.col(text_column)).alias("words")
        )
        .select("doc_id", "text_key", "words", F.posexplode("words").alias("place", "word"))
        .where(F.col("place") + GRAM_WORDS <= F.size("words"))
        .withColumn("code", rolled)
        .join(F.broadcast(places), "code")  # as many rows as the templates given have words
        .where(lower_ascii(F.concat_ws(" ", F.slice("words", F.col("place") + 1, GRAM_WORDS))) == F.col("gram"))
        .withColumn("near", lower_ascii(F.concat_ws(" ", F.slice("words", around + 1, F.col("length") + 4 * F.col("reach")))))
        .groupBy("doc_id", "text_key", "template", diagonal.alias("diagonal"))
        .agg(F.collect_set("at").alias("votes"), F.first(around).alias("around"), F.first("near").alias("near"))
        .join(F.broadcast(about), "template")
    )
    along = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("max_shift"), F.lit(True))
    merged = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("alignment", F.sum("apart").over(along))
        .groupBy("doc_id", "text_key", "template", "label", "exact", "n_words", "min_votes", "changes", "max_shift", "alignment")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("votes")))).alias("n_votes"),
            F.min(F.struct("diagonal", "around", "near")).alias("start"),
        )
        .where(F.col("n_votes") >= F.col("min_votes"))
        .select("*", _verified(F.col("template"), F.col("start.near"), templates).alias("found"))
    )
    compact = F.col("found.last") - F.col("found.first") < F.col("n_words") + F.col("max_shift")
    enough = F.col("exact") | ((F.col("found.n_found") >= F.col("n_words") - F.col("changes")) & compact)
    first = F.when(F.col("exact"), F.col("start.diagonal")).otherwise(F.col("start.around") + F.col("found.first"))
    last = F.when(F.col("exact"), first + F.col("n_words") - 1).otherwise(F.col("start.around") + F.col("found.last"))
    share = F.when(F.col("exact"), 1.0).otherwise(F.col("found.n_found") / F.col("n_words"))
    return merged.where(enough).select(
        "doc_id", "text_key", "label", "exact", first.alias("first"), last.alias("last"), share.alias("share")
    )


def license_labels(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licences of every document, found as phrases and as notices.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of exact phrases; ``labels`` adds those of notices, and ``score`` is
    the largest share of any text found. One row per input row; documents
    without a licence, and NULL texts, have empty labels and score 0.
    """
    spans = license_spans(docs, id_column=id_column, text_column=text_column)
    base = F.when(F.col("exact"), F.col("first"))
    found = spans.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
        F.count(base).alias("n_base"),
        F.min(base).cast("bigint").alias("first_word"),
        F.max(base).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    sizes = docs.select(
        F.col(id_column).alias("doc_id"),
        F.xxhash64(text_column).alias("text_key"),
        F.size(word_array(F.col(text_column))).cast("bigint").alias("n_words"),
    )
    same = sizes["doc_id"].eqNullSafe(found["hit_id"]) & (sizes["text_key"] == found["hit_key"])
    return sizes.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
