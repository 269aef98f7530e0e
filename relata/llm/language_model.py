"""Scoring documents with a Katz back-off model of word n-grams learned from part of them.

A word seen after its history has the Good-Turing discounted share of the
history's count. What discounting frees is spread over all words not seen after
that history, in proportion to their probability after the history without its
first word, and so on down to their discounted share of all words. The
probabilities after any history therefore add up to exactly one. What
discounting the single words frees belongs to words never seen at all, taken as
one.

Most n-grams occur once, so their table is about as large as the text. It is
kept in partitions by ranges of hashes and never gathered:

1. Documents are dealt into blocks. Each block lists its distinct n-grams of
   every order with their counts, sorted by hash and cut where the partitions
   end. It sends no row for a partition it has nothing for, so there are never
   more rows than n-grams, however many blocks and partitions there are.
2. Each partition adds up the counts of its n-grams over all blocks and answers
   every block with the totals, in the order in which it asked.
3. Each block scores its documents. For every n-gram it was the first to list,
   it adds the n-gram to the sums that make up its history's back-off weight.
4. Back-off weights are stored as a table of their own and joined to the places
   where an n-gram was not seen. These are only in documents not learned from.

A saved model holds the counts of step 2 and the weights of step 4 as tables
and scores other documents in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.session import fresh_dir

BLOCK_CHARS = 8_000_000
LARGEST_DISCOUNTED = 5  # counts above it lose as much as it does
_END = np.uint64(xxhash.xxh64_intdigest(b"\n"))
_ODD_1, _ODD_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_GRAM_BITS = np.uint64(~0xFF & (1 << 64) - 1)  # 56 bits tell n-grams apart and take a byte less to send
_ASKED = "block bigint, order int, part int, keys binary, counts binary"
_ANSWERS = "block bigint, order int, part int, totals binary, sizes array<bigint>"
_COUNTS = "order int, part int, parts int, keys binary, counts binary, sizes array<bigint>"
_OUTCOME = (
    "kind string, row_id bigint, doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double, history bigint, n bigint, kept double, seen_share double"
)


def _packed(values: np.ndarray) -> bytes:
    """Unsigned 64-bit integers byte by byte, all lowest bytes first, so that the many zero bytes compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


class _Block:
    """The n-grams of a block's texts as hashes, one end mark after each text.

    ``grams[k]`` are those of k + 1 words, one for each word that ends them, and
    ``histories[k]`` the words before it. A start mark stands for what would lie before the text.
    """

    def __init__(self, texts: Iterable[bytes | None], order: int):
        digest = xxhash.xxh64_intdigest
        texts = [np.fromiter(map(digest, [*(t or b"").lower().split(), b"\n"]), np.uint64) for t in texts]
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        words = np.concatenate(texts)
        self.grams, self.histories = [words], [None]
        for n in range(2, order + 1):
            histories = self.before(self.grams[-1], np.uint64(digest(b"\n" * n)))
            grams = histories * _ODD_1 + words
            self.histories.append(histories)
            self.grams.append((grams ^ (grams >> np.uint64(32))) * _ODD_2 & _GRAM_BITS)

    def before(self, values: np.ndarray, at_start: int | np.uint64) -> np.ndarray:
        """For each word the value of the one before it in its text."""
        moved = np.roll(values, 1)
        moved[self.starts] = at_start
        return moved

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


def _ask(order: int, partitions: int):
    """Step 1 for one block: its distinct n-grams of every order, a row per partition."""

    def ask(docs: pd.DataFrame) -> pd.DataFrame:
        block = _Block(docs["text"], order)
        learned = np.repeat(~docs["held_out"].to_numpy(bool), block.lengths)
        rows = []
        for n, keys in enumerate(block.grams, 1):
            keys, which = np.unique(keys, return_inverse=True)
            counts = np.bincount(which, learned, len(keys)).astype(np.uint64)
            part = (keys >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)
            edges = np.flatnonzero(np.diff(part, prepend=np.uint64(partitions), append=np.uint64(partitions)))
            for a, b in zip(edges, edges[1:]):
                steps = np.diff(keys[a:b], prepend=np.uint64(0))
                rows.append((docs["block"].iloc[0], n, int(part[a]), _packed(steps), _packed(counts[a:b])))
        return pd.DataFrame(rows, columns=["block", "order", "part", "keys", "counts"])

    return ask


def _added_up(asked: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of one partition: each row's keys, then for all distinct keys their hash, first place, places and total count."""
    keys = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in asked["keys"]]
    distinct, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(which, np.concatenate([_unpacked(c) for c in asked["counts"]]), len(first)).astype(np.uint64)
    return keys, distinct, first, which, totals


def _sizes(totals: np.ndarray) -> list[int]:
    """How many keys have the counts 1, 2, ..., how many have any, and the sum of all."""
    by_count = [int(np.count_nonzero(totals == r)) for r in range(1, LARGEST_DISCOUNTED + 2)]
    return [*by_count, int(np.count_nonzero(totals)), int(totals.sum())]


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Step 2 for one partition: per block, twice each key's total plus 1 for the block that lists it first.

    One more row, without a block, has the partition's sizes.
    """
    asked = asked.sort_values("block")
    keys, _, first, which, totals = _added_up(asked)
    answers = totals[which] * np.uint64(2)
    answers[first] += np.uint64(1)
    order, part = int(asked["order"].iloc[0]), int(asked["part"].iloc[0])
    rows = [
        (block, order, part, _packed(own), None)
        for block, own in zip(asked["block"], np.split(answers, np.cumsum([len(k) for k in keys])[:-1]))
    ]
    rows.append((None, order, part, None, _sizes(totals)))
    return pd.DataFrame(rows, columns=["block", "order", "part", "totals", "sizes"])


def _counted(partitions: int):
    """One partition of the table of counts: the hashes of its n-grams learned from, and how often each occurs."""

    def counted(asked: pd.DataFrame) -> pd.DataFrame:
        _, distinct, _, _, totals = _added_up(asked)
        steps = np.diff(distinct[totals > 0], prepend=np.uint64(0))
        row = (asked["order"].iloc[0], asked["part"].iloc[0], partitions, _packed(steps), _packed(totals[totals > 0]), _sizes(totals))
        return pd.DataFrame([row], columns=["order", "part", "parts", "keys", "counts", "sizes"])

    return counted


def _look_up(asked: pd.DataFrame, saved: pd.DataFrame) -> pd.DataFrame:
    """Step 2 from a partition of a saved table of counts."""
    known, counts = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    if len(saved):
        known, counts = np.cumsum(_unpacked(saved["keys"].iloc[0]), dtype=np.uint64), _unpacked(saved["counts"].iloc[0])
    rows = []
    for block, order, part, steps in zip(asked["block"], asked["order"], asked["part"], asked["keys"]):
        keys = np.cumsum(_unpacked(steps), dtype=np.uint64)
        totals = np.zeros(len(keys), np.uint64)
        _, own, stored = np.intersect1d(keys, known, assume_unique=True, return_indices=True)
        totals[own] = counts[stored] * np.uint64(2)
        rows.append((block, order, part, _packed(totals), None))
    return pd.DataFrame(rows, columns=["block", "order", "part", "totals", "sizes"])


class Discounts:
    """Good-Turing discounts from how many keys were seen 1, 2, ... times, any number of times, and their total count."""

    def __init__(self, sizes: Iterable[int]):
        *by_count, self.distinct, self.total = (int(n) for n in sizes)
        top = LARGEST_DISCOUNTED
        self.kept = np.zeros(top + 1)
        for r in range(1, top + 1):
            seen, next_seen = by_count[r - 1 : r + 1]
            turing = (r + 1) * next_seen / seen if seen else 0
            self.kept[r] = turing if 0 < turing < r else r - 0.5
        self.lost_above = top - self.kept[top]
        rare = range(1, top + 1)
        frequent = self.distinct - sum(by_count[:top])
        self.freed = sum((r - self.kept[r]) * by_count[r - 1] for r in rare) + frequent * self.lost_above

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        counts = counts.astype(np.int64)
        return np.where(
            counts > LARGEST_DISCOUNTED, counts - self.lost_above, self.kept[np.minimum(counts, LARGEST_DISCOUNTED)]
        )


def _score(id_type: str, order: int):
    """Step 3 for one block: a row per document, history that it adds to, and history of an unseen n-gram in a document."""
    columns = [c.split()[0] for c in _OUTCOME.format(id_type=id_type).split(", ")]

    def score(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if docs.empty:
            return pd.DataFrame(columns=columns)
        block = _Block(docs["text"], order)
        row_ids = (int(docs["block"].iloc[0]) << 32) + np.arange(len(docs))
        all_sizes = np.array_split(answers["all_sizes"].iloc[0], order)
        totals = {
            n: np.concatenate([_unpacked(t) for t in own.sort_values("part")["totals"]])
            for n, own in answers.groupby("order")
        }
        words = Discounts(all_sizes[0])
        distinct_words, which = np.unique(block.grams[0], return_inverse=True)
        count = word_count = (totals[1] >> np.uint64(1)).astype(np.int64)[which]
        share = np.where(count > 0, words.discounted(count), words.freed) / max(words.total, 1)
        if not words.total:
            share[:] = 1.0
        texts_learned = int(totals[1][np.searchsorted(distinct_words, _END)]) >> 1
        base = np.log10((count + 1) / (words.total + words.distinct + 1))

        # From here on, ``share`` is each word's probability after the longest history it was seen with,
        # before any back-off weight.
        added, places = [], []
        for n in range(2, order + 1):
            histories, history_count = block.histories[n - 1], block.before(count, texts_learned)
            _, first, which = np.unique(block.grams[n - 1], return_index=True, return_inverse=True)
            gram_count = (totals[n] >> np.uint64(1)).astype(np.int64)
            kept = Discounts(all_sizes[n - 1]).discounted(gram_count)
            own = first[((totals[n] & np.uint64(1)) > 0) & (gram_count > 0)]
            distinct, at, of = np.unique(histories[own], return_index=True, return_inverse=True)
            added.append(
                pd.DataFrame(
                    {
                        "kind": "history",
                        "history": distinct.view(np.int64),
                        "n": history_count[own][at],
                        "kept": np.bincount(of, kept[which[own]], len(distinct)),
                        "seen_share": np.bincount(of, share[own], len(distinct)),
                    }
                )
            )
            count = gram_count[which]
            unseen = (count == 0) & (history_count > 0)
            places.append(
                pd.DataFrame({"row_id": np.repeat(row_ids, block.lengths)[unseen], "history": histories[unseen].view(np.int64)})
            )
            share = np.where(count > 0, kept[which] / np.maximum(history_count, 1), share)
        scored = pd.DataFrame(
            {
                "kind": "document",
                "row_id": row_ids,
                "doc_id": docs["doc_id"].to_numpy(),
                "held_out": docs["held_out"].to_numpy(),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat((word_count > 0).astype(np.int64), block.starts),
                "train_tokens": words.total,
                "base_score": np.add.reduceat(base, block.starts),
                "score": np.add.reduceat(np.log10(share), block.starts),
            }
        )
        unseen = [p.groupby(["row_id", "history"]).size().rename("n").reset_index().assign(kind="unseen") for p in places]
        return pd.concat([part for part in (scored, *added, *unseen) if len(part)]).reindex(columns=columns)

    return score


def _in_blocks(docs: DataFrame, held_out: Column, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    texts = docs.select(F.col(id_column).alias("doc_id"), held_out.alias("held_out"), F.col(text_column).cast("binary").alias("text"))
    size = docs.agg(F.sum(F.length(text_column))).first()[0] or 0
    n_blocks = math.ceil(size / BLOCK_CHARS) + 1
    return texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))), n_blocks


def _outcome(blocks: DataFrame, answers: DataFrame, sizes: DataFrame, order: int, out: str) -> DataFrame:
    """Step 3 for all blocks, stored below ``out``; ``sizes`` has those of every partition by order."""
    every = [(n, i) for n in range(1, order + 1) for i in range(LARGEST_DISCOUNTED + 3)]
    all_sizes = sizes.agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("order") == n, F.col("sizes")[i])), F.lit(0)) for n, i in every]).alias("all_sizes")
    )
    schema = _OUTCOME.format(id_type=blocks.schema["doc_id"].dataType.simpleString())
    answers = answers.drop("sizes").join(F.broadcast(all_sizes))  # a single row
    outcome = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _score(blocks.schema["doc_id"].dataType.simpleString(), order), schema
    )
    outcome.write.partitionBy("kind").option("compression", "zstd").parquet(f"{out}/scores")
    return blocks.sparkSession.read.schema(schema).parquet(f"{out}/scores")


def _with_weights(outcome: DataFrame, weights: DataFrame) -> DataFrame:
    """Step 4: the documents' scores, back-off weights included."""
    backed_off = (
        outcome.where("kind = 'unseen'")
        .select("row_id", "history", "n")
        .join(weights, "history")
        .groupBy("row_id")
        .agg(F.sum(F.col("n") * F.col("weight")).alias("backed_off"))
    )
    scored = outcome.where("kind = 'document'").join(backed_off, "row_id", "left")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score",
        (F.col("score") + F.coalesce("backed_off", F.lit(0.0))).alias("score"),
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: int = 2,
    save_to: str | None = None,
) -> DataFrame:
    """The model's log10 probability of every document, learned from those where ``held_out`` is false.

    ``order`` is the number of words in the longest n-grams, at least 2. With
    ``save_to``, a new folder, the model is kept there for ``score_with_model``.

    Words are separated by ASCII white space, A to Z count as a to z, and an
    end mark after the last word is a token too. Columns: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in learning),
    ``train_tokens``, ``base_score`` (words alone, counts plus one) and
    ``score``. One row per input row; NULL and blank texts are an end mark
    alone. With nothing to learn from all scores are 0. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    blocks, n_blocks = _in_blocks(docs, held_out, id_column, text_column)
    asked = blocks.groupBy("block").applyInPandas(_ask(order, n_blocks), _ASKED)
    answers = asked.groupBy("order", "part").applyInPandas(_answer, _ANSWERS)
    out = fresh_dir(spark, "language-model")
    outcome = _outcome(blocks, answers.where("block is not null"), answers.where("block is null"), order, out)

    left_over = (1 - F.sum("kept") / F.max("n")) / (1 - F.sum("seen_share"))
    weights_path = f"{save_to or out}/weights"
    outcome.where("kind = 'history'").groupBy("history").agg(F.log10(left_over).alias("weight")).write.parquet(weights_path)
    if save_to:
        counts = asked.groupBy("order", "part").applyInPandas(_counted(n_blocks), _COUNTS)
        counts.write.partitionBy("order").option("compression", "zstd").parquet(f"{save_to}/counts")
    return _with_weights(outcome, spark.read.parquet(weights_path))


def score_with_model(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores documents by a model that ``score_documents`` saved in the folder ``model``.

    The result is as there, with every document held out.
    """
    spark = docs.sparkSession
    counts = spark.read.schema(_COUNTS).parquet(f"{model}/counts")
    about = counts.agg(F.max("order"), F.max("parts")).first()
    order, partitions = about[0] or 2, about[1] or 1
    blocks, _ = _in_blocks(docs, F.lit(True), id_column, text_column)
    asked = blocks.groupBy("block").applyInPandas(_ask(order, partitions), _ASKED)
    answers = asked.groupBy("order", "part").cogroup(counts.groupBy("order", "part")).applyInPandas(_look_up, _ANSWERS)
    outcome = _outcome(blocks, answers, counts, order, fresh_dir(spark, "language-model"))
    return _with_weights(outcome, spark.read.parquet(f"{model}/weights"))
