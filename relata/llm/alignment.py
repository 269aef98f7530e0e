"""Aligning the tokens of two tokenizers, and counting which tokens stand for each other.

A byte-level tokenizer (A) and a SentencePiece model (B) encode the same text.
Both start a new token at a gap between words and at a sign after a letter, so
texts are cut there and every distinct piece is aligned once while it stays in use. Pieces are encoded and
aligned many at a time. The bytes that each token decodes to give its exact edges,
also where a character spreads over several tokens. Where a tokenizer changes the
text, the character offsets of A's tokens and the spans of B's say which piece a
token belongs to, so that only the changed pieces are set apart.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relata.llm.encoding import GENERATION_BYTES, RecentPieces
from relata.session import fresh_dir

PAIRS_PER_BLOCK = 1 << 21
# Before a gap after a word, but not one that ends the text; and before signs that end a word.
_CUT = re.compile(r"(?= )(?<=\S)(?! \Z)|(?=[!-&(-/:-@\[-`{-~]+(?: |\Z))(?<=[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff])")
_WORD = " a"  # any word of one token
_PIECES_TOGETHER = 500
_TEXTS_TOGETHER = 100
_MERGE_AT = 1 << 22


class Aligned(NamedTuple):
    """Groups as text ``a1,a2|b1;a3|b2``, linked pairs packed as 64-bit integers, numbers of tokens and groups."""

    groups: str
    pairs: bytes
    n_a: int
    n_b: int
    n_groups: int


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones are themselves, the others count up from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _Side:
    """The tokens of one tokenizer: their bytes, and their ids as text with the sign that follows inside or after a group."""

    def __init__(self, spelled: dict[int, bytes], after_group: str):
        self.spelled = spelled
        self.sizes = np.zeros(max(spelled) + 1, np.int64)
        self.sizes[list(spelled)] = list(map(len, spelled.values()))
        self.names = np.array([[f"{i}{sign}" for i in range(len(self.sizes))] for sign in (",", after_group)], object)

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.spelled.__getitem__, ids))


class TokenAligner:
    """Aligns whole texts, a space before them, under two tokenizers. Special tokens' strings are plain text."""

    def __init__(self, byte_level_path: str, sentencepiece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=sentencepiece_path)
        alphabet = byte_alphabet()
        self.a_bytes = {i: bytes(alphabet[c] for c in t) for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.b_bytes = {i: self._b_bytes(i) for i in range(self.b.vocab_size())}
        self.a_side, self.b_side = _Side(self.a_bytes, "|"), _Side(self.b_bytes, ";")
        # An aligned piece takes more memory than one with packed ids.
        self.pieces = RecentPieces(self._learn, GENERATION_BYTES // 3)

    def _b_bytes(self, token_id: int) -> bytes:
        piece = self.b.id_to_piece(token_id)
        return bytes.fromhex(piece[3:5]) if self.b.is_byte(token_id) else piece.replace("▁", " ").encode()

    def _align(self, sizes: list[int], a_ids: list[int], b_ids: list[int]) -> list[Aligned]:
        """Aligns the tokens of consecutive pieces of ``sizes`` bytes, at whose ends tokens of both sides end.

        Tokens are linked if they share a byte. A group ends where tokens of both sides end.
        """
        a, b = np.asarray(a_ids), np.asarray(b_ids)
        a_ends, b_ends = self.a_side.sizes[a].cumsum(), self.b_side.sizes[b].cumsum()
        # Between two neighbouring edges lies exactly one linked pair.
        edges = np.union1d(a_ends, b_ends)
        i, j = a_ends.searchsorted(edges), b_ends.searchsorted(edges)
        pairs = (a[i] << 32 | b[j]).astype("<u8").tobytes()
        shared = edges[(a_ends[i] == edges) & (b_ends[j] == edges)]
        a_group, b_group = shared.searchsorted(a_ends), shared.searchsorted(b_ends)
        names = np.concatenate(
            [self.a_side.names[(shared[a_group] == a_ends).astype(int), a], self.b_side.names[(shared[b_group] == b_ends).astype(int), b]]
        )
        names = names[np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")].tolist()
        ends = np.cumsum(sizes)
        cuts = np.stack([e.searchsorted(ends) + 1 for e in (a_ends, b_ends, shared, edges)], axis=1)
        found = []
        a_from = b_from = group_from = pair_from = 0
        for a_to, b_to, group_to, pair_to in cuts.tolist():
            groups = "".join(names[a_from + b_from : a_to + b_to])[:-1]
            found.append(Aligned(groups, pairs[8 * pair_from : 8 * pair_to], a_to - a_from, b_to - b_from, group_to - group_from))
            a_from, b_from, group_from, pair_from = a_to, b_to, group_to, pair_to
        return found

    def _alone(self, spelled: str) -> Aligned | None:
        """None if the tokens do not spell the text. Signs are encoded behind a word, as they stand in texts."""
        word = "" if spelled.startswith(" ") else _WORD
        whole = word + spelled
        a_ids, b_ids = self.a.encode(whole, add_special_tokens=False).ids, self.b.encode(whole[1:])
        if not a_ids or not self.a_side.spell(a_ids) == self.b_side.spell(b_ids) == whole.encode():
            return None
        if word:
            if not self.a_bytes[a_ids[0]] == self.b_bytes[b_ids[0]] == word.encode():
                return None
            a_ids, b_ids = a_ids[1:], b_ids[1:]
        return self._align([len(spelled.encode())], a_ids, b_ids)[0]

    def _spell_pieces(self, joined: str, ends: np.ndarray, a_ids: list[int], b_ids: list[int]) -> bool:
        """Whether the tokens of both sides spell a text, and one ends wherever a piece does."""
        data = joined.encode()
        return all(
            side.spell(ids) == data and np.isin(ends, side.sizes[ids].cumsum()).all()
            for side, ids in ((self.a_side, a_ids), (self.b_side, b_ids))
        )

    def _right_ones(self, group: list[str]) -> tuple[list[str], list[int], list[int]]:
        """The pieces that their own tokens spell on both sides, and these tokens."""
        joined = "".join(group)
        a = self.a.encode(joined, add_special_tokens=False)
        b = self.b.encode(joined[1:], return_type="proto").pieces
        # A's offsets count characters, B's spans bytes, and those without the first space.
        a_cuts = np.searchsorted([first for first, _ in a.offsets], list(accumulate(map(len, group)))).tolist()
        b_cuts = np.searchsorted([p.begin for p in b], [n - 1 for n in accumulate(len(p.encode()) for p in group)]).tolist()
        a_ids, b_ids = a.ids, [p.id for p in b]
        right, a_right, b_right = [], [], []
        for piece, a_from, a_to, b_from, b_to in zip(group, [0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts):
            a_own, b_own = a_ids[a_from:a_to], b_ids[b_from:b_to]
            if self.a_side.spell(a_own) == self.b_side.spell(b_own) == piece.encode():
                right.append(piece)
                a_right += a_own
                b_right += b_own
        return right, a_right, b_right

    def _learn(self, pieces: list[str]) -> list[Aligned | None]:
        found: dict[str, Aligned] = {}
        plain = [p for p in pieces if p.startswith(" ") and p[1:] and p[1:].strip() == p[1:]]
        # Pieces that a tokenizer may change come first, so that they share few groups with others.
        plain.sort(key=lambda p: is_normalized("NFKC", p))
        for at in range(0, len(plain), _PIECES_TOGETHER):
            group = plain[at : at + _PIECES_TOGETHER]
            joined = "".join(group)
            a_ids = self.a.encode_batch_fast([joined], add_special_tokens=False)[0].ids
            b_ids = self.b.encode(joined[1:])
            sizes = [len(p.encode()) for p in group]
            if not self._spell_pieces(joined, np.cumsum(sizes), a_ids, b_ids):
                group, a_ids, b_ids = self._right_ones(group)
                sizes = [len(p.encode()) for p in group]
            if group:
                found.update(zip(group, self._align(sizes, a_ids, b_ids)))
        return [found.get(p) or self._alone(p) for p in pieces]

    def align_texts(self, texts: list[str | None]) -> list[Aligned | None]:
        """One alignment per text; None if it is empty or a tokenizer does not spell it as it is."""
        cut = [_CUT.split(" " + t) if t else [] for t in texts]
        known = self.pieces.including(chain.from_iterable(cut))
        return [self._joined(text, [known[p] for p in pieces]) if text else None for text, pieces in zip(texts, cut)]

    def _joined(self, text: str, parts: list[Aligned | None]) -> Aligned | None:
        if None in parts:
            return self._alone(" " + text)
        groups, pairs, n_a, n_b, n_groups = zip(*parts)
        return Aligned(";".join(groups), b"".join(pairs), sum(n_a), sum(n_b), sum(n_groups))


@cache
def _aligner(byte_level_path: str, sentencepiece_path: str) -> TokenAligner:
    return TokenAligner(byte_level_path, sentencepiece_path)


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each pair is linked in one partition; passes on what it has whenever that grows large."""
    seen, counts = np.zeros(0, "<u8"), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []

    def merge() -> tuple[np.ndarray, np.ndarray]:
        fresh, n = np.unique(np.concatenate([*waiting, np.zeros(0, "<u8")]), return_counts=True)
        pairs, at = np.unique(np.concatenate([seen, fresh]), return_inverse=True)
        return pairs, np.bincount(at, np.concatenate([counts, n]), len(pairs)).astype(np.int64)

    _aligner.cache_clear()  # a reused worker needs the memory of its pieces now
    for batch in batches:
        for packed in batch["pairs"]:
            waiting.append(np.frombuffer(packed, "<u8"))
        if sum(map(len, waiting)) > _MERGE_AT:
            seen, counts = merge()
            waiting = []
            if len(seen) > _MERGE_AT:
                yield pd.DataFrame({"pair": seen.astype(np.int64), "n": counts})
                seen, counts = seen[:0], counts[:0]
    seen, counts = merge()
    yield pd.DataFrame({"pair": seen.astype(np.int64), "n": counts})


def align_tokens(
    docs: DataFrame,
    byte_level_path: str,
    sentencepiece_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest_groups: bool = False,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Aligned documents and the links between the two vocabularies.

    Documents: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of
    ``n_groups`` and ``n_links``, the ``groups`` as text, ``n_best`` links to the
    token of A that B's token is linked with most often in all documents (ties
    included), and ``count_sum``, how often each link's pair occurs in all
    documents, added up. With ``digest_groups``, ``groups`` holds the SHA-256 of
    the text, as the text itself is several times longer than the document.

    Links: ``a_id``, ``b_id``, ``n`` and whether the pair is ``best`` for B's token.

    One row per document row, also if ids are missing or repeated. NULL and
    empty texts, and those that a tokenizer changes, have no tokens, zeros and
    an empty ``groups``. Other columns are left out. Pairs are looked up in
    blocks of about ``pairs_per_block``, each sent to all tasks in turn.
    """
    spark = docs.sparkSession
    out = fresh_dir(spark, "alignment")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(byte_level_path, sentencepiece_path)
        nothing = Aligned("", b"", 0, 0, 0)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_TOGETHER):
                part = batch.iloc[at : at + _TEXTS_TOGETHER]
                rows = pd.DataFrame([r or nothing for r in aligner.align_texts(part["text"].tolist())], columns=Aligned._fields)
                if digest_groups:
                    rows["groups"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in rows["groups"]]
                yield rows.assign(doc_id=part["doc_id"].to_numpy())

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = f"groups string, pairs binary, n_a bigint, n_b bigint, n_groups bigint, doc_id {id_type}"
    texts.mapInPandas(encode, columns).write.option("compression", "zstd").parquet(f"{out}/documents")
    rows = spark.read.parquet(f"{out}/documents").withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})

    counted = rows.select("pairs").mapInPandas(_count_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    b_id = F.col("pair").bitwiseAND((1 << 32) - 1)
    best = F.col("n") == F.max("n").over(Window.partitionBy(b_id))
    counted.withColumn("best", best).write.parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")

    n_blocks = max(1, -(-pairs.count() // pairs_per_block))
    for block in range(n_blocks):
        some = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(n_blocks)) == block).toPandas().sort_values("pair")
        table = spark.sparkContext.broadcast(tuple(some[c].to_numpy() for c in ("pair", "n", "best")))

        @F.pandas_udf("n_best bigint, count_sum bigint")
        def look_up(packed: pd.Series) -> pd.DataFrame:
            _aligner.cache_clear()  # a reused worker needs the memory of its pieces now
            known, n, is_best = table.value
            sums = []
            for data in packed:
                wanted = np.frombuffer(data, np.int64)
                at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
                at = at[known[at] == wanted] if len(known) else at[:0]
                sums.append((int(is_best[at].sum()), int(n[at].sum())))
            return pd.DataFrame(sums, columns=["n_best", "count_sum"])

        found = rows.withColumn("found", look_up("pairs"))
        rows = found.withColumns({c: F.col(c) + F.col(f"found.{c}") for c in ("n_best", "count_sum")}).drop("found")
        if block + 1 < n_blocks:
            rows.write.parquet(f"{out}/after-{block}")
            rows = spark.read.parquet(f"{out}/after-{block}")
    n_links = F.expr("cast(octet_length(pairs) / 8 as bigint)").alias("n_links")
    links = pairs.select(F.shiftright("pair", 32).alias("a_id"), b_id.alias("b_id"), "n", "best")
    return rows.select("doc_id", "n_a", "n_b", "n_groups", n_links, "n_best", "count_sum", "groups"), links
