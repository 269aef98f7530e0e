"""Encoding many texts with a tokenizer, remembering the ids of the pieces they share.

Texts repeat most of their words, and most tokenizers never join what stands
on either side of a gap between words. Such texts are cut at their gaps and each
distinct piece is encoded once for as long as it stays in use.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain
from typing import Generic, TypeVar

import numpy as np

Value = TypeVar("Value")
PIECE_OVERHEAD = 220  # bytes that a remembered piece takes beside its text and value
GENERATION_BYTES = 96 << 20
_ENCODE_TOGETHER = 300
_TEXTS_TOGETHER = 200
_GAPS = ("\u0120", "\u010a")  # how byte-level vocabularies write a space and a line end
_SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")
# The pattern of tokenizers that look at words, digits and signs alone and drop white space.
WORDS_ONLY = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Where such a tokenizer always cuts: a sign after a letter. Apostrophes are left out, as they may open an ending.
_SIGN_AFTER_LETTER = re.compile(r"(?<=[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff])[!-&(-/:-@\[-`{-~]")


class RecentPieces(Generic[Value]):
    """What ``learn`` says about pieces of text, kept while they are in use.

    Pieces enter a young generation. Once that holds ``max_bytes`` it becomes
    the old one, whose pieces are forgotten unless they are used again before
    the next change. Frequent pieces therefore stay, however many rare ones pass.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable[Value]], max_bytes: int = GENERATION_BYTES):
        self.learn, self.max_bytes = learn, max_bytes
        self.young: dict[str, Value] = {}
        self.old: dict[str, Value] = {}
        self.size = 0

    def including(self, pieces: Iterable[str]) -> dict[str, Value]:
        """A dictionary with all of ``pieces``, valid until the next call."""
        if self.size > self.max_bytes:
            self.old, self.young, self.size = self.young, {}, 0
        absent = set(pieces).difference(self.young)
        again = {p: self.old[p] for p in absent if p in self.old}
        new = list(absent.difference(again))
        for found in (again, dict(zip(new, self.learn(new)))):
            self.young.update(found)
            self.size += sum(map(len, found)) + PIECE_OVERHEAD * len(found)
        return self.young


class TextEncoder:
    """Encodes texts to packed token ids, exactly as the tokenizer encodes each whole text.

    Two kinds of tokenizers are known to treat pieces separately: byte-level
    ones, whose pieces start with the gap before them, and ones that drop white
    space. All others encode every text as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        parts = json.loads(self.tokenizer.to_str())
        normalizer, before = parts.get("normalizer") or {}, parts.get("pre_tokenizer") or {}
        self.keeps_gaps = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not normalizer
        )
        steps = before.get("pretokenizers") or [{}]
        self.drops_gaps = (
            steps[0].get("pattern") == {"Regex": WORDS_ONLY}
            and steps[0].get("invert") is True
            and {n["type"] for n in normalizer.get("normalizers", [])} <= {"NFC", "Replace", "Lowercase"}
        )
        self.lowers = "Lowercase" in {n["type"] for n in normalizer.get("normalizers", [])}
        self.added = [t["content"].lower() for t in parts.get("added_tokens", [])]
        self.separator, self.separator_id = next(
            (
                (t["content"], t["id"])
                for t in parts.get("added_tokens", [])
                if t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"])
            ),
            (None, None),
        )
        vocabulary = self.tokenizer.get_vocab()
        self.opens_piece = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens_piece[[i for token, i in vocabulary.items() if token.startswith(_GAPS)]] = True
        self.pieces = RecentPieces(self._learn)

    def pack(self, ids: list[int] | np.ndarray) -> bytes:
        return np.asarray(ids, f"<u{self.id_bytes}").tobytes()

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [self.pack(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> list[bytes | None]:
        """Ids of pieces; None for those that only a slower cut can tell from their neighbours.

        Pieces are encoded together. Where they keep their gaps, only the first token of each starts with one;
        else a special token stands between them, which nothing is joined with.
        """
        spelled = [self._spelled(p) for p in pieces]
        known: list[bytes | None] = [None if s is None else b"" for s in spelled]
        between = "" if self.keeps_gaps else self.separator
        joinable = [i for i, s in enumerate(spelled) if s and between is not None and (between or " ") not in s[1:]]
        for at in range(0, len(joinable), _ENCODE_TOGETHER):
            group = joinable[at : at + _ENCODE_TOGETHER]
            joined = between.join([spelled[i] for i in group])
            ids = np.asarray(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids)
            packed = self.pack(ids)
            if between:
                starts = [0, *((np.flatnonzero(ids == self.separator_id) + 1) * self.id_bytes).tolist()]
                ends = [*[s - self.id_bytes for s in starts[1:]], len(packed)]
            else:
                starts = (np.flatnonzero(self.opens_piece[ids]) * self.id_bytes).tolist()
                ends = [*starts[1:], len(packed)]
            if len(starts) == len(group):
                for i, start, end in zip(group, starts, ends):
                    known[i] = packed[start:end]
        alone = [i for i, s in enumerate(spelled) if s and not known[i]]
        for i, ids in zip(alone, self._whole([spelled[i] for i in alone])):
            known[i] = ids
        return known

    def _spelled(self, piece: str) -> str | None:
        """The text that a piece stands for."""
        if self.drops_gaps or piece.startswith(" "):
            return piece
        body = piece.removeprefix("\n")
        if not body or body != body.strip():
            return None  # more white space beside the gap, which the tokenizer may take together with it
        return piece if piece.startswith("\n") else " " + piece

    def _in_few_pieces(self, text: str) -> str:
        """A text with the same tokens whose pieces repeat more often: signs stand apart from words, in small letters."""
        small = text.lower()
        if any(token in small for token in self.added):
            return text
        if self.lowers:
            try:
                text.encode("latin-1")  # beyond these characters, case may depend on what stands beside them
                text = small
            except UnicodeEncodeError:
                pass
        return _SIGN_AFTER_LETTER.sub(r" \g<0>", text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of every text."""
        if not (self.keeps_gaps or self.drops_gaps):
            return self._whole(texts)
        return list(chain.from_iterable(self._encode(texts[i : i + _TEXTS_TOGETHER]) for i in range(0, len(texts), _TEXTS_TOGETHER)))

    def _encode(self, texts: list[str]) -> list[bytes]:
        if self.drops_gaps:
            cut = [self._in_few_pieces(t).replace("\n", " ").split(" ") for t in texts]
            ids_of = self.pieces.including(chain.from_iterable(cut)).__getitem__
            return [b"".join(map(ids_of, pieces)) for pieces in cut]
        cut = [t.replace("\n", " \n").split(" ") for t in texts]
        firsts = [pieces.pop(0) for pieces in cut]
        known = self.pieces.including(chain.from_iterable(cut))
        encoded: list[bytes | None] = []
        for first, pieces, ids in zip(firsts, cut, self._whole(firsts)):
            try:
                encoded.append(None if first != first.strip() else ids + b"".join(map(known.__getitem__, pieces)))
            except TypeError:  # a piece without ids of its own
                encoded.append(None)
        wide = [i for i, ids in enumerate(encoded) if ids is None]
        if wide:
            cut = [_SPACE_AFTER_WORD.split(texts[i]) for i in wide]
            firsts = [pieces.pop(0) for pieces in cut]
            cut = [[" " + piece for piece in pieces] for pieces in cut]
            known = self.pieces.including(chain.from_iterable(cut))
            for i, ids, pieces in zip(wide, self._whole(firsts), cut):
                encoded[i] = ids + b"".join(map(known.__getitem__, pieces))
        return encoded


@cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one per Python worker."""
    return TextEncoder(path)
