import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from relata.llm.encoding import RecentPieces, TextEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
# Odd pieces of text, made up to meet every kind of gap, mark and special token.
PARTS = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "\x1c", "　", "it's", "Wort", "été", "İ", "12", "!?", "<|endoftext|>", "日本", "'", "a", "́"]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(file):
    rng = random.Random(6)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(6000)]
    encoder = TextEncoder(os.path.join(FOLDER, file))
    assert encoder.keeps_gaps or encoder.drops_gaps
    want = [e.ids for e in Tokenizer.from_file(os.path.join(FOLDER, file)).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u2").tolist() for b in encoder.encode(texts)] == want


def test_frequent_pieces_stay_and_memory_is_bounded():
    learned = []
    pieces = RecentPieces(lambda new: [learned.append(p) or p.upper() for p in new], max_bytes=50_000)
    for i in range(3000):
        known = pieces.including(["often", f"rare {i}"])
        assert known["often"] == "OFTEN" and known[f"rare {i}"] == f"RARE {i}"
        assert len(pieces.young) + len(pieces.old) < 600
    assert learned.count("often") == 1


def test_words_are_encoded_once_whatever_their_case_and_signs():
    encoder = TextEncoder(os.path.join(FOLDER, "word_bpe_49k.json"))
    # Made-up texts: the last two hold a special token's string and letters whose case depends on others.
    texts = ["Über über, ÜBER! über...", "it's IT'S, it,'s a.b", "Über,<|ENDOFTEXT|>, a<|endoftext|>.", "ΟΔΟΣ, J\u030c, İ."]
    encoder.encode(texts[:1])
    assert set(encoder.pieces.young) == {"über", ",", "!", "..."}
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u2").tolist() for b in encoder.encode(texts)] == want
