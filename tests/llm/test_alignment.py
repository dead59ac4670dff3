"""Token alignment against a token-by-token version, on made-up texts."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm import brute
from tidewater.llm import alignment
from tidewater.llm.perfecthash import PerfectHash


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    words = ["the", "The", "don't", "naïve", "日本語のテキスト", "12345", "x=y;", "👩‍👩‍👧", "extraordinary", "\n\n", "\t", "", "<s>", "<0x0A>", "<|endoftext|>", "\x00"]
    texts = ["".join(w + rng.choice([" ", " ", "  ", ""]) for w in rng.choices(words, k=rng.randrange(1, 40))) for _ in range(60)]
    return [None, "", " ", "a", "a piece mark ▁ inside", *texts, *texts[:5], "long words and texts " * 15_000, "q" * 30_000]


@pytest.fixture(scope="module")
def expected():
    folder = os.environ["TOKENIZER_DIR"]
    pairs = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pairs.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = {c: b for b, c in _byte_letters()}
    bytes_a = lambda i: bytes(letters[c] for c in pairs.id_to_token(i))
    bytes_b = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    return brute.alignments(made_up_texts(), lambda t: pairs.encode(t, add_special_tokens=False).ids, bytes_a, pieces.encode, bytes_b)


def _byte_letters():
    """The letter that byte-level vocabularies write for each byte: printable ones as they are, the others from 256 on."""
    new = 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            yield b, chr(b)
        else:
            yield b, chr(new)
            new += 1


@pytest.mark.parametrize("small", [False, True])
def test_alignment_matches_token_by_token(spark, expected, monkeypatch, small):
    if small:
        for name, value in (("KNOWN", 20), ("HELD", 10), ("SEGMENT", 8)):
            monkeypatch.setattr(alignment, name, value)
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string").selectExpr("*", "'x' AS n_a", "'y' AS alignment", "'z' AS first")
    found = alignment.with_alignment(docs.repartition(3), alignment.Tokenizers.read(), most_pairs=600 if small else alignment.PAIRS)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(expected)
    for i, want in enumerate(expected):
        assert tuple(rows[i][n] for n in (*alignment.NUMBERS, "alignment")) == want, made_up_texts()[i]


def test_empty_table(spark):
    assert alignment.with_alignment(spark.createDataFrame([], "text string"), alignment.Tokenizers.read()).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_numbers_each_key_once(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 62, n))
    hashed = PerfectHash(keys)
    assert sorted(hashed.numbers(keys).tolist()) == list(range(len(keys)))
    others = np.setdiff1d(np.arange(1000), keys)
    assert (hashed.numbers(others) == -1).all()
