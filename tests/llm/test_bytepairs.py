"""Byte-pair encoding against the tokenizer library, and decoding as an exact round trip, on made-up texts."""

import random

import numpy as np
import pytest
import tiktoken

from tidewater.llm.bytepairs import BytePairs, PATTERN, RankQueue, read_ranks, with_decoded, with_token_ids


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [None, "", " ", "\n \t\n", "it's we'll I'D", "<|endoftext|>", "\x00\x1f\x7f", "é́👩‍👩‍👧 日本語のテキスト", "a" * 5000, "ab " * 40_000]
    for letters in ("a", "ab", "the an", "aàé中文 \n'sll12", " \n　", "=-", "etaoinshrdlu"):
        texts += ["".join(rng.choices(letters, k=n)) for n in (1, 2, 3, 50, 3000, 70_000)]
    return texts + texts[:3]


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, ranks):
    library = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string").selectExpr("*", "'x' AS token_ids", "'y' AS decoded")
    rows = with_decoded(with_token_ids(docs.repartition(3), ranks), ranks).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_memory_of_pre_tokens_is_bounded(ranks, monkeypatch):
    monkeypatch.setattr("tidewater.llm.bytepairs.KNOWN", 5)
    monkeypatch.setattr("tidewater.llm.bytepairs.GROUP", 40)
    monkeypatch.setattr("tidewater.llm.bytepairs.BLOCK", 10)
    texts = [f"unheardof{i} words qqq{i % 3} again and again" for i in range(50)]
    library = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert [ids.tolist() for ids in BytePairs(ranks).encode(texts)] == library.encode_ordinary_batch(texts)


def test_merges_that_make_lower_ranks_come_first():
    # A made-up vocabulary in which "ab" + "c" outranks merges that were already waiting.
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 300, b"abc": 260, b"bcd": 270, b"xab": 261, b"aba": 259}
    library = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdx", k=40)) for _ in range(300)]
    assert [ids.tolist() for ids in BytePairs(ranks).encode(texts)] == library.encode_ordinary_batch(texts)


def test_queue_gives_lowest_rank_first():
    queue, rng = RankQueue(50_000), random.Random(1)
    filed = [(rng.randrange(50_000), i) for i in range(2000)]
    for rank, position in filed:
        queue.add(rank, position)
    taken = []
    while found := queue.take():
        taken += [(found[0], position) for position in reversed(found[1])]
    assert taken == sorted(filed)


def test_empty_table(spark, ranks):
    empty = spark.createDataFrame([], "text string")
    assert with_decoded(with_token_ids(empty, ranks), ranks).count() == 0
