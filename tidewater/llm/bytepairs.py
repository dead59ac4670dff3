"""Byte-level byte-pair encoding and decoding with a bitmap queue of merge ranks.

A text is split by a pattern into pre-tokens. A pre-token that is in the vocabulary is one token. In any other,
the neighbouring parts whose joined bytes have the lowest rank are merged, leftmost first, until no neighbours can be.

Parts form a linked list over the bytes. Every pair that could be merged is filed in the bucket of its rank, and a
hierarchy of bitmaps, each bit telling whether the word of bits below it has any, leads to the lowest rank filed.
A merge files its new neighbours and leaves the old entries behind; an entry whose position no longer has that
rank is stale and skipped. So a pre-token of n bytes takes about n steps, however long it is. The new pre-tokens
of a batch share one queue, as no pair reaches across their borders.

Token ids are packed as 32-bit little-endian integers, which ``numpy.frombuffer(ids, "<u4")`` reads. Null and empty
texts have no tokens; null ids decode to no bytes. Which characters are letters is up to the Unicode tables
of the ``regex`` library.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from tidewater.llm.words import chunks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK, GROUP, KNOWN = 1 << 16, 1 << 20, 400_000
_BITS = 64
#: The pattern always starts a pre-token at a single space between two other characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base-64 rank lines, by default the English one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Positions filed by rank, taken out one rank at a time, the lowest first."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, array] = {}
        self.levels = []
        while not self.levels or ranks > 1:
            ranks = -(-ranks // _BITS)
            self.levels.append([0] * ranks)

    def add(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(position)
            return
        self.put(rank, array("i", (position,)))

    def put(self, rank: int, positions: array) -> None:
        """File positions under a rank that has none."""
        self.buckets[rank] = positions
        for level in self.levels:
            word, bit = divmod(rank, _BITS)
            filled = level[word]
            level[word] = filled | 1 << bit
            if filled:
                break
            rank = word

    def take(self) -> tuple[int, list[int]] | None:
        """The lowest rank and its positions, the leftmost last; they leave the queue."""
        if not self.buckets:
            return None
        word = 0
        for level in reversed(self.levels):
            bits = level[word]
            word = word * _BITS + (bits & -bits).bit_length() - 1
        rank = word
        for level in self.levels:
            word, bit = divmod(word, _BITS)
            level[word] &= ~(1 << bit)
            if level[word]:
                break
        return rank, sorted(self.buckets.pop(rank), reverse=True)


class BytePairs:
    """Encoder of one vocabulary. Remembers the tokens of recent pre-tokens, ``KNOWN`` at most."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex

        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.longest = max(map(len, ranks))
        self.size = max(ranks.values()) + 1
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        self.double = np.full(1 << 16, -1, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.double[token[0] << 8 | token[1]] = rank
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces in one array, and how many each piece has."""
        data = b"".join(pieces)
        size, ends = len(data), np.cumsum([len(p) for p in pieces], dtype=np.int64)
        raw = np.frombuffer(data, np.uint8)
        own = array("i", self.single[raw].tobytes())
        after, before = array("i", range(1, size + 1)), array("i", range(-1, size - 1))
        border = bytearray(size + 1)
        for end in ends.tolist():
            border[end] = 1
        border[0] = 1
        first = np.full(size, -1, np.int32)
        first[:-1] = self.double[raw[:-1].astype(np.int32) << 8 | raw[1:]]
        first[ends - 1] = -1
        pair = array("i", first.tobytes())
        queue = RankQueue(self.size)
        order = np.argsort(first, kind="stable")[np.count_nonzero(first < 0) :].astype(np.int32)
        heads = np.flatnonzero(np.diff(first[order], prepend=-1))
        for begin, end in zip(heads.tolist(), [*heads[1:].tolist(), len(order)]):
            queue.put(int(first[order[begin]]), array("i", order[begin:end].tobytes()))
        rank_of, longest, add = self.ranks.get, self.longest, queue.add
        while found := queue.take():
            rank, places = found
            while places:
                left = places.pop()
                if pair[left] != rank:
                    continue
                right = after[left]
                end = after[right]
                own[left], own[right], pair[right], after[left] = rank, -1, -1, end
                lowest, new = rank, -1
                if not border[end]:
                    before[end] = left
                    stop = after[end]
                    if stop - left <= longest and (new := rank_of(data[left:stop], -1)) >= 0:
                        add(new, left)
                        lowest = new if new < lowest else lowest
                pair[left] = new
                if not border[left]:
                    left = before[left]
                    new = rank_of(data[left:end], -1) if end - left <= longest else -1
                    pair[left] = new
                    if new >= 0:
                        add(new, left)
                        lowest = new if new < lowest else lowest
                if lowest < rank and places:
                    queue.put(rank, array("i", places))
                    break
        own = np.frombuffer(own, np.int32)
        kept = own >= 0
        return own[kept], np.diff(np.r_[0, np.cumsum(kept)[ends - 1]]) if size else np.zeros(0, np.int64)

    def _learn(self, pieces: set[str]) -> None:
        """Remember the tokens of pre-tokens."""
        whole, rest = [], []
        for piece in pieces:
            rank = self.ranks.get(piece.encode())
            if rank is None:
                rest.append(piece)
            else:
                whole.append((piece, rank))
        ids, counts = self.merge([p.encode() for p in rest])
        last = self.first[-1]
        for piece in (*(p for p, _ in whole), *rest):
            self.known[piece] = len(self.known)
        self.ids = np.concatenate([self.ids, np.array([r for _, r in whole], np.int32), ids])
        self.first = np.concatenate([self.first, last + np.cumsum(np.r_[np.ones(len(whole), np.int64), counts])])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the new pre-tokens of all are merged together."""
        out: list[list[np.ndarray]] = [[] for _ in texts]
        held, rows, size = [], [], 0
        for row, text in enumerate(texts):
            for block in blocks(text):
                held.append(self.split(block))
                rows.append(row)
                size += len(block)
                if size >= GROUP:
                    self._look_up(held, rows, out)
                    held, rows, size = [], [], 0
        self._look_up(held, rows, out)
        return [ids[0] if len(ids) == 1 else np.concatenate([np.zeros(0, np.int32), *ids]) for ids in out]

    def _look_up(self, held: list[list[str]], rows: list[int], out: list[list[np.ndarray]]) -> None:
        """Add the tokens of each list of pre-tokens to the text of its row."""
        pieces = list(chain.from_iterable(held))
        if not pieces:
            return
        new = set(pieces).difference(self.known)
        if len(self.known) + len(new) > KNOWN:
            self._forget()
            new = set(pieces)
        if new:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        start, count = self.first[at], self.first[at + 1] - self.first[at]
        last = np.cumsum(count)
        ids = self.ids[np.arange(last[-1]) + np.repeat(start - last + count, count)]
        ends = last[np.cumsum([len(p) for p in held]) - 1].tolist()
        for row, begin, end in zip(rows, [0, *ends], ends):
            out[row].append(ids[begin:end])


def token_table(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of every token, by id."""
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def blocks(text: str) -> Iterator[str]:
    """The text in pieces of about ``BLOCK`` characters that are encoded as they are within the whole."""
    start = 0
    while len(text) - start > BLOCK and (cut := _CUT.search(text, start + BLOCK)):
        yield text[start : cut.start()]
        start = cut.start()
    if start < len(text):
        yield text[start:]


def with_token_ids(df: DataFrame, ranks: dict[bytes, int], text: str = "text", token_ids: str = "token_ids") -> DataFrame:
    """Add the packed token ids of each whole text, in place of a column of that name."""
    df = df.drop(token_ids)
    at = df.columns.index(text)
    schema = StructType([*df.schema.fields, StructField(token_ids, BinaryType())])

    def encode(batches):
        pairs = BytePairs(ranks)
        for batch in batches:
            for begin, end, _, _ in chunks(batch.column(at)):
                rows = batch.slice(begin, end - begin)
                ids = pairs.encode([t or "" for t in rows.column(at).to_pylist()])
                packed = pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, packed], names=schema.names)

    return df.mapInArrow(encode, schema)


def with_decoded(df: DataFrame, ranks: dict[bytes, int], token_ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for, in place of a column of that name."""
    df = df.drop(decoded)
    at = df.columns.index(token_ids)
    schema = StructType([*df.schema.fields, StructField(decoded, BinaryType())])

    def decode(batches):
        token = token_table(ranks).__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=schema.names)

    return df.mapInArrow(decode, schema)
