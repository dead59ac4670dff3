"""How the tokens of two tokenizers line up, and how often their ids meet across a corpus.

Both tokenizers encode a space and the text. Where tokens of both end at the same byte, the text is cut into groups; a
token of one and a token of the other are linked where their bytes overlap. A pair of ids counts the
documents in which it is linked somewhere.

The first pass over the texts counts the pairs of each task. The distinct pairs get consecutive numbers by a minimal
perfect hash, so the counts of a task become a dense vector, and vectors are summed in a tree. The second pass
aligns the texts again and looks their pairs up; the stored keys verify every hit. A pass takes ``PAIRS`` distinct pairs;
more are split by the first tokenizer's ids, and each part has its own pass.

Neither tokenizer joins letters across a single space between two other characters, so texts are aligned word by
word, and recent words are remembered. Null and empty texts, and texts that the pieces can't give back byte by byte, have no tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.bytepairs import PATTERN, blocks
from tidewater.llm.perfecthash import PerfectHash
from tidewater.llm.store import stored
from tidewater.llm.words import chunks

KNOWN, HELD, PAIRS, SEGMENT = 200_000, 1 << 20, 1 << 22, 1 << 14
NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_WORDS = re.compile(r" (?<=\S )(?=\S)")


@dataclass(frozen=True)
class Tokenizers:
    """A byte-level vocabulary file of byte pairs and a model file of pieces, as bytes, so that tasks need no files."""

    pairs: bytes
    pieces: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> Tokenizers:
        """The English byte-pair and the piece vocabulary of a folder, by default the one that ``TOKENIZER_DIR`` names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, "byte_bpe_50k.json"), "rb") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
            return cls(a.read(), b.read())

    def byte_tokens(self) -> list[bytes]:
        """The bytes of each id of the byte-pair vocabulary. Its ids must follow the order of its merges."""
        model = json.loads(self.pairs)["model"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        tokens = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in model["vocab"].items():
            tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else b""
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        order = [model["vocab"][m] for m in merged]
        if order != sorted(order):
            raise ValueError("the ids of the byte-pair vocabulary do not follow its merges")
        own = set(order) | {i for i, t in enumerate(tokens) if len(t) == 1}
        return [t if i in own else b"" for i, t in enumerate(tokens)]


@dataclass
class PairCounts:
    """Documents of each pair of ids, and the highest count of each first id."""

    places: PerfectHash
    counts: np.ndarray
    highest: np.ndarray


class Vocabulary:
    """Both tokenizers ready for use."""

    def __init__(self, tokenizers: Tokenizers):
        import sentencepiece
        import tiktoken

        tokens = tokenizers.byte_tokens()
        self.first = tiktoken.Encoding("pairs", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens) if t}, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.split = _WORDS.split if not any(re.search("[^▁]▁", p) for p in pieces) else lambda text: [text]
        self.bytes = (tokens, [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.lengths = tuple(np.array([len(t) for t in table], np.int64) for table in self.bytes)
        self.texts = [b"%d%s" % (i, end) for table, ends in zip(self.bytes, ((b",", b"|"), (b",", b";"))) for end in ends for i in range(len(table))]


#: Tasks that run in one process share what they loaded.
_loaded = lru_cache(maxsize=1)(Vocabulary)


class Aligner:
    """Links the tokens of texts, or given the counts of pairs, measures texts; remembers ``KNOWN`` words at most."""

    def __init__(self, tokenizers: Tokenizers, counted: PairCounts | None = None):
        self.vocabulary, self.counted = _loaded(tokenizers), counted
        self.size = len(self.vocabulary.bytes[1])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.strings: list[bytes] = []
        self.numbers, self.failed = np.zeros((0, len(NUMBERS)), np.int64), np.zeros(0, bool)
        self.start, self.links = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _encode(self, words: list[str]) -> tuple[list, list, np.ndarray]:
        """Ids of words with the space in front, for both tokenizers as one array and the number for each word; and which words fail."""
        own, second = self.vocabulary, self.vocabulary.second.encode(words, num_threads=1)
        if words and words[0] and not (words[0][0].isspace() or words[0][-1].isspace()):
            # The tokenizer starts anew at every such word, so all are encoded in one go.
            first = np.array(own.first.encode_ordinary(" " + " ".join(words)), np.int64)
            ends = np.cumsum([len(w.encode()) + 1 for w in words])
            sizes = np.diff(np.searchsorted(np.cumsum(own.lengths[0][first]), np.r_[0, ends], "right"))
        else:
            each = [own.first.encode_ordinary(f" {w}") for w in words]
            first, sizes = np.fromiter(chain.from_iterable(each), np.int64), np.array([len(i) for i in each], np.int64)
        ids, sizes = [first, np.fromiter(chain.from_iterable(second), np.int64)], [sizes, np.array([len(i) for i in second], np.int64)]
        failed = np.zeros(len(words), bool)
        raw = "".join([f" {w}" for w in words]).encode()
        # Byte pairs give every text back; pieces may not.
        piece = own.bytes[1].__getitem__
        if b"".join(map(piece, ids[1].tolist())) != raw:
            ends = np.cumsum(sizes[1]).tolist()
            failed = np.array([b"".join(map(piece, ids[1][j:k].tolist())) != f" {w}".encode() for w, j, k in zip(words, [0, *ends], ends)])
            for k in range(2):
                ids[k] = ids[k][~np.repeat(failed, sizes[k])]
                sizes[k] = np.where(failed, 0, sizes[k])
        return ids, sizes, failed

    def _learn(self, words: list[str]) -> None:
        """Align new words, each with the space in front of it."""
        odd = [w for w in words if not w or w[0].isspace() or w[-1].isspace()]
        if odd and len(odd) < len(words):
            self._learn(odd)
            words = list(set(words).difference(odd))
        (a, b), sizes, failed = self._encode(words)
        ends_a, ends_b = np.cumsum(self.vocabulary.lengths[0][a]), np.cumsum(self.vocabulary.lengths[1][b])
        word_ends = np.r_[0, ends_a][np.cumsum(sizes[0])]
        every = _distinct(np.concatenate([ends_a, ends_b]))
        linked = a[np.searchsorted(ends_a, every)] * self.size + b[np.searchsorted(ends_b, every)]
        n_links = _per_word(every, word_ends)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.failed = np.concatenate([self.failed, failed])
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(n_links)])
        if self.counted is None:
            self.links = np.concatenate([self.links, linked])
            return

        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        n_a = len(self.vocabulary.bytes[0])
        code = np.concatenate([a + n_a * (common[group_a] == ends_a), b + 2 * n_a + self.size * (common[group_b] == ends_b)]) if len(common) else a
        # A token of the second follows those of the first that end in its group: both places are known without sorting.
        place = np.concatenate([np.arange(len(a)) + np.searchsorted(group_b, group_a), np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")])
        ordered = np.empty_like(code)
        ordered[place] = code
        parts = list(map(self.vocabulary.texts.__getitem__, ordered.tolist()))
        stops = np.cumsum(sizes[0] + sizes[1]).tolist()
        self.strings += [b"".join(parts[i:j])[:-1] for i, j in zip([0, *stops], stops)]

        number = self.counted.places.numbers(linked)
        hits = np.flatnonzero(number >= 0)
        best, total = np.zeros(len(linked), np.int64), np.zeros(len(linked), np.int64)
        total[hits] = self.counted.counts[number[hits]]
        best[hits] = total[hits] == self.counted.highest[linked[hits] // self.size]
        last = np.cumsum(n_links)
        sums = [np.diff(np.r_[0, np.r_[0, np.cumsum(v)][last]]) for v in (best, total)]
        self.numbers = np.concatenate([self.numbers, np.stack([*sizes, _per_word(common, word_ends), n_links, *sums], axis=1)])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts by their place in memory, and the row of each. Texts that fail have none."""
        held, rows = [], []
        for row, text in enumerate(texts):
            for n, block in enumerate(blocks(text or "")):
                held.append(self.vocabulary.split(block[1:] if n else block))
                rows.append(row)
        words = list(chain.from_iterable(held))
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > KNOWN and self.known:
            self._forget()
            new = set(words)
        if new:
            self._learn(list(new))
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        row = np.repeat(np.array(rows, np.int64), [len(w) for w in held])
        failed = self.failed[at]
        kept = ~np.isin(row, row[failed]) if failed.any() else slice(None)
        return at[kept], row[kept]

    def pairs(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs that the texts link, and how many of the texts link each."""
        at, row = self.align(texts)
        width = len(self.known) + 1
        row, at = np.divmod(_distinct(row * width + at), width)
        count = self.start[at + 1] - self.start[at]
        last = np.cumsum(count)
        links = self.links[np.arange(last[-1] if len(last) else 0) + np.repeat(self.start[at] - last + count, count)]
        span = len(self.vocabulary.bytes[0]) * self.size
        keys = np.sort(_distinct(np.repeat(row, count) * span + links) % span)
        heads = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[heads], np.diff(np.r_[heads, len(keys)])

    def measure(self, texts: list[str | None]) -> tuple[np.ndarray, list[bytes]]:
        """Per text the ``NUMBERS``, and its groups as ``a1,a2|b1;a3|b2,b3``."""
        at, row = self.align(texts)
        numbers = np.stack([_sums(row, self.numbers[at, k], len(texts)) for k in range(len(NUMBERS))])
        ends = np.searchsorted(row, np.arange(len(texts)), "right").tolist()
        strings = list(map(self.strings.__getitem__, at.tolist()))
        return numbers, [b";".join(strings[i:j]) for i, j in zip([0, *ends], ends)]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Different values from 0 on, ascending."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def _per_word(ends: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
    """How many of the ascending ``ends`` lie within each word."""
    return np.diff(np.searchsorted(ends, np.r_[0, word_ends], "right"))


def _sums(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    total = np.r_[0, np.cumsum(values)]
    return np.diff(total[np.searchsorted(row, np.arange(rows + 1))])


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def linked_pairs(df: DataFrame, tokenizers: Tokenizers, text: str = "text") -> DataFrame:
    """Counts of linked pairs, ``first, second, documents``. A pair may have several rows, which add up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held = Aligner(tokenizers), []

        def rows():
            keys, documents = _merged(held)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys // aligner.size, pa.int32()), pa.array(keys % aligner.size, pa.int32()), pa.array(documents)], names=["first", "second", "documents"])

        for batch in batches:
            for begin, end, _, _ in chunks(batch.column(0)):
                held.append(aligner.pairs(batch.column(0).slice(begin, end - begin).to_pylist()))
                if sum(len(k) for k, _ in held) > 2 * HELD:
                    held = [_merged(held)]
                    if len(held[0][0]) > HELD:
                        yield rows()
                        held = []
        if held:
            yield rows()

    return df.select(text).mapInArrow(count, "first int, second int, documents long")


def _summed(df: DataFrame, places, size: int | None) -> DataFrame:
    """Dense count vectors in segments, summed within each partition: of pairs, given the ``size`` of the second vocabulary, else of such segments."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if size:
                first, second, documents = (c.to_numpy() for c in batch.columns)
                number = places.value.numbers(first.astype(np.int64) * size + second)
                order = np.argsort(number)
                number, documents = number[order], documents[order]
                heads = np.flatnonzero(np.diff(number // SEGMENT, prepend=-1))
                for i, j in zip(heads, [*heads[1:], len(number)]):
                    own = sums.setdefault(int(number[i] // SEGMENT), np.zeros(SEGMENT, np.int64))
                    np.add.at(own, number[i:j] % SEGMENT, documents[i:j])
            else:
                for segment, counts in zip(*(c.to_pylist() for c in batch.columns)):
                    own = sums.setdefault(segment, np.zeros(SEGMENT, np.int64))
                    own += np.frombuffer(counts, np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["segment", "counts"])

    return df.mapInArrow(add, "segment int, counts binary")


def pair_counts(pairs: DataFrame, size: int) -> PairCounts:
    """The counts of a bounded set of pairs by number; ``size`` is that of the second vocabulary."""
    context = pairs.sparkSession.sparkContext
    keys = pairs.select((F.col("first").cast("long") * size + F.col("second")).alias("key")).distinct().toArrow()["key"].to_numpy()
    hashed = PerfectHash(np.sort(keys))
    places = context.broadcast(hashed)
    counts = np.zeros(-(-len(keys) // SEGMENT) * SEGMENT, np.int64)
    for row in _summed(_summed(pairs, places, size).repartition("segment"), places, None).toLocalIterator():
        counts[row.segment * SEGMENT : (row.segment + 1) * SEGMENT] = np.frombuffer(row.counts, np.int64)
    counts = counts[: len(keys)]
    first = hashed.keys // size
    highest = np.zeros(int(first.max()) + 1 if len(first) else 1, np.int64)
    np.maximum.at(highest, first, counts)
    return PairCounts(hashed, counts, highest)


def with_alignment(df: DataFrame, tokenizers: Tokenizers, text: str = "text", most_pairs: int = PAIRS) -> DataFrame:
    """Add to each row its numbers of tokens (``n_a``, ``n_b``), groups and links, and its groups (``alignment``).

    ``n_best`` counts the links whose pair is the most frequent one of its first id, and ``count_sum`` adds up the
    counts of all links. Columns of these names are replaced.
    """
    import sentencepiece

    size = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces).get_piece_size()
    df = df.drop(*NUMBERS, "alignment")
    pairs = stored(linked_pairs(df, tokenizers, text), "linked-pairs")
    partners = pairs.groupBy("first").agg(F.countDistinct("second")).orderBy("first").collect()
    parts, held = [0], 0
    for first, n in partners:
        if held + n > most_pairs and held:
            parts.append(first)
            held = 0
        held += n
    for n, (low, high) in enumerate(zip(parts, [*parts[1:], None])):
        part = pairs.filter(F.col("first") >= low) if high is None else pairs.filter((F.col("first") >= low) & (F.col("first") < high))
        df = _measured(df, tokenizers, text, pair_counts(part, size), n > 0)
        if high is not None:
            df = stored(df, "alignment")
    return df


def _measured(df: DataFrame, tokenizers: Tokenizers, text: str, counted: PairCounts, more: bool) -> DataFrame:
    """Align texts and look their pairs up; with ``more``, only add to the counts of an earlier pass."""
    at, own = df.columns.index(text), len(df.columns)
    schema = df.schema if more else StructType(
        [*df.schema.fields, *StructType.fromDDL(", ".join([*(f"{n} long" for n in NUMBERS), "alignment string"])).fields])
    shared = df.sparkSession.sparkContext.broadcast(counted)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizers, shared.value)
        for batch in batches:
            for begin, end, _, _ in chunks(batch.column(at)):
                rows = batch.slice(begin, end - begin)
                numbers, groups = aligner.measure(rows.column(at).to_pylist())
                columns = rows.columns
                if more:
                    for k in (4, 5):
                        place = own - len(NUMBERS) - 1 + k
                        columns[place] = pa.array(columns[place].to_numpy() + numbers[k])
                else:
                    columns += [*map(pa.array, numbers), pa.array(groups, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(measure, schema)
