"""Benchmark decontamination: short test items found inside long documents.

Each test item is sketched by the smallest hashes of its five-word shingles (a bottom-k MinHash of
the item alone). Items are partitioned by size; a partition knows how many sketch values a document
must hold for containment to be possible, and documents too small for it skip it. This way a
document of any length is tested without a sketch of its own, which would drown a short item.
Candidates are verified by exact shingle containment: shared shingles / shingles of the item.

Letters A to Z count as lower case. An item of one to four words has its whole word sequence as its
only shingle, so only a document of just these words contains it. Null or blank texts contain
nothing and are contained in nothing. Repeated rows and ids are kept and judged one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.words import chunks, shingle_sets, word_hashes

SKETCH = 32
_FILTER_BITS = 20


def _least_hits(size: int, threshold: float, sketch: int, miss: float = 1e-9) -> int:
    """Sketch values that an item of ``size`` shingles or more shares with any document that contains it.

    A sketch of the whole item gives an exact number; otherwise the chance to fall below it is under ``miss``.
    """
    if size <= sketch:
        return max(1, math.ceil(threshold * size - 1e-9))
    chance, k = 0.0, 0
    while (chance := chance + math.comb(sketch, k) * threshold**k * (1 - threshold) ** (sketch - k)) <= miss:
        k += 1
    return max(1, k)


class ItemIndex:
    """Size-partitioned sketches and full shingle sets of one block of test items."""

    def __init__(self, texts: pa.Array, threshold: float, sketch: int = SKETCH):
        self.sets: list[np.ndarray] = []
        for begin, end, data, offsets in chunks(texts):
            tokens, first = shingle_sets(*word_hashes(data, offsets, lower=True))
            self.sets += [tokens[first[i] : first[i + 1]] for i in range(end - begin)]
        self.threshold, self.parts = threshold, []
        sizes = np.array([len(s) for s in self.sets], np.int64)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        # Up to the sketch length a partition holds one size, so that its limit is exact; then sizes double.
        group = np.where(sizes <= sketch, sizes, sketch + np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        for g in np.unique(group[sizes > 0]):
            members = np.flatnonzero(group == g)
            values = np.concatenate([self.sets[i][:sketch] for i in members])
            owners = np.repeat(members, [min(sketch, sizes[i]) for i in members])
            order = np.argsort(values, kind="stable")
            least = int(sizes[members].min())
            self.parts.append((least, _least_hits(least, threshold, sketch), values[order], owners[order]))
            self.seen[values & np.uint64(len(self.seen) - 1)] = True

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """``(row, item, shared shingles)`` of every item contained in a text."""
        for begin, _, data, offsets in chunks(texts):
            tokens, first = shingle_sets(*word_hashes(data, offsets, lower=True))
            hit = np.flatnonzero(self.seen[tokens & np.uint64(len(self.seen) - 1)])
            rows, sizes, values = np.searchsorted(first, hit, "right") - 1, np.diff(first), tokens[hit]
            for least, hits, sketch, owners in self.parts:
                fits = sizes[rows] >= self.threshold * least
                low, high = (np.searchsorted(sketch, values[fits], side) for side in ("left", "right"))
                times = high - low
                at = np.repeat(low - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
                pairs, counts = np.unique(np.repeat(rows[fits], times) * len(self.sets) + owners[at], return_counts=True)
                for pair in pairs[counts >= hits]:
                    row, item = divmod(int(pair), len(self.sets))
                    own = tokens[first[row] : first[row + 1]]
                    place = np.minimum(np.searchsorted(own, self.sets[item]), len(own) - 1)
                    shared = int((own[place] == self.sets[item]).sum())
                    if shared >= self.threshold * len(self.sets[item]):
                        yield begin + row, item, shared


def _blocks(items: DataFrame, text: str, block_bytes: int) -> Iterator[DataFrame]:
    """The items in blocks of about ``block_bytes`` of text, each small enough to send to every task."""
    total = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    for b in range(blocks):
        yield items.filter(F.pmod(F.xxhash64(text), F.lit(blocks)) == b) if blocks > 1 else items


def find_leaks(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text", item_id: str = "item_id",
    item_text: str = "text", threshold: float = 0.75, block_bytes: int = 16 << 20,
) -> DataFrame:
    """One row per document and test item that it contains: ids, item shingles, shared shingles, containment.

    Items go to the tasks in blocks of at most about ``block_bytes``; each block is one scan of the
    documents, with no shuffle. Ids keep their types, and may be null or repeat.
    """
    found = None
    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), StructField("item_id", items.schema[item_id].dataType),
                         StructField("item_shingles", LongType()), StructField("shared_shingles", LongType())])
    for block in _blocks(items.select(item_id, item_text), item_text, block_bytes):
        table = block.toArrow().combine_chunks()
        index = ItemIndex(_whole(table.column(1)), threshold)
        ids = _whole(table.column(0))

        def search(batches, index=index, ids=ids):
            for batch in batches:
                hits = list(index.matches(batch.column(1)))
                rows, own, shared = (list(x) for x in zip(*hits)) if hits else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), ids.take(pa.array(own, pa.int64())),
                     pa.array([len(index.sets[i]) for i in own], pa.int64()), pa.array(shared, pa.int64())],
                    names=schema.names)

        part = docs.select(doc_id, doc_text).mapInArrow(search, schema)
        found = part if found is None else found.unionAll(part)
    return found.withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))


def without_leaks(docs: DataFrame, items: DataFrame, doc_text: str = "text", item_text: str = "text",
                  threshold: float = 0.75, block_bytes: int = 16 << 20) -> DataFrame:
    """The documents that contain no test item, with all their columns; one pass without a shuffle a block."""
    at = docs.columns.index(doc_text)
    for block in _blocks(items.select(item_text), item_text, block_bytes):
        index = ItemIndex(_whole(block.toArrow().column(0)), threshold)

        def keep(batches, index=index):
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for row, _, _ in index.matches(batch.column(at)):
                    clean[row] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
