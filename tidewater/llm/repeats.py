"""Removal of passages that occur earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document. A word is removed if a window that covers it has
the same words as a window that starts earlier: in a document of smaller id, or before it in the same one.
Windows are judged on the input, not on what is left of it.

Every window has an anchor, the smallest hash among its runs of ``ANCHOR`` words, so equal windows have
equal anchors, and neighbouring windows mostly share one. Windows travel to the task of their anchor in
packed runs: the eight bytes of its hash instead of a row. A task first settles repeats among the documents
that it reads, and sends on only the first window of each kind; a passage that a third of all documents
share thus reaches the task of its anchor once per slice of the input, not once per document.

Words are runs of characters other than space and the control characters 9 to 13. Null texts have
none. Null ids come last, rows of one id in the order of a hash of their texts. Rows with the same id and
text are one document, which does not repeat itself by being there twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tidewater.llm.store import free_name, shuffle_width
from tidewater.llm.words import chunks, mix, powers, run_hashes, word_hashes

WINDOW, ANCHOR = 20, 6
_SLICE_BYTES = 4 << 20
_NO_ID = np.iinfo(np.int64).max
_PACKED = "part int, ids binary, tags binary, starts binary, counts binary, hashes binary"
_SPANS = "span_id long, span_tag int, start int, stop int"


def _windows(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start within the row, hash and anchor of every window of a slice."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(np.arange(len(words)) + window <= first[rows + 1]) if len(words) else np.zeros(0, np.int64)
    if not len(at):
        return at, at, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    up, down = powers(len(words) + 1)
    total = np.r_[np.uint64(0), np.cumsum(words * up[:-1], dtype=np.uint64)]
    hashes = mix((total[at + window] - total[at]) * down[at])
    anchors, span = run_hashes(words, ANCHOR), 1
    while span * 2 <= window - ANCHOR + 1:
        anchors, span = np.minimum(anchors[:-span], anchors[span:]), span * 2
    anchors = np.minimum(anchors[at], anchors[at + window - ANCHOR + 1 - span])
    return rows[at], at - first[rows[at]], hashes, anchors


def _later(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows have an equal key at an earlier place, and which are to stand for their key."""
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    least = np.repeat(np.minimum.reduceat(places[order], heads), np.diff(np.r_[heads, len(keys)]))
    later = np.empty(len(keys), bool)
    later[order] = places[order] > least
    return later, ~later


def _places(ids: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Dense ranks of documents by id and tag, in the high half of 64 bits."""
    order = np.lexsort((tags, ids))
    new = np.r_[False, (ids[order][1:] != ids[order][:-1]) | (tags[order][1:] != tags[order][:-1])]
    out = np.empty(len(ids), np.int64)
    out[order] = np.cumsum(new) << 32
    return out


def _runs(*columns: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where a new run begins: another value in a column, or a start that does not follow the last."""
    new = np.r_[True, starts[1:] != starts[:-1] + 1]
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _spans(ids, tags, starts, window) -> pa.RecordBatch:
    """Runs of repeated windows as the word ranges that they cover."""
    order = np.lexsort((starts, tags, ids))
    ids, tags, starts = ids[order], tags[order], starts[order]
    heads = _runs(ids, tags, starts=starts) if len(ids) else np.zeros(0, np.int64)
    lasts = np.r_[heads[1:], len(ids)][: len(heads)] - 1
    return pa.RecordBatch.from_arrays([pa.array(ids[heads]), pa.array(tags[heads]), pa.array(starts[heads].astype(np.int32)),
                                       pa.array((starts[lasts] + window).astype(np.int32))], names=["span_id", "span_tag", "start", "stop"])


def _pack(parts: int, window: int):
    names = [c.split()[0] for c in _PACKED.split(", ")]

    def packed(part, ids, tags, starts, hashes):
        """A record for each part: documents and starts of runs, and the hashes of their windows."""
        order = np.argsort(part, kind="stable")
        part, ids, tags, starts, hashes = (x[order] for x in (part, ids, tags, starts, hashes))
        heads = _runs(part, ids, tags, starts=starts)
        counts = np.diff(np.r_[heads, len(part)]).astype(np.uint32)
        cuts, own = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]), np.searchsorted(heads, np.flatnonzero(np.r_[True, part[1:] != part[:-1]]))
        pieces = [[x[a:b].tobytes() for a, b in zip(own, np.r_[own[1:], len(heads)])]
                  for x in (ids[heads], tags[heads], starts[heads].astype(np.uint32), counts)]
        pieces.append([hashes[a:b].tobytes() for a, b in zip(cuts, np.r_[cuts[1:], len(part)])])
        return pa.RecordBatch.from_arrays([pa.array(part[cuts].astype(np.int32)), *(pa.array(p, pa.binary()) for p in pieces)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            tags = batch.column(1).to_numpy(zero_copy_only=False)
            for begin, end, data, offsets in chunks(batch.column(2), _SLICE_BYTES):
                rows, starts, hashes, anchors = _windows(*word_hashes(data, offsets), window)
                if not len(rows):
                    continue
                own_ids, own_tags = ids[begin:end], tags[begin:end]
                later, first = _later(hashes, _places(own_ids, own_tags)[rows] + starts)
                part = (anchors[first] % np.uint64(parts)).astype(np.int64)
                yield packed(part, own_ids[rows[first]], own_tags[rows[first]], starts[first], hashes[first])
                if later.any():
                    # Settled here: sent on without a hash, to a part chosen by the document.
                    rows, starts = rows[later], starts[later]
                    part = (mix(own_ids[rows].astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
                    heads = _runs(rows, starts=starts)
                    counts = np.diff(np.r_[heads, len(rows)]).astype(np.uint32)
                    rows, starts, part = rows[heads], starts[heads].astype(np.uint32), part[heads]
                    order = np.argsort(part, kind="stable")
                    cuts = np.flatnonzero(np.r_[True, part[order][1:] != part[order][:-1]])
                    slices = [order[a:b] for a, b in zip(cuts, np.r_[cuts[1:], len(order)])]
                    columns = [[x[s].tobytes() for s in slices] for x in (own_ids[rows], own_tags[rows])]
                    columns += [[x[s].tobytes() for s in slices] for x in (starts, counts)] + [[b""] * len(slices)]
                    yield pa.RecordBatch.from_arrays([pa.array(part[order][cuts].astype(np.int32)), *(pa.array(c, pa.binary()) for c in columns)], names=names)

    return pack


def _settle(window: int):
    kinds = [np.int64, np.int32, np.uint32, np.uint32, np.uint64]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list[list[np.ndarray]] = []
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(1, 6))):
                ids, tags, starts, counts, hashes = (np.frombuffer(x, k) for x, k in zip(row, kinds))
                if len(hashes):
                    open_.append([ids, tags, starts, counts, hashes])
                else:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids), pa.array(tags), pa.array(starts.astype(np.int32)), pa.array((starts + counts + (window - 1)).astype(np.int32))],
                        names=["span_id", "span_tag", "start", "stop"])
        if open_:
            ids, tags, starts, counts, hashes = (np.concatenate(x) for x in zip(*open_))
            open_.clear()
            step = np.arange(len(hashes)) - np.repeat(np.cumsum(counts, dtype=np.int64) - counts, counts)
            starts = np.repeat(starts.astype(np.int64), counts) + step
            later, _ = _later(hashes, np.repeat(_places(ids, tags), counts) + starts)
            own = np.repeat(np.arange(len(ids)), counts)[later]
            if later.any():
                yield _spans(ids[own], tags[own], starts[later], window)

    return settle


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Word ranges covered by windows that occur earlier: id, hash of the text, first word and the word after the last."""
    parts = shuffle_width(docs.sparkSession)
    packed = docs.select(F.col(doc_id).cast("long"), F.hash(text), text).mapInArrow(_pack(parts, window), _PACKED)
    return packed.repartitionById(parts, "part").mapInArrow(_settle(window), _SPANS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words in the spans (the last column) from the text (the last but one)."""
    for batch in batches:
        texts, words, removed = [], [], []
        for text, spans in zip(batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
            own = (text or "").encode().split()
            words.append(len(own))
            at, kept = 0, []
            for span in sorted(spans or (), key=lambda s: s["start"]):
                kept += own[at : max(at, span["start"])]
                at = max(at, span["stop"])
            kept += own[at:]
            removed.append(len(own) - len(kept))
            texts.append(b" ".join(kept).decode())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                                         names=[*batch.schema.names[:-2], "kept_text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """All documents with ``kept_text`` in place of the text (kept words joined by a space), ``n_words`` and ``n_removed``."""
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("kept_text", "n_words", "n_removed")])
    key, tag, spans = (free_name(docs, n) for n in ("repeat_id", "repeat_tag", "repeat_spans"))
    found = repeated_spans(docs, doc_id, text, window).groupBy("span_id", "span_tag").agg(F.collect_list(F.struct("start", "stop")).alias(spans))
    keyed = docs.withColumns({key: F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)), tag: F.hash(text)})
    rest = [c for c in docs.columns if c != text]
    joined = keyed.join(found, (keyed[key] == found["span_id"]) & (keyed[tag] == found["span_tag"]), "left").select(*rest, text, spans)
    schema = StructType([docs.schema[c] for c in rest]).add("kept_text", "string").add("n_words", LongType()).add("n_removed", LongType())
    return joined.mapInArrow(_cut, schema)
