"""Words and word hashes of whole Arrow batches, computed with numpy on the UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13; these bytes never
occur inside a multi-byte character, so the split is the same on code points. Hashing a batch
costs a few vector operations a byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES, CHUNK_ROWS = 1 << 20, 1 << 16
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_A
    h = (h ^ (h >> np.uint64(27))) * _MIX_B
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        _POWERS["up"], _POWERS["down"] = _powers(size, _BASE), _powers(size, pow(_BASE, -1, 1 << 64))
    return _POWERS["up"][:n], _POWERS["down"][:n]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices ``(first row, last row, bytes, row offsets)`` of about ``limit`` bytes, whole rows each.

    Null texts count as empty. A single text longer than ``limit`` is a slice of its own.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = min(max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1), row + CHUNK_ROWS)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a slice start and end, and for each row the number of words before it.

    ``space`` tells for each byte whether it separates words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~space[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = solid[heads]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | begins[1:]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """What ``range_hashes`` needs to hash any range of ``data``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(len(data) + 1)[0][:-1], out=total[1:])
    return total


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges from ``start`` to ``end``."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a slice, and for each row the number of words before it.

    With ``lower``, the letters A to Z count as a to z.
    """
    start, end, first = word_spans(data, offsets)
    return range_hashes(prefix_sums(_LOWER[data] if lower else data), start, end), first


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words, one for each start (also across rows)."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + words[k : k + len(out)]
    return mix(out)


def shingle_sets(words: np.ndarray, first: np.ndarray, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of each row, ascending within the row, and the offsets of the rows.

    A row with fewer words than ``length`` has its whole word sequence as its only shingle; a row
    without words has none. Rows must number at most ``CHUNK_ROWS``, as ``chunks`` gives them.
    """
    counts = np.diff(first)
    runs = run_hashes(words, length)
    rows = np.repeat(np.arange(len(counts)), counts)
    keep = np.arange(len(runs)) + length <= first[rows[: len(runs)] + 1]
    keys = (rows[: len(runs)][keep].astype(np.uint64) << np.uint64(48)) | (runs[keep] >> np.uint64(16))
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = counts[short].astype(np.uint64)
        for k in range(length - 1):
            more = counts[short] > k
            whole[more] = whole[more] * np.uint64(_BASE) + words[first[short][more] + k]
        keys = np.concatenate([keys, (short.astype(np.uint64) << np.uint64(48)) | (mix(whole) >> np.uint64(16))])
    keys.sort()
    if len(keys):
        keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    bounds = np.searchsorted(keys, np.arange(len(counts), dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), np.r_[bounds, len(keys)]
