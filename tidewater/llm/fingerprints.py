"""Document fingerprints: one-permutation MinHash with optimal densification and packed low bits.

Every five-word shingle is hashed once. The top bits of the hash choose one of ``BINS`` bins and the
smallest rest stays in the bin. An empty bin borrows from the first filled one of its own fixed
random probe order, so that equal bins of two documents stay as likely as their sets are alike. Only the
low ``BITS`` bits of each bin are kept, two bins a byte, as text in base 16. Unlike values agree
by chance once in ``2**BITS`` times, which the likeness corrects.

Letters count as they are. A text of one to four words is one shingle. Null and blank texts have the
empty fingerprint, alike only to itself. Equal texts have equal fingerprints in any row or table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidewater.llm.words import chunks, mix, shingle_sets, word_hashes

BINS, BITS = 512, 4
_PROBES = np.argsort(mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def fill_bins(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The low bits of every bin of every row with a shingle, one matrix row each; others stay 0."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    cells = rows * BINS + (tokens >> np.uint64(39)).astype(np.int64)
    # Tokens ascend within a row, so the first of a cell is its minimum.
    lead = np.r_[True, cells[1:] != cells[:-1]] if len(cells) else np.zeros(0, bool)
    bins, full = np.zeros((len(first) - 1) * BINS, np.uint8), np.zeros((len(first) - 1) * BINS, bool)
    bins[cells[lead]] = mix(tokens[lead]) & np.uint64((1 << BITS) - 1)
    full[cells[lead]] = True
    empty = np.flatnonzero(~full & np.repeat(np.diff(first) > 0, BINS))
    for probe in range(BINS):
        if not len(empty):
            break
        source = empty - empty % BINS + _PROBES[empty % BINS, probe]
        ready = full[source]
        bins[empty[ready]] = bins[source[ready]]
        empty = empty[~ready]
    return bins.reshape(-1, BINS)


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """Fingerprints of an array of texts."""
    out: list[str] = []
    for begin, end, data, offsets in chunks(texts):
        tokens, first = shingle_sets(*word_hashes(data, offsets))
        bins = fill_bins(tokens, first)
        packed = (bins[:, 0::2] << BITS) | bins[:, 1::2]
        out += [packed[i].tobytes().hex() if first[i + 1] > first[i] else "" for i in range(end - begin)]
    return pa.array(out, pa.string())


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add for each ``text column: new column`` the fingerprint of the whole text; rows keep their order."""
    at = [df.columns.index(c) for c in columns]
    schema = StructType([*df.schema.fields, *(StructField(name, StringType()) for name in columns.values())])

    def add(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *(fingerprint_texts(batch.column(i)) for i in at)], names=schema.names)

    return df.mapInArrow(add, schema)


def likeness_of(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated share of common shingles (0 to 1) of two fingerprints; null where either is null."""
    out = np.full(len(left), np.nan)
    a, b = left.to_numpy(object), right.to_numpy(object)
    known = np.array([x is not None and y is not None for x, y in zip(a, b)], bool)
    out[known] = [float(x == y) for x, y in zip(a[known], b[known])]
    both = np.flatnonzero([bool(x) and bool(y) for x, y in zip(a, b)])
    if len(both):
        x, y = (np.frombuffer(bytes.fromhex("".join(s[both])), np.uint8).reshape(len(both), -1) for s in (a, b))
        differ = x ^ y
        same = ((differ & 15 == 0).sum(1) + (differ >> 4 == 0).sum(1)) / BINS
        chance = 2.0**-BITS
        out[both] = np.clip((same - chance) / (1 - chance), 0, 1)
    return pd.Series(out).where(known, None)


likeness = F.pandas_udf(likeness_of, DoubleType())
