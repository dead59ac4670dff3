"""Passages around a phrase that very many made-up documents share."""

import numpy as np
import pyarrow as pa

from tidewater.llm.repeats import WINDOW, _pack, _settle


def test_a_common_phrase_makes_no_repeat_of_what_surrounds_it():
    rng, n = np.random.default_rng(8), 60_000
    words = rng.integers(0, 1 << 62, (n, 2, 17))
    texts = [f"{' '.join(map(str, a))} one phrase that all of them share {' '.join(map(str, b))}" for a, b in words]
    docs = pa.RecordBatch.from_arrays([pa.array(np.arange(n)), pa.array(np.zeros(n, np.int32)), pa.array(texts)], names=["id", "tag", "text"])
    packed = list(_pack(1, WINDOW)(docs.slice(i, 10_000) for i in range(0, n, 10_000)))
    assert sum(batch.num_rows for batch in _settle(WINDOW)(iter(packed))) == 0
