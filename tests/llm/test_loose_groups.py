"""The n-gram join on large groups whose sets overlap without linking."""

from __future__ import annotations

import random
import time

import numpy as np

from tidewater.llm import jaccard


def _link(sets, share=0.75):
    first = np.r_[0, np.cumsum([len(s) for s in sets])]
    tokens = np.array([t for s in sets for t in sorted(s)], np.int64)
    return jaccard.link_group(np.arange(len(sets)), np.diff(first), tokens, first, share)


def _components(count, links):
    root = list(range(count))
    for a, b in links:
        old, new = root[a], root[b]
        root = [new if r == old else r for r in root]
    return {frozenset(i for i in range(count) if root[i] == r) for r in root}


def test_links_of_a_group_equal_those_of_all_pairs():
    rng = random.Random(4)
    for size in (2, 30, 120):
        bases = [rng.sample(range(60), 20) for _ in range(5)]
        sets = []
        for _ in range(size):
            own = set(rng.choice(bases))
            for _ in range(rng.randrange(5)):
                own.discard(rng.choice(sorted(own)))
                own.add(rng.randrange(60))
            sets.append(own)
        pairs = [(i, j) for i in range(size) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
        assert _components(size, _link(sets)) == _components(size, pairs)


def test_a_long_chain_of_loose_sets_ends_soon():
    started = time.monotonic()
    assert _link([range(10 * i, 10 * i + 20) for i in range(50_000)]) == []
    assert time.monotonic() - started < 60


def test_loose_groups_are_compared_block_by_block(spark):
    # Made-up texts: each shares half of its words with the next; every fiftieth has a near copy.
    words = lambda i: [f"w{k}" for k in range(10 * i, 10 * i + 24)]
    rows = [(i, " ".join(words(i))) for i in range(2_000)] + [(10_000 + i, " ".join([*words(i), "end"])) for i in range(0, 2_000, 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.join_documents(docs, group_shingles=8_000).collect()}
    assert found == {i: i % 10_000 for i, _ in rows}
