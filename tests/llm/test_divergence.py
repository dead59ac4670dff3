"""Source divergences against their definition, on small made-up documents."""

import random

import pytest

from tests.llm import brute
from tidewater.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, rank string, documents string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["the", "The", "THE", "apple", "été", "ÉTÉ", "日本", "don't", "x1y", "straße", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(" ".join(rng.choices(words[: rng.randrange(3, 30)], k=rng.randrange(0, 60))), rng.choice(["en", "de", None]),
             rng.choice(["hot", "hot", "a", "b", "é", None])) for _ in range(120)]
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("12 34 !", "fr", "b"), ("one of a kind", "it", "only"), ("word " * 30_000, "en", "hot")]
    return rows + rows[:5]


@pytest.mark.parametrize("held", [divergence.HELD_COUNTS, 7])
def test_report_matches_definition(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_COUNTS", held)
    monkeypatch.setattr(divergence, "PIECE", 1000)
    monkeypatch.setattr(divergence, "CELLS", 50 if held == 7 else 1 << 20)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *row, None, None, None) for i, row in enumerate(rows)], SCHEMA).repartition(3)
    found = [tuple(r) for r in divergence.source_divergences(docs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute.divergences(rows)


def test_empty_table_gives_no_rows(spark):
    assert divergence.source_divergences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_huge_counts_are_exact():
    import numpy as np

    counts, bases = np.array([[0, 10**14, 10**15 - 1]]), np.array([10**15, 10**15, 10**15])
    assert divergence.shares(counts, bases).tolist() == [[1 + 10**9 * (int(c) + 1) // 10**15 for c in counts[0]]]
