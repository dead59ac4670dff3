"""How much the sources of each language differ in their words.

Terms are runs of the letters A to Z, counted in lower case, and of all characters beyond ASCII. A language keeps the
terms that at least three of its documents hold. A source gives each kept term the smoothed share
``p = 1 + floor(10**9 * (count + 1) / (total + terms))``, and so does the language as a whole. How far a share p
departs from a share q is ``floor((p - q)**2 / q)``. All arithmetic is exact.

Each task folds whole documents into stripes: for every term of a language, the number of documents and the count of
each source. A task that holds many counts passes its stripes on and begins anew; stripes are then merged by key.
The sources of one language are compared from merged stripes, in blocks of terms. The list of all sources is
held by every task; the report has a row for each pair of them, so it's the larger of the two by far.

Null languages, sources and texts count as empty ones. Texts without terms still count as documents of their source.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored
from tidewater.operators.ranking import top_n_per_group

LEAST_DOCUMENTS, TOP_TERMS, UNIT = 3, 200, 1_000_000_000
HELD_COUNTS, PIECE, CELLS = 300_000, 1 << 22, 1 << 20
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(text: str) -> Counter[bytes]:
    """How often each term occurs in a text."""
    data, counts, start = text.encode().translate(_LETTERS), Counter(), 0
    while start < len(data):
        end = data.find(b" ", start + PIECE) if len(data) - start > PIECE else -1
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


def stripes(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """Documents and occurrences by language, term and source. The empty term stands for the source as such."""
    clean = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    schema = "lang string, source string, term string, documents long, count long"

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], dict[bytes, list[int]]] = defaultdict(dict)
        size = 0
        for batch in batches:
            columns = [batch.column(i) for i in range(3)]
            for i in range(len(batch)):
                own, origin, words = (c[i].as_py() for c in columns)
                stripe = held[own, origin]
                if not stripe:
                    stripe[b""] = [0, 0]
                before = len(stripe)
                for term, n in term_counts(words).items():
                    entry = stripe.get(term)
                    if entry is None:
                        stripe[term] = [1, n]
                    else:
                        entry[0] += 1
                        entry[1] += n
                size += len(stripe) - before
                if size >= HELD_COUNTS:
                    yield from _rows(held)
                    held.clear()
                    size = 0
        yield from _rows(held)

    return clean.mapInArrow(fold, schema)


def _rows(held: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), stripe in held.items():
        counts = np.array(list(stripe.values()), np.int64).reshape(-1, 2)
        terms = pa.array(list(stripe), pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms, pa.array(counts[:, 0]), pa.array(counts[:, 1])],
            names=["lang", "source", "term", "documents", "count"])


def smoothed(count: Column, total: Column, terms: Column) -> Column:
    """The share of a term in billionths, exact for any count."""
    wide = ((count + 1).cast("decimal(20,0)") * UNIT).cast("decimal(38,0)")
    return F.call_function("div", wide, (total + terms).cast("decimal(38,0)")) + 1


def departure(p: Column, q: Column) -> Column:
    """How far the share ``p`` departs from ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Smoothed shares of whole arrays. The quotient is found three digits at a time, so that no product overflows."""
    rest, quotient = counts + 1, np.zeros(np.broadcast_shapes(counts.shape, totals.shape), np.int64)
    for _ in range(3):
        rest = rest * 1000
        quotient = quotient * 1000 + rest // totals
        rest = rest % totals
    return quotient + 1


def source_divergences(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The divergence report: ``lang, source, part, item, value, rank``.

    Part ``pair`` has for each source all others of its language, by how far its shares depart from theirs
    over all kept terms. Part ``term`` has the ``TOP_TERMS`` terms that it uses most beyond the language's share.
    Equal values are ranked by item.
    """
    merged = stripes(docs, text, lang, source).groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))
    striped = stored(merged.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("count"), F.collect_list(F.struct("source", "count")).alias("sources")), "stripes")
    kept = striped.filter((F.col("term") != "") & (F.col("documents") >= LEAST_DOCUMENTS))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    totals = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.count").alias("total"))
    groups = (striped.filter("term = ''").select("lang", F.explode("sources.source").alias("source")).join(totals, ["lang", "source"], "left")
              .join(languages, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))
    groups = stored(groups, "source-totals")

    each = kept.select("lang", "term", F.col("count").alias("lang_count"), F.explode("sources").alias("s")).select(
        "lang", "term", "lang_count", "s.source", "s.count").filter("count > 0")
    p, q = smoothed(F.col("count"), F.col("total"), F.col("terms")), smoothed(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    told = each.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).filter("p > q")
    terms = top_n_per_group(told.select("lang", "source", "item", departure(F.col("p"), F.col("q")).alias("value")),
                            ["lang", "source"], [F.desc("value"), F.asc("item")], TOP_TERMS)

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").filter("source != item").withColumn("value", F.lit(0).cast("long"))
    pairs = pairs.unionByName(_pair_sums(kept, groups)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))))
    columns = ["lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank")]
    return ranked.withColumn("part", F.lit("pair")).select(*columns).unionByName(terms.withColumn("part", F.lit("term")).select(*columns))


def _pair_sums(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Sums of departures between sources, from blocks of kept terms; a pair may have several rows."""
    listed: dict[str, list] = defaultdict(list)
    for row in groups.filter("terms > 0").select("lang", "source", (F.col("total") + F.col("terms")).alias("base")).toLocalIterator():
        listed[row.lang].append((row.source, row.base))
    known = {lang: (sorted(s for s, _ in rows), np.array([b for _, b in sorted(rows)], np.int64)) for lang, rows in listed.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: {s: i for i, s in enumerate(names)} for lang, (names, _) in known.items()}
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in dict.fromkeys(langs):
                names, bases = known[lang]
                rows = batch.filter(pa.array(langs == lang)).column(1)
                step = max(1, CELLS // len(names))
                for begin in range(0, len(rows), step):
                    block = rows.slice(begin, step)
                    counts = np.zeros((len(block), len(names)), np.int64)
                    entries = block.flatten()
                    columns = [place[lang][s] for s in entries.field("source").to_pylist()]
                    lengths = np.diff(block.offsets.to_numpy())
                    counts[np.repeat(np.arange(len(block)), lengths), columns] = entries.field("count").to_numpy()
                    p = shares(counts, bases)
                    for i in range(len(names)):
                        gap = p[:, i : i + 1] - p
                        sums[lang, i] = sums.get((lang, i), 0) + (gap * gap // p).sum(0)
                        if len(sums) * len(names) > CELLS:
                            yield from _sums(sums, known)
                            sums.clear()
        yield from _sums(sums, known)

    return kept.select("lang", "sources").mapInArrow(compare, "lang string, source string, item string, value long")


def _sums(sums: dict, known: dict) -> Iterator[pa.RecordBatch]:
    for (lang, i), values in sums.items():
        names = known[lang][0]
        others = np.flatnonzero(np.arange(len(names)) != i)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(others)), pa.repeat(names[i], len(others)), pa.array([names[k] for k in others], pa.string()), pa.array(values[others])],
            names=["lang", "source", "item", "value"])
