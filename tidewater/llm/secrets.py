"""Secret scan: known formats, and a battery of randomness tests for strings of no known format.

Known formats are assignments to a name such as ``password``, access keys and long hexadecimal runs.
Other runs of 20 characters or more that hold both letters and digits are candidates. The smallest usual
encoding that has all their characters is inferred, and its symbols are tested three ways:

* chi-squared uniformity of the alphabet: ordinary strings repeat few symbols and score high;
* runs above and below the middle of the alphabet;
* serial correlation of neighbouring symbols.

A candidate must look random in all three. How much likelier it is as a random string of its encoding than as an ordinary
one, by the letters and the changes between letters, digits and signs that identifiers have, bounds the chance that an ordinary
string looks like it. The Benjamini-Hochberg procedure over all candidates of the corpus in the same length band decides how
small this chance must be, so that at most ``rate`` of the reported strings of a band are false. What a known format covers is
no candidate. Null texts are empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.spans import SPAN, find_spans, once, with_cover
from tidewater.llm.store import free_name

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS, HEX = "AKIA[A-Z0-9]{16,}", "[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
#: Alphabets of usual encodings, smallest first.
ENCODINGS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdefghijklmnopqrstuvwxyz",
             "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")
#: How often ordinary strings go from a digit, small letter, capital or sign (rows) to each of these (columns).
CHANGES = ((0.75, 0.08, 0.07, 0.10), (0.03, 0.83, 0.05, 0.09), (0.05, 0.35, 0.50, 0.10), (0.25, 0.45, 0.25, 0.05))
#: Letters from a to z in a thousand of ordinary text, none below five.
LETTERS = (77, 18, 29, 43, 117, 24, 22, 58, 66, 6, 11, 40, 26, 64, 71, 21, 5, 58, 60, 85, 29, 13, 26, 6, 22, 5)
_SYMBOLS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-"
_BINS = 400


def known_secrets(text: Column) -> Column:
    """Spans of the known formats."""
    long_enough = lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= 6
    return F.concat(find_spans(text, ASSIGN, 0, long_enough), find_spans(text, ACCESS, 1), find_spans(text, HEX, 2))


def _strength(hit: Column) -> Column:
    """Minus ten times the decimal logarithm of the chance that an ordinary string looks as random; null if a test finds order."""
    alphabet = F.lit(ENCODINGS[-1])
    for letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.translate(hit, letters, "") == "", F.lit(letters)).otherwise(alphabet)
    letters = [-math.log(n / sum(LETTERS)) for n in LETTERS]
    rarity = F.array(*map(F.lit, [math.log(10)] * 10 + letters * 2 + [math.log(4)] * 4))
    changes = F.array(*(F.lit(-math.log(p)) for row in CHANGES for p in row))

    def describe(c: Column) -> Column:
        at = F.instr(F.lit(_SYMBOLS), c)
        group = F.when(at <= 10, 0).when(at <= 36, 1).when(at <= 62, 2).otherwise(3)
        return F.struct(F.instr(alphabet, c).cast("double").alias("x"), F.length(alphabet).cast("double").alias("size"),
                        group.alias("group"), F.element_at(rarity, at).alias("rarity"))

    symbols = F.transform(F.regexp_extract_all(hit, F.lit("."), F.lit(0)), describe)
    zero = F.lit(0.0)
    # One pass in sorted order gives the squared symbol counts; one in text order the runs and the products of neighbours.
    squares = F.aggregate(F.array_sort(symbols), F.struct(F.lit(-1.0).alias("last"), zero.alias("run"), zero.alias("sum")), lambda a, s: F.struct(
        s["x"].alias("last"), F.when(s["x"] == a["last"], a["run"] + 1).otherwise(F.lit(1.0)).alias("run"),
        (a["sum"] + F.when(s["x"] == a["last"], 2 * a["run"] + 1).otherwise(F.lit(1.0))).alias("sum")), lambda a: a["sum"])
    start = F.struct(*(zero.alias(n) for n in ("last", "n", "high", "runs", "sum", "square", "next")), zero.alias("size"), F.lit(3).alias("group"), zero.alias("ordinary"))

    def step(a: Column, s: Column) -> Column:
        high, was = s["x"] > s["size"] / 2, a["last"] > s["size"] / 2
        return F.struct(s["x"].alias("last"), (a["n"] + 1).alias("n"), (a["high"] + high.cast("double")).alias("high"),
                        (a["runs"] + ((a["n"] == 0) | (high != was)).cast("double")).alias("runs"), (a["sum"] + s["x"]).alias("sum"),
                        (a["square"] + s["x"] * s["x"]).alias("square"), (a["next"] + a["last"] * s["x"]).alias("next"), s["size"].alias("size"), s["group"].alias("group"),
                        (a["ordinary"] + s["rarity"] + F.element_at(changes, 4 * a["group"] + s["group"] + 1)).alias("ordinary"))

    both = F.array(F.struct(squares.alias("squares"), F.aggregate(symbols, start, step).alias("t")))

    def judge(v: Column) -> Column:
        t, n, size = v["t"], v["t"]["n"], v["t"]["size"]
        uniform = (v["squares"] * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1))
        pairs = 2 * t["high"] * (n - t["high"])
        runs = F.abs(t["runs"] - 1 - pairs / n) / F.sqrt(F.greatest(F.lit(1e-9), pairs * (pairs - n) / (n * n * (n - 1))))
        mean = t["sum"] / n
        serial = F.abs(t["next"] - n * mean * mean) / F.greatest(F.lit(1e-9), t["square"] - n * mean * mean) * F.sqrt(n)
        likelier = t["ordinary"] - n * F.log(size)
        return F.when((runs < 3.3) & (serial < 3.3) & (uniform < 3.3), F.greatest(F.lit(0.0), 10 / math.log(10) * likelier))

    return F.element_at(F.transform(both, judge), 1)


def _band(hit: Column) -> Column:
    """Lengths in half octaves from 20."""
    return F.least(F.lit(40), F.floor(2 * F.log2(F.length(hit) / 20))).cast("int")


def find_secrets(docs: DataFrame, text: str = "text", rate: float = 0.01) -> DataFrame:
    """Add ``secrets``: spans (start, end, kind, hit) of the known formats and of strings found random.

    ``kind`` is a place in ``KINDS``. A random string that overlaps a known format is left to that.
    Per length band, only a histogram of the test results passes through the driver.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() == "secrets"])
    name = free_name(docs, "secret_candidates")
    docs = docs.withColumn("secrets", known_secrets(F.col(text)))
    free = once(find_spans(F.col(text), CANDIDATE, 3), lambda spans: F.filter(with_cover(spans, F.col("secrets")), lambda s: ~s["covered"]))
    tried = docs.withColumn(name, F.transform(free, lambda s: F.struct(
        s["span"].alias("span"), _strength(s["span"]["hit"]).alias("strength"), _band(s["span"]["hit"]).alias("band"))))
    tests = tried.select(F.explode(name).alias("c")).groupBy("c.band", F.least(F.lit(_BINS), F.floor("c.strength")).alias("bin")).count().collect()
    needed = []
    for band in sorted({r["band"] for r in tests}):
        own, above = {r["bin"]: r["count"] for r in tests if r["band"] == band}, 0
        total, least = sum(own.values()), None
        for at in sorted((b for b in own if b is not None), reverse=True):
            above += own[at]
            if total * 10 ** (-at / 10) <= rate * above:
                least = at
        if least is not None:
            needed += [F.lit(band), F.lit(float(least))]
    least = F.create_map(*needed) if needed else F.lit(None).cast("map<int,double>")
    found = F.filter(name, lambda c: c["strength"] >= least[c["band"]])
    return tried.withColumn("secrets", F.concat("secrets", F.transform(found, lambda c: c["span"])).cast(SPAN)).drop(name)
