"""Personal data: known formats, and boosted trees over candidates of loose form.

E-mail and IP addresses, card numbers that pass the Luhn test and international phone numbers are found by
their formats. Loose generators then propose further number groups and spelled-out addresses, which may overlap.
Gradient-boosted trees score each candidate by its form and the words before it. They learn to tell the
candidates that a known format confirms, without seeing what confirms them (check digits, number ranges, the leading
plus), from dates, versions, amounts, order numbers and the like. So they also know a card number with a slip or a phone
number written the local way. Such candidates are neither confirmed nor ordinary: they are scored, but never learned from
or counted as errors, however common they are. Written examples of both sides join those of the corpus, which may lack one.
They learn from every such candidate of the corpus, each form once with its number. The threshold comes from all of them too,
each scored by trees that learned from the other half: it selects scores at which at least ``precision`` are personal
where both sides are equally common.

The trees become plain column expressions, so scoring stays in the scan of the documents. Null texts are empty.
"""

from __future__ import annotations

import random
from math import isqrt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import SPAN, find_spans, once, with_cover
from tidewater.llm.store import free_name, stored

KINDS = ("email", "ip", "card", "phone", "likely")
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBERS = r"(?<![A-Za-z0-9.+(-])[(]?[0-9][\x20().0-9-]{7,}[0-9](?![A-Za-z0-9])"
SPELLED = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++"
CONTEXT = r"(?i)(?:phone|tel|call|mobile|fax|card|visa|account|mail|contact|address|server|host|ip)\b[^\n]{0,12}$"
_DATE = r"(?:(?:19|20)[0-9]{2}([-.\x20])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-.\x20])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?:\x20[0-2]?[0-9])?"
_STAMP = "(?:19|20)[0-9]{2}[01][0-9][0-3][0-9][0-2][0-9][0-5][0-9](?:[0-5][0-9])?"
_VERSION = r"(?!0[0-9]|1\.[0-9]{3}\.[0-9]{3}\.[0-9]{4}(?![0-9.]))[0-9]{1,5}(?:\.[0-9]{1,5}){3,}+"
_AMOUNT = r"[0-9]{1,3}(?:\x20?[0-9]{3})*+\.[0-9]{1,2}|(?:0|[1-9][0-9]*+)\.[0-9]++"
#: Candidates that are not personal by their form: dates, years, time stamps, versions, amounts; an @ that names someone or ends a sentence.
ORDINARY = (rf"^(?:(?:{_DATE}|(?:19|20)[0-9]{{2}}|{_STAMP}|{_VERSION}|{_AMOUNT})(?![0-9.])[\x20-]{{0,3}}+)++$"
            r"|^[^@]*\x20@[^\x20]|^[^@]*@.*[^\x20]\.\x20")
#: What stands right before numbers that are not personal.
NUMBERED = (r"(?i)(?:[$€£¥#]|\b(?:usd|eur|gbp|order|invoice|ticket|reference|ref|isbn|issn|ean|serial|version|build|part|article|item|"
            r"bestellung|bestellnummer|rechnung|pedido|factura|commande|facture)(?:\x20?(?:number|no|nr|id))?)[.:#\x20]{0,3}$")
#: Written examples, each 9 standing for any digit.
PERSONAL_FORMS = ("call (999) 999-9999", "(999) 999-9999", "999-999-9999", "tel 999 999 9999", "999.999.9999", "phone 0999 9999999", "099 99999999",
                  "09 99 99 99 99", "(999) 999-9999 (999) 999-9999", "9999 9999 9999 9999", "card 9999-9999-9999-9999", "9999999999999999",
                  "a99 (at) mail9 (dot) com", "mail jo.doe [at] host [dot] org", "jo @ host.net", "jo.doe(at)host.co.uk")
ORDINARY_FORMS = ("2099-09-09", "on 09.09.2099", "2099-09-09 09", "1999 - 2099", "20990909999999", "version 99.9.99999.999", "9.99.9.9999", "9 999 999.99",
                  "999 999.99", "9.99999999", "order 9999999999", "no. 999999999", "invoice 2099-999999", "isbn 999-9-99-999999-9", "9 99 9 99 99 9 9 99 9 9",
                  "99 99 99 99 99 99 99 99 99 99 99", "meet me @ home. Then", "thanks @jo.doe")
FORM = ("length", "digits", "blanks", "dots", "dashes", "brackets", "groups", "longest", "letters", "hinted")


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def known_personal(text: Column) -> Column:
    """Spans of the known formats."""
    # A separator between digits becomes a character of its own, so that a number is one plain run of any length.
    runs = F.regexp_replace(F.translate(text, "\u0001", "\u0002"), r"(?<=[0-9])[\x20-](?=[0-9])", "\u0001")
    return F.concat(
        find_spans(text, EMAIL, 0),
        find_spans(text, IP, 1, lambda hit: F.forall(F.split(hit, r"\."), lambda part: part.cast("double") <= 255)),
        find_spans(runs, "[0-9][0-9\u0001]{12,}", 2, lambda hit: F.length(_digits(hit)).between(13, 19) & F.call_function("luhn_check", _digits(hit))),
        find_spans(text, PHONE, 3, lambda hit: F.length(_digits(hit)).between(9, 15)))


def _candidates(text: Column, known: Column) -> Column:
    """Loose spans with their form and label: 1 if a known format covers them, 0 if they are ordinary, null if neither is known."""

    def describe(found: Column) -> Column:
        span = F.struct(*(found["span"][c].alias(c) for c in ("start", "end", "kind", "hit")))
        hit, before = found["span"]["hit"], found["span"]["before"]
        count = lambda pattern: F.length(F.regexp_replace(hit, pattern, "")).cast("double")
        groups = F.filter(F.split(hit, "[^0-9]+"), lambda g: g != "")
        form = (count(""), count("[^0-9]"), count("[^ ]"), count("[^.]"), count("[^-]"), count("[^()]"), F.size(groups).cast("double"),
                F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).cast("double"), count("[^A-Za-z]"), F.rlike(before, F.lit(CONTEXT)).cast("double"))
        label = F.when(found["covered"], 1.0).when(F.rlike(hit, F.lit(ORDINARY)) | (F.rlike(hit, F.lit("^[(0-9]")) & F.rlike(before, F.lit(NUMBERED))), 0.0)
        return F.struct(span.alias("span"), F.struct(*(f.alias(n) for f, n in zip(form, FORM))).alias("form"), label.alias("label"))

    loose = F.concat(find_spans(text, NUMBERS, 4, before=24), find_spans(text, SPELLED, 4, before=24))
    return once(loose, lambda spans: F.transform(with_cover(spans, known), describe))


def _examples(spark: SparkSession, copies: int = 40) -> DataFrame:
    """Form and label of the written examples, each with ``copies`` draws of its digits, dealt evenly to both halves."""
    rng = random.Random(0)
    rows = [("".join(rng.choice("0123456789") if c == "9" else c for c in form), label, k % 2)
            for label, forms in ((1.0, PERSONAL_FORMS), (0.0, ORDINARY_FORMS)) for form in forms for k in range(copies)]
    found = spark.createDataFrame(rows, "text string, label double, half int")
    return found.select(F.explode(_candidates(F.col("text"), F.array().cast(SPAN))).alias("c"), "label", "half").select("c.form.*", "label", "half")


def _learn(forms: DataFrame):
    """Boosted trees over weighted forms."""
    vectors = VectorAssembler(inputCols=list(FORM), outputCol="features").transform(forms).select("features", "label", "weight")
    # Places to split come from all rows only as long as these are no more than the square of the bins.
    return GBTClassifier(maxIter=8, maxDepth=3, maxBins=max(32, isqrt(forms.count()) + 1), seed=0, weightCol="weight").fit(vectors)


def _tree(node, form: Column) -> Column:
    """One regression tree as nested conditions."""
    if not node.subtreeDepth():
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(form[FORM[split.featureIndex()]] <= split.threshold(), _tree(node.leftChild(), form)).otherwise(_tree(node.rightChild(), form))


def _score(model, form: Column) -> Column:
    return sum((F.lit(w) * _tree(t._java_obj.rootNode(), form) for t, w in zip(model.trees, model.treeWeights)), F.lit(0.0))


def find_personal(docs: DataFrame, text: str = "text", precision: float = 0.98) -> DataFrame:
    """Add ``personal``: spans (start, end, kind, hit) of personal data; ``kind`` is a place in ``KINDS``."""
    docs = docs.drop(*[c for c in docs.columns if c.lower() == "personal"])
    name = free_name(docs, "personal_candidates")
    marked = docs.withColumn("personal", known_personal(F.coalesce(F.col(text), F.lit(""))))
    marked = marked.withColumn(name, _candidates(F.coalesce(F.col(text), F.lit("")), F.col("personal")))
    forms = marked.select(F.explode(name).alias("c")).filter("c.label is not null").select(
        "c.form.*", "c.label", F.pmod(F.xxhash64("c.span"), F.lit(2)).cast("int").alias("half"))
    forms = stored(forms.unionByName(_examples(docs.sparkSession)).groupBy(*FORM, "label", "half").agg(F.count(F.lit(1)).alias("n")), "personal")
    # Both sides weigh the same, so that neither hides the other by being common.
    sides = forms.groupBy("half", "label").agg(F.sum("n").alias("side"))
    forms = forms.join(F.broadcast(sides), ["half", "label"]).withColumn("weight", F.col("n") / F.col("side"))
    model, *halves = (_learn(part) for part in (forms, forms.filter("half = 0"), forms.filter("half = 1")))
    unseen = F.when(F.col("half") == 1, _score(halves[0], F.struct(*FORM))).otherwise(_score(halves[1], F.struct(*FORM)))
    scores = forms.select(F.floor(unseen * 50).alias("bin"), "label", "weight").groupBy("bin").agg(
        F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("good"))
    n, good, least = 0.0, 0.0, float("inf")
    for r in sorted(scores.collect(), reverse=True):
        n, good = n + r["n"], good + r["good"]
        if good >= precision * n:
            least = r["bin"] / 50
    chosen = F.filter(name, lambda c: c["label"].isNull() & (_score(model, c["form"]) >= least))
    return marked.withColumn("personal", F.concat("personal", F.transform(chosen, lambda c: c["span"])).cast(SPAN)).drop(name)


def redact(docs: DataFrame, text: str = "text", mask: str = "█") -> DataFrame:
    """The documents with every character of personal data replaced by ``mask``."""
    found = find_personal(docs, text)
    # Spans may overlap; sorted by start, what one has covered is left out of the next.
    parts = F.aggregate(F.array_sort("personal"), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.concat(a["out"], F.substring(F.col(text), a["at"] + 1, F.greatest(F.lit(0), s["start"] - a["at"])),
                 F.repeat(F.lit(mask), F.greatest(F.lit(0), s["end"] - F.greatest(a["at"], s["start"])))).alias("out")),
        lambda a: F.concat(a["out"], F.substring(F.col(text), a["at"] + 1, F.length(F.col(text)))))
    return found.withColumn(text, parts).select(*docs.columns)
