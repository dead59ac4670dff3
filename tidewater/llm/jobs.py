"""The training-data jobs over a data folder: each reads its tables whole and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.alignment import NUMBERS, Tokenizers, with_alignment
from tidewater.llm.bytepairs import read_ranks, with_decoded, with_token_ids
from tidewater.llm.divergence import source_divergences
from tidewater.llm.jaccard import join_documents
from tidewater.llm.languages import default_vocabulary, held_out, train_languages, with_language
from tidewater.llm.leaks import find_leaks
from tidewater.llm.mixing import count_words, mix
from tidewater.llm.personal import KINDS as PERSONAL
from tidewater.llm.personal import find_personal
from tidewater.llm.repeats import without_repeats
from tidewater.llm.secrets import KINDS as SECRETS
from tidewater.llm.secrets import find_secrets
from tidewater.llm.sharding import interleave
from tidewater.llm.spans import count_kind, joined
from tidewater.tables import read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that learned from the four fifths not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    model = train_languages(docs.filter("not held_out"), default_vocabulary())
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture takes whose sources weigh 1, 2, 3 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("words"))
    return mix(docs, F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and the group of near copies that it belongs to."""
    return join_documents(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of one mixture, whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return interleave(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets: counts, and spans in code points."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", *(count_kind(F.col("secrets"), k).alias(f"n_{SECRETS[k]}") for k in range(3)),
                        F.sha2(joined(known, SECRETS, False), 256).alias("base_sha256"), joined(F.col("secrets"), SECRETS, False).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 20 words or more of an earlier one, and a digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by format, and spans in code points."""
    found = find_personal(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("personal", lambda s: s["kind"] < 4)
    return found.select("doc_id", *(count_kind(F.col("personal"), k).alias(f"n_{PERSONAL[k]}") for k in range(4)),
                        F.sha2(joined(known, PERSONAL, True), 256).alias("base_sha256"), joined(F.col("personal"), PERSONAL, True).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain an item of ``benchmark``, with the item and how much of it they hold."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language depart from each other, and the terms that mark each source."""
    return source_divergences(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-pair tokens and decoded again: the number of tokens, and digests of ids and bytes."""
    ranks = read_ranks()
    encoded = with_token_ids(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).select("doc_id", "token_ids")
    return with_decoded(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-pair and a piece tokenizer line up in every document, with a digest of the groups."""
    aligned = with_alignment(read_table(spark, data_dir, "documents").select("doc_id", "text"), Tokenizers.read())
    digest = F.when(F.col("n_a") > 0, F.sha2("alignment", 256)).otherwise("")
    return aligned.select("doc_id", *NUMBERS, digest.alias("groups_sha256"))
