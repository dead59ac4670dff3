"""A training corpus from raw documents, in five stages that each write their result for the next.

Documents in no known language go; of each group of near copies one stays; documents that hold a
benchmark item go; sources are mixed to their target weights; the mixture is cut into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.jaccard import one_per_group
from tidewater.llm.languages import default_vocabulary, in_known_language, train_languages
from tidewater.llm.leaks import without_leaks
from tidewater.llm.mixing import mixed
from tidewater.llm.sharding import interleave
from tidewater.llm.store import stored
from tidewater.tables import read_table

SHARDS = 16


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language a model trained on the labelled ones knows."""
    return in_known_language(docs, train_languages(docs, default_vocabulary()))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its shingles."""
    return one_per_group(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its share of the words, some more than once."""
    return mixed(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its place there."""
    return interleave(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near copies", near_copies),
    ("benchmark", benchmark_free),
    ("mixture", target_mixture),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
