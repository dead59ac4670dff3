"""Jobs over chat messages: word counts, per-sender top words and keyword interception.

Words split at single spaces only, keeping case and punctuation. Word counts are partially
aggregated map-side, so a very common word never gathers its occurrences in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import space_words
from tidewater.operators.ranking import top_n_per_group
from tidewater.operators.scan import running_aggregate
from tidewater.tables import read_table

# Keyword in force before the first rule.
DEFAULT_KEYWORD = "java"


def load_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")


def words_of(messages: DataFrame, *keep: str) -> DataFrame:
    return messages.where(F.col("text").isNotNull()).select(*keep, F.explode(space_words(F.col("text"))).alias("word"))


def count_words(messages: DataFrame) -> DataFrame:
    return words_of(messages).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated word over all message texts."""
    return count_words(load_chat(spark, data_dir))


WORD_COUNT_SQL = """
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS w FROM chat_messages WHERE text IS NOT NULL)
WHERE w <> '' GROUP BY w
"""


def sender_top_words(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent words of each sender (ties by word in code-point order)."""
    per_sender = words_of(load_chat(spark, data_dir), "sender").groupBy("sender", "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    ranked = top_n_per_group(per_sender, ["sender"], [F.col("count").desc(), F.col("word").asc()], n)
    return ranked.select("sender", F.col("rank").cast("int"), "word", "count")


SENDER_TOP_WORDS_SQL = """
WITH w AS (SELECT sender, unnest(string_split(text, ' ')) AS word FROM chat_messages WHERE text IS NOT NULL),
c AS (SELECT sender, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sender ORDER BY count DESC, word) AS rank FROM c)
SELECT sender, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 3
"""


def keyword_in_force(messages: DataFrame, rules: DataFrame, default: str = DEFAULT_KEYWORD) -> DataFrame:
    """Attach to each message the keyword of the latest rule with ``valid_from <= ts``.

    Ties in ``valid_from`` go to the larger ``rule_id``; before any rule the keyword is ``default``;
    a rule with a NULL keyword puts NULL in force. This is an as-of join written as one running
    maximum over rules and messages in time order (rules first at equal times), using the sliced
    prefix scan, so neither side has to be broadcast or gathered.
    """
    tagged_rules = rules.select(
        F.col("valid_from").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct("valid_from", "rule_id", "keyword").alias("_rule"),
    )
    tagged_msgs = messages.select(F.col("ts").alias("_t"), F.lit(1).alias("_kind"), F.struct(*messages.columns).alias("_msg"))
    both = tagged_rules.unionByName(tagged_msgs, allowMissingColumns=True)
    scanned = running_aggregate(both, [], ["_t", "_kind"], {"_current": ("max", F.col("_rule"))})
    keyword = F.when(F.col("_current").isNull(), F.lit(default)).otherwise(F.col("_current.keyword"))
    return scanned.where(F.col("_kind") == 1).select("_msg.*", keyword.alias("keyword"))


def intercept(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Messages whose text contains the keyword in force at their time (case-sensitive, untrimmed)."""
    with_kw = keyword_in_force(messages, rules)
    hit = F.col("text").isNotNull() & F.col("keyword").isNotNull() & F.col("text").contains(F.col("keyword"))
    return with_kw.where(hit).select("msg_id", "ts", "keyword", "text")


def keyword_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages that contain the keyword in force at their time."""
    return intercept(load_chat(spark, data_dir), read_table(spark, data_dir, "keyword_rules"))


KEYWORD_INTERCEPT_SQL = """
WITH m AS (
  SELECT msg_id, ts, text,
         (SELECT count(*) FROM keyword_rules r WHERE r.valid_from <= c.ts) AS n_rules,
         (SELECT keyword FROM keyword_rules r WHERE r.valid_from <= c.ts
          ORDER BY valid_from DESC, rule_id DESC LIMIT 1) AS latest
  FROM chat_messages c
), k AS (SELECT msg_id, ts, text, CASE WHEN n_rules = 0 THEN 'java' ELSE latest END AS keyword FROM m)
SELECT msg_id, ts, keyword, text FROM k
WHERE text IS NOT NULL AND keyword IS NOT NULL AND contains(text, keyword)
"""


def weighted_top_words(lines: DataFrame, text: str, weight: str, n: int = 3) -> DataFrame:
    """The ``n`` words with the largest summed weight over weighted lines (ties by word)."""
    words = lines.select(F.explode(space_words(F.col(text))).alias("word"), F.col(weight).alias("w"))
    totals = words.groupBy("word").agg(F.sum("w").alias("weight"))
    return totals.orderBy(F.col("weight").desc(), F.col("word").asc()).limit(n)


BATCH_SECONDS = 3


def count_batch_words(messages: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Word counts that start afresh with every batch of ``seconds``, by the messages' own times."""
    start = F.timestamp_seconds(F.floor(F.unix_micros("ts") / (seconds * 1_000_000)) * seconds)
    timed = messages.withColumn("batch_start", start)
    return words_of(timed, "batch_start").groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


MESSAGE_BATCH_WORD_COUNTS_SQL = """
WITH w AS (SELECT make_timestamp(CAST(floor(epoch_us(ts) / 3000000) AS BIGINT) * 3000000) AS batch_start, unnest(string_split(text, ' ')) AS word
           FROM chat_messages WHERE text IS NOT NULL)
SELECT batch_start, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL
"""
