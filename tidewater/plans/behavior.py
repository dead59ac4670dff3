"""Jobs over the shop behaviour log (``user_behavior``).

The log holds one record per user action: ``user_id, item_id, category_id, behavior, ts`` with
``ts`` in epoch seconds. Behaviour words are compared exactly: ``PV``, ``pv `` (trailing space) and
the empty string are not ``pv``. One item carries a large share of all rows, so every aggregation
here relies on map-side partial aggregation rather than gathering a key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import utc_day_of_seconds
from tidewater.operators.quarantine import ACCEPTED, first_failure, read_outcome, write_split
from tidewater.operators.ranking import top_n_per_group
from tidewater.operators.sampling import draws
from tidewater.operators.windows import sliding_window_counts
from tidewater.session import job_folder
from tidewater.sources.records import read_user_behavior
from tidewater.streaming.replay import input_bytes
from tidewater.tables import table_path

# The four behaviour words of a well-formed record.
STANDARD_BEHAVIORS = ("pv", "buy", "cart", "fav")

HOUR = 3600
FIVE_MINUTES = 300

# Input of which one task keeps the different records in memory, where they take many times the room of a Parquet file.
PART_BYTES = 12 * 1024 * 1024


def load_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_user_behavior(spark, table_path(data_dir, "user_behavior"))


def _views(ub: DataFrame) -> DataFrame:
    return ub.where((F.col("behavior") == "pv") & F.col("ts").isNotNull())


def item_window_counts_of(ub: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    """Views per item in every sliding window that holds at least one view."""
    counted = sliding_window_counts(_views(ub), F.col("ts"), ["item_id"], size, slide, count_name="views")
    return counted.select("item_id", "window_end", "views")


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """View counts per item in every one-hour window sliding by five minutes."""
    return item_window_counts_of(load_behavior(spark, data_dir))


def hot_items_of(ub: DataFrame, n: int = 5, size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    """Top ``n`` items by views per window; ties go to the smaller item id."""
    counts = item_window_counts_of(ub, size, slide)
    ranked = top_n_per_group(counts, ["window_end"], [F.col("views").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "views")


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most-viewed items per one-hour window sliding every five minutes."""
    return hot_items_of(load_behavior(spark, data_dir))


HOT_ITEMS_SQL = """
WITH kept AS (
  SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL
), per_window AS (
  SELECT item_id, (CAST(floor(ts / 300) AS BIGINT) + i) * 300 AS end_s
  FROM (SELECT item_id, ts, unnest(range(1, 13)) AS i FROM kept)
), counted AS (
  SELECT end_s, item_id, count(*) AS views FROM per_window GROUP BY end_s, item_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY views DESC, item_id) AS rank FROM counted
)
SELECT to_timestamp(end_s) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, views
FROM ranked WHERE rank <= 5
"""

ITEM_WINDOW_COUNTS_SQL = """
WITH kept AS (
  SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL
), per_window AS (
  SELECT item_id, (CAST(floor(ts / 300) AS BIGINT) + i) * 300 AS end_s
  FROM (SELECT item_id, ts, unnest(range(1, 13)) AS i FROM kept)
)
SELECT item_id, to_timestamp(end_s) AS window_end, count(*) AS views FROM per_window GROUP BY item_id, end_s
"""

BEHAVIOR_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def behavior_validation(ub: DataFrame):
    """Reason for rejecting a record, checked in column order: category_id, ts, behavior."""
    return first_failure(
        [
            ("category_id", F.col("category_id").isNotNull()),
            ("ts", F.col("ts").isNotNull()),
            ("behavior", F.col("behavior").isin(*STANDARD_BEHAVIORS)),
        ]
    )


def behavior_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log in one pass: valid rows become a typed table with an event timestamp,
    invalid rows keep their five raw values and the first failed check in a quarantine table."""
    ub = load_behavior(spark, data_dir)
    out = job_folder(spark, "behavior_clean")
    typed = ub.withColumn("event_time", F.timestamp_seconds(F.col("ts")))
    schema = write_split(typed, behavior_validation(ub), out)
    return read_outcome(
        spark, out, schema, ACCEPTED, ["user_id", "item_id", "category_id", "behavior", "event_time"]
    )


BEHAVIOR_CLEAN_SQL = """
SELECT user_id, item_id, category_id, behavior, to_timestamp(ts) AS event_time
FROM user_behavior
WHERE category_id IS NOT NULL AND ts IS NOT NULL AND behavior IN ('pv', 'buy', 'cart', 'fav')
"""


def behavior_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per UTC day and raw behaviour value (variants and blanks are their own groups)."""
    ub = load_behavior(spark, data_dir)
    return ub.groupBy(utc_day_of_seconds(F.col("ts")).alias("day"), "behavior").agg(
        F.count(F.lit(1)).alias("events")
    )


BEHAVIOR_DAILY_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, behavior, count(*) AS events
FROM user_behavior GROUP BY ALL
"""


def distinct_records(rows: DataFrame, parts: int) -> DataFrame:
    """One of each set of equal rows, for tables that hold few copies.

    Rows are dealt to ``parts`` tasks by their values before they are compared. Comparing first would keep nearly
    every row of a file slice in memory and remove next to nothing.
    """
    return rows.repartition(parts, *rows.columns).distinct()


def behavior_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with exact repeated records removed (NULL equals NULL, text compared exactly)."""
    ub = load_behavior(spark, data_dir).select(*BEHAVIOR_COLUMNS)
    return distinct_records(ub, max(1, -(-input_bytes(ub) // PART_BYTES)))


BEHAVIOR_DEDUP_SQL = "SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM user_behavior"


def behavior_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the log: volume, distinct users and items, behaviour mix, time span."""
    ub = load_behavior(spark, data_dir)
    b = F.col("behavior")
    return ub.agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("item_id").alias("items"),
        *[F.count_if(b == w).alias(w) for w in ("pv", "cart", "fav", "buy")],
        F.count_if(~F.coalesce(b.isin(*STANDARD_BEHAVIORS), F.lit(False))).alias("other"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


BEHAVIOR_OVERVIEW_SQL = """
SELECT count(*) AS records, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(*) FILTER (WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')) AS other,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM user_behavior
"""


def user_bought_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buying user, every bought item ascending with repeats, and the number of purchases.

    Purchases are first counted per (user, item), so a heavy buyer's list is assembled from one
    entry per distinct item rather than one per purchase record.
    """
    ub = load_behavior(spark, data_dir)
    per_item = (
        ub.where(F.col("behavior") == "buy").groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    )
    per_user = per_item.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "n"))).alias("entries"),
        F.sum("n").alias("purchases"),
    )
    items = F.flatten(F.transform("entries", lambda e: F.array_repeat(e["item_id"], e["n"].cast("int"))))
    return per_user.select("user_id", items.alias("items"), F.col("purchases").cast("long"))


USER_BOUGHT_ITEMS_SQL = """
SELECT user_id, list_sort(list(item_id)) AS items, count(*) AS purchases
FROM user_behavior WHERE behavior = 'buy' GROUP BY user_id
"""


def viewers_who_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, item) pairs with both a view and a purchase, in one grouped pass (no self-join)."""
    ub = load_behavior(spark, data_dir)
    b = F.col("behavior")
    pairs = (
        ub.where(b.isin("pv", "buy"))
        .groupBy("user_id", "item_id")
        .agg(F.max((b == "pv").cast("int")).alias("viewed"), F.max((b == "buy").cast("int")).alias("bought"))
    )
    return pairs.where((F.col("viewed") == 1) & (F.col("bought") == 1)).select("user_id", "item_id")


VIEWERS_WHO_BOUGHT_SQL = """
SELECT user_id, item_id FROM user_behavior WHERE behavior = 'pv'
INTERSECT
SELECT user_id, item_id FROM user_behavior WHERE behavior = 'buy'
"""


def carted_not_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart records whose (user, item) was never bought, keeping each cart record.

    One grouped pass counts carts and buys per pair; surviving pairs are expanded back to one row
    per cart record, so the result keeps multiplicity without an anti-join shuffle of raw rows.
    """
    ub = load_behavior(spark, data_dir)
    b = F.col("behavior")
    pairs = (
        ub.where(b.isin("cart", "buy"))
        .groupBy("user_id", "item_id")
        .agg(F.count_if(b == "cart").alias("carts"), F.count_if(b == "buy").alias("buys"))
    )
    kept = pairs.where((F.col("buys") == 0) & (F.col("carts") > 0))
    return kept.select(
        "user_id", "item_id", F.explode(F.array_repeat(F.lit(0), F.col("carts").cast("int"))).alias("_copy")
    ).drop("_copy")


CARTED_NOT_BOUGHT_SQL = """
SELECT c.user_id, c.item_id FROM user_behavior c
WHERE c.behavior = 'cart' AND NOT EXISTS (
  SELECT 1 FROM user_behavior b
  WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id)
"""


def behavior_user_sample(spark: SparkSession, data_dir: str, buckets: int = 100, keep: int = 10) -> DataFrame:
    """Every record of the users whose id falls in the first ``keep`` of ``buckets`` residues.

    Sampling by user id keeps each user whole and is repeatable; it is a filter, so nothing is shuffled.
    """
    ub = load_behavior(spark, data_dir)
    return ub.where(F.pmod(F.col("user_id"), F.lit(buckets)) < keep).select(*BEHAVIOR_COLUMNS)


BEHAVIOR_USER_SAMPLE_SQL = """
SELECT user_id, item_id, category_id, behavior, ts FROM user_behavior
WHERE ((user_id % 100) + 100) % 100 < 10
"""


def companions_of(bought: DataFrame, n: int = 10, block: int = 500) -> DataFrame:
    """For each item the ``n`` others that most of its buyers also bought, from distinct pairs of user and item.

    A user of k items adds k * (k - 1) / 2 pairs. The items of heavy users are dealt to blocks of about ``block``, and
    every two blocks meet in a row of their own, so no task holds all that one user bought.
    """
    sizes = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("item_id"), F.col("blocks")).cast("int")
    lists = bought.join(sizes, "user_id").groupBy("user_id", "blocks", own.alias("own")).agg(F.collect_list("item_id").alias("items"))
    other = lists.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = other.groupBy("user_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.sort_array(F.collect_list(F.struct("own", "items"))).alias("sides"))
    # Of two blocks each item of one meets each of the other; within one block each two items meet once.
    within = F.col("low") == F.col("high")
    first = met.where(within | (F.size("sides") == 2)).select(
        within.alias("within"), F.explode(F.get("sides", F.lit(0))["items"]).alias("a"), F.element_at("sides", -1)["items"].alias("items"))
    pairs = first.select("within", "a", F.explode("items").alias("b")).where(~F.col("within") | (F.col("a") < F.col("b")))
    counts = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("buyers"))
    both = counts.select("buyers", F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("companion_id")),
                                                     F.struct(F.col("b").alias("item_id"), F.col("a").alias("companion_id")))).alias("p"))
    ranked = top_n_per_group(both.select("p.*", "buyers"), ["item_id"], [F.desc("buyers"), F.asc("companion_id")], n)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "companion_id", "buyers")


def item_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items bought by the same users: for each item, the ten others that most of its buyers also bought."""
    bought = load_behavior(spark, data_dir).where(F.col("behavior") == "buy").select("user_id", "item_id").distinct()
    return companions_of(bought)


ITEM_COMPANIONS_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
p AS (SELECT x.item_id, y.item_id AS companion_id, count(*) AS buyers FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, companion_id) AS INTEGER) AS rank, companion_id, buyers
FROM p QUALIFY rank <= 10
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many are active again each number of days later."""
    rows = load_behavior(spark, data_dir).where(F.col("ts").isNotNull())
    days = rows.select("user_id", F.floor(F.col("ts") / 86400).cast("int").alias("day")).distinct()
    seen = days.groupBy("user_id").agg(F.min("day").alias("first"), F.collect_list("day").alias("days"))
    active = seen.select("first", F.explode("days").alias("day")).groupBy("first", (F.col("day") - F.col("first")).alias("days_later")).agg(
        F.count(F.lit(1)).alias("users"))
    return active.select(F.date_from_unix_date("first").alias("first_day"), "days_later", "users",
                         (F.col("users") / F.max("users").over(Window.partitionBy("first"))).alias("share"))


USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM user_behavior WHERE ts IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM d),
a AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS users FROM f GROUP BY ALL)
SELECT *, users / max(users) OVER (PARTITION BY first_day) AS share FROM a
"""


def purchase_rates(rows: DataFrame, samples: int = 1000, seed: int = 0) -> DataFrame:
    """Purchases per view of every day, and where 95% of the rates lie when the day's users are drawn again with replacement.

    Users with as many views and purchases as each other are drawn together, so the work grows with the
    different pairs of these numbers, not with users times samples.
    """
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    kept = rows.where(F.col("ts").isNotNull() & F.col("behavior").isin("pv", "buy"))
    users = kept.groupBy(day.alias("day"), "user_id").agg(
        F.count_if(F.col("behavior") == "pv").alias("views"), F.count_if(F.col("behavior") == "buy").alias("purchases"))
    alike = users.groupBy("day", "views", "purchases").agg(F.count(F.lit(1)).alias("users"))
    total = lambda c: F.sum(F.col(c) * F.col("users")).alias(c)
    days = alike.groupBy("day").agg(F.sum("users").alias("users"), total("views"), total("purchases")).where("views > 0")
    drawn = alike.select("day", "views", "purchases", F.posexplode(
        draws(F.col("users"), F.xxhash64(F.lit(seed), "day", "views", "purchases"), samples)).alias("sample", "users"))
    rates = drawn.groupBy("day", "sample").agg(total("views"), total("purchases")).where("views > 0")
    ends = rates.groupBy("day").agg(F.percentile(F.col("purchases") / F.col("views"), [0.025, 0.975]).alias("ends"))
    return days.join(ends, "day", "left").select(
        "day", "users", "views", "purchases", (F.col("purchases") / F.col("views")).alias("rate"), F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))


def purchase_rate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchases per view with a 95% range."""
    return purchase_rates(load_behavior(spark, data_dir))


#: The columns that do not depend on draws.
PURCHASE_RATE_SQL = """
SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(DISTINCT user_id) AS users, count(*) FILTER (behavior = 'pv') AS views,
  count(*) FILTER (behavior = 'buy') AS purchases, count(*) FILTER (behavior = 'buy') / count(*) FILTER (behavior = 'pv') AS rate
FROM user_behavior WHERE ts IS NOT NULL AND behavior IN ('pv', 'buy') GROUP BY 1 HAVING views > 0
"""
