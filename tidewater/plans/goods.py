"""Jobs over the order and goods-announcement streams, in batch form.

Stream joins are equi-joins on the goods id plus a time bucket, never a range join over all
pairs: the tumbling-window join keys both sides by window; the interval join files each
announcement under its one-second bucket and probes an order's two candidate buckets. Flash-sale
goods, which dominate both sides, are thereby spread over their time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import labelled
from tidewater.operators.scan import running_aggregate, with_neighbour
from tidewater.operators.windows import tumbling_window_end
from tidewater.plans.chat import weighted_top_words
from tidewater.tables import read_table

WINDOW_SECONDS = 5
INTERVAL_MICROS = 1_000_000


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_items")


def load_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "goods_updates")


def running_quantity(orders: DataFrame) -> DataFrame:
    """Running ordered quantity per goods in (ts, item id) order; NULL counts as 0."""
    scanned = running_aggregate(
        orders, ["goods_id"], ["ts", "item_id"], {"running_count": ("sum", F.coalesce(F.col("count"), F.lit(0)).cast("long"))}
    )
    return scanned.select("goods_id", "item_id", "ts", "count", "running_count")


def goods_running_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of ordered quantity per goods, one row per order item."""
    return running_quantity(load_orders(spark, data_dir))


GOODS_RUNNING_QUANTITY_SQL = """
SELECT goods_id, item_id, ts, count,
       CAST(sum(coalesce(count, 0)) OVER (PARTITION BY goods_id ORDER BY ts, item_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_count
FROM order_items
"""


def window_join(orders: DataFrame, goods: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every order and announcement of the same goods in the same tumbling window, priced."""
    o = orders.select("item_id", "goods_id", "count", tumbling_window_end(F.col("ts"), seconds).alias("window_end"))
    g = goods.select("goods_id", "goods_name", "price", tumbling_window_end(F.col("ts"), seconds).alias("window_end"))
    return o.join(g, ["goods_id", "window_end"]).select(
        "window_end", "item_id", "goods_id", "goods_name", "count", "price",
        (F.col("price") * F.col("count")).alias("total_money"),
    )


def order_goods_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items joined with announcements of their goods in the same five-second window."""
    return window_join(load_orders(spark, data_dir), load_goods(spark, data_dir))


WINDOW_END_SQL = "make_timestamp((CAST(floor(epoch_us({ts}) / 5000000) AS BIGINT) + 1) * 5000000)"

ORDER_GOODS_WINDOW_JOIN_SQL = f"""
SELECT {WINDOW_END_SQL.format(ts='o.ts')} AS window_end, o.item_id, o.goods_id, g.goods_name, o.count, g.price,
       g.price * o.count AS total_money
FROM order_items o JOIN goods_updates g
  ON o.goods_id = g.goods_id AND {WINDOW_END_SQL.format(ts='o.ts')} = {WINDOW_END_SQL.format(ts='g.ts')}
"""


def interval_join(orders: DataFrame, goods: DataFrame, before_micros: int = INTERVAL_MICROS) -> DataFrame:
    """Each order with every announcement of its goods in ``[order ts - before, order ts)``.

    Announcements are keyed by their ``before``-long bucket; an order probes the two buckets its
    interval can touch, so each matching pair is found exactly once by an equi-join.
    """
    g_bucket = F.floor(F.unix_micros("ts") / F.lit(before_micros)).cast("long")
    g = goods.select(
        "goods_id", "goods_name", "price", F.col("ts").alias("goods_ts"), g_bucket.alias("bucket")
    )
    o_us = F.unix_micros("ts")
    o = orders.select(
        "item_id", "goods_id", "count", F.col("ts").alias("order_ts"),
        F.explode(
            F.array(
                F.floor((o_us - before_micros) / F.lit(before_micros)).cast("long"),
                F.floor(o_us / F.lit(before_micros)).cast("long"),
            )
        ).alias("bucket"),
    )
    lower = F.unix_micros("order_ts") - before_micros
    joined = o.join(g, ["goods_id", "bucket"]).where(
        (F.unix_micros("goods_ts") >= lower) & (F.col("goods_ts") < F.col("order_ts"))
    )
    return joined.select(
        "item_id", "order_ts", "goods_id", "goods_name", "goods_ts", "count",
        (F.col("price") * F.col("count")).alias("total_money"),
    )


def order_goods_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order item with announcements of its goods in the second before the order."""
    return interval_join(load_orders(spark, data_dir), load_goods(spark, data_dir))


ORDER_GOODS_INTERVAL_JOIN_SQL = """
SELECT o.item_id, o.ts AS order_ts, o.goods_id, g.goods_name, g.ts AS goods_ts, o.count,
       g.price * o.count AS total_money
FROM order_items o JOIN goods_updates g
  ON o.goods_id = g.goods_id AND g.ts >= o.ts - INTERVAL 1 SECOND AND g.ts < o.ts
"""


def goods_order_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per goods id on either side: announcements, orders and ordered quantity (0 when absent).

    Both sides are tagged and grouped once (a cogroup as a union plus one partially aggregated
    grouping), rather than a full outer join of two aggregates.
    """
    updates = load_goods(spark, data_dir).select(
        "goods_id", F.lit(1).alias("u"), F.lit(0).alias("o"), F.lit(None).cast("int").alias("q")
    )
    orders = load_orders(spark, data_dir).select(
        "goods_id", F.lit(0).alias("u"), F.lit(1).alias("o"), F.col("count").alias("q")
    )
    return updates.unionByName(orders).groupBy("goods_id").agg(
        F.sum("u").cast("long").alias("updates"),
        F.sum("o").cast("long").alias("orders"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("quantity"),
    )


GOODS_ORDER_COVERAGE_SQL = """
WITH u AS (SELECT goods_id, count(*) AS n FROM goods_updates GROUP BY goods_id),
o AS (SELECT goods_id, count(*) AS n, sum(count) AS q FROM order_items GROUP BY goods_id)
SELECT goods_id, coalesce(u.n, 0) AS updates, coalesce(o.n, 0) AS orders, CAST(coalesce(o.q, 0) AS BIGINT) AS quantity
FROM u FULL OUTER JOIN o USING (goods_id)
"""


def goods_message_rows(goods: DataFrame, currency_prefix: str = "CNY ") -> DataFrame:
    """Announcements as keyed UTF-8 messages with labelled, tab-joined fields.

    A NULL field drops its whole labelled part (``concat`` is NULL, ``concat_ws`` skips it).
    """
    value = F.concat_ws(
        "\t",
        labelled("goods name is :", F.col("goods_name")),
        labelled("goods price is : " + currency_prefix, F.col("price").cast("decimal(18,2)").cast("string")),
    )
    return goods.select(
        F.encode(F.col("goods_id"), "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"), F.col("ts")
    )


def goods_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods announcements as keyed UTF-8 messages ready for publishing."""
    return goods_message_rows(load_goods(spark, data_dir))


GOODS_MESSAGES_SQL = """
SELECT encode(goods_id) AS key,
       encode(concat_ws(chr(9), 'goods name is :' || goods_name, 'goods price is : CNY ' || CAST(price AS VARCHAR))) AS value,
       ts
FROM goods_updates
"""


def with_price_in_force(orders: DataFrame, goods: DataFrame, rows_per_slice: int = 1_000_000) -> DataFrame:
    """Add to each order the price last announced for its goods by then, the lowest of equally late ones.

    Announcements and orders of one goods are read in time order, and the latest price is carried along as a running
    maximum. So an old price stays in force however long ago it was announced, and hot goods are worked on in slices.
    """
    told = goods.where(F.col("price").isNotNull()).select(
        "goods_id", F.col("ts").alias("_t"), F.lit(0).alias("_kind"), F.struct("ts", (-F.col("price")).alias("low")).alias("_price")).distinct()
    asked = orders.select("goods_id", F.col("ts").alias("_t"), F.lit(1).alias("_kind"), F.struct(*orders.columns).alias("_order"))
    both = told.unionByName(asked, allowMissingColumns=True)
    scanned = running_aggregate(both, ["goods_id"], ["_t", "_kind"], {"_now": ("max", F.col("_price"))}, rows_per_slice=rows_per_slice)
    return scanned.where("_kind = 1").select("_order.*", (-F.col("_now.low")).alias("price"))


def daily_revenue(orders: DataFrame, goods: DataFrame, rows_per_slice: int = 1_000_000) -> DataFrame:
    """Orders, quantity and revenue per UTC day and goods; orders with one item id are one order."""
    once = orders.dropDuplicates(["item_id"]).select("item_id", "goods_id", "ts", F.coalesce("count", F.lit(0)).alias("count"))
    priced = with_price_in_force(once, goods, rows_per_slice)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    money = (F.col("price") * F.col("count")).cast("decimal(38,2)")
    return priced.groupBy(day.alias("day"), "goods_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("count").alias("quantity"),
        F.coalesce(F.sum(money), F.lit(0)).cast("decimal(38,2)").alias("revenue"), F.count_if(F.col("price").isNull()).alias("unpriced"))


def goods_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per goods, each order at the price in force when it was placed."""
    return daily_revenue(load_orders(spark, data_dir), load_goods(spark, data_dir))


GOODS_DAILY_REVENUE_SQL = """
WITH o AS (SELECT item_id, any_value(goods_id) AS goods_id, any_value(ts) AS ts, coalesce(any_value(count), 0) AS count FROM order_items GROUP BY item_id),
g AS (SELECT goods_id, ts, min(price) AS price FROM goods_updates WHERE price IS NOT NULL GROUP BY goods_id, ts),
p AS (SELECT o.*, g.price FROM o ASOF LEFT JOIN g ON o.goods_id = g.goods_id AND o.ts >= g.ts)
SELECT CAST(ts AS DATE) AS day, goods_id, count(*) AS orders, CAST(sum(count) AS BIGINT) AS quantity,
       CAST(coalesce(sum(price * count), 0) AS DECIMAL(38,2)) AS revenue, count(*) FILTER (price IS NULL) AS unpriced
FROM p GROUP BY 1, 2
"""


def price_periods(goods: DataFrame, rows_per_slice: int = 1_000_000) -> DataFrame:
    """From when to when each price of each goods was in force, and how many announcements repeated it."""
    lowest = goods.where(F.col("price").isNotNull()).groupBy("goods_id", "ts").agg(F.min("price").alias("price"))
    near = with_neighbour(lowest, ["goods_id"], ["ts"], {"before": F.col("price")}, rows_per_slice=rows_per_slice)
    starts = F.when(F.col("before").isNull() | (F.col("before") != F.col("price")), F.col("ts"))
    named = running_aggregate(near, ["goods_id"], ["ts"], {"valid_from": ("max", starts)}, rows_per_slice=rows_per_slice)
    periods = named.groupBy("goods_id", "valid_from").agg(F.first("price").alias("price"), F.count(F.lit(1)).alias("announcements"))
    ended = with_neighbour(periods, ["goods_id"], ["valid_from"], {"valid_to": F.col("valid_from")}, following=True, rows_per_slice=rows_per_slice)
    return ended.select("goods_id", "valid_from", "valid_to", "price", "announcements")


def goods_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price history of every goods, out of repeated and late announcements."""
    return price_periods(load_goods(spark, data_dir))


GOODS_PRICE_HISTORY_SQL = """
WITH g AS (SELECT goods_id, ts, min(price) AS price FROM goods_updates WHERE price IS NOT NULL GROUP BY goods_id, ts),
b AS (SELECT *, lag(price) OVER w AS before FROM g WINDOW w AS (PARTITION BY goods_id ORDER BY ts)),
n AS (SELECT *, sum(CASE WHEN before = price THEN 0 ELSE 1 END) OVER (PARTITION BY goods_id ORDER BY ts) AS period FROM b),
p AS (SELECT goods_id, min(ts) AS valid_from, any_value(price) AS price, count(*) AS announcements FROM n GROUP BY goods_id, period)
SELECT goods_id, valid_from, lead(valid_from) OVER (PARTITION BY goods_id ORDER BY valid_from) AS valid_to, price, announcements FROM p
"""


def goods_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three words in goods names that sell most: each counts the ordered quantity of the goods that bear it."""
    named = load_goods(spark, data_dir).where(F.col("goods_name").isNotNull()).groupBy("goods_id").agg(
        F.min_by("goods_name", F.struct(-F.unix_micros("ts"), F.col("goods_name"))).alias("name"))
    sold = load_orders(spark, data_dir).dropDuplicates(["item_id"]).groupBy("goods_id").agg(F.sum("count").alias("weight"))
    top = weighted_top_words(named.join(sold.where(F.col("weight").isNotNull()), "goods_id"), "name", "weight")
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("weight"), F.asc("word"))))
    return ranked.select("rank", "word", "weight")


GOODS_TOP_WORDS_SQL = """
WITH n AS (SELECT goods_id, first(goods_name ORDER BY ts DESC, goods_name) AS name FROM goods_updates WHERE goods_name IS NOT NULL GROUP BY goods_id),
o AS (SELECT item_id, any_value(goods_id) AS goods_id, any_value(count) AS count FROM order_items GROUP BY item_id),
s AS (SELECT goods_id, sum(count) AS weight FROM o GROUP BY goods_id HAVING sum(count) IS NOT NULL),
w AS (SELECT unnest(string_split(name, ' ')) AS word, weight FROM n JOIN s USING (goods_id)),
t AS (SELECT word, CAST(sum(weight) AS BIGINT) AS weight FROM w WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY weight DESC, word) AS INTEGER) AS rank, word, weight FROM t QUALIFY rank <= 3
"""
