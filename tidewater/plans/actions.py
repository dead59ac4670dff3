"""Jobs over the shop user-action log (``action_log``, one raw ``_``-separated line per action).

Lines are parsed once with column expressions; lines with fewer than 13 fields are set aside.
Category ids stay text and are compared exactly. Popular categories and long sessions are skewed,
so counts are pre-aggregated per (key, category) before anything is gathered per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.logs import ACTION_COLUMNS, ACTION_FIELDS, action_columns, action_line_parts
from tidewater.operators.quarantine import ACCEPTED, first_failure, read_outcome, write_split
from tidewater.operators.ranking import top_n, top_n_per_group
from tidewater.operators.relational import cogroup
from tidewater.operators.scan import running_aggregate, with_neighbour
from tidewater.session import job_folder
from tidewater.tables import read_table


def parse_actions(raw: DataFrame) -> DataFrame:
    """Typed actions of every line with at least 13 fields (repeats kept)."""
    parts = action_line_parts(F.col("line"))
    return raw.where(F.size(parts) >= ACTION_FIELDS).select(*action_columns(parts))


def load_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_actions(read_table(spark, data_dir, "action_log"))


def action_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the action log in one pass, writing typed actions and quarantining short lines."""
    raw = read_table(spark, data_dir, "action_log")
    parts = action_line_parts(F.col("line"))
    typed = raw.select("line", *action_columns(parts), F.size(parts).alias("fields"))
    reason = first_failure([("fewer than 13 fields", F.col("fields") >= ACTION_FIELDS)])
    out = job_folder(spark, "action_log_table")
    schema = write_split(typed, reason, out)
    return read_outcome(spark, out, schema, ACCEPTED, ACTION_COLUMNS)


ACTION_PARSE_SQL = """
WITH parts AS (SELECT string_split(line, '_') AS f FROM action_log)
SELECT f[1] AS action_date, TRY_CAST(f[2] AS BIGINT) AS user_id, f[3] AS session_id,
       TRY_CAST(f[4] AS BIGINT) AS page_id, try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS action_time,
       CASE WHEN f[6] = 'null' THEN NULL ELSE f[6] END AS search_keyword,
       CASE WHEN f[7] IN ('-1', '') THEN NULL ELSE f[7] END AS click_category,
       CASE WHEN f[8] IN ('-1', '') THEN NULL ELSE f[8] END AS click_product,
       CASE WHEN f[9] = 'null' THEN NULL ELSE list_filter(string_split(f[9], ','), lambda x: x <> '') END AS order_categories,
       CASE WHEN f[10] = 'null' THEN NULL ELSE list_filter(string_split(f[10], ','), lambda x: x <> '') END AS order_products,
       CASE WHEN f[11] = 'null' THEN NULL ELSE list_filter(string_split(f[11], ','), lambda x: x <> '') END AS pay_categories,
       CASE WHEN f[12] = 'null' THEN NULL ELSE list_filter(string_split(f[12], ','), lambda x: x <> '') END AS pay_products,
       TRY_CAST(f[13] AS BIGINT) AS city_id
FROM parts WHERE len(f) >= 13
"""

ACTION_LOG_TABLE_SQL = ACTION_PARSE_SQL


def _tagged(categories: Column, kind: str) -> Column:
    return F.transform(
        F.coalesce(categories, F.array().cast("array<string>")),
        lambda c: F.struct(c.alias("category_id"), F.lit(kind).alias("kind")),
    )


def _click(category: Column) -> Column:
    return F.filter(
        F.array(F.struct(category.alias("category_id"), F.lit("click").alias("kind"))),
        lambda e: e["category_id"].isNotNull(),
    )


def _count_kinds(entries: DataFrame) -> DataFrame:
    k = F.col("e.kind")
    return entries.groupBy(F.col("e.category_id").alias("category_id")).agg(
        F.count_if(k == "click").alias("clicks"),
        F.count_if(k == "order").alias("orders"),
        F.count_if(k == "pay").alias("pays"),
    )


def category_action_counts_of(actions: DataFrame, exclusive: bool = False) -> DataFrame:
    """Clicks, orders and payments per category in a single scan.

    Each line contributes one tagged entry per clicked, ordered and paid category id (an id listed
    twice counts twice). With ``exclusive`` a line counts only for its first action type: click,
    else order, else payment.
    """
    click = F.col("click_category")
    orders = F.col("order_categories")
    pays = F.col("pay_categories")
    if exclusive:
        orders = F.when(click.isNull(), orders)
        pays = F.when(click.isNull() & F.col("order_categories").isNull(), pays)
    entries = F.concat(_click(click), _tagged(orders, "order"), _tagged(pays, "pay"))
    return _count_kinds(actions.select(F.explode(entries).alias("e")))


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, orders and payments per category, each action type counted independently."""
    return category_action_counts_of(load_actions(spark, data_dir))


def category_action_counts_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category counts where each line counts only for its first action type."""
    return category_action_counts_of(load_actions(spark, data_dir), exclusive=True)


CATEGORY_ACTION_COUNTS_SQL = f"""
WITH a AS ({ACTION_PARSE_SQL}), e AS (
  SELECT click_category AS category_id, 1 AS c, 0 AS o, 0 AS p FROM a WHERE click_category IS NOT NULL
  UNION ALL SELECT unnest(order_categories), 0, 1, 0 FROM a
  UNION ALL SELECT unnest(pay_categories), 0, 0, 1 FROM a
)
SELECT category_id, CAST(sum(c) AS BIGINT) AS clicks, CAST(sum(o) AS BIGINT) AS orders, CAST(sum(p) AS BIGINT) AS pays
FROM e GROUP BY category_id
"""

CATEGORY_ACTION_COUNTS_EXCLUSIVE_SQL = f"""
WITH a AS ({ACTION_PARSE_SQL}), e AS (
  SELECT click_category AS category_id, 1 AS c, 0 AS o, 0 AS p FROM a WHERE click_category IS NOT NULL
  UNION ALL SELECT unnest(order_categories), 0, 1, 0 FROM a WHERE click_category IS NULL
  UNION ALL SELECT unnest(pay_categories), 0, 0, 1 FROM a WHERE click_category IS NULL AND order_categories IS NULL
)
SELECT category_id, CAST(sum(c) AS BIGINT) AS clicks, CAST(sum(o) AS BIGINT) AS orders, CAST(sum(p) AS BIGINT) AS pays
FROM e GROUP BY category_id
"""


def category_order() -> list[Column]:
    """Clicks, then orders, then payments, all descending; the category id breaks ties."""
    return [F.col("clicks").desc(), F.col("orders").desc(), F.col("pays").desc(), F.col("category_id").asc()]


def top_categories_of(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading categories by clicks, then orders, then payments (compared in turn)."""
    ranked = top_n(category_action_counts_of(actions), category_order(), n)
    return ranked.select(F.col("rank").cast("int"), "category_id", "clicks", "orders", "pays")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most popular categories ranked by clicks, then orders, then payments."""
    return top_categories_of(load_actions(spark, data_dir))


TOP_CATEGORIES_SQL = f"""
WITH c AS ({CATEGORY_ACTION_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id) AS INTEGER) AS rank,
       category_id, clicks, orders, pays
FROM c ORDER BY rank LIMIT 10
"""


def session_category_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, a map from clicked category to its clicks.

    The aggregate is built in two partial-aggregated steps: counts per (session, category), then one
    map per session from at most one entry per category, so no session's raw clicks are gathered.
    """
    clicks = load_actions(spark, data_dir).where(F.col("click_category").isNotNull())
    per_category = clicks.groupBy("session_id", "click_category").agg(F.count(F.lit(1)).alias("n"))
    per_session = per_category.groupBy("session_id").agg(
        F.map_from_entries(F.collect_list(F.struct("click_category", "n"))).alias("counters")
    )
    return per_session.select("session_id", "counters", F.size("counters").alias("categories"))


SESSION_CATEGORY_COUNTERS_SQL = f"""
WITH a AS ({ACTION_PARSE_SQL}), c AS (
  SELECT session_id, click_category, count(*) AS n FROM a WHERE click_category IS NOT NULL GROUP BY ALL
)
SELECT session_id, map_from_entries(list(struct_pack(k := click_category, v := n))) AS counters,
       CAST(count(*) AS INTEGER) AS categories
FROM c GROUP BY session_id
"""


def top_sessions_per_category(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each of the ten top categories, the ``n`` sessions that clicked it most."""
    actions = load_actions(spark, data_dir)
    # At most ten rows by construction, so broadcasting them is bounded.
    top = top_categories_of(actions).select(F.col("category_id").alias("click_category"))
    clicks = actions.where(F.col("click_category").isNotNull()).join(F.broadcast(top), "click_category", "left_semi")
    per_session = clicks.groupBy("click_category", "session_id").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_n_per_group(per_session, ["click_category"], [F.col("clicks").desc(), F.col("session_id").asc()], n)
    return ranked.select(
        F.col("click_category").alias("category_id"), F.col("rank").cast("int"), "session_id", "clicks"
    )


TOP_SESSIONS_PER_CATEGORY_SQL = f"""
WITH a AS ({ACTION_PARSE_SQL}), t AS ({TOP_CATEGORIES_SQL}), c AS (
  SELECT click_category AS category_id, session_id, count(*) AS clicks
  FROM a WHERE click_category IN (SELECT category_id FROM t) GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS rank FROM c
)
SELECT category_id, CAST(rank AS INTEGER) AS rank, session_id, clicks FROM r WHERE rank <= 10
"""


def session_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, clicked categories in click order (ties by category) joined by commas."""
    clicks = load_actions(spark, data_dir).where(F.col("click_category").isNotNull())
    # Repeated lines collapse to one weighted entry before a session's path is assembled.
    steps = clicks.groupBy("session_id", "action_time", "click_category").agg(F.count(F.lit(1)).alias("n"))
    per_session = steps.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("action_time", "click_category", "n"))).alias("steps"),
        F.sum("n").alias("clicks"),
    )
    path = F.array_join(
        F.flatten(F.transform("steps", lambda s: F.array_repeat(s["click_category"], s["n"].cast("int")))), ","
    )
    return per_session.select("session_id", path.alias("path"), F.col("clicks").cast("long"))


SESSION_CATEGORY_PATHS_SQL = f"""
WITH a AS ({ACTION_PARSE_SQL})
SELECT session_id, string_agg(click_category, ',' ORDER BY action_time NULLS FIRST, click_category) AS path,
       count(*) AS clicks
FROM a WHERE click_category IS NOT NULL GROUP BY session_id
"""


def order_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordering session, the ordered categories not cancelled by an equal paid entry.

    Ordered and paid entries are counted per (session, category); each category leaves
    ``max(ordered - paid, 0)`` unpaid copies. Only per-category counts are gathered per session.
    """
    actions = load_actions(spark, data_dir)
    empty = F.array().cast("array<string>")
    entries = F.concat(
        F.transform(F.coalesce("order_categories", empty), lambda c: F.struct(c.alias("cat"), F.lit(1).alias("o"), F.lit(0).alias("p"))),
        F.transform(F.coalesce("pay_categories", empty), lambda c: F.struct(c.alias("cat"), F.lit(0).alias("o"), F.lit(1).alias("p"))),
    )
    rows = actions.select(
        "session_id", F.col("order_categories").isNotNull().alias("has_order"), F.explode_outer(entries).alias("e")
    )
    per_category = rows.groupBy("session_id", F.col("e.cat").alias("cat")).agg(
        F.sum("e.o").alias("o"), F.sum("e.p").alias("p"), F.max("has_order").alias("has_order")
    )
    unpaid = F.array_repeat(F.col("cat"), F.greatest(F.coalesce(F.col("o") - F.col("p"), F.lit(0)), F.lit(0)).cast("int"))
    per_session = per_category.groupBy("session_id").agg(
        F.max("has_order").alias("has_order"),
        F.sort_array(F.flatten(F.collect_list(unpaid))).alias("unpaid"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("ordered"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("paid"),
    )
    return per_session.where("has_order").select("session_id", "unpaid", "ordered", "paid")


ORDER_PAY_GAP_SQL = f"""
WITH a AS ({ACTION_PARSE_SQL}),
s AS (SELECT session_id FROM a GROUP BY session_id HAVING bool_or(order_categories IS NOT NULL)),
o AS (SELECT session_id, unnest(order_categories) AS cat FROM a),
p AS (SELECT session_id, unnest(pay_categories) AS cat FROM a),
oc AS (SELECT session_id, cat, count(*) AS n FROM o GROUP BY ALL),
pc AS (SELECT session_id, cat, count(*) AS n FROM p GROUP BY ALL),
d AS (SELECT oc.session_id, oc.cat, oc.n - coalesce(pc.n, 0) AS left_n FROM oc LEFT JOIN pc USING (session_id, cat)),
u AS (SELECT session_id, cat FROM (SELECT session_id, cat, unnest(range(left_n)) AS k FROM d WHERE left_n > 0)),
ul AS (SELECT session_id, list_sort(list(cat)) AS unpaid FROM u GROUP BY session_id),
ot AS (SELECT session_id, count(*) AS n FROM o GROUP BY session_id),
pt AS (SELECT session_id, count(*) AS n FROM p GROUP BY session_id)
SELECT s.session_id, coalesce(ul.unpaid, CAST([] AS VARCHAR[])) AS unpaid,
       coalesce(ot.n, 0) AS ordered, coalesce(pt.n, 0) AS paid
FROM s LEFT JOIN ul USING (session_id) LEFT JOIN ot USING (session_id) LEFT JOIN pt USING (session_id)
"""


def sliding_lists(
    df: DataFrame, group: str, order: list[str], value: str, size: int = 4, step: int = 2
) -> DataFrame:
    """Per group, windows of ``size`` consecutive values (in ``order``) starting every ``step``.

    Windows stop after the first one that reaches the last value, which may be short; a group of at
    most ``size`` values gives one window. Positions come from a hot-key-safe running count, and each
    window gathers at most ``size`` values, so no group is ever collected whole.
    """
    numbered = running_aggregate(df, [group], order, {"_pos": ("sum", F.lit(1))})
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    p = F.col("_pos")
    last = F.greatest(F.lit(1), F.ceil((F.col("_n") - size) / F.lit(step)) + 1)
    first_w = F.greatest(F.lit(1), F.ceil((p - size) / F.lit(step)) + 1)
    last_w = F.least(last, F.floor((p - 1) / F.lit(step)) + 1)
    placed = numbered.join(sizes, group).select(
        group, value, "_pos", F.explode(F.sequence(first_w, F.greatest(first_w, last_w))).alias("window_no"),
        (last_w >= first_w).alias("_in"),
    ).where("_in")
    windows = placed.groupBy(group, "window_no").agg(F.array_sort(F.collect_list(F.struct("_pos", value))).alias("_w"))
    return windows.select(
        group, F.col("window_no").cast("int"), F.transform("_w", lambda e: e[value]).alias("products")
    )


def session_click_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, windows of four consecutive clicked products stepping by two."""
    clicks = load_actions(spark, data_dir).where(F.col("click_product").isNotNull())
    return sliding_lists(clicks, "session_id", ["action_time", "click_product"], "click_product")


SESSION_CLICK_WINDOWS_SQL = f"""
WITH a AS ({ACTION_PARSE_SQL}),
l AS (SELECT session_id, list(click_product ORDER BY action_time NULLS FIRST, click_product) AS l
      FROM a WHERE click_product IS NOT NULL GROUP BY session_id),
k AS (SELECT session_id, l, unnest(range(1, CAST(greatest(1, ceil((len(l) - 2) / 2)) AS BIGINT) + 1)) AS k FROM l)
SELECT session_id, CAST(k AS INTEGER) AS window_no, list_slice(l, 2 * k - 1, 2 * k + 2) AS products FROM k
"""


def session_action_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, its clicked, ordered and paid categories side by side (each sorted, repeats
    kept, empty when the session has none), as one cogroup over three keyed sides."""
    actions = load_actions(spark, data_dir)
    clicked = actions.where(F.col("click_category").isNotNull()).select(
        "session_id", F.col("click_category").alias("value")
    )
    ordered = actions.select("session_id", F.explode("order_categories").alias("value"))
    paid = actions.select("session_id", F.explode("pay_categories").alias("value"))
    return cogroup("session_id", {"clicked": clicked, "ordered": ordered, "paid": paid})


SESSION_ACTION_COGROUP_SQL = f"""
WITH a AS ({ACTION_PARSE_SQL}), e AS (
  SELECT session_id, click_category AS v, 'c' AS side FROM a WHERE click_category IS NOT NULL
  UNION ALL SELECT session_id, unnest(order_categories), 'o' FROM a
  UNION ALL SELECT session_id, unnest(pay_categories), 'p' FROM a
)
SELECT session_id,
       list_sort(coalesce(list(v) FILTER (WHERE side = 'c'), CAST([] AS VARCHAR[]))) AS clicked,
       list_sort(coalesce(list(v) FILTER (WHERE side = 'o'), CAST([] AS VARCHAR[]))) AS ordered,
       list_sort(coalesce(list(v) FILTER (WHERE side = 'p'), CAST([] AS VARCHAR[]))) AS paid
FROM e GROUP BY session_id
"""


FUNNEL_STEPS = ("first_search", "first_click", "first_order", "first_pay")


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, when it first searched, clicked, ordered and paid, and the funnel depth: how
    many of these steps happened, in this order, from the first on (a step counts only if it is not
    earlier than the step before it). One partially aggregated pass over the actions."""
    actions = load_actions(spark, data_dir)
    t = F.col("action_time")
    firsts = actions.groupBy("session_id").agg(
        F.min(F.when(F.col("search_keyword").isNotNull(), t)).alias("first_search"),
        F.min(F.when(F.col("click_category").isNotNull(), t)).alias("first_click"),
        F.min(F.when(F.col("order_categories").isNotNull(), t)).alias("first_order"),
        F.min(F.when(F.col("pay_categories").isNotNull(), t)).alias("first_pay"),
    )
    reached = F.col(FUNNEL_STEPS[0]).isNotNull()
    depth = F.when(reached, F.lit(1)).otherwise(F.lit(0))
    for prev, step in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:]):
        reached = reached & F.col(step).isNotNull() & (F.col(step) >= F.col(prev))
        depth = depth + F.when(reached, F.lit(1)).otherwise(F.lit(0))
    return firsts.select("session_id", *FUNNEL_STEPS, depth.cast("int").alias("depth"))


SESSION_FUNNEL_SQL = f"""
WITH a AS ({ACTION_PARSE_SQL}),
f AS (
  SELECT session_id,
         min(action_time) FILTER (WHERE search_keyword IS NOT NULL) AS first_search,
         min(action_time) FILTER (WHERE click_category IS NOT NULL) AS first_click,
         min(action_time) FILTER (WHERE order_categories IS NOT NULL) AS first_order,
         min(action_time) FILTER (WHERE pay_categories IS NOT NULL) AS first_pay
  FROM a GROUP BY session_id
)
SELECT *, CAST(CASE
    WHEN first_search IS NULL THEN 0
    WHEN first_click IS NULL OR first_click < first_search THEN 1
    WHEN first_order IS NULL OR first_order < first_click THEN 2
    WHEN first_pay IS NULL OR first_pay < first_order THEN 3
    ELSE 4 END AS INTEGER) AS depth
FROM f
"""


def page_jumps(actions: DataFrame, rows_per_slice: int = 1_000_000) -> DataFrame:
    """How often sessions go from one page directly to another, as a share of the first page's views."""
    views = actions.where(F.col("action_time").isNotNull() & F.col("page_id").isNotNull()).select("session_id", "action_time", "page_id")
    near = with_neighbour(views, ["session_id"], ["action_time", "page_id"], {"to_page": F.col("page_id")}, following=True, rows_per_slice=rows_per_slice)
    # Session ends count as views only: they have no page to go to.
    jumps = near.groupBy(F.col("page_id").alias("from_page"), "to_page").agg(F.count(F.lit(1)).alias("jumps"))
    views_of = F.sum("jumps").over(Window.partitionBy("from_page"))
    return jumps.withColumn("rate", F.col("jumps") / views_of).where(F.col("to_page").isNotNull())


def page_jump_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page conversion of shop sessions; lines of equal text count once."""
    return page_jumps(parse_actions(read_table(spark, data_dir, "action_log").select("line").distinct()))


ACTION_DISTINCT_SQL = ACTION_PARSE_SQL.replace("FROM action_log)", "FROM (SELECT DISTINCT line FROM action_log))")

PAGE_JUMP_RATES_SQL = f"""
WITH v AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next
           FROM ({ACTION_DISTINCT_SQL}) WHERE action_time IS NOT NULL AND page_id IS NOT NULL),
n AS (SELECT page_id, count(*) AS views FROM v GROUP BY page_id)
SELECT page_id AS from_page, next AS to_page, count(*) AS jumps, count(*) / any_value(views) AS rate
FROM v JOIN n USING (page_id) WHERE next IS NOT NULL GROUP BY ALL
"""

# The steps of a session in the order that they take at one time, each with the column that shows it.
JOURNEY_STEPS = {"search": "search_keyword", "click": "click_category", "order": "order_categories", "pay": "pay_categories"}


def journeys_of(actions: DataFrame, rows_per_slice: int = 1_000_000) -> DataFrame:
    """How many sessions take each journey: their steps in order, neighbouring equal ones merged.

    Steps are merged before a session is gathered, so only its changes of step are.
    """
    shown = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(i)) for i, c in enumerate(JOURNEY_STEPS.values())]))
    steps = actions.where(F.col("action_time").isNotNull()).select("session_id", "action_time", F.explode(shown).alias("step")).distinct()
    near = with_neighbour(steps, ["session_id"], ["action_time", "step"], {"before": F.col("step")}, rows_per_slice=rows_per_slice)
    changes = near.where(F.col("before").isNull() | (F.col("before") != F.col("step")))
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("action_time", "step"))), lambda s: s["step"])
    sessions = changes.groupBy("session_id").agg(ordered.alias("steps"))
    order = list(JOURNEY_STEPS).index("order")
    first_order = F.array_position("steps", order).cast("int")
    with_checkout = F.when(first_order > 0, F.array_insert("steps", F.greatest(first_order, F.lit(1)), F.lit(-1))).otherwise(F.col("steps"))
    names = F.array(*map(F.lit, JOURNEY_STEPS))
    named = F.transform(with_checkout, lambda i: F.when(i < 0, "checkout").otherwise(F.get(names, i)))
    journey = F.concat_ws(">", F.lit("enter"), named, F.lit("leave"))
    return sessions.groupBy(journey.alias("journey")).agg(F.count(F.lit(1)).alias("sessions"))


def session_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The journeys that shop sessions take through search, click, order and payment."""
    return journeys_of(load_actions(spark, data_dir))


SESSION_JOURNEYS_SQL = f"""
WITH a AS (SELECT * FROM ({ACTION_PARSE_SQL}) WHERE action_time IS NOT NULL),
s AS (SELECT session_id, action_time, 1 AS n, 'search' AS step FROM a WHERE search_keyword IS NOT NULL
      UNION SELECT session_id, action_time, 2, 'click' FROM a WHERE click_category IS NOT NULL
      UNION SELECT session_id, action_time, 3, 'order' FROM a WHERE order_categories IS NOT NULL
      UNION SELECT session_id, action_time, 4, 'pay' FROM a WHERE pay_categories IS NOT NULL),
m AS (SELECT *, lag(n) OVER (PARTITION BY session_id ORDER BY action_time, n) AS before FROM s),
c AS (SELECT *, n = 3 AND row_number() OVER (PARTITION BY session_id, n ORDER BY action_time) = 1 AS first_order
      FROM m WHERE before IS NULL OR before <> n),
j AS (SELECT 'enter>' || string_agg(CASE WHEN first_order THEN 'checkout>order' ELSE step END, '>' ORDER BY action_time, n) || '>leave' AS journey
      FROM c GROUP BY session_id)
SELECT journey, count(*) AS sessions FROM j GROUP BY journey
"""
