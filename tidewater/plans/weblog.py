"""Jobs over the web-server access feed (``access_log``: offset, receipt time, host, raw line).

Lines are parsed with column expressions (see ``tidewater.functions.logs``). Feed order is the
offset. The page ranking follows event time with a one-second out-of-order bound and one minute of
allowed lateness, which here is computed exactly per line: the mark a line is judged against is the
largest event time among parsed lines at smaller offsets, a running maximum over the whole feed. That
running maximum is computed with the sliced prefix scan of ``tidewater.operators.scan``, so the feed
is never funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.logs import access_event_time, access_line_parses, access_line_parts
from tidewater.operators.quarantine import ACCEPTED, first_failure, read_outcome, write_split
from tidewater.operators.ranking import top_n_per_group
from tidewater.operators.scan import running_aggregate, with_neighbour
from tidewater.operators.windows import shuffle_partitions
from tidewater.session import job_folder
from tidewater.tables import read_table

# Static assets left out of page statistics: URL endings compared case-sensitively.
ASSET_SUFFIXES = (".css", ".js", ".png", ".ico")

ACCESS_COLUMNS = ["offset", "ip", "user_name", "event_time", "method", "url"]

PAGE_WINDOW_SECONDS = 600
PAGE_SLIDE_SECONDS = 5
ALLOWED_LATENESS_SECONDS = 60


def access_columns(parts: Column) -> list[Column]:
    return [
        F.get(parts, 0).alias("ip"),
        F.get(parts, 1).alias("user_name"),
        access_event_time(parts).alias("event_time"),
        F.get(parts, 5).alias("method"),
        F.get(parts, 6).alias("url"),
    ]


def parse_access(raw: DataFrame) -> DataFrame:
    """Typed requests of the lines that parse; other lines are dropped."""
    parts = access_line_parts(F.col("line"))
    return raw.where(access_line_parses(parts)).select("offset", *access_columns(parts))


def load_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access(read_table(spark, data_dir, "access_log"))


def access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into typed requests in one pass; unparsed lines go to quarantine with
    their offset and raw line."""
    raw = read_table(spark, data_dir, "access_log")
    parts = access_line_parts(F.col("line"))
    typed = raw.select("offset", "line", *access_columns(parts), F.size(parts).alias("fields"))
    reason = first_failure(
        [
            ("fewer than 7 fields", F.col("fields") >= 7),
            ("bad time", F.col("event_time").isNotNull()),
        ]
    )
    out = job_folder(spark, "access_log_table")
    schema = write_split(typed, reason, out)
    return read_outcome(spark, out, schema, ACCEPTED, ACCESS_COLUMNS)


ACCESS_PARSE_SQL = """
WITH parts AS (SELECT "offset", string_split(line, ' ') AS f FROM access_log),
typed AS (
  SELECT "offset", f[1] AS ip, f[2] AS user_name,
         CAST(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS TIMESTAMP) AS event_time, f[6] AS method, f[7] AS url,
         len(f) AS n
  FROM parts
)
SELECT "offset", ip, user_name, event_time, method, url FROM typed WHERE n >= 7 AND event_time IS NOT NULL
"""

ACCESS_LOG_TABLE_SQL = ACCESS_PARSE_SQL


def is_page_request(method: Column, url: Column) -> Column:
    """GET requests for pages: not a stylesheet, script, PNG or icon, and no line break in the URL."""
    is_asset = url.endswith(ASSET_SUFFIXES[0])
    for suffix in ASSET_SUFFIXES[1:]:
        is_asset = is_asset | url.endswith(suffix)
    not_asset = ~F.coalesce(is_asset, F.lit(False))
    no_break = ~url.contains("\r") & ~url.contains("\n")
    return (method == "GET") & not_asset & no_break


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests only: GET requests that are not for static assets."""
    req = load_access(spark, data_dir)
    return req.where(is_page_request(F.col("method"), F.col("url"))).select("offset", "event_time", "url")


PAGE_FILTER_SQL = """
method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
AND strpos(url, chr(13)) = 0 AND strpos(url, chr(10)) = 0
"""

PAGE_REQUESTS_SQL = f"""
SELECT "offset", event_time, url FROM ({ACCESS_PARSE_SQL}) WHERE {PAGE_FILTER_SQL}
"""


def with_feed_mark(parsed: DataFrame) -> DataFrame:
    """Add ``mark``: the largest event time among parsed lines at smaller offsets (NULL for the first)."""
    return running_aggregate(parsed, [], ["offset"], {"mark": ("max", F.col("event_time"))}, inclusive=False)


def _first_open_window(event_seconds: Column, mark: Column) -> Column:
    """1-based index (1..120) of the first of a line's windows still open under its mark."""
    slot = F.floor(event_seconds / PAGE_SLIDE_SECONDS)
    opens = F.ceil((F.unix_seconds(mark) - ALLOWED_LATENESS_SECONDS) / F.lit(PAGE_SLIDE_SECONDS)) - slot
    return F.when(mark.isNull(), F.lit(1)).otherwise(F.greatest(F.lit(1), opens))


def page_slots(marked: DataFrame) -> DataFrame:
    """Page requests among parsed lines carrying ``mark``, with their slot and first open window."""
    pages = marked.where(is_page_request(F.col("method"), F.col("url")))
    seconds = F.unix_seconds(F.col("event_time"))
    return pages.select(
        "offset", "event_time", "url",
        F.floor(seconds / PAGE_SLIDE_SECONDS).alias("slot"),
        _first_open_window(seconds, F.col("mark")).alias("first_window"),
    )


def marked_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests of the whole feed with their slot and the first window each may still count in."""
    return page_slots(with_feed_mark(load_access(spark, data_dir)))


def count_slots(pages: DataFrame) -> DataFrame:
    """Pre-aggregate page requests per (url, slot, first open window)."""
    return pages.groupBy("url", "slot", "first_window").agg(F.count(F.lit(1)).alias("n"))


def late_pages(pages: DataFrame) -> DataFrame:
    """Page requests whose every window is already closed under their mark."""
    per_window = PAGE_WINDOW_SECONDS // PAGE_SLIDE_SECONDS
    return pages.where(F.col("first_window") > per_window).select("offset", "event_time", "url")


def rank_page_windows(counted_slots: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` URLs per window from per-(url, slot, first_window) counts."""
    per_window = PAGE_WINDOW_SECONDS // PAGE_SLIDE_SECONDS
    # Clustered by url first, so summing the expanded windows per (window, url) needs no exchange.
    kept = counted_slots.where(F.col("first_window") <= per_window)
    expanded = kept.repartition(shuffle_partitions(kept), "url").select(
        "url", F.explode(F.sequence(F.col("slot") + F.col("first_window"), F.col("slot") + per_window)).alias("end_slot"), "n"
    )
    counts = expanded.groupBy("end_slot", "url").agg(F.sum("n").alias("views"))
    ranked = top_n_per_group(counts, ["end_slot"], [F.col("views").desc(), F.col("url").asc()], n)
    return ranked.select(
        F.timestamp_seconds(F.col("end_slot") * PAGE_SLIDE_SECONDS).alias("window_end"),
        F.col("rank").cast("int"), "url", F.col("views").cast("long"),
    )


def hot_pages_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final top five pages per ten-minute window sliding every five seconds, over the whole feed.

    Each page request counts in the windows of its slot that are still open under its mark
    (window end no earlier than the mark minus the allowed lateness). Counts are pre-aggregated per
    (url, slot, first open window) before expansion into windows.
    """
    return rank_page_windows(count_slots(marked_page_requests(spark, data_dir)))


def hot_pages_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests too late for every window they belong to (the ranking's side output)."""
    return late_pages(marked_page_requests(spark, data_dir))


MARKED_PAGES_SQL = f"""
WITH p AS ({ACCESS_PARSE_SQL}),
m AS (SELECT *, max(event_time) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM p)
SELECT "offset", event_time, url, mark, CAST(floor(epoch(event_time) / 5) AS BIGINT) AS slot
FROM m WHERE {PAGE_FILTER_SQL}
"""

HOT_PAGES_SQL = f"""
WITH k AS ({MARKED_PAGES_SQL}),
w AS (SELECT url, (slot + i) * 5 AS end_s, mark FROM (SELECT url, slot, mark, unnest(range(1, 121)) AS i FROM k)),
c AS (SELECT end_s, url, count(*) AS views FROM w
      WHERE mark IS NULL OR end_s >= epoch(mark) - 60 GROUP BY end_s, url),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY views DESC, url) AS rank FROM c)
SELECT to_timestamp(end_s) AS window_end, CAST(rank AS INTEGER) AS rank, url, views FROM r WHERE rank <= 5
"""

HOT_PAGES_LATE_ROWS_SQL = f"""
SELECT "offset", event_time, url FROM ({MARKED_PAGES_SQL})
WHERE mark IS NOT NULL AND slot * 5 + 600 < epoch(mark) - 60
"""


VISIT_GAP_MICROS = 30 * 60 * 1_000_000


def visits_of(requests: DataFrame, rows_per_slice: int = 1_000_000) -> DataFrame:
    """Requests grouped into visits of one address and user, which end after 30 minutes without a request.

    A visit is named by its start, the latest line so far that follows such a pause. The pause is found from each
    line's predecessor, so a visitor with very many lines is worked on in slices of time.
    """
    visitor, order = ["ip", "user_name"], ["event_time", "offset"]
    near = with_neighbour(requests, visitor, order, {"before": F.col("event_time")}, rows_per_slice=rows_per_slice)
    pause = F.unix_micros("event_time") - F.unix_micros("before")
    starts = F.when(F.col("before").isNull() | (pause > VISIT_GAP_MICROS), F.col("event_time"))
    numbered = running_aggregate(near, visitor, order, {"visit_start": ("max", starts)}, rows_per_slice=rows_per_slice)
    page = is_page_request(F.col("method"), F.col("url"))
    at = F.when(page, F.struct(*order))
    return numbered.groupBy(*visitor, "visit_start").agg(
        F.max("event_time").alias("visit_end"), F.count(F.lit(1)).alias("requests"), F.count_if(page).alias("pages"),
        F.min_by("url", at).alias("entry_url"), F.max_by("url", at).alias("exit_url"))


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits to the web site: when each began and ended, its requests and pages, and where it entered and left."""
    return visits_of(load_access(spark, data_dir))


SITE_VISITS_SQL = f"""
WITH a AS (SELECT *, {PAGE_FILTER_SQL} AS page FROM ({ACCESS_PARSE_SQL})),
b AS (SELECT *, lag(event_time) OVER (PARTITION BY ip, user_name ORDER BY event_time, "offset") AS before FROM a),
c AS (SELECT *, sum(CASE WHEN before IS NULL OR event_time - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY ip, user_name ORDER BY event_time, "offset" ROWS UNBOUNDED PRECEDING) AS visit FROM b)
SELECT ip, user_name, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS requests,
       count(*) FILTER (page) AS pages, first(url ORDER BY event_time, "offset") FILTER (page) AS entry_url,
       last(url ORDER BY event_time, "offset") FILTER (page) AS exit_url
FROM c GROUP BY ip, user_name, visit
"""
