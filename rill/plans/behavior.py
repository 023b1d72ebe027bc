"""Click-log jobs: page views, unique visitors and hot items.

Each job takes a SparkSession and the folder holding the event tables and
returns a DataFrame.  A page view is a row whose behaviour is exactly ``pv``;
resent copies count again.  ``ts`` is epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.functions.time import format_utc
from rill.operators import aggregates as agg
from rill.session import scratch_path, use_utc
from rill.sources.tables import behavior

HOUR = "1 hour"
HALF_HOUR = "30 minutes"
WATERMARK_DELAY_S = 3


def window_ends(size_s: int, slide_s: int) -> Column:
    """The ends of all sliding windows that hold a row's ``ts``."""
    last = F.col("ts") - F.pmod("ts", F.lit(slide_s))
    return F.array(*[last + F.lit(size_s - back) for back in range(0, size_s, slide_s)])


def closing_rows(rows: DataFrame, ends: DataFrame, slide_s: int, delay_s: int) -> DataFrame:
    """For each window ``end``, the ``seq`` of the row that closes it (``closed_by``, null while it is open).

    A window closes with the first row of any behaviour whose time reaches its end plus the delay.
    That row is found by aggregation, so the log itself is never sorted or shuffled.
    """
    reached = F.col("ts") - F.lit(delay_s)
    passed = rows.where(F.col("ts").isNotNull()).select("seq", (reached - F.pmod(reached, F.lit(slide_s))).alias("end"))
    firsts = (passed.unionByName(ends.select(F.lit(None).cast("long").alias("seq"), "end"))
              .groupBy("end").agg(F.min("seq").alias("seq")))
    # One row per slide of the log's time span (17,520 a year by default): small enough for one window and a broadcast.
    return firsts.select("end", F.min("seq").over(Window.orderBy(F.desc("end"))).alias("closed_by"))


def sliding_page_view_counts(rows: DataFrame, size_s: int = 3600, slide_s: int = 1800,
                             delay_s: int = WATERMARK_DELAY_S) -> DataFrame:
    """Page views per sliding event-time window (``size_s`` a multiple of ``slide_s``), dropping
    views that arrive after their window closed."""
    views = rows.where(agg.is_page_view() & F.col("ts").isNotNull()).select("seq", F.explode(window_ends(size_s, slide_s)).alias("end"))
    return (views.join(F.broadcast(closing_rows(rows, views, slide_s, delay_s)), "end")
            .where(F.col("closed_by").isNull() | (F.col("seq") <= F.col("closed_by")))
            .groupBy("end").agg(F.count(F.lit(1)).alias("pv"))
            .select(format_utc(F.timestamp_seconds(F.col("end") - F.lit(size_s))).alias("window_start"),
                    format_utc(F.timestamp_seconds("end")).alias("window_end"), "pv"))


def sliding_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per 1-hour event-time window sliding every 30 minutes, with a
    3 s watermark delay and formatted bounds."""
    use_utc(spark)
    return sliding_page_view_counts(behavior(spark, base_dir))


def total_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total page views in the behaviour log."""
    return agg.page_views(behavior(spark, base_dir), agg.is_page_view())


def page_view_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running page-view count reported on every behaviour row."""
    return agg.page_view_progress(behavior(spark, base_dir), agg.is_page_view())


def unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct users who viewed a page."""
    return agg.unique_visitors(behavior(spark, base_dir), "user_id", agg.is_page_view())


def unique_visitor_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running unique-visitor count, one row per user at their first view."""
    return agg.unique_visitor_progress(behavior(spark, base_dir), "user_id", agg.is_page_view())


def hourly_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct viewing users per 1-hour event-time window (late rows count)."""
    use_utc(spark)
    views = behavior(spark, base_dir).where(agg.is_page_view())
    return agg.windowed_unique_visitors(views, "user_id", F.timestamp_seconds("ts"), HOUR)


def hot_items_top_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most viewed items per 1-hour window sliding every 30 minutes."""
    use_utc(spark)
    views = behavior(spark, base_dir).where(agg.is_page_view())
    return agg.windowed_top_n(views, "item_id", F.timestamp_seconds("ts"), HOUR, HALF_HOUR, 3)


def item_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewed item: its viewers, those who bought it at or after their first view, and their share."""
    rows = behavior(spark, base_dir)
    first_view = F.min(F.when(agg.is_page_view(), F.col("ts")))
    last_buy = F.max(F.when(F.col("behavior") == "buy", F.col("ts")))
    # One row per item and user before items are counted, so a popular item brings no more than its users.
    pairs = (rows.where(F.col("behavior").isin("pv", "buy")).groupBy("item_id", "user_id")
             .agg(first_view.alias("viewed"), last_buy.alias("bought")).where(F.col("viewed").isNotNull()))
    counts = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("bought") >= F.col("viewed")).alias("buyers"))
    return counts.withColumn("rate", F.col("buyers") / F.col("viewers"))


CLEAN_CLICKS = 10


def numbered_clicks(rows: DataFrame, most: int) -> DataFrame:
    """The first ``most`` clicks of each user on each item and day, numbered (``n``) in arrival order."""
    clicks = rows.where(agg.is_page_view()).withColumn("day", F.to_date(F.timestamp_seconds("ts")))
    return (clicks.withColumn("n", F.row_number().over(Window.partitionBy("user_id", "item_id", "day").orderBy("seq")))
            .where(F.col("n") <= most))


def click_fraud_blocks(spark: SparkSession, base_dir: str, clean_path: str | None = None) -> DataFrame:
    """Users who clicked an item more than ten times in a day, with the clicks that are blocked for it.

    The clicks that stay are written to ``clean_path`` (by default a folder that is removed when the application ends).
    """
    use_utc(spark)
    rows = behavior(spark, base_dir)
    clean_path = clean_path or scratch_path(spark, "clean-clicks")
    numbered_clicks(rows, CLEAN_CLICKS).drop("n", "day").write.mode("overwrite").parquet(clean_path)
    # Clicks are counted without sorting them; the sort keeps no more than eleven of a group.
    keys = ["user_id", "item_id", "day"]
    counts = (rows.where(agg.is_page_view()).groupBy("user_id", "item_id", F.to_date(F.timestamp_seconds("ts")).alias("day"))
              .agg(F.count(F.lit(1)).alias("clicks")).where(F.col("clicks") > CLEAN_CLICKS))
    first = numbered_clicks(rows, CLEAN_CLICKS + 1).where(F.col("n") > CLEAN_CLICKS).select(*keys, F.col("seq").alias("from_seq"))
    return counts.join(first, keys).select(*keys, "clicks", (F.col("clicks") - CLEAN_CLICKS).alias("blocked"), "from_seq")


def approx_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct viewing users (1% standard error)."""
    views = behavior(spark, base_dir).where(agg.is_page_view())
    return agg.approx_unique(views, "user_id")


def approx_hourly_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct viewing users per 1-hour window."""
    use_utc(spark)
    views = behavior(spark, base_dir).where(agg.is_page_view())
    return agg.approx_windowed_unique_visitors(views, "user_id", F.timestamp_seconds("ts"), HOUR)


def approx_hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items holding at least 1% of all page views, with their view counts."""
    views = behavior(spark, base_dir).where(agg.is_page_view()).select("item_id")
    return agg.heavy_hitters(views, "item_id", 0.01)


# DuckDB statements stating what each job returns, over views named after the tables.
SLIDING_PAGE_VIEWS_SQL = """
WITH r AS (
  SELECT seq, ts, behavior,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM user_behavior),
w AS (
  SELECT (ts - ts % 1800) - k * 1800 AS s, seen
  FROM r, (VALUES (0), (1)) o(k)
  WHERE behavior = 'pv')
SELECT strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp((s + 3600) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       count(*) AS pv
FROM w WHERE seen IS NULL OR seen < s + 3600 + 3
GROUP BY s
"""

TOTAL_PAGE_VIEWS_SQL = "SELECT count(*) AS pv FROM user_behavior WHERE behavior = 'pv'"

PAGE_VIEW_PROGRESS_SQL = """
SELECT seq, sum(CASE WHEN behavior = 'pv' THEN 1 ELSE 0 END)
              OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv
FROM user_behavior
"""

UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'"

UNIQUE_VISITOR_PROGRESS_SQL = """
SELECT seq, user_id, row_number() OVER (ORDER BY seq) AS uv
FROM (SELECT user_id, min(seq) AS seq FROM user_behavior WHERE behavior = 'pv' GROUP BY user_id)
"""

HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""

HOT_ITEMS_TOP_N_SQL = """
WITH w AS (
  SELECT (ts - ts % 1800) - k * 1800 AS s, item_id
  FROM user_behavior, (VALUES (0), (1)) o(k) WHERE behavior = 'pv'),
c AS (SELECT s, item_id, count(*) AS pv FROM w GROUP BY s, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY pv DESC, item_id) AS rank FROM c)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3600) * 1000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, item_id, pv
FROM r WHERE rank <= 3
"""

ITEM_CONVERSION_SQL = """
WITH v AS (SELECT item_id, user_id, min(ts) AS viewed FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
b AS (SELECT item_id, user_id, max(ts) AS bought FROM user_behavior WHERE behavior = 'buy' GROUP BY ALL)
SELECT item_id, count(*) AS viewers, count(*) FILTER (bought >= viewed) AS buyers,
       count(*) FILTER (bought >= viewed) / count(*) AS rate
FROM v LEFT JOIN b USING (item_id, user_id) GROUP BY item_id
"""

CLICK_FRAUD_BLOCKS_SQL = """
WITH c AS (
  SELECT user_id, item_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, seq,
         row_number() OVER (PARTITION BY user_id, item_id, ts // 86400 ORDER BY seq) AS n
  FROM user_behavior WHERE behavior = 'pv')
SELECT user_id, item_id, day, count(*) AS clicks, count(*) - 10 AS blocked, min(seq) FILTER (n = 11) AS from_seq
FROM c GROUP BY ALL HAVING count(*) > 10
"""
