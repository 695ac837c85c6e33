"""User-behaviour log jobs: page views, routing, top items, daily views.

Input ``user_behavior``: user_id, item_id, category_id, behavior (pv, cart,
fav, buy), ts (event time, epoch seconds). Behaviour text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import epoch_seconds
from clicklens.operators import layout, ranking
from clicklens.session import run_folder
from clicklens.streaming import partials
from clicklens.streaming.runner import for_each_batch, run_available
from clicklens.streaming.windows import sliding_windows, window_counts
from clicklens.tables import read_table_stream, table_path

BEHAVIOR_SCHEMA = ("user_id BIGINT, item_id BIGINT, category_id INT, "
                   "behavior STRING, ts BIGINT")


def read_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """The behaviour log read with its declared schema."""
    return spark.read.schema(BEHAVIOR_SCHEMA).parquet(table_path(folder, "user_behavior"))


def page_views(log: DataFrame) -> DataFrame:
    return log.where(F.col("behavior") == F.lit("pv"))


def behavior_pv_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return page_views(read_behavior(spark, folder))


def route_by_parity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Even user ids in partition 0, odd ones in partition 1."""
    rows = read_behavior(spark, folder).select("user_id", "item_id")
    return layout.route_by_rule(rows, layout.parity_rule("user_id"), 2)


def top_items(views: DataFrame, group: list[str], n: int = 3) -> DataFrame:
    return ranking.top_n_per_group(views, group, [F.desc("views"), F.asc("item_id")], n)


def top_items_per_category_job(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    pv = page_views(read_behavior(spark, folder)).where(F.col("category_id").isNotNull())
    views = pv.groupBy("category_id", "item_id").agg(F.count(F.lit(1)).alias("views"))
    return top_items(views, ["category_id"], n).select(
        "category_id", F.col("rank").cast("int"), "item_id", "views")


def category_daily_views_and_buyers_job(spark: SparkSession, folder: str) -> DataFrame:
    log = (read_behavior(spark, folder)
           .where(F.col("category_id").isNotNull()
                  & F.col("behavior").isin("pv", "buy"))
           .withColumn("day", F.to_date(epoch_seconds("ts"))))
    return log.groupBy("category_id", "day").agg(
        F.count_if(F.col("behavior") == "pv").alias("views"),
        F.count_distinct(F.when(F.col("behavior") == "buy", F.col("user_id"))).alias("buyers"))


def category_behavior_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: page views, carts, favourites and purchases, the users
    who bought, and purchases per page view (null without views).

    One pass with conditional aggregates; the distinct buyer count is the
    only distinct aggregate, planned as a partial aggregate per task.
    """
    log = read_behavior(spark, folder).where(F.col("category_id").isNotNull())
    b = F.col("behavior")
    counts = log.groupBy("category_id").agg(
        F.count_if(b == "pv").alias("views"),
        F.count_if(b == "cart").alias("carts"),
        F.count_if(b == "fav").alias("favs"),
        F.count_if(b == "buy").alias("buys"),
        F.count_distinct(F.when(b == "buy", F.col("user_id"))).alias("buyers"))
    return counts.withColumn(
        "buys_per_view",
        F.when(F.col("views") > 0, F.col("buys") / F.col("views")))


def hot_products_stream(spark: SparkSession, stream: DataFrame, work: str,
                        size: str = "10 seconds", slide: str = "5 seconds",
                        n: int = 3, compact_every: int | None = 100) -> DataFrame:
    """Top ``n`` viewed items per category in sliding windows of a stream.

    Batches write partial view counts; the ranking runs on the merged
    counts, so it sees every row however late it arrived.
    """
    def aggregate(batch: DataFrame) -> DataFrame:
        pv = (page_views(batch).where(F.col("category_id").isNotNull())
              .withColumn("t", epoch_seconds("ts")))
        return window_counts(pv, "t", slide, None, ["category_id", "item_id"], "views")
    keys, measures = ["window_start", "window_end", "category_id", "item_id"], ["views"]
    run_available(for_each_batch(stream, partials.partial_sink(
        f"{work}/partials", aggregate, compact_every, keys, measures)), f"{work}/checkpoint")
    steps = partials.read_merged_input(spark, f"{work}/partials")
    merged = sliding_windows(steps, size, slide, ["category_id", "item_id"], "views")
    return top_items(merged, ["window_start", "category_id"], n).select(
        "window_start", "window_end", "category_id", "item_id", "views",
        F.col("rank").cast("int"))


def hot_products_per_category_job(spark: SparkSession, folder: str,
                                  work: str | None = None) -> DataFrame:
    return hot_products_stream(spark, read_table_stream(spark, folder, "user_behavior"),
                               work or run_folder(spark, "hot-products"))


CATEGORY_BEHAVIOR_FUNNEL_SQL = """
SELECT category_id,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv')
       END AS buys_per_view
FROM user_behavior WHERE category_id IS NOT NULL GROUP BY category_id
"""
BEHAVIOR_PV_ROWS_SQL = "SELECT * FROM user_behavior WHERE behavior = 'pv'"
ROUTE_BY_PARITY_SQL = """
SELECT user_id, item_id, CAST(((user_id % 2) + 2) % 2 AS INTEGER) AS partition FROM user_behavior
"""
TOP_ITEMS_PER_CATEGORY_SQL = """
SELECT category_id, CAST(rank AS INTEGER) AS rank, item_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY views DESC, item_id) AS rank
  FROM (SELECT category_id, item_id, count(*) AS views FROM user_behavior
        WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 3
"""
CATEGORY_DAILY_VIEWS_AND_BUYERS_SQL = """
SELECT category_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM user_behavior
WHERE category_id IS NOT NULL AND behavior IN ('pv', 'buy')
GROUP BY 1, 2
"""
HOT_PRODUCTS_PER_CATEGORY_SQL = """
WITH v AS (
  SELECT (CAST(floor(ts / 5) AS BIGINT) - k) * 5 AS ws, category_id, item_id
  FROM user_behavior, range(2) r(k)
  WHERE behavior = 'pv' AND category_id IS NOT NULL
), c AS (SELECT ws, category_id, item_id, count(*) AS views FROM v GROUP BY 1, 2, 3)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       category_id, item_id, views, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY ws, category_id ORDER BY views DESC, item_id) AS rank
      FROM c) WHERE rank <= 3
"""
