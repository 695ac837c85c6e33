"""Ad clicks against a blacklist: flags, filtering and a blocked-user report.

A username is blocked when some blacklist row with exactly that name has
``blocked = true``; false or null flags block nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.parsing import lenient_date
from clicklens.operators import joins, ranking
from clicklens.session import run_folder
from clicklens.sinks.catalog import save_table
from clicklens.sinks.files import write_parquet
from clicklens.streaming.runner import run_available
from clicklens.tables import read_table, read_table_stream

AD_CLICK_COLUMNS = ["click_day", "username", "ad_id", "arrived_at"]


def blocked_users(blacklist: DataFrame) -> DataFrame:
    return (blacklist.where(F.col("blocked") & F.col("username").isNotNull())
            .select("username").distinct())


def blocked_click_report_job(spark: SparkSession, folder: str) -> DataFrame:
    clicks = read_table(spark, folder, "ad_clicks")
    blocked = blocked_users(read_table(spark, folder, "blacklist"))
    return (clicks.join(blocked, on="username", how="left_semi")
            .groupBy("username")
            .agg(F.count(F.lit(1)).alias("removed_clicks"),
                 F.count_distinct("ad_id").alias("distinct_ads")))


def daily_ad_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and distinct clicking users per day and ad after the blacklist.

    The day is the date ``click_day`` denotes (padded or not); rows with an
    unreadable day are left out. Blocked users' clicks are removed with a
    left-anti join against the blocked names only.
    """
    clicks = read_table(spark, folder, "ad_clicks")
    kept = joins.drop_flagged(clicks, read_table(spark, folder, "blacklist"),
                              "username", "blocked")
    dated = kept.withColumn("day", lenient_date("click_day")).where(F.col("day").isNotNull())
    return dated.groupBy("day", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("username").alias("users"))


def overactive_users(clicks: DataFrame, blacklist: DataFrame, limit: int) -> DataFrame:
    """Users not blocked yet who reach ``limit`` clicks on one UTC day.

    Returns username, blocked_at (the time of that click), allowed_clicks (up
    to and including it) and stopped_clicks (after it). Only ``limit`` rows per
    user and day leave a task; the rest are counts.
    """
    dated = (joins.drop_flagged(clicks.where(F.col("username").isNotNull()), blacklist,
                                "username", "blocked")
             .select("username", "arrived_at", F.to_date("arrived_at").alias("day")))
    reached = (ranking.top_n_per_group(dated, ["username", "day"], ["arrived_at"], limit)
               .where(F.col("rank") == limit)
               .groupBy("username").agg(F.min("arrived_at").alias("blocked_at")))
    per_day = dated.groupBy("username", "day").agg(F.count(F.lit(1)).alias("clicks"))
    earlier = F.when(F.col("day") < F.to_date("blocked_at"), F.col("clicks")).otherwise(0)
    return (reached.join(per_day, on="username").groupBy("username", "blocked_at")
            .agg((F.sum(earlier) + F.lit(limit)).alias("allowed_clicks"),
                 F.sum("clicks").alias("clicks"))
            .select("username", "blocked_at", "allowed_clicks",
                    (F.col("clicks") - F.col("allowed_clicks")).alias("stopped_clicks")))


def grow_ad_blacklist_job(spark: SparkSession, folder: str, limit: int = 5,
                          table: str = "ad_blacklist") -> DataFrame:
    """Report the users to block; save the old entries and theirs as ``table``."""
    blacklist = read_table(spark, folder, "blacklist")
    report = run_folder(spark, "newly-blocked")
    write_parquet(overactive_users(read_table(spark, folder, "ad_clicks"), blacklist, limit),
                  report)
    blocked = spark.read.parquet(report)
    save_table(blacklist.select("username", "blocked").unionByName(
        blocked.select("username", F.lit(True).alias("blocked"))), table)
    return blocked


def _to_parquet_sink(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Run a stream into a Parquet file sink (exactly once) and read it back."""
    writer = (stream.writeStream.format("parquet").option("path", f"{work}/out")
              .outputMode("append"))
    run_available(writer, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def ad_click_blacklist_filter(spark: SparkSession, clicks_stream: DataFrame,
                              blacklist: DataFrame, work: str) -> DataFrame:
    """Stream-static left-anti join: pass clicks of users not blocked."""
    kept = joins.drop_flagged(clicks_stream, blacklist, "username", "blocked")
    return _to_parquet_sink(spark, kept.select(*AD_CLICK_COLUMNS), work)


def ad_click_blacklist_filter_job(spark: SparkSession, folder: str,
                                  work: str | None = None) -> DataFrame:
    return ad_click_blacklist_filter(spark, read_table_stream(spark, folder, "ad_clicks"),
                                     read_table(spark, folder, "blacklist"),
                                     work or run_folder(spark, "ad-filter"))


def ad_clicks_with_flag(spark: SparkSession, clicks_stream: DataFrame,
                        blacklist: DataFrame, work: str) -> DataFrame:
    """Stream-static left outer join of the per-user flag."""
    flagged = joins.attach_flag(clicks_stream, blacklist, "username", "blocked")
    return _to_parquet_sink(spark, flagged.select(*AD_CLICK_COLUMNS, "blocked"), work)


def ad_clicks_with_flag_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return ad_clicks_with_flag(spark, read_table_stream(spark, folder, "ad_clicks"),
                               read_table(spark, folder, "blacklist"),
                               work or run_folder(spark, "ad-flags"))


_BLOCKED = "SELECT DISTINCT username FROM blacklist WHERE blocked AND username IS NOT NULL"
BLOCKED_CLICK_REPORT_SQL = f"""
SELECT username, count(*) AS removed_clicks, count(DISTINCT ad_id) AS distinct_ads
FROM ad_clicks WHERE username IN ({_BLOCKED}) GROUP BY username
"""
AD_CLICK_BLACKLIST_FILTER_SQL = f"""
SELECT * FROM ad_clicks WHERE username IS NULL OR username NOT IN ({_BLOCKED})
"""
DAILY_AD_CLICKS_SQL = f"""
SELECT CAST(try_strptime(click_day, '%Y-%m-%d') AS DATE) AS day, ad_id,
       count(*) AS clicks, count(DISTINCT username) AS users
FROM ad_clicks
WHERE (username IS NULL OR username NOT IN ({_BLOCKED}))
  AND regexp_full_match(click_day, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
  AND try_strptime(click_day, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""
AD_CLICKS_WITH_FLAG_SQL = """
SELECT c.click_day, c.username, c.ad_id, c.arrived_at, f.blocked
FROM ad_clicks c LEFT JOIN (
  SELECT username, coalesce(bool_or(blocked), false) AS blocked
  FROM blacklist WHERE username IS NOT NULL GROUP BY username
) f ON c.username = f.username
"""

GROW_AD_BLACKLIST_SQL = """
WITH c AS (
  SELECT username, arrived_at, CAST(arrived_at AS DATE) AS day,
         row_number() OVER (PARTITION BY username ORDER BY arrived_at) AS place,
         count(*) OVER (PARTITION BY username) AS clicks
  FROM ad_clicks WHERE username IS NOT NULL
    AND username NOT IN (SELECT username FROM blacklist WHERE blocked AND username IS NOT NULL)
), d AS (
  SELECT *, row_number() OVER (PARTITION BY username, day ORDER BY place) AS place_in_day FROM c
)
SELECT username, arrived_at AS blocked_at, place AS allowed_clicks, clicks - place AS stopped_clicks
FROM d WHERE place_in_day = 5
QUALIFY row_number() OVER (PARTITION BY username ORDER BY place) = 1
"""
