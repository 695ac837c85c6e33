"""Which search led to a click: the last one before it, and all those close to an ad click."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.timelines import running_max
from clicklens.session import run_folder
from clicklens.streaming.closing import NEVER_LATE, ClosableRun
from clicklens.tables import read_table, read_table_stream

STRETCH_MS = 60_000


def keyword_searches(searches: DataFrame) -> DataFrame:
    """Searches that can be matched: with a user and a keyword."""
    return (searches.where(F.col("username").isNotNull() & (F.col("keyword") != ""))
            .select("username", "keyword", "logged_at"))


def clicks_with_last_search(clicks: DataFrame, searches: DataFrame,
                            stretch_ms: int = STRETCH_MS) -> DataFrame:
    """Every click with the keyword and time of its user's latest search before it.

    Of searches at the same time the first keyword counts. Clicks without a user, a
    time or an earlier search have nulls. A user's rows are spread over tasks by
    stretches of ``stretch_ms``, and the last search is carried on between them.
    """
    known = (keyword_searches(searches).groupBy("username", "logged_at")
             .agg(F.min("keyword").alias("keyword"))
             # Clicks have whole milliseconds: a search counts from the next one on.
             .select("username", F.ceil(F.unix_micros("logged_at") / F.lit(1000)).alias("at"),
                     F.struct("logged_at", "keyword").alias("search")))
    columns = clicks.columns
    placed = F.col("username").isNotNull() & F.col("event_ms").isNotNull()
    timed = clicks.where(placed).select("username", F.col("event_ms").alias("at"),
                                        F.struct(*columns).alias("click"))
    events = timed.unionByName(known, allowMissingColumns=True)
    latest = running_max(events, "username", F.floor(F.col("at") / F.lit(stretch_ms)),
                         ["at", F.col("click").isNotNull()], "search", "last")
    found = latest.where("click IS NOT NULL").select(
        "click.*", "last.keyword", F.col("last.logged_at").alias("searched_at"))
    return found.unionByName(clicks.where(~placed), allowMissingColumns=True)


def clicks_with_last_search_job(spark: SparkSession, folder: str) -> DataFrame:
    return clicks_with_last_search(read_table(spark, folder, "click_events"),
                                   read_table(spark, folder, "search_log"))


# ------------------------------------------------------ two live streams

def _stretch(seconds: Column, within_s: int) -> Column:
    """Six times as long as matches lie apart: two of three searches then touch one only."""
    return F.floor(seconds / F.lit(6 * within_s))


def searches_by_stretch(searches: DataFrame, within_s: int) -> DataFrame:
    """A copy of each search for every ``search_slot`` with clicks it can match."""
    at = F.unix_seconds("searched_at")
    return searches.withColumn("search_slot", F.explode(F.sequence(
        _stretch(at - within_s, within_s), _stretch(at + within_s, within_s))))


def ad_clicks_near_searches(clicks: DataFrame, searches: DataFrame, work: str,
                            within_minutes: int = 10, delay: str = NEVER_LATE,
                            close: bool = True) -> DataFrame:
    """Match a stream of ad clicks with the same user's searches close in time.

    Either stream may run ahead: rows wait in state until no partner can come, which
    is when both streams have gone ``delay`` past them. Then a click without a search
    gives a row with nulls. Later rows are dropped; by default none is, and clicks
    wait until the stream is closed. With ``close=False`` the job can go on later
    from the same ``work`` folder.

    Rows meet by user and stretch of time, so a busy user is spread over tasks. A click
    belongs to one stretch, and a search is copied to the one or two that it can match.
    """
    spark, width = clicks.sparkSession, 60 * within_minutes
    job = ClosableRun(spark, work)

    ads = (job.with_mark(clicks.select("username", "ad_id", F.col("arrived_at").alias("clicked_at")),
                         "clicked_at")
           .withWatermark("clicked_at", delay)
           .withColumns({"click_slot": _stretch(F.unix_seconds("clicked_at"), width),
                         # A letter before all names: no user matches a missing one.
                         "clicker": F.coalesce(F.concat(F.lit("="), "username"), F.lit("-"))}))
    found = searches_by_stretch(job.with_mark(keyword_searches(searches).select(
        F.concat(F.lit("="), "username").alias("searcher"), "keyword", F.col("logged_at").alias("searched_at")),
        "searched_at").drop("is_mark").withWatermark("searched_at", delay), width)
    span = F.expr(f"INTERVAL {within_minutes} MINUTES")
    pairs = ads.join(found, (F.col("clicker") == F.col("searcher"))
                     & (F.col("click_slot") == F.col("search_slot"))
                     & (F.col("searched_at") >= F.col("clicked_at") - span)
                     & (F.col("searched_at") <= F.col("clicked_at") + span), "left_outer")
    result = pairs.select("username", "ad_id", "clicked_at", "keyword", "searched_at", "is_mark")
    job.run(lambda: result.writeStream.format("parquet").option("path", f"{work}/pairs"), close)
    return spark.read.schema(result.schema).parquet(f"{work}/pairs").where("NOT is_mark").drop("is_mark")


def ad_clicks_near_searches_job(spark: SparkSession, folder: str,
                                work: str | None = None) -> DataFrame:
    return ad_clicks_near_searches(read_table_stream(spark, folder, "ad_clicks"),
                                   read_table_stream(spark, folder, "search_log"),
                                   work or run_folder(spark, "ad-clicks-near-searches"))


# ------------------------------------------------- expected-result SQL

CLICKS_WITH_LAST_SEARCH_SQL = """
WITH s AS (
  SELECT username, logged_at, min(keyword) AS keyword
  FROM search_log WHERE username IS NOT NULL AND keyword <> '' GROUP BY ALL
)
SELECT c.username, url, event_ms, arrived_at, s.keyword, s.logged_at AS searched_at
FROM click_events c ASOF LEFT JOIN s
  ON c.username = s.username AND make_timestamp(c.event_ms * 1000) >= s.logged_at
"""

AD_CLICKS_NEAR_SEARCHES_SQL = """
SELECT a.username, ad_id, a.arrived_at AS clicked_at, s.keyword, s.logged_at AS searched_at
FROM ad_clicks a LEFT JOIN search_log s ON s.username = a.username AND s.keyword <> ''
  AND s.logged_at BETWEEN a.arrived_at - INTERVAL 10 MINUTE AND a.arrived_at + INTERVAL 10 MINUTE
"""
