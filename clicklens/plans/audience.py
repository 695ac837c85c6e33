"""Who searches: exact distinct users at every level, and audiences that keywords share."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.layout import spread
from clicklens.operators.ranking import global_top_k
from clicklens.plans.attribution import keyword_searches
from clicklens.session import run_folder
from clicklens.tables import read_table

LEVELS = ("day", "city", "platform")


def search_audience_totals(searches: DataFrame) -> DataFrame:
    """Distinct users for every combination of day, city and platform, and all totals.

    A user's distinct combinations, which are few however often the user searches, are
    brought together once, in parts that don't grow with the log. All levels are then made distinct where they are, and only
    counts travel further.
    """
    seen = spread(searches.where(F.col("username").isNotNull())
                  .select("username", F.to_date("logged_at").alias("day"), "city", "platform")
                  .distinct(), searches.count(), "username")
    groupings = []
    for n in range(len(LEVELS) + 1):
        for kept in combinations(LEVELS, n):
            columns = [(F.col(c) if c in kept else F.lit(None).cast(seen.schema[c].dataType)).alias(c)
                       for c in LEVELS]
            groupings.append(F.struct(F.lit(",".join(kept) or "all").alias("grouped_by"), *columns))
    return (seen.select("username", F.inline(F.array(*groupings))).distinct()
            .groupBy("grouped_by", *LEVELS).agg(F.count(F.lit(1)).alias("users")))


def search_audience_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return search_audience_totals(read_table(spark, folder, "search_log"))


# ---------------------------------------------------- overlap of audiences

LOG_ENTRIES = 14


def keyword_day_summaries(searches: DataFrame) -> DataFrame:
    """(day, keyword, searches, users): number of searches and a theta sketch of the users.

    A sketch keeps at most 2 ** LOG_ENTRIES hashes, and is exact below that.
    """
    return (keyword_searches(searches).groupBy(F.to_date("logged_at").alias("day"), "keyword")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.theta_sketch_agg("username", LOG_ENTRIES).alias("users")))


def keyword_audience_overlap(summaries: DataFrame, first_day: dt.date | None = None,
                             last_day: dt.date | None = None, keywords: int = 20) -> DataFrame:
    """Estimated users of any two of the most searched keywords, and of both together.

    Reads only the daily summaries of the span. The standard error is below 1 % of the
    users of either keyword. Only ``keywords`` merged sketches meet in one task.
    """
    if first_day is not None:
        summaries = summaries.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        summaries = summaries.where(F.col("day") <= F.lit(last_day))
    top = global_top_k(summaries.groupBy("keyword").agg(F.sum("searches").alias("searches")),
                       [F.desc("searches"), "keyword"], keywords)
    merged = (summaries.join(top.select("keyword"), on="keyword", how="left_semi")
              .groupBy("keyword").agg(F.theta_union_agg("users", LOG_ENTRIES).alias("users")))
    listed = merged.agg(F.collect_list(F.struct("keyword", "users")).alias("listed"))
    pairs = (listed.select("listed", F.explode("listed").alias("a"))
             .select("a", F.explode(F.filter("listed", lambda b: b["keyword"] > F.col("a.keyword")))
                     .alias("b")))

    def users(sketch: F.Column | str) -> F.Column:
        return F.theta_sketch_estimate(sketch).cast("long")

    return pairs.select(F.col("a.keyword").alias("keyword_a"), F.col("b.keyword").alias("keyword_b"),
                        users("a.users").alias("users_a"), users("b.users").alias("users_b"),
                        users(F.theta_intersection("a.users", "b.users")).alias("users_both"))


def keyword_audience_overlap_job(spark: SparkSession, folder: str, path: str | None = None,
                                 first_day: dt.date | None = None,
                                 last_day: dt.date | None = None) -> DataFrame:
    """Save the summaries at ``path``, by day, and answer from them."""
    path = path or run_folder(spark, "keyword-summaries")
    keyword_day_summaries(read_table(spark, folder, "search_log")).write.partitionBy("day").parquet(path)
    return keyword_audience_overlap(spark.read.parquet(path), first_day, last_day)


# ------------------------------------------------- expected-result SQL

SEARCH_AUDIENCE_TOTALS_SQL = """
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END,
                                 CASE WHEN grouping(city) = 0 THEN 'city' END,
                                 CASE WHEN grouping(platform) = 0 THEN 'platform' END), ''),
                'all') AS grouped_by,
       day, city, platform, count(DISTINCT username) AS users
FROM (SELECT CAST(logged_at AS DATE) AS day, city, platform, username FROM search_log
      WHERE username IS NOT NULL)
GROUP BY CUBE (day, city, platform)
"""
