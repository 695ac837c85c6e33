"""How the site is used and served: busy times, late clicks, and the urls that draw most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import epoch_millis
from clicklens.operators.heavy_hitters import frequent_values
from clicklens.operators.sessions import merge_fragments, sessions
from clicklens.operators.timelines import overlapping
from clicklens.session import run_folder
from clicklens.tables import read_table

MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def busy_periods(clicks: DataFrame, percent_of_mean: int = 150) -> DataFrame:
    """(period_from, period_to) of unbroken runs of minutes with many clicks.

    The mean is taken over all minutes from the first click to the last. Only minutes,
    not clicks, are compared with it and joined to runs.
    """
    minutes = (clicks.groupBy(F.floor(F.col("event_ms") / F.lit(MINUTE_MS)).alias("minute"))
               .agg(F.count(F.lit(1)).alias("clicks")))
    total, first, last = minutes.agg(F.sum("clicks"), F.min("minute"), F.max("minute")).first()
    if not total:
        return minutes.select(*[F.lit(0).cast("long").alias(c) for c in ("period_from", "period_to")]
                              ).where("false")
    least = F.lit(percent_of_mean * total).cast("decimal(38, 0)") / (100 * (last - first + 1))
    start = F.col("minute") * MINUTE_MS
    busy = minutes.where(F.col("clicks") >= least).select(
        F.lit("site").alias("place"), start.alias("first_ms"),
        (start + MINUTE_MS).alias("last_ms"), F.col("clicks").alias("events"))
    return merge_fragments(busy, "place", 0).select(F.col("first_ms").alias("period_from"),
                                                    F.col("last_ms").alias("period_to"))


def sessions_in_busy_periods(clicks: DataFrame, gap_ms: int = MINUTE_MS) -> DataFrame:
    """Sessions and the busy periods that they share time with.

    A session has a click in every minute, so it is copied into at most one hour for
    every 60 of its clicks, however long it lasts.
    """
    valid = clicks.where(F.col("username").isNotNull() & F.col("event_ms").isNotNull())
    visits = sessions(valid, "username", "event_ms", gap_ms).select(
        "username", F.col("first_ms").alias("visit_from"),
        (F.col("last_ms") + gap_ms).alias("visit_to"))
    pairs = overlapping(visits, busy_periods(valid), ("visit_from", "visit_to"),
                        ("period_from", "period_to"), HOUR_MS)
    return pairs.select(
        "username", epoch_millis("visit_from").alias("session_start"),
        epoch_millis("visit_to").alias("session_end"),
        epoch_millis("period_from").alias("period_start"),
        epoch_millis("period_to").alias("period_end"),
        (F.least("visit_to", "period_to") - F.greatest("visit_from", "period_from"))
        .alias("shared_ms"))


def sessions_in_busy_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    return sessions_in_busy_periods(read_table(spark, folder, "click_events"))


# --------------------------------------------------------- delivery delay

SKETCH_SIZE = 8192


def daily_delays(clicks: DataFrame) -> DataFrame:
    """(day, clicks, delays): clicks that arrived on a day, and a KLL sketch of their delays."""
    delay = F.unix_millis("arrived_at") - F.col("event_ms")
    return (clicks.where(F.col("event_ms").isNotNull())
            .groupBy(F.to_date("arrived_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.kll_sketch_agg_bigint(delay, SKETCH_SIZE).alias("delays")))


def weekly_delivery_delay(days: DataFrame) -> DataFrame:
    """Median and 99th percentile of the delay in each week, from its daily summaries.

    A value's place in the order of all delays is off by less than 0.1 %.
    """
    weeks = (days.groupBy(F.date_trunc("week", "day").cast("date").alias("week"))
             .agg(F.sum("clicks").alias("clicks"), F.kll_merge_agg_bigint("delays", SKETCH_SIZE)
                  .alias("delays")))

    def quantile(rank: float) -> F.Column:
        return F.kll_sketch_get_quantile_bigint("delays", F.lit(rank))

    return weeks.select("week", "clicks", quantile(0.5).alias("median_ms"),
                        quantile(0.99).alias("p99_ms"))


def weekly_delivery_delay_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save one summary per day at ``path`` and make the weeks from them."""
    path = path or run_folder(spark, "daily-delays")
    daily_delays(read_table(spark, folder, "click_events")).write.parquet(path)
    return weekly_delivery_delay(spark.read.parquet(path))


# -------------------------------------------------------------- busy urls

def heavily_clicked_urls(clicks: DataFrame, one_in: int = 500) -> DataFrame:
    """Every url with more than one in ``one_in`` clicks, in bounded memory.

    Urls with less than half of that are never listed. ``clicks`` is at most the true
    number and short of it by no more than a quarter of the limit.
    """
    rows = clicks.where(F.col("url").isNotNull()).count()
    found = frequent_values(clicks, "url", 4 * one_in)
    return (found.where(F.col("at_least") * (2 * one_in) >= F.lit(rows))
            .select(F.col("value").alias("url"), F.col("at_least").alias("clicks")))


def heavily_clicked_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    return heavily_clicked_urls(read_table(spark, folder, "click_events"))


# ------------------------------------------------- expected-result SQL

SESSIONS_IN_BUSY_PERIODS_SQL = """
WITH v AS (
  SELECT username, event_ms AS t, event_ms // 60000 AS m FROM click_events
  WHERE username IS NOT NULL AND event_ms IS NOT NULL
), marked AS (
  SELECT username, t, CASE WHEN t - lag(t) OVER w <= 60000 THEN 0 ELSE 1 END AS fresh
  FROM v WINDOW w AS (PARTITION BY username ORDER BY t)
), numbered AS (
  SELECT username, t, sum(fresh) OVER (PARTITION BY username ORDER BY t
                                       ROWS UNBOUNDED PRECEDING) AS nr FROM marked
), s AS (
  SELECT username, min(t) AS a, max(t) + 60000 AS b FROM numbered GROUP BY username, nr
), busy AS (
  SELECT m, m - row_number() OVER (ORDER BY m) AS run FROM v GROUP BY m
  HAVING count(*) * (SELECT max(m) - min(m) + 1 FROM v) * 2 >= 3 * (SELECT count(*) FROM v)
), p AS (
  SELECT min(m) * 60000 AS a, (max(m) + 1) * 60000 AS b FROM busy GROUP BY run
)
SELECT username, make_timestamp(s.a * 1000) AS session_start, make_timestamp(s.b * 1000) AS session_end,
       make_timestamp(p.a * 1000) AS period_start, make_timestamp(p.b * 1000) AS period_end,
       least(s.b, p.b) - greatest(s.a, p.a) AS shared_ms
FROM s JOIN p ON s.a < p.b AND p.a < s.b
"""
