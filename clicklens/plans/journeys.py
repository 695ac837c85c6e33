"""What users do over time: from search to click, through the shop, and back.

Names, keywords and urls compare exactly. A user with very many rows is
spread over tasks by time as well as by name, or reduced to a few rows per
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import epoch_millis
from clicklens.operators import joins
from clicklens.plans.search import search_log_with_day
from clicklens.tables import read_table

PRODUCT_PAGE_PREFIX = "/prod?id="
CHECKOUT_PAGES = ("/prod", "/cart", "/checkout")


# ------------------------------------------------------- search to click

def search_click_through(searches: DataFrame, clicks: DataFrame,
                         within_minutes: int = 30) -> DataFrame:
    """Per keyword: searches, those followed by a product page, and the rate.

    Time is cut into slots as long as the allowed delay, so a search can only
    be followed by the last click of its own slot or the first click of the
    next one. Clicks are reduced to those two times per user and slot, and each
    search meets one row.
    """
    slot_ms = within_minutes * 60_000

    def slot(ms: str):
        return F.floor(F.col(ms) / F.lit(slot_ms))

    product = (clicks.where(F.col("username").isNotNull() & F.col("event_ms").isNotNull()
                            & F.col("url").startswith(PRODUCT_PAGE_PREFIX))
               .groupBy("username", slot("event_ms").alias("slot"))
               .agg(F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms")))
    no_time = F.lit(None).cast("bigint")
    around = (product.select("username", "slot", F.col("last_ms").alias("last_here"),
                             no_time.alias("first_next"))
              .unionByName(product.select("username", (F.col("slot") - 1).alias("slot"),
                                          no_time.alias("last_here"),
                                          F.col("first_ms").alias("first_next")))
              .groupBy("username", "slot")
              .agg(F.max("last_here").alias("last_here"), F.max("first_next").alias("first_next")))
    # Clicks have whole milliseconds: round the start of the span up, its end down.
    micros = F.unix_micros("logged_at")
    asked = (searches.where(F.col("username").isNotNull() & (F.col("keyword") != ""))
             .select("username", "keyword",
                     F.ceil(micros / F.lit(1000)).alias("from_ms"),
                     (F.floor(micros / F.lit(1000)) + F.lit(slot_ms)).alias("to_ms"))
             .withColumn("slot", slot("from_ms")))
    followed = ((F.col("last_here") >= F.col("from_ms"))
                | (F.col("first_next") <= F.col("to_ms")))
    return (asked.join(around, on=["username", "slot"], how="left")
            .groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("searches"), F.count_if(followed).alias("followed"))
            .withColumn("rate", F.col("followed") / F.col("searches")))


def search_click_through_job(spark: SparkSession, folder: str,
                             within_minutes: int = 30) -> DataFrame:
    return search_click_through(read_table(spark, folder, "search_log"),
                                read_table(spark, folder, "click_events"), within_minutes)


# ---------------------------------------------------------------- funnel

def page_funnel(clicks: DataFrame, pages: Sequence[str]) -> DataFrame:
    """Users per day who visited ``pages`` in that order, one row per step.

    A step is reached at the first click on its page at or after the time the
    step before was reached, on the same UTC day. Each step joins the clicks on
    its page with one row per user and day.
    """
    visits = (clicks.where(F.col("username").isNotNull() & F.col("event_ms").isNotNull())
              .select("username", F.to_date(epoch_millis("event_ms")).alias("day"), "event_ms",
                      F.substring_index("url", "?", 1).alias("page"))
              .where(F.col("page").isin(list(pages))))
    reached = (visits.where(F.col("page") == pages[0]).groupBy("username", "day")
               .agg(F.min("event_ms").alias("at"), F.lit(1).alias("steps")))
    for step, page in enumerate(pages[1:], start=2):
        on_page = visits.where(F.col("page") == page).select("username", "day", "event_ms")
        later = F.when((F.col("event_ms") >= F.col("at")) & (F.col("steps") == step - 1),
                       F.col("event_ms"))
        reached = (reached.join(on_page, on=["username", "day"], how="left")
                   .groupBy("username", "day", "at", "steps").agg(F.min(later).alias("next_at"))
                   .select("username", "day", F.coalesce("next_at", "at").alias("at"),
                           F.when(F.col("next_at").isNotNull(), step)
                           .otherwise(F.col("steps")).alias("steps")))
    per_day = reached.groupBy("day").agg(
        *[F.count_if(F.col("steps") >= i).alias(f"step_{i}") for i in range(1, len(pages) + 1)])
    rows = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(page).alias("page"),
                              F.col(f"step_{i}").alias("users"))
                     for i, page in enumerate(pages, start=1)])
    return per_day.select("day", "step_1", F.inline(rows)).select(
        "day", "step", "page", "users", (F.col("users") / F.col("step_1")).alias("share"))


def checkout_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, users who went from a product page to the cart to the checkout."""
    return page_funnel(read_table(spark, folder, "click_events"), CHECKOUT_PAGES)


# ------------------------------------------------------------- retention

def user_retention(visits: DataFrame) -> DataFrame:
    """Share of each day's new users who are back a number of days later.

    ``visits`` has username and day. A user's days are gathered as a set, which
    the calendar bounds, however many rows the user has.
    """
    users = (visits.where(F.col("username").isNotNull() & F.col("day").isNotNull())
             .groupBy("username").agg(F.collect_set("day").alias("days"))
             .withColumn("first_day", F.array_min("days")))
    active = (users.select("first_day", F.explode("days").alias("day"))
              .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    cohorts = users.groupBy("first_day").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(cohorts, on="first_day").select(
        "first_day", "days_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def user_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_retention(search_log_with_day(spark, folder))


# -------------------------------------------------------------- profiles

def user_activity_profile(logs: dict[str, DataFrame], blacklist: DataFrame) -> DataFrame:
    """One row per user: rows in each log, first and last time, days, blocked.

    ``logs`` maps the name of a count to a log with username and seen_at. Rows
    are first reduced to one per user and day.
    """
    rows = None
    for name, log in logs.items():
        part = log.select("username", "seen_at", F.lit(name).alias("log"))
        rows = part if rows is None else rows.unionByName(part)
    daily = (rows.where(F.col("username").isNotNull())
             .groupBy("username", F.to_date("seen_at").alias("day"))
             .agg(*[F.count_if(F.col("log") == name).alias(name) for name in logs],
                  F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")))
    users = daily.groupBy("username").agg(
        *[F.sum(name).alias(name) for name in logs],
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.count("day").alias("active_days"))
    return (joins.attach_flag(users, blacklist, "username", "blocked")
            .withColumn("blocked", F.coalesce("blocked", F.lit(False))))


def user_activity_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles over the search, click and ad logs."""
    def log(table: str, time: str) -> DataFrame:
        return read_table(spark, folder, table).select("username", F.col(time).alias("seen_at"))

    return user_activity_profile({"searches": log("search_log", "logged_at"),
                                  "page_clicks": log("click_events", "arrived_at"),
                                  "ad_clicks": log("ad_clicks", "arrived_at")},
                                 read_table(spark, folder, "blacklist"))


# ------------------------------------------------- expected-result SQL

SEARCH_CLICK_THROUGH_SQL = """
WITH s AS (
  SELECT row_number() OVER () AS id, username, keyword, epoch_us(logged_at) AS us
  FROM search_log WHERE username IS NOT NULL AND keyword <> ''
), hit AS (
  SELECT DISTINCT s.id FROM s JOIN click_events c ON c.username = s.username
  WHERE starts_with(c.url, '/prod?id=')
    AND c.event_ms * 1000 BETWEEN s.us AND s.us + 1800000000
)
SELECT keyword, count(*) AS searches, count(hit.id) AS followed,
       count(hit.id) / count(*) AS rate
FROM s LEFT JOIN hit USING (id) GROUP BY keyword
"""

CHECKOUT_FUNNEL_SQL = """
WITH c AS (
  SELECT username, event_ms AS t, string_split(url, '?')[1] AS page,
         CAST(make_timestamp(event_ms * 1000) AS DATE) AS day
  FROM click_events WHERE username IS NOT NULL AND url IS NOT NULL AND event_ms IS NOT NULL
), one AS (
  SELECT username, day, min(t) AS t FROM c WHERE page = '/prod' GROUP BY ALL
), two AS (
  SELECT c.username, c.day, min(c.t) AS t FROM c JOIN one USING (username, day)
  WHERE page = '/cart' AND c.t >= one.t GROUP BY ALL
), three AS (
  SELECT c.username, c.day, min(c.t) AS t FROM c JOIN two USING (username, day)
  WHERE page = '/checkout' AND c.t >= two.t GROUP BY ALL
), steps AS (
  SELECT day, 1 AS step, '/prod' AS page FROM one
  UNION ALL SELECT day, 2, '/cart' FROM two
  UNION ALL SELECT day, 3, '/checkout' FROM three
), grid AS (
  SELECT day, step, page, n FROM (SELECT day, count(*) AS n FROM one GROUP BY day)
  CROSS JOIN (VALUES (1, '/prod'), (2, '/cart'), (3, '/checkout')) AS v(step, page)
)
SELECT grid.day, grid.step, grid.page, count(steps.day) AS users, count(steps.day) / n AS share
FROM grid LEFT JOIN steps ON steps.day = grid.day AND steps.step = grid.step
GROUP BY grid.day, grid.step, grid.page, n
"""

USER_RETENTION_SQL = """
WITH v AS (
  SELECT DISTINCT username, CAST(try_strptime(search_day, '%Y-%m-%d') AS DATE) AS day
  FROM search_log WHERE username IS NOT NULL
), u AS (
  SELECT username, day, min(day) OVER (PARTITION BY username) AS first_day
  FROM v WHERE day IS NOT NULL
), n AS (
  SELECT first_day, count(DISTINCT username) AS cohort_users FROM u GROUP BY first_day
)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM u JOIN n USING (first_day) GROUP BY first_day, day, cohort_users
"""

USER_ACTIVITY_PROFILE_SQL = """
WITH r AS (
  SELECT username, logged_at AS t, 1 AS s, 0 AS p, 0 AS a FROM search_log
  UNION ALL SELECT username, arrived_at, 0, 1, 0 FROM click_events
  UNION ALL SELECT username, arrived_at, 0, 0, 1 FROM ad_clicks
)
SELECT username, CAST(sum(s) AS BIGINT) AS searches, CAST(sum(p) AS BIGINT) AS page_clicks,
       CAST(sum(a) AS BIGINT) AS ad_clicks, min(t) AS first_seen, max(t) AS last_seen,
       count(DISTINCT CAST(t AS DATE)) AS active_days,
       username IN (SELECT username FROM blacklist
                    WHERE blocked AND username IS NOT NULL) AS blocked
FROM r WHERE username IS NOT NULL GROUP BY username
"""
