"""Search-log jobs: parsing raw lines, distinct users, keyword rankings.

Inputs are the raw tab-separated lines (``search_lines``: day, user,
keyword, city, platform, version) and the typed log (``search_log``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.parsing import lenient_date
from clicklens.functions.text import field_at, split_fields
from clicklens.operators import aggregates, filters, ranking
from clicklens.session import run_folder
from clicklens.sinks.catalog import save_table
from clicklens.sinks.files import write_lines, write_parquet
from clicklens.sources.files import read_lines
from clicklens.streaming import partials
from clicklens.streaming.runner import for_each_batch, run_available
from clicklens.streaming.windows import sliding_windows, window_counts
from clicklens.tables import read_table, read_table_stream

# Allow-lists of the daily keyword ranking: city, platform and app version.
DEFAULT_ALLOW = {
    "city": ["norhaven"],
    "platform": ["android"],
    "app_version": ["1.0", "1.2", "1.5", "2.0"],
}

SEARCH_FIELDS = ["day", "username", "keyword", "city", "platform", "app_version"]


# ---------------------------------------------------------------- parsing

# A line with at least six tab-separated fields once trailing empty fields
# are dropped, whose first field is shaped year-month-day and whose second
# (user) and third (keyword) fields are non-empty. Fields four and five may be
# empty; after the fifth tab something other than a tab must follow.
VALID_LINE_SHAPE = (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\t[^\t]+\t[^\t]+\t[^\t]*\t[^\t]*\t"
                    r"[\s\S]*[^\t][\s\S]*$")


def search_line_is_valid(value: Column) -> Column:
    """True for a line the parser accepts: the shape above and a real date.

    Checked on the raw text, so the filter does not split the line; null
    lines give null, which a filter drops.
    """
    day = F.substring_index(value, "\t", 1)
    return value.rlike(VALID_LINE_SHAPE) & F.try_to_date(day, "y-M-d").isNotNull()


def parse_search_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed rows of the valid raw lines: day, username, keyword, city,
    platform, app_version, each field as written (only the day is parsed).

    Fields are split at tabs with trailing empty fields dropped.
    """
    f = split_fields(F.col(value), "\t")
    valid = lines.where(search_line_is_valid(F.col(value))).select(f.alias("_f"))
    return valid.select(
        F.try_to_date(F.get(F.col("_f"), 0), "y-M-d").alias("day"),
        *[F.get(F.col("_f"), i).alias(name)
          for i, name in enumerate(SEARCH_FIELDS) if i > 0])


def quarantine_search_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The rejected lines with the original text and the reason:
    ``null_line``, ``too_few_fields``, ``bad_date``, ``empty_user`` or
    ``empty_keyword``. Reasons are worked out for rejected lines only."""
    rejected = lines.where(~F.coalesce(search_line_is_valid(F.col(value)), F.lit(False)))
    f = split_fields(F.col(value), "\t")
    with_fields = rejected.select(F.col(value).alias("value"), f.alias("_f"))
    day = lenient_date(F.get(F.col("_f"), 0))
    reason = (F.when(F.col("value").isNull(), F.lit("null_line"))
              .when(F.size("_f") < 6, F.lit("too_few_fields"))
              .when(day.isNull(), F.lit("bad_date"))
              .when(F.length(F.get(F.col("_f"), 1)) == 0, F.lit("empty_user"))
              .when(F.length(F.get(F.col("_f"), 2)) == 0, F.lit("empty_keyword"))
              .otherwise(F.lit("invalid")))
    return with_fields.select("value", reason.alias("reason"))


def parse_search_lines_job(spark: SparkSession, folder: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """Typed rows of the valid raw lines; invalid lines go to a quarantine
    folder (Parquet: original text and reason)."""
    lines = read_table(spark, folder, "search_lines")
    write_parquet(quarantine_search_lines(lines),
                  quarantine_path or run_folder(spark, "search-quarantine"))
    return parse_search_lines(lines)


# ----------------------------------------------------------- flagship job

def daily_top_keywords(searches: DataFrame, allow: Mapping[str, Sequence[str] | None],
                       n: int = 3) -> DataFrame:
    """Top ``n`` keywords per day by distinct users among allowed searches.

    Returns day, keyword, uv, rank (1..n, ties by keyword), day_total (sum of
    the kept uv of the day) and day_rank (days by day_total descending,
    ties by the earlier day).
    """
    allowed = filters.allow_list_filter(searches, allow,
                                        ["city", "platform", "app_version"])
    uv = aggregates.distinct_count(allowed, ["day", "keyword"], "username", "uv")
    top = ranking.top_n_per_group(uv, ["day"], [F.desc("uv"), F.asc("keyword")], n)
    # The day total is a window over the day's kept rows, which the top-n
    # window already partitioned by day, so it adds no shuffle. The day
    # ranking is a window without partition keys, but its input is the kept
    # rows only: at most n per calendar day, whatever the size of the log.
    # Ranking them in place keeps the plan to a single pass over the input.
    with_total = top.withColumn("day_total",
                                F.sum("uv").over(Window.partitionBy("day")))
    ranked = with_total.withColumn(
        "day_rank", F.dense_rank().over(Window.orderBy(F.desc("day_total"), F.asc("day"))))
    return ranked.select("day", "keyword", "uv",
                         F.col("rank").cast("int").alias("rank"),
                         F.col("day_total").cast("bigint").alias("day_total"),
                         F.col("day_rank").cast("int").alias("day_rank"))


def daily_top_keywords_job(spark: SparkSession, folder: str,
                           table: str = "daily_top_keywords",
                           allow: Mapping[str, Sequence[str] | None] | None = None,
                           n: int = 3) -> DataFrame:
    """Raw lines -> quarantine table + ranking table (both replaced on rerun)."""
    lines = read_table(spark, folder, "search_lines")
    save_table(quarantine_search_lines(lines), f"{table}_quarantine")
    result = daily_top_keywords(parse_search_lines(lines),
                                DEFAULT_ALLOW if allow is None else allow, n)
    save_table(result, table)
    return spark.table(table)


# ------------------------------------------------------ typed search log

def search_log_with_day(spark: SparkSession, folder: str) -> DataFrame:
    log = read_table(spark, folder, "search_log")
    return log.withColumn("day", lenient_date("search_day"))


def unique_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct non-null usernames (a list, not a count)."""
    log = read_table(spark, folder, "search_log")
    return log.select("username").where(F.col("username").isNotNull()).distinct()


def distinct_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    log = read_table(spark, folder, "search_log")
    return log.select("city").where(F.col("city").isNotNull()).distinct()


def daily_uv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per day."""
    log = search_log_with_day(spark, folder).where(F.col("username").isNotNull())
    return aggregates.distinct_count(log, ["day"], "username", "uv")


def daily_uv_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per day, from one sketch a day."""
    log = search_log_with_day(spark, folder).where(F.col("day").isNotNull())
    return aggregates.approx_distinct_count(log, ["day"], "username",
                                            "uv_estimate")


def keyword_uv_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    log = (search_log_with_day(spark, folder)
           .where(F.col("username").isNotNull()))
    return aggregates.distinct_count(log, ["day", "keyword"], "username", "uv")


def keyword_uv(spark: SparkSession, folder: str) -> DataFrame:
    """uv per (day, keyword) counting distinct non-null users (0 possible)."""
    log = search_log_with_day(spark, folder)
    return aggregates.distinct_count(log, ["day", "keyword"], "username", "uv")


def daily_keyword_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.list_with_total(keyword_uv(spark, folder), ["day"],
                                      "keyword", "uv", "keywords", "uv_sum")


def keyword_rank_in_day_job(spark: SparkSession, folder: str) -> DataFrame:
    ranked = ranking.number_within_group(keyword_uv(spark, folder), ["day"],
                                         [F.desc("uv"), F.asc("keyword")])
    return ranked.withColumn("position", F.col("position").cast("int"))


def keyword_share_of_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.with_group_total(keyword_uv(spark, folder), ["day"], "uv",
                                    "day_total").select(
        "day", "keyword", "uv", F.col("day_total").cast("bigint"))


def trending_keywords(searches: DataFrame, n: int = 3) -> DataFrame:
    """Per day the ``n`` keywords whose users rose most above the week before.

    Takes day, username and keyword. The rise is 7 times the keyword's distinct
    users of the day less their sum over the 7 days before, where a day without
    the keyword counts 0. Days are ranked from the 8th on, keywords only if they
    rose; ties go by keyword. Rows with a null day or an empty name or keyword
    don't count.
    """
    counted = searches.where("day is not null and username <> '' and keyword <> ''")
    # one row per keyword and day is left here, so a window holds a row a day at most
    users = aggregates.distinct_count(counted, ["keyword", "day"], "username", "users")
    week = Window.partitionBy("keyword").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    first_day = counted.agg(F.min("day")).scalar()
    rising = (users.withColumn("week_users", F.coalesce(F.sum("users").over(week), F.lit(0)))
              .withColumn("rise", 7 * F.col("users") - F.col("week_users"))
              .where((F.col("rise") > 0) & (F.col("day") >= F.date_add(first_day, 7))))
    return ranking.top_n_per_group(rising, ["day"], [F.desc("rise"), F.asc("keyword")], n).select(
        "day", F.col("rank").cast("int").alias("rank"), "keyword", "users", "week_users")


def trending_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three fastest rising keywords of each day of the search log."""
    return trending_keywords(search_log_with_day(spark, folder))


def allow_list_search_filter_job(spark: SparkSession, folder: str,
                                 allow: Mapping[str, Sequence[str] | None] | None = None
                                 ) -> DataFrame:
    log = read_table(spark, folder, "search_log")
    return filters.allow_list_filter(log, DEFAULT_ALLOW if allow is None else allow,
                                     ["city", "platform", "app_version"])


def sample_search_log_job(spark: SparkSession, folder: str,
                          fraction: float = 0.2, seed: int = 17) -> DataFrame:
    return filters.bernoulli_sample(read_table(spark, folder, "search_log"),
                                    fraction, seed)


def hourly_search_uv_by_city_job(spark: SparkSession, folder: str) -> DataFrame:
    log = (read_table(spark, folder, "search_log")
           .where(F.col("city").isNotNull() & F.col("username").isNotNull())
           .withColumn("hour", F.date_trunc("hour", "logged_at")))
    return aggregates.distinct_count(log, ["hour", "city"], "username", "uv")


def search_keyword_field_job(spark: SparkSession, folder: str) -> DataFrame:
    """The third tab-separated field of each raw line (null when missing)."""
    lines = read_table(spark, folder, "search_lines")
    return lines.select("value", field_at("value", "\t", 2).alias("field"))


def copy_search_lines_text_job(spark: SparkSession, folder: str,
                               target: str | None = None) -> DataFrame:
    """Copy raw lines to a folder of text part files and read them back."""
    target = target or run_folder(spark, "search-lines-text")
    write_lines(read_table(spark, folder, "search_lines"), target)
    return read_lines(spark, target)


# ------------------------------------------------- expected-result SQL
# DuckDB statements over the input tables registered as views by name. They
# state each job's result independently of the Spark plan and are used by
# the tests to check the jobs.

PARSED_SEARCH_LINES_SQL = r"""
WITH split AS (
  SELECT value, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
  FROM search_lines
)
SELECT CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) AS day,
       f[2] AS username, f[3] AS keyword, f[4] AS city, f[5] AS platform,
       f[6] AS app_version
FROM split
WHERE len(f) >= 6
  AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL
  AND length(f[2]) > 0 AND length(f[3]) > 0
"""

DAILY_TOP_KEYWORDS_SQL = r"""
WITH parsed AS (""" + PARSED_SEARCH_LINES_SQL + r"""),
uv AS (
  SELECT day, keyword, count(DISTINCT username) AS uv
  FROM parsed
  WHERE city IN ('norhaven') AND platform IN ('android')
    AND app_version IN ('1.0', '1.2', '1.5', '2.0')
  GROUP BY day, keyword
), top AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY uv DESC, keyword) AS INTEGER) AS rank
  FROM uv QUALIFY rank <= 3
), totals AS (
  SELECT *, CAST(sum(uv) OVER (PARTITION BY day) AS BIGINT) AS day_total FROM top
)
SELECT day, keyword, uv, rank, day_total,
       CAST(dense_rank() OVER (ORDER BY day_total DESC, day) AS INTEGER) AS day_rank
FROM totals
"""

UNIQUE_VISITORS_SQL = """
SELECT DISTINCT username FROM search_log WHERE username IS NOT NULL
"""

DISTINCT_CITIES_SQL = """
SELECT DISTINCT city FROM search_log WHERE city IS NOT NULL
"""

_LOG_DAY = """CAST(try_strptime(search_day, '%Y-%m-%d') AS DATE)"""

DAILY_UV_SQL = f"""
SELECT {_LOG_DAY} AS day, count(DISTINCT username) AS uv
FROM search_log
WHERE search_day IS NOT NULL AND username IS NOT NULL
GROUP BY 1
"""

KEYWORD_UV_PER_DAY_SQL = f"""
SELECT {_LOG_DAY} AS day, keyword, count(DISTINCT username) AS uv
FROM search_log
WHERE search_day IS NOT NULL AND username IS NOT NULL AND keyword IS NOT NULL
GROUP BY 1, 2
"""

_KEYWORD_UV = f"""
SELECT {_LOG_DAY} AS day, keyword, count(DISTINCT username) AS uv
FROM search_log
WHERE search_day IS NOT NULL AND keyword IS NOT NULL
GROUP BY 1, 2
"""

TRENDING_KEYWORDS_SQL = f"""
WITH users AS (
    SELECT {_LOG_DAY} AS day, keyword, count(DISTINCT username) AS users
    FROM search_log
    WHERE {_LOG_DAY} IS NOT NULL AND username <> '' AND keyword <> ''
    GROUP BY 1, 2),
weeks AS (
    SELECT u.day, u.keyword, u.users, CAST(coalesce(sum(b.users), 0) AS BIGINT) AS week_users
    FROM users u LEFT JOIN users b
      ON b.keyword = u.keyword AND b.day BETWEEN u.day - 7 AND u.day - 1
    GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * users - week_users DESC, keyword)
              AS rank
    FROM weeks
    WHERE 7 * users > week_users AND day >= (SELECT min(day) + 7 FROM users))
SELECT day, CAST(rank AS INTEGER) AS rank, keyword, users, week_users FROM ranked WHERE rank <= 3
"""

DAILY_KEYWORD_LISTS_SQL = f"""
WITH uv AS ({_KEYWORD_UV})
SELECT day,
       list({{'keyword': keyword, 'uv': uv}} ORDER BY keyword) AS keywords,
       CAST(sum(uv) AS BIGINT) AS uv_sum
FROM uv GROUP BY day
"""

KEYWORD_RANK_IN_DAY_SQL = f"""
WITH uv AS ({_KEYWORD_UV})
SELECT day, keyword, uv,
       CAST(row_number() OVER (PARTITION BY day ORDER BY uv DESC, keyword) AS INTEGER) AS position
FROM uv
"""

KEYWORD_SHARE_OF_DAY_SQL = f"""
WITH uv AS ({_KEYWORD_UV})
SELECT day, keyword, uv, CAST(sum(uv) OVER (PARTITION BY day) AS BIGINT) AS day_total
FROM uv
"""

ALLOW_LIST_SEARCH_FILTER_SQL = """
SELECT * FROM search_log
WHERE city IN ('norhaven') AND platform IN ('android')
  AND app_version IN ('1.0', '1.2', '1.5', '2.0')
"""

HOURLY_SEARCH_UV_BY_CITY_SQL = """
SELECT date_trunc('hour', logged_at) AS hour, city, count(DISTINCT username) AS uv
FROM search_log
WHERE city IS NOT NULL AND username IS NOT NULL
GROUP BY 1, 2
"""

SEARCH_KEYWORD_FIELD_SQL = r"""
SELECT value, string_split(rtrim(value, chr(9)), chr(9))[3] AS field
FROM search_lines
"""

COPY_SEARCH_LINES_TEXT_SQL = """
SELECT value FROM search_lines
"""


# ------------------------------------------------------------ stream jobs

def _search_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(spark, folder, "search_log")


def sliding_keyword_counts(spark: SparkSession, log_stream: DataFrame, work: str,
                           size: str = "10 seconds", slide: str = "5 seconds",
                           compact_every: int | None = 100) -> DataFrame:
    """Searches per keyword in sliding windows of logged_at, every row counted."""
    def aggregate(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
        return window_counts(rows, "logged_at", slide, None, ["keyword"], "search_count")
    keys, measures = ["window_start", "window_end", "keyword"], ["search_count"]
    run_available(for_each_batch(log_stream, partials.partial_sink(
        f"{work}/partials", aggregate, compact_every, keys, measures)), f"{work}/checkpoint")
    steps = partials.read_merged_input(spark, f"{work}/partials")
    return sliding_windows(steps, size, slide, ["keyword"], "search_count")


def keyword_counts_sliding_job(spark: SparkSession, folder: str,
                               work: str | None = None) -> DataFrame:
    return sliding_keyword_counts(spark, _search_stream(spark, folder),
                                  work or run_folder(spark, "keyword-sliding"))


def hot_search_words_job(spark: SparkSession, folder: str, n: int = 3,
                         work: str | None = None) -> DataFrame:
    """Top ``n`` keywords per sliding window, ranked on the merged counts."""
    counts = sliding_keyword_counts(spark, _search_stream(spark, folder),
                                    work or run_folder(spark, "hot-search-words"))
    top = ranking.top_n_per_group(counts, ["window_start"],
                                  [F.desc("search_count"), F.asc("keyword")], n)
    return top.select("window_start", "window_end", "keyword", "search_count",
                      F.col("rank").cast("int"))


class DailyRankingUpdater:
    """Per-batch upkeep of the daily keyword ranking of a search stream.

    Each batch stores the (day, keyword, username) triples not seen in earlier
    batches under ``<work>/users/batch=<id>``, and their number per day and
    keyword under ``<work>/counts/batch=<id>``. The days it touched are ranked
    from the sums of those numbers and written to ``<work>/result``, replacing
    exactly those days' partitions (dynamic partition overwrite). Late rows
    update their day whenever they arrive; a replayed batch rewrites its own
    folders.
    """

    TRIPLES = "day date, keyword string, username string"
    COUNTS = "day date, keyword string, uv long"

    def __init__(self, spark: SparkSession, work: str,
                 allow: Mapping[str, Sequence[str] | None], n: int = 3):
        self.spark, self.work, self.allow, self.n = spark, work.rstrip("/"), allow, n

    def triples(self, batch: DataFrame) -> DataFrame:
        rows = filters.allow_list_filter(batch, self.allow,
                                         ["city", "platform", "app_version"])
        rows = rows.where(F.col("username").isNotNull() & (F.col("username") != "")
                          & F.col("keyword").isNotNull() & (F.col("keyword") != ""))
        return (rows.select(F.to_date("logged_at").alias("day"), "keyword", "username")
                .distinct())

    def _stored(self, name: str, schema: str) -> DataFrame:
        # an explicit schema: batches without an allowed search hold no rows
        return partials.read_partials(self.spark, f"{self.work}/{name}",
                                      f"{schema}, batch long")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        triples = self.triples(batch)
        if batch_id:
            seen = self._stored("users", self.TRIPLES).where(F.col("batch") < batch_id)
            triples = triples.join(seen, ["day", "keyword", "username"], "left_anti")
        partials.write_batch(triples, f"{self.work}/users", batch_id)
        users = self._stored("users", self.TRIPLES).where(F.col("batch") == batch_id)
        partials.write_batch(users.groupBy("day", "keyword").agg(F.count("*").alias("uv")),
                             f"{self.work}/counts", batch_id)
        counts = self._stored("counts", self.COUNTS).where(F.col("batch") <= batch_id)
        touched = counts.where(F.col("batch") == batch_id).select("day").distinct()
        uv = (counts.join(touched, "day", "left_semi").groupBy("day", "keyword")
              .agg(F.sum("uv").alias("uv")))
        top = ranking.top_n_per_group(uv, ["day"], [F.desc("uv"), F.asc("keyword")], self.n)
        ranked = ranking.with_group_total(top, ["day"], "uv", "day_total")
        (ranked.select("keyword", "uv", F.col("rank").cast("int"),
                       F.col("day_total").cast("bigint"), "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{self.work}/result"))

    def result(self) -> DataFrame:
        schema = "keyword string, uv long, rank int, day_total long, day date"
        return self.spark.read.schema(schema).parquet(f"{self.work}/result").select(
            "day", "keyword", "uv", "rank", "day_total")


def daily_top_keywords_stream(spark: SparkSession, log_stream: DataFrame, work: str,
                              allow: Mapping[str, Sequence[str] | None] | None = None,
                              n: int = 3) -> DataFrame:
    updater = DailyRankingUpdater(spark, work, DEFAULT_ALLOW if allow is None else allow, n)
    run_available(for_each_batch(log_stream, updater), f"{work}/checkpoint")
    return updater.result()


def daily_top_keywords_streaming_job(spark: SparkSession, folder: str,
                                     work: str | None = None) -> DataFrame:
    return daily_top_keywords_stream(spark, _search_stream(spark, folder),
                                     work or run_folder(spark, "daily-ranking-stream"))


KEYWORD_COUNTS_SLIDING_SQL = """
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       keyword, count(*) AS search_count
FROM (SELECT (epoch_us(logged_at) // 1000000 // 5 - k) * 5 AS ws, keyword
      FROM search_log, range(2) r(k) WHERE keyword IS NOT NULL AND keyword <> '')
GROUP BY ws, keyword
"""
HOT_SEARCH_WORDS_SQL = f"""
SELECT window_start, window_end, keyword, search_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY search_count DESC, keyword) AS rank
  FROM ({KEYWORD_COUNTS_SLIDING_SQL})
) WHERE rank <= 3
"""
DAILY_TOP_KEYWORDS_STREAMING_SQL = """
WITH uv AS (
  SELECT CAST(logged_at AS DATE) AS day, keyword, count(DISTINCT username) AS uv
  FROM search_log
  WHERE city IN ('norhaven') AND platform IN ('android')
    AND app_version IN ('1.0', '1.2', '1.5', '2.0')
    AND username IS NOT NULL AND username <> '' AND keyword IS NOT NULL AND keyword <> ''
  GROUP BY 1, 2
), top AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY uv DESC, keyword) AS INTEGER) AS rank
  FROM uv QUALIFY rank <= 3
)
SELECT day, keyword, uv, rank, CAST(sum(uv) OVER (PARTITION BY day) AS BIGINT) AS day_total FROM top
"""
