"""Click-stream jobs: counts, layout, hourly buckets, sessions, watermarks.

Input ``click_events``: username, url, event_ms (event time, epoch ms) and
arrived_at (arrival; the table is in arrival order).
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clicklens.functions.text import join_fields
from clicklens.functions.time import epoch_millis, hour_bucket_name
from clicklens.operators import layout, lateness, ranking, sessions
from clicklens.session import run_folder
from clicklens.sinks.files import write_parquet
from clicklens.streaming import partials
from clicklens.streaming.runner import for_each_batch, run_available
from clicklens.streaming.windows import sliding_windows, window_counts
from clicklens.tables import read_table, read_table_stream

CLICK_COLUMNS = ["username", "url", "event_ms", "arrived_at"]
SESSION_GAP_MS = 60_000


# ------------------------------------------------------------ batch jobs

def click_event_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_events").agg(F.count(F.lit(1)).alias("rows"))


def coalesce_clicks_job(spark: SparkSession, folder: str, partitions: int = 3) -> DataFrame:
    """At most ``partitions`` partitions, merged without a shuffle."""
    return read_table(spark, folder, "click_events").coalesce(partitions)


def repartition_clicks_job(spark: SparkSession, folder: str, partitions: int = 6) -> DataFrame:
    """Exactly ``partitions`` partitions of near-equal size (round robin)."""
    return read_table(spark, folder, "click_events").repartition(partitions)


def tag_rows_with_partition_job(spark: SparkSession, folder: str,
                                partitions: int = 6) -> DataFrame:
    """Each row with its 1-based partition before and after repartitioning."""
    return layout.tag_before_and_after(read_table(spark, folder, "click_events"),
                                       partitions)


def write_with_fixed_writers_job(spark: SparkSession, folder: str, writers: int = 4,
                                 target: str | None = None) -> DataFrame:
    """Write with exactly ``writers`` tasks (at most that many files); read back."""
    target = target or run_folder(spark, "clicks-fixed-writers")
    write_parquet(layout.with_writers(read_table(spark, folder, "click_events"), writers),
                  target)
    return spark.read.parquet(target)


def hourly_click_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    clicks = read_table(spark, folder, "click_events").where(F.col("event_ms").isNotNull())
    return (clicks.groupBy(hour_bucket_name(epoch_millis("event_ms")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("clicks")))


def hourly_top_urls_job(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked urls per UTC hour of event time (ties by url).

    Counts are partial per task before the shuffle; the top-n window keeps
    ``n`` rows per hour in each task before its own shuffle.
    """
    clicks = (read_table(spark, folder, "click_events")
              .where(F.col("event_ms").isNotNull() & F.col("url").isNotNull())
              .withColumn("hour", F.date_trunc("hour", epoch_millis("event_ms"))))
    counts = clicks.groupBy("hour", "url").agg(F.count(F.lit(1)).alias("clicks"))
    top = ranking.top_n_per_group(counts, ["hour"], [F.desc("clicks"), F.asc("url")], n)
    return top.select("hour", F.col("rank").cast("int"), "url", "clicks")


def dedupe_click_events(clicks: DataFrame) -> DataFrame:
    """One row per (username, url, event_ms), nulls matching nulls, with the
    earliest arrival. A partial aggregate keeps hot users cheap to shuffle."""
    return (clicks.groupBy("username", "url", "event_ms")
            .agg(F.min("arrived_at").alias("arrived_at")))


def dedupe_click_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_click_events(read_table(spark, folder, "click_events"))


def valid_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.where(F.col("event_ms").isNotNull() & F.col("username").isNotNull())


def user_session_summary(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    s = sessions.sessions(valid_clicks(clicks), "username", "event_ms", gap_ms)
    return s.groupBy("username").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("events").alias("clicks"),
        F.max(F.col("last_ms") - F.col("first_ms")).alias("longest_ms"))


def user_session_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_session_summary(read_table(spark, folder, "click_events"))


# ------------------------------------------------------------ stream jobs

def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(spark, folder, "click_events")


def sliding_click_counts(spark: SparkSession, clicks_stream: DataFrame, work: str,
                         size: str = "1 minute", slide: str = "5 seconds",
                         compact_every: int | None = 100) -> DataFrame:
    """Clicks per user in sliding event-time windows, every row counted."""
    def aggregate(batch: DataFrame) -> DataFrame:
        rows = valid_clicks(batch).withColumn("ts", epoch_millis("event_ms"))
        return window_counts(rows, "ts", slide, None, ["username"], "clicks")
    keys, measures = ["window_start", "window_end", "username"], ["clicks"]
    run_available(for_each_batch(clicks_stream, partials.partial_sink(
        f"{work}/partials", aggregate, compact_every, keys, measures)), f"{work}/checkpoint")
    steps = partials.read_merged_input(spark, f"{work}/partials")
    return sliding_windows(steps, size, slide, ["username"], "clicks")


def sliding_event_time_clicks_job(spark: SparkSession, folder: str,
                                  work: str | None = None) -> DataFrame:
    return sliding_click_counts(spark, _stream(spark, folder),
                                work or run_folder(spark, "sliding-clicks"))


def click_sessions_stream(spark: SparkSession, clicks_stream: DataFrame, work: str,
                          gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per user over a stream; late clicks re-merge their session."""
    def aggregate(batch: DataFrame) -> DataFrame:
        return sessions.session_fragments(valid_clicks(batch), "username",
                                          "event_ms", gap_ms)
    run_available(for_each_batch(clicks_stream,
                                 partials.partial_sink(f"{work}/fragments", aggregate)),
                  f"{work}/checkpoint")
    fragments = partials.read_partials(spark, f"{work}/fragments")
    merged = sessions.merge_fragments(fragments, "username", gap_ms)
    return merged.select(
        "username", epoch_millis("first_ms").alias("session_start"),
        epoch_millis(F.col("last_ms") + F.lit(gap_ms)).alias("session_end"),
        F.col("events").alias("clicks"))


def click_sessions_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return click_sessions_stream(spark, _stream(spark, folder),
                                 work or run_folder(spark, "click-sessions"))


# ---------------------------------------------- watermarked click windows

class LateAwareWindowCounts:
    """Per-batch logic of tumbling-window click counts with a watermark.

    The watermark is the largest event time seen so far minus ``delay_ms``;
    a row whose window end it has reached is late and dropped. The maximum
    is tracked per record in stream order (arrival, then position), within
    a batch and carried across batches in ``<work>/watermark/batch=<id>``.

    Window counts still open are carried in ``<work>/open/batch=<id>``: a
    batch adds its kept rows to the previous batch's open counts, emits the
    windows the watermark has closed to ``<work>/emitted/batch=<id>`` (each
    window exactly once, since later rows for it are late) and carries the
    rest. Work per batch is bounded by the open windows, not by the history.
    Dropped rows go to ``<work>/late``. Every output of batch ``id`` is
    rewritten whole when the batch is replayed after a failure.
    """

    COUNT_SCHEMA = "window_start_ms long, username string, clicks long"

    def __init__(self, spark: SparkSession, work: str, window_ms: int = 1000,
                 delay_ms: int = 0):
        self.spark, self.work = spark, work.rstrip("/")
        self.window_ms, self.delay_ms = window_ms, delay_ms

    def _previous(self, name: str, batch_id: int):
        if batch_id == 0:
            return None
        return self.spark.read.parquet(
            partials.batch_folder(f"{self.work}/{name}", batch_id - 1))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        mark = self._previous("watermark", batch_id)
        row = mark.first() if mark is not None else None
        carried = row["max_event_ms"] if row is not None else None
        carried_col = F.lit(carried).cast("bigint") if carried is not None else None
        rows = valid_clicks(batch).select(*CLICK_COLUMNS, "_pos")
        marked = lateness.mark_late(rows, "arrived_at", "_pos", "event_ms",
                                    self.window_ms, self.delay_ms, carried_col).persist()
        try:
            partials.write_batch(marked.where("is_late").select(*CLICK_COLUMNS),
                                 f"{self.work}/late", batch_id)
            stats = marked.agg(F.max("event_ms").alias("m"),
                               F.sum(F.col("is_late").cast("long")).alias("late")).first()
            known = [v for v in (carried, stats["m"]) if v is not None]
            new_max = max(known) if known else None
            kept = marked.where(~F.col("is_late")).withColumn(
                "window_start_ms",
                F.floor(F.col("event_ms") / self.window_ms).cast("bigint") * self.window_ms)
            counts = kept.groupBy("window_start_ms", "username").agg(
                F.count(F.lit(1)).alias("clicks"))
            previous_open = self._previous("open", batch_id)
            if previous_open is not None:
                counts = counts.unionByName(previous_open.select(*counts.columns))
            merged = counts.groupBy("window_start_ms", "username").agg(
                F.sum("clicks").alias("clicks")).persist()
            try:
                ends = F.col("window_start_ms") + self.window_ms
                closed = (ends <= F.lit(new_max - self.delay_ms)) if new_max is not None \
                    else F.lit(False)
                partials.write_batch(merged.where(closed), f"{self.work}/emitted", batch_id)
                partials.write_batch(merged.where(~closed), f"{self.work}/open", batch_id)
            finally:
                merged.unpersist()
            metrics = self.spark.createDataFrame(
                [(batch_id, new_max, int(stats["late"] or 0))],
                "batch_id long, max_event_ms long, late_rows long")
            partials.write_batch(metrics, f"{self.work}/watermark", batch_id)
        finally:
            marked.unpersist()

    def _last_open(self) -> DataFrame:
        opened = partials.read_partials(self.spark, f"{self.work}/open")
        last = opened.agg(F.max("batch")).first()[0]
        return opened.where(F.col("batch") == F.lit(last)).drop("batch")

    def emitted(self) -> DataFrame:
        """Windows emitted as the watermark closed them, each once."""
        return partials.read_partials(self.spark, f"{self.work}/emitted").drop("batch")

    def counts(self) -> DataFrame:
        """All kept clicks per window and user: the emitted windows plus those
        still open when the input ended (flushed, as at the end of a bounded
        stream)."""
        merged = self.emitted().unionByName(self._last_open())
        return merged.select(
            epoch_millis("window_start_ms").alias("window_start"),
            epoch_millis(F.col("window_start_ms") + self.window_ms).alias("window_end"),
            "username", "clicks")

    def late_rows(self) -> DataFrame:
        return partials.read_partials(self.spark, f"{self.work}/late").select(*CLICK_COLUMNS)

    def dropped_count(self) -> int:
        """Job metric: the number of rows dropped as late."""
        m = partials.read_partials(self.spark, f"{self.work}/watermark")
        return int(m.agg(F.sum("late_rows")).first()[0] or 0)


def watermarked_click_windows(spark: SparkSession, clicks_stream: DataFrame,
                              work: str, window_ms: int = 1000,
                              delay_ms: int = 0) -> LateAwareWindowCounts:
    """Run the stream (a file source) through ``LateAwareWindowCounts``.

    Rows with one arrival time keep the order of the source: by file, oldest
    first, then by their place in the file.
    """
    logic = LateAwareWindowCounts(spark, work, window_ms, delay_ms)
    place = F.struct(*[F.col(f"_metadata.{part}") for part in (
        "file_modification_time", "file_path", "row_index")])
    run_available(for_each_batch(clicks_stream.withColumn("_pos", place), logic),
                  f"{work}/checkpoint")
    return logic


def user_clicks_per_second_job(spark: SparkSession, folder: str,
                               work: str | None = None) -> DataFrame:
    """One-second windows, a watermark allowing no disorder."""
    return watermarked_click_windows(spark, _stream(spark, folder),
                                     work or run_folder(spark, "clicks-per-second")).counts()


def bounded_disorder_click_windows_job(spark: SparkSession, folder: str,
                                       work: str | None = None) -> DataFrame:
    """One-second windows, waiting 200 ms for out-of-order clicks."""
    return watermarked_click_windows(spark, _stream(spark, folder),
                                     work or run_folder(spark, "clicks-disorder"),
                                     delay_ms=200).counts()


def late_click_rows_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The rows a no-disorder watermark drops from one-second windows.

    Logs how many there are.
    """
    logic = watermarked_click_windows(spark, _stream(spark, folder),
                                      work or run_folder(spark, "late-clicks"))
    logging.getLogger(__name__).info("late clicks dropped: %d", logic.dropped_count())
    return logic.late_rows()


# --------------------------------------------------------- file sink job

def click_lines(clicks: DataFrame) -> DataFrame:
    """``username, url, event_ms`` text lines with their UTC hour bucket."""
    return (clicks.where(F.col("event_ms").isNotNull())
            .select(join_fields("username", "url", "event_ms", sep=", ").alias("value"),
                    hour_bucket_name(epoch_millis("event_ms")).alias("bucket"), "event_ms"))


def hourly_click_file_sink(spark: SparkSession, clicks_stream: DataFrame, work: str,
                           max_records_per_file: int = 1_000_000,
                           writers: int | None = None) -> DataFrame:
    """Write lines into hourly folders; the file sink's log makes replays add nothing."""
    out = f"{work}/out"
    # Each writer takes a contiguous, row-balanced stretch of event time: many
    # quiet hours, or a part of a busy one.
    writers = writers or spark.sparkContext.defaultParallelism
    lines = click_lines(clicks_stream).repartitionByRange(
        writers, "bucket", "event_ms").drop("event_ms")
    writer = (lines.writeStream.format("text")
              .option("path", out).option("lineSep", "\n")
              .option("maxRecordsPerFile", max_records_per_file)
              .partitionBy("bucket").outputMode("append"))
    run_available(writer, f"{work}/checkpoint")
    return (spark.read.option("lineSep", "\n").text(out)
            .select("bucket", F.col("value").alias("line")))


def hourly_click_file_sink_job(spark: SparkSession, folder: str,
                               work: str | None = None) -> DataFrame:
    return hourly_click_file_sink(spark, _stream(spark, folder),
                                  work or run_folder(spark, "hourly-click-files"))


# ------------------------------------------------------ keyed state job

CLICK_STATE_SCHEMA = "clicks long"
CLICK_TOTAL_SCHEMA = "username string, clicks long"


def count_per_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clicks per user within a task, so that a busy user sends few rows."""
    for batch in batches:
        users, clicks = batch.column(0).value_counts().flatten()
        yield pa.record_batch([users, clicks], names=["username", "clicks"])


def add_clicks_to_state(key, batches, state: GroupState):
    """Keyed state function: running click total per user, never expiring."""
    total = state.get[0] if state.exists else 0
    for pdf in batches:
        total += int(pdf["clicks"].sum())
    state.update((total,))
    yield pd.DataFrame({"username": [key[0]], "clicks": [total]})


def user_click_totals(spark: SparkSession, clicks_stream: DataFrame, work: str) -> DataFrame:
    """Running totals in keyed state; each batch appends the users it changed,
    and the latest total per user is the result."""
    users = clicks_stream.where(F.col("username").isNotNull()).select("username")
    users = users.mapInArrow(count_per_user, CLICK_TOTAL_SCHEMA)
    totals = users.groupBy("username").applyInPandasWithState(
        add_clicks_to_state, CLICK_TOTAL_SCHEMA, CLICK_STATE_SCHEMA, "update",
        GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        partials.write_batch(batch, f"{work}/changes", batch_id)

    run_available(for_each_batch(totals, sink, "update"), f"{work}/checkpoint")
    changes = partials.read_partials(spark, f"{work}/changes")
    return changes.groupBy("username").agg(F.max("clicks").alias("clicks"))


def user_click_totals_stream_job(spark: SparkSession, folder: str,
                                 work: str | None = None) -> DataFrame:
    return user_click_totals(spark, _stream(spark, folder),
                             work or run_folder(spark, "click-totals"))


# ------------------------------------------------- expected-result SQL

CLICK_EVENT_COUNT_SQL = "SELECT count(*) AS rows FROM click_events"
CLICK_ROWS_SQL = "SELECT username, url, event_ms, arrived_at FROM click_events"
HOURLY_CLICK_BUCKETS_SQL = """
SELECT strftime(make_timestamp(event_ms * 1000), '%Y-%m-%d--%H') AS bucket, count(*) AS clicks
FROM click_events WHERE event_ms IS NOT NULL GROUP BY 1
"""
HOURLY_TOP_URLS_SQL = """
SELECT hour, CAST(rank AS INTEGER) AS rank, url, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY clicks DESC, url) AS rank
  FROM (SELECT date_trunc('hour', make_timestamp(event_ms * 1000)) AS hour, url, count(*) AS clicks
        FROM click_events WHERE event_ms IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 3
"""
DEDUPE_CLICK_EVENTS_SQL = """
SELECT username, url, event_ms, min(arrived_at) AS arrived_at
FROM click_events GROUP BY username, url, event_ms
"""
_SESSION_IDS = """
WITH v AS (SELECT username, event_ms FROM click_events
           WHERE event_ms IS NOT NULL AND username IS NOT NULL),
g AS (SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY username ORDER BY event_ms)
                     <= 60000 THEN 0 ELSE 1 END AS new_session FROM v),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY username ORDER BY event_ms
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
"""
CLICK_SESSIONS_SQL = _SESSION_IDS + """
SELECT username, make_timestamp(min(event_ms) * 1000) AS session_start,
       make_timestamp((max(event_ms) + 60000) * 1000) AS session_end, count(*) AS clicks
FROM s GROUP BY username, sid
"""
USER_SESSION_SUMMARY_SQL = _SESSION_IDS + """
SELECT username, count(*) AS sessions, CAST(sum(n) AS BIGINT) AS clicks, max(len) AS longest_ms
FROM (SELECT username, sid, count(*) AS n, max(event_ms) - min(event_ms) AS len
      FROM s GROUP BY username, sid) GROUP BY username
"""
SLIDING_EVENT_TIME_CLICKS_SQL = """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       username, count(*) AS clicks
FROM (SELECT username, (event_ms // 5000 - k) * 5000 AS ws
      FROM click_events, range(12) r(k)
      WHERE event_ms IS NOT NULL AND username IS NOT NULL)
GROUP BY ws, username
"""
_LATE_MARKED = """
WITH s AS (SELECT *, row_number() OVER () AS pos FROM click_events),
v AS (SELECT * FROM s WHERE event_ms IS NOT NULL AND username IS NOT NULL),
m AS (SELECT *, max(event_ms) OVER (ORDER BY arrived_at, pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM v)
"""


def _late_windows_sql(delay_ms: int) -> str:
    return _LATE_MARKED + f"""
SELECT make_timestamp((event_ms // 1000) * 1000000) AS window_start,
       make_timestamp((event_ms // 1000 + 1) * 1000000) AS window_end,
       username, count(*) AS clicks
FROM m WHERE NOT coalesce(max_before - {delay_ms} >= (event_ms // 1000 + 1) * 1000, false)
GROUP BY 1, 2, 3
"""


USER_CLICKS_PER_SECOND_SQL = _late_windows_sql(0)
BOUNDED_DISORDER_CLICK_WINDOWS_SQL = _late_windows_sql(200)
LATE_CLICK_ROWS_SQL = _LATE_MARKED + """
SELECT username, url, event_ms, arrived_at FROM m
WHERE max_before >= (event_ms // 1000 + 1) * 1000
"""
HOURLY_CLICK_FILE_SINK_SQL = """
SELECT strftime(make_timestamp(event_ms * 1000), '%Y-%m-%d--%H') AS bucket,
       concat_ws(', ', coalesce(username, ''), coalesce(url, ''), CAST(event_ms AS VARCHAR)) AS line
FROM click_events WHERE event_ms IS NOT NULL
"""
USER_CLICK_TOTALS_SQL = """
SELECT username, count(*) AS clicks FROM click_events WHERE username IS NOT NULL GROUP BY username
"""
