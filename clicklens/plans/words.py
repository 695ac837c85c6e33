"""Word counts over text lines: counts, token lists, ordered rankings.

Words are the pieces between single space characters (see
``clicklens.functions.text.split_words``); counting is case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.text import split_words
from clicklens.operators import ranking
from clicklens.session import run_folder, work_root
from clicklens.sinks.files import write_lines
from clicklens.streaming import partials
from clicklens.streaming.runner import for_each_batch, run_available
from clicklens.streaming.windows import sliding_windows, window_counts
from clicklens.tables import read_table, read_table_stream


def explode_words(lines: DataFrame, value: str = "value",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence (null lines give none)."""
    return lines.select(*keep, F.explode(split_words(F.col(value))).alias("word"))


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """(word, count) over all lines; partial counts per task before the shuffle."""
    return (explode_words(lines, value).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """Counts as text lines ``word,count``."""
    return counts.select(F.concat_ws(",", "word", F.col("count").cast("string"))
                         .alias("value"))


def word_count_job(spark: SparkSession, folder: str,
                   target: str | None = None) -> DataFrame:
    """Count words, write ``word,count`` text lines, return the counts."""
    target = target or run_folder(spark, "word-count")
    work_root(spark)
    counts = word_counts(read_table(spark, folder, "word_lines")).checkpoint()
    write_lines(word_count_lines(counts), target)
    return counts


def tokenize_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "word_lines").where(F.col("value").isNotNull())
    return lines.select("arrived_at", "value", split_words("value").alias("words"))


def words_by_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """All words with positions by descending count (ties by word), in order."""
    counts = word_counts(read_table(spark, folder, "word_lines"))
    ranked = ranking.sorted_positions(counts, [F.desc("count"), F.asc("word")])
    return ranked.select("position", "word", "count")


def top_words_job(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    counts = word_counts(read_table(spark, folder, "word_lines"))
    order = [F.desc("count"), F.asc("word")]
    top = ranking.global_top_k(counts, order, k)
    # ranks k rows that the limit already reduced
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int")
                      .alias("rank"), "word", "count")


WORDS_SQL = r"""
WITH lines AS (
  SELECT value, rtrim(value, ' ') AS stripped FROM word_lines WHERE value IS NOT NULL
), pieces AS (
  SELECT CASE WHEN value <> '' AND stripped = '' THEN []::VARCHAR[]
              ELSE string_split(stripped, ' ') END AS words
  FROM lines
)
SELECT unnest(words) AS word FROM pieces
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM ({WORDS_SQL}) GROUP BY word
"""

TOKENIZE_LINES_SQL = r"""
SELECT arrived_at, value,
       CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(value, ' '), ' ') END AS words
FROM word_lines WHERE value IS NOT NULL
"""

WORDS_BY_COUNT_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word) AS position, word, count
FROM ({WORD_COUNT_SQL})
"""

TOP_WORDS_SQL = f"""
SELECT CAST(position AS INTEGER) AS rank, word, count
FROM ({WORDS_BY_COUNT_SQL}) WHERE position <= 3
"""


# ------------------------------------------------------------ stream jobs

def _line_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(spark, folder, "word_lines")


def windowed_word_counts(spark: SparkSession, lines_stream: DataFrame, work: str,
                         size: str, slide: str | None,
                         compact_every: int | None = 100) -> DataFrame:
    """Word counts per arrival-time window, every line counted."""
    def aggregate(batch: DataFrame) -> DataFrame:
        words = explode_words(batch, keep=("arrived_at",))
        return window_counts(words, "arrived_at", slide or size, None, ["word"], "count")
    keys, measures = ["window_start", "window_end", "word"], ["count"]
    run_available(for_each_batch(lines_stream, partials.partial_sink(
        f"{work}/partials", aggregate, compact_every, keys, measures)), f"{work}/checkpoint")
    if not slide:
        return partials.read_merged(spark, f"{work}/partials", keys, measures)
    steps = partials.read_merged_input(spark, f"{work}/partials")
    return sliding_windows(steps, size, slide, ["word"], "count")


def stream_word_count_per_batch_job(spark: SparkSession, folder: str,
                                    work: str | None = None) -> DataFrame:
    """Counts within each one-second arrival batch; nothing carried over."""
    counts = windowed_word_counts(spark, _line_stream(spark, folder),
                                  work or run_folder(spark, "word-count-per-batch"),
                                  "1 second", None)
    return counts.select(F.col("window_start").alias("batch_start"), "word", "count")


def sliding_word_count_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Counts in 5-second windows sliding by 1 second of arrival time."""
    return windowed_word_counts(spark, _line_stream(spark, folder),
                                work or run_folder(spark, "sliding-word-count"),
                                "5 seconds", "1 second")


def running_word_totals(spark: SparkSession, lines_stream: DataFrame, work: str) -> DataFrame:
    """Running totals kept in streaming state; every batch writes the full
    snapshot (complete mode) and the latest snapshot is the result."""
    totals = word_counts(lines_stream)

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        partials.write_batch(batch, f"{work}/snapshots", batch_id)

    run_available(for_each_batch(totals, snapshot, "complete"), f"{work}/checkpoint")
    snaps = partials.read_partials(spark, f"{work}/snapshots")
    last = snaps.agg(F.max("batch")).first()[0]
    return snaps.where(F.col("batch") == F.lit(last)).select("word", "count")


def running_word_totals_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return running_word_totals(spark, _line_stream(spark, folder),
                               work or run_folder(spark, "running-word-totals"))


def bounded_stream_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming word count's logic run once over bounded input: only
    the final totals come out."""
    return word_counts(read_table(spark, folder, "word_lines"))


def word_total_changes(spark: SparkSession, lines_stream: DataFrame, work: str,
                       chunk: int = 1_000_000) -> DataFrame:
    """After each occurrence of a word, the word's new running total.

    Each batch adds its counts to the totals that the batch before has stored, and
    reads nothing older. The running totals are generated from a word's total before
    and after the batch, in chunks of ``chunk`` that are spread over tasks, so no task
    holds all rows of a frequent word. A replayed batch rewrites its own output.
    """
    totals = f"{work}/totals"

    def changes(batch: DataFrame, batch_id: int) -> None:
        added = word_counts(batch).select("word", F.col("count").alias("added"),
                                          F.lit(0).cast("long").alias("previous"))
        if batch_id:
            before = batch.sparkSession.read.parquet(partials.batch_folder(totals, batch_id - 1))
            added = added.unionByName(before.select(
                "word", F.lit(0).cast("long").alias("added"), F.col("total").alias("previous")))
        summed = added.groupBy("word").agg(F.sum("added").alias("added"),
                                           F.sum("previous").alias("previous"))
        partials.write_batch(summed.withColumn("total", F.col("added") + F.col("previous")),
                             totals, batch_id)
        steps = batch.sparkSession.read.parquet(
            partials.batch_folder(totals, batch_id)).where("added > 0")
        chunks = steps.withColumn("_chunk", F.explode(F.sequence(
            F.lit(0).cast("long"), F.floor((F.col("added") - 1) / chunk).cast("long"))))
        first = F.col("previous") + 1 + F.col("_chunk") * chunk
        last = F.least(F.col("previous") + F.col("added"), first + (chunk - 1))
        partials.write_batch(
            chunks.repartition("word", "_chunk")
            .select("word", F.explode(F.sequence(first, last)).alias("running_count")),
            f"{work}/changes", batch_id)

    run_available(for_each_batch(lines_stream, changes), f"{work}/checkpoint")
    return partials.read_partials(spark, f"{work}/changes").drop("batch")


def word_total_changes_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return word_total_changes(spark, _line_stream(spark, folder),
                              work or run_folder(spark, "word-total-changes"))


def _windowed_words_sql(size_s: int, slide_s: int) -> str:
    return f"""
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + {size_s}) * 1000000) AS window_end, word, count(*) AS count
FROM (SELECT (epoch_us(arrived_at) // 1000000 // {slide_s} - k) * {slide_s} AS ws, word
      FROM (SELECT arrived_at, unnest(words) AS word FROM ({TOKENIZE_LINES_SQL})),
           range({size_s // slide_s}) r(k))
GROUP BY ws, word
"""


SLIDING_WORD_COUNT_SQL = _windowed_words_sql(5, 1)
STREAM_WORD_COUNT_PER_BATCH_SQL = f"""
SELECT window_start AS batch_start, word, count FROM ({_windowed_words_sql(1, 1)})
"""
WORD_TOTAL_CHANGES_SQL = f"""
SELECT word, CAST(n AS BIGINT) AS running_count
FROM ({WORD_COUNT_SQL}) c, range(1, c.count + 1) r(n)
"""
