"""Streams over several micro-batches, restarts and replays.

Input tables are staged as several Parquet files in arrival order and read
one file per batch, so results must not depend on batch boundaries.
"""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from clicklens.operators import layout
from clicklens.plans import clicks, search, words
from clicklens.session import run_folder
from clicklens.streaming.windows import sliding_windows
from clicklens.tables import read_table
from tests.compare import assert_same_rows, bag
from tests.conftest import duck_for


def small(data_root):
    return os.path.join(data_root, "sf0.001")


def stage_in_parts(df, folder, parts, order_col, only=None):
    """Write ``df`` as ``parts`` files, each later in ``order_col`` than the
    last; rows keep their table order within equal ``order_col`` values."""
    ranked = (df.withColumn("_pos", F.monotonically_increasing_id())
              .withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, "_pos"))))
    for i in (only or range(1, parts + 1)):
        (ranked.where(F.col("_part") == i).coalesce(1).sortWithinPartitions(order_col, "_pos")
         .drop("_part", "_pos").write.mode("append").parquet(folder))


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_watermark_counts_survive_batches_and_restart(spark, data_root):
    src = read_table(spark, small(data_root), "click_events")
    staged = run_folder(spark, "staged-clicks")
    stage_in_parts(src, staged, 4, "arrived_at", only=[1, 2])
    work = run_folder(spark, "wm-restart")
    first = clicks.watermarked_click_windows(spark, stream_of(spark, staged, src.schema),
                                             work)
    assert first.counts().count() > 0
    # the rest of the stream arrives later; the restarted query resumes from
    # its checkpoint and carries the watermark over
    stage_in_parts(src, staged, 4, "arrived_at", only=[3, 4])
    again = clicks.watermarked_click_windows(spark, stream_of(spark, staged, src.schema), work)
    con = duck_for(small(data_root))
    assert_same_rows(again.counts(), con.execute(clicks.USER_CLICKS_PER_SECOND_SQL).fetchall())
    assert_same_rows(again.late_rows(), con.execute(clicks.LATE_CLICK_ROWS_SQL).fetchall())
    assert again.dropped_count() == again.late_rows().count()


def test_running_totals_resume_after_stop(spark, data_root):
    src = read_table(spark, small(data_root), "word_lines")
    staged = run_folder(spark, "staged-words")
    stage_in_parts(src, staged, 3, "arrived_at", only=[1])
    work = run_folder(spark, "totals-restart")
    words.running_word_totals(spark, stream_of(spark, staged, src.schema), work)
    stage_in_parts(src, staged, 3, "arrived_at", only=[2, 3])  # arrives after the stop
    again = words.running_word_totals(spark, stream_of(spark, staged, src.schema), work)
    assert bag(again.collect()) == bag(words.word_counts(src).collect())


def test_change_feed_over_batches(spark, data_root):
    src = read_table(spark, small(data_root), "word_lines")
    staged = run_folder(spark, "staged-words-feed")
    stage_in_parts(src, staged, 4, "arrived_at")
    out = words.word_total_changes(spark, stream_of(spark, staged, src.schema),
                                   run_folder(spark, "feed"), chunk=7)
    con = duck_for(small(data_root))
    assert_same_rows(out, con.execute(words.WORD_TOTAL_CHANGES_SQL).fetchall())


def test_daily_ranking_stream_equals_batch(spark, data_root):
    src = read_table(spark, small(data_root), "search_log")
    staged = run_folder(spark, "staged-search")
    stage_in_parts(src, staged, 4, "logged_at")
    out = search.daily_top_keywords_stream(spark, stream_of(spark, staged, src.schema),
                                           run_folder(spark, "ranking"))
    con = duck_for(small(data_root))
    assert_same_rows(out, con.execute(search.DAILY_TOP_KEYWORDS_STREAMING_SQL).fetchall())


def test_hourly_file_sink_replay_adds_nothing(spark, data_root):
    src = read_table(spark, small(data_root), "click_events")
    staged = run_folder(spark, "staged-sink")
    stage_in_parts(src, staged, 2, "arrived_at")
    work = run_folder(spark, "hourly")
    clicks.hourly_click_file_sink(spark, stream_of(spark, staged, src.schema), work)
    out = clicks.hourly_click_file_sink(spark, stream_of(spark, staged, src.schema), work)
    con = duck_for(small(data_root))
    assert_same_rows(out, con.execute(clicks.HOURLY_CLICK_FILE_SINK_SQL).fetchall())


def test_each_window_is_emitted_once_when_closed(spark, data_root):
    src = read_table(spark, small(data_root), "click_events")
    staged = run_folder(spark, "staged-emit")
    stage_in_parts(src, staged, 5, "arrived_at")
    logic = clicks.watermarked_click_windows(spark, stream_of(spark, staged, src.schema),
                                             run_folder(spark, "emit"))
    emitted = logic.emitted()
    keys = emitted.groupBy("window_start_ms", "username").count()
    assert keys.where("count > 1").count() == 0
    # every emitted window already has its final count
    final = {(r.window_start.timestamp(), r.username): r.clicks
             for r in logic.counts().collect()}
    for r in emitted.collect():
        assert final[(r.window_start_ms / 1000, r.username)] == r.clicks


def test_compacted_partials_give_the_same_counts(spark, data_root):
    src = read_table(spark, small(data_root), "word_lines")
    staged = run_folder(spark, "staged-compact")
    stage_in_parts(src, staged, 5, "arrived_at")
    out = words.windowed_word_counts(spark, stream_of(spark, staged, src.schema),
                                     run_folder(spark, "compact"), "5 seconds", "1 second",
                                     compact_every=2)
    con = duck_for(small(data_root))
    assert_same_rows(out, con.execute(words.SLIDING_WORD_COUNT_SQL).fetchall())


def test_replayed_compaction_rewrites_the_same_snapshot(spark):
    from clicklens.streaming import partials
    path = run_folder(spark, "partials-replay") + "/p"
    # made-up partial counts of three batches
    for b, rows in enumerate([[("a", 1), ("b", 2)], [("a", 3)], [("c", 4), ("a", 1)]]):
        partials.write_batch(spark.createDataFrame(rows, "k string, n long"), path, b)
    partials.compact(spark, path, ["k"], ["n"], 1)
    partials.compact(spark, path, ["k"], ["n"], 1)          # the same batch replayed
    partials.compact(spark, path, ["k"], ["n"], 2)
    got = {r.k: r.n for r in partials.read_merged(spark, path, ["k"], ["n"]).collect()}
    assert got == {"a": 5, "b": 2, "c": 4}


def test_sliding_windows_are_summed_in_parts_that_keep_their_size(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 10)
    # two counts for each step of 5 seconds; the windows cross full hours
    steps = spark.range(2000).selectExpr(
        "timestamp_seconds(1772323200 + 5 * (id div 2)) AS window_start",
        "if(id < 0, 'bob', 'ann') AS username", "1L AS clicks")
    found = sliding_windows(steps, "1 minute", "5 seconds", ["username"], "clicks")
    assert found.rdd.getNumPartitions() == 200
    counts = [r.clicks for r in found.orderBy("window_start").collect()]
    rising = list(range(2, 24, 2))
    assert counts == rising + [24] * (1000 - 11) + rising[::-1]
