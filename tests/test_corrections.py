"""Small made-up cases for parsing, delivery and stream order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicklens.functions.parsing import json_member, json_object
from clicklens.operators import aggregates, ranking
from clicklens.plans import clicks, search
from clicklens.session import run_folder
from clicklens.sinks.files import write_delimited
from clicklens.streaming.runner import for_each_batch, run_available
from clicklens.tables import read_table_stream
from tests.compare import bag


def test_text_after_a_json_object_is_not_an_object(spark):
    # made-up records, most of them damaged on purpose
    texts = ['{"name":"a"}', ' {"name":"a"} ', '{"name":"a"} trailing', '{"name":"a"}{"name":"b"}',
             '{"name":"a"},{"name":"b"}', '{"name":"a"},"x":1', '[{"name":"a"}]', '{"name":"a"', "",
             None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    names = {r.i: r.name for r in df.select(
        "i", json_member(json_object("t"), "name", "string").alias("name")).collect()}
    assert [i for i, name in sorted(names.items()) if name is not None] == [0, 1]


def test_delimited_values_keep_their_blanks(spark):
    path = run_folder(spark, "blanks") + "/t"
    write_delimited(spark.createDataFrame([(" ann ", 1)], "name string, n int"), path)
    assert spark.read.text(path).first().value == " ann ,1"


def test_group_total_keeps_rows_of_a_null_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 5)], "g string, n int")
    got = ranking.with_group_total(df, ["g"], "n", "total")
    assert bag(got.select("g", "n", "total").collect()) == bag(
        [("a", 1, 3), ("a", 2, 3), (None, 5, 5)])


def test_small_distinct_counts_are_exact(spark):
    df = spark.range(99 * 20).select((F.col("id") % 20).alias("day"),
                                     F.concat(F.lit("user"), "id").alias("u"))
    got = aggregates.approx_distinct_count(df, ["day"], "u", "n")
    assert {r.n for r in got.collect()} == {99}


def test_a_table_folder_streams_the_rows_it_holds(spark):
    root = run_folder(spark, "folder-table")
    spark.range(1003).repartition(4).write.parquet(f"{root}/numbers.parquet")
    for path in (root, "file:" + root.removeprefix("file:")):
        seen = []
        stream = read_table_stream(spark, path, "numbers")
        run_available(for_each_batch(stream, lambda b, _, seen=seen: seen.append(b.count())),
                      run_folder(spark, "folder-table-run"))
        assert sum(seen) == 1003


def test_ties_in_arrival_keep_the_order_of_files(spark):
    # made-up clicks with one arrival time: a small file, then a large one
    schema = "username string, url string, event_ms long, arrived_at timestamp"
    path = run_folder(spark, "ties") + "/clicks"
    at = "2026-03-01 00:00:00"

    def write(events):
        rows = [("ann", "/", ms) for ms in events]
        (spark.createDataFrame(rows, "username string, url string, event_ms long")
         .withColumn("arrived_at", F.lit(at).cast("timestamp")).coalesce(1)
         .write.mode("append").parquet(path))

    write([9_000])
    write([1_000] * 50 + [9_500] * 5_000)
    stream = spark.readStream.schema(schema).parquet(path)
    logic = clicks.watermarked_click_windows(spark, stream, run_folder(spark, "ties-run"))
    assert logic.late_rows().count() == 50 == logic.dropped_count()


def test_ranking_stream_takes_empty_batches_and_late_rows(spark):
    # made-up searches: one batch without an allowed row, one late for an old day
    schema = ("city string, platform string, app_version string, username string, "
              "keyword string, logged_at timestamp")
    path = run_folder(spark, "ranking-input") + "/log"
    work = run_folder(spark, "ranking-run")
    batches = [[("elsewhere", "ann", "tea", "2026-03-02")],
               [("norhaven", "ann", "tea", "2026-03-02"), ("norhaven", "bob", "oil", "2026-03-03")],
               [("norhaven", "cem", "tea", "2026-03-02"), ("norhaven", "ann", "tea", "2026-03-02")]]
    for batch in batches:
        rows = [(c, "android", "1.0", u, k, f"{d} 10:00:00") for c, u, k, d in batch]
        (spark.createDataFrame(rows, schema.replace("timestamp", "string"))
         .withColumn("logged_at", F.col("logged_at").cast("timestamp")).coalesce(1)
         .write.mode("append").parquet(path))
        stream = spark.readStream.schema(schema).parquet(path)
        got = search.daily_top_keywords_stream(spark, stream, work)
    assert bag((str(r.day), r.keyword, r.uv, r.rank, r.day_total) for r in got.collect()) == bag(
        [("2026-03-02", "tea", 2, 1, 2), ("2026-03-03", "oil", 1, 1, 1)])


def test_a_stream_out_of_time_raises(spark):
    path = run_folder(spark, "slow") + "/t"
    spark.range(10).write.parquet(path)
    stream = spark.readStream.schema("id long").parquet(path)
    with pytest.raises(TimeoutError):
        run_available(for_each_batch(stream, lambda b, _: __import__("time").sleep(5)),
                      run_folder(spark, "slow-run"), timeout_s=1)


def test_a_busy_hour_is_written_by_several_tasks(spark):
    rows = spark.range(20_000).select(
        F.lit("guest").alias("username"), F.lit("/").alias("url"),
        (F.col("id") * 100).alias("event_ms"))
    lines = clicks.click_lines(rows).repartitionByRange(4, "bucket", "event_ms")
    assert lines.select(F.spark_partition_id()).distinct().count() == 4
