"""Operators on small made-up frames, checked against brute-force Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clicklens.operators import aggregates, filters, lateness, layout, ranking, sessions


def test_allow_list_empty_or_missing_list_passes_nothing(spark):
    df = spark.createDataFrame([("a", "x"), ("b", None), ("a", "y")], "c string, p string")
    assert filters.allow_list_filter(df, {"c": ["a"], "p": ["x"]}).count() == 1
    assert filters.allow_list_filter(df, {"c": ["a"], "p": []}).count() == 0
    assert filters.allow_list_filter(df, {"c": ["a"], "p": None}).count() == 0
    assert filters.allow_list_filter(df, {"c": ["a"]}, ["c", "p"]).count() == 0


def test_top_n_ties_broken_by_key(spark):
    df = spark.createDataFrame([("d", "b", 5), ("d", "a", 5), ("d", "c", 5), ("d", "z", 9),
                                ("e", "q", 1)], "g string, k string, v long")
    out = ranking.top_n_per_group(df, ["g"], [F.desc("v"), F.asc("k")], 3).collect()
    assert sorted((r.g, r.rank, r.k) for r in out) == [
        ("d", 1, "z"), ("d", 2, "a"), ("d", 3, "b"), ("e", 1, "q")]


def test_sorted_positions_matches_python_sort(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", None]), rng.randint(0, 20), f"p{rng.randint(0, 9)}")
            for _ in range(500)]
    df = spark.createDataFrame(rows, "c string, v long, p string").repartition(7)
    out = ranking.sorted_positions(df, [F.asc_nulls_last("c"), F.desc("v"), F.asc("p")])
    got = [(r.position, r.c, r.v, r.p) for r in out.collect()]
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", -r[1], r[2]))
    assert [g[0] for g in got] == list(range(1, 501))
    assert [g[1:] for g in got] == expected


def test_approx_distinct_exact_for_small_groups(spark):
    rows = [("d1", f"u{i}") for i in range(50)] + [("d2", f"u{i}") for i in range(3000)]
    rows += [("d1", "u1"), ("d1", None)]
    df = spark.createDataFrame(rows, "day string, u string")
    got = {r.day: r.uv_estimate
           for r in aggregates.approx_distinct_count(df, ["day"], "u").collect()}
    assert got["d1"] == 50
    assert abs(got["d2"] - 3000) <= 0.05 * 3000


def brute_late(rows, window_ms, delay_ms):
    """rows in stream order: (event_ms); True where the row is late."""
    out, best = [], None
    for ms in rows:
        end = (ms // window_ms + 1) * window_ms
        out.append(best is not None and best - delay_ms >= end)
        best = ms if best is None else max(best, ms)
    return out


@pytest.mark.parametrize("delay", [0, 200])
def test_mark_late_matches_brute_force(spark, delay):
    import datetime as dt
    rng = random.Random(delay)
    base = 1_772_323_200_000
    rows, t = [], base
    for i in range(2000):
        t += rng.choice([0, 0, 150, 400, 1200, 3_700_000])
        event = t - rng.choice([0, 0, 0, 100, 300, 900, 2500, 60_000])
        rows.append((i, event, dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc)))
    df = spark.createDataFrame(rows, "pos long, event_ms long, arrived_at timestamp")
    marked = lateness.mark_late(df.repartition(5), "arrived_at", "pos", "event_ms",
                                1000, delay)
    got = [r.is_late for r in marked.orderBy("pos").collect()]
    assert got == brute_late([r[1] for r in rows], 1000, delay)


def brute_sessions(events, gap):
    out = {}
    for user in {u for u, _ in events}:
        ts = sorted(t for u, t in events if u == user)
        cur = [ts[0], ts[0], 1]
        for t in ts[1:]:
            if t - cur[1] > gap:
                out.setdefault(user, []).append(tuple(cur))
                cur = [t, t, 1]
            else:
                cur[1], cur[2] = t, cur[2] + 1
        out.setdefault(user, []).append(tuple(cur))
    return {(u, s) for u, ss in out.items() for s in ss}


def test_fragments_merge_to_the_sessions_of_all_events(spark):
    rng = random.Random(11)
    events = [(rng.choice("abc"), rng.randint(0, 600_000)) for _ in range(400)]
    events += [("a", 1000), ("a", 61000)]          # exactly one gap apart
    df = spark.createDataFrame(events, "u string, ms long")
    # fragments built from three disjoint slices, as three micro-batches would
    parts = [df.where(F.col("ms") % 3 == i) for i in range(3)]
    frags = parts[0]
    frags = sessions.session_fragments(parts[0], "u", "ms", 60_000)
    for p in parts[1:]:
        frags = frags.unionByName(sessions.session_fragments(p, "u", "ms", 60_000))
    merged = sessions.merge_fragments(frags, "u", 60_000).collect()
    assert {(r.u, (r.first_ms, r.last_ms, r.events)) for r in merged} == \
        brute_sessions(events, 60_000)


def test_layout_partition_counts_and_parity_routing(spark):
    df = spark.range(0, 1000).withColumn("user_id", F.col("id") - 500)
    assert df.repartition(6).rdd.getNumPartitions() == 6
    assert df.repartition(8).coalesce(3).rdd.getNumPartitions() == 3
    routed = layout.route_by_rule(df, layout.parity_rule("user_id"), 2)
    assert routed.rdd.getNumPartitions() == 2
    rows = routed.select("user_id", "partition", F.spark_partition_id().alias("pid")).collect()
    assert all(r.partition == r.user_id % 2 == r.pid for r in rows)
    tagged = layout.tag_before_and_after(df.repartition(2), 5).collect()
    assert {r.partition_before for r in tagged} == {1, 2}
    assert {r.partition_after for r in tagged} == {1, 2, 3, 4, 5}


def test_number_within_group_with_a_hot_group(spark):
    rng = random.Random(5)
    # one group holds most rows, as a hot day or category would
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.randint(0, 50), f"k{i}")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v long, k string").repartition(6)
    out = ranking.number_within_group(df, ["g"], [F.desc("v"), F.asc("k")])
    got = {(r.g, r.k): r.position for r in out.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(members, 1):
            expected[(g, r[2])] = i
    assert got == expected


def test_sorted_positions_splits_a_run_of_equal_keys(spark):
    rows = [("same", 1)] * 4000 + [("other", 2)] * 10
    df = spark.createDataFrame(rows, "k string, v long").repartition(4)
    # small test data: keep adaptive execution from merging the partitions
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = ranking.sorted_positions(df, [F.asc("k")])
        sizes = [n for n in out.rdd.glom().map(len).collect() if n]
        got = [(r.position, r.k) for r in out.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) > 1 and max(sizes) < 4000
    assert [p for p, _ in got] == list(range(1, 4011))
    assert [k for _, k in got] == ["other"] * 10 + ["same"] * 4000
    assert out.count() == 4010
