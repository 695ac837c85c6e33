"""Estimates from stored summaries keep their error bounds; frequent values on any input."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.operators import layout
from clicklens.operators.heavy_hitters import frequent_values
from clicklens.plans import audience, site_load
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_overlaps_stay_within_five_percent_for_any_span(spark, folder):
    rows = duck_for(folder).execute(
        "SELECT keyword, username, CAST(logged_at AS DATE) FROM search_log "
        "WHERE username IS NOT NULL AND keyword <> ''").fetchall()
    saved = audience.keyword_day_summaries(
        spark.read.parquet(f"{folder}/search_log.parquet")).checkpoint()
    for first, last in ((None, None), (dt.date(2026, 3, 5), dt.date(2026, 3, 9))):
        span = [(k, u) for k, u, day in rows if first is None or first <= day <= last]
        users: dict[str, set] = {}
        for keyword, user in span:
            users.setdefault(keyword, set()).add(user)
        top = sorted(Counter(k for k, _ in span).items(), key=lambda x: (-x[1], x[0].encode()))[:20]
        names = sorted((k for k, _ in top), key=str.encode)
        got = audience.keyword_audience_overlap(saved, first, last).collect()
        assert sorted((r.keyword_a, r.keyword_b) for r in got) == sorted(
            (a, b) for i, a in enumerate(names) for b in names[i + 1:])
        for r in got:
            a, b = users[r.keyword_a], users[r.keyword_b]
            for value, exact in ((r.users_a, a), (r.users_b, b), (r.users_both, a & b)):
                assert abs(value - len(exact)) <= 0.05 * len(a | b)


def test_large_audiences_are_estimated(spark):
    # 60,000 users of one keyword and 50,000 of another, 10,000 of them the same
    noon = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
    log = (spark.range(110_000).selectExpr(
        "IF(id < 60000, 'a', 'b') AS keyword",
        "CAST(IF(id < 60000, id, id - 10000) AS STRING) AS username")
        .crossJoin(spark.createDataFrame([(noon,)], "logged_at timestamp")))
    row = audience.keyword_audience_overlap(audience.keyword_day_summaries(log)).first()
    for value, exact in zip(row[2:], (60_000, 50_000, 10_000)):
        assert abs(value - exact) <= 0.05 * 100_000


def test_delay_quantiles_keep_their_rank(spark, data_root):
    path = f"{data_root}/sf0.1"
    exact = duck_for(path).execute(
        "SELECT CAST(date_trunc('week', arrived_at) AS DATE), epoch_ms(arrived_at) - event_ms "
        "FROM click_events WHERE event_ms IS NOT NULL").fetchnumpy()
    week, delay = (np.asarray(c) for c in exact.values())
    got = site_load.weekly_delivery_delay_job(spark, path).collect()
    assert len(got) == len(np.unique(week))
    for r in got:
        own = delay[week == np.datetime64(r.week)]
        assert r.clicks == len(own) and r.median_ms <= r.p99_ms
        for value, low, high in ((r.median_ms, 0.495, 0.505), (r.p99_ms, 0.988, 0.992)):
            assert (own < value).mean() <= high and (own <= value).mean() >= low


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_frequent_values_keep_their_bounds_in_any_order(spark, order):
    # value k has about 3000 / k rows; every other row has a value of its own
    texts = [f"v{k}" for k in range(1, 200) for _ in range(3000 // k)]
    texts += [f"own {i}" for i in range(len(texts))]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "id long, text string")
    size = 40
    found = frequent_values(rows.repartition(7, "id").sortWithinPartitions(F.expr(order)), "text", size)
    got = {r.value: r.at_least for r in found.collect()}
    slack = len(texts) / (size + 1)
    assert len(got) <= size
    for text, n in Counter(texts).items():
        assert n - slack <= got.get(text, 0) <= n


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_heavily_clicked_urls_are_all_listed(spark, data_root, name):
    path = f"{data_root}/{name}"
    exact = dict(duck_for(path).execute(
        "SELECT url, count(*) FROM click_events WHERE url IS NOT NULL GROUP BY url").fetchall())
    n = sum(exact.values())
    got = {r.url: r.clicks for r in site_load.heavily_clicked_urls_job(spark, path).collect()}
    assert {u for u, c in exact.items() if c > n / 500} <= set(got)
    for url, clicks in got.items():
        assert exact[url] >= n / 1000 and exact[url] - n / 1000 <= clicks <= exact[url]


def test_totals_are_counted_in_parts_that_keep_their_size(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 10)
    searches = spark.range(1000).selectExpr(
        "concat('u', id % 300) AS username", "TIMESTAMP '2026-03-05 12:00:00' AS logged_at",
        "concat('c', id % 7) AS city", "'web' AS platform")
    parts = []
    spread = layout.spread
    monkeypatch.setattr(audience, "spread", lambda *args: parts.append(spread(*args)) or parts[-1])
    totals = {r.city: r.users for r in audience.search_audience_totals(searches)
              .where("grouped_by IN ('all', 'city')").collect()}
    assert totals[None] == 300 and len(totals) == 8
    assert parts[0].rdd.getNumPartitions() == 100
