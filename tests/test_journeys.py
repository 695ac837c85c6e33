"""Journeys, recommendations, the grown blacklist and the landed topic on small rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clicklens.operators import baskets
from clicklens.plans import ads, journeys, recommendations, search

NOON = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
NOON_MS = int(NOON.timestamp() * 1000)
HALF_HOUR_MS = 1_800_000


@pytest.mark.parametrize("click_ms,followed", [
    (NOON_MS, 1), (NOON_MS - 1, 0), (NOON_MS + HALF_HOUR_MS, 1), (NOON_MS + HALF_HOUR_MS + 1, 0)])
def test_click_through_includes_both_ends(spark, click_ms, followed):
    searches = spark.createDataFrame([("ann", "tea", NOON), ("ann", "", NOON), (None, "tea", NOON)],
                                     "username string, keyword string, logged_at timestamp")
    clicks = spark.createDataFrame([("ann", "/prod?id=1", click_ms), ("bob", "/prod?id=1", NOON_MS),
                                    ("ann", "/product", NOON_MS), ("ann", None, NOON_MS)],
                                   "username string, url string, event_ms long")
    rows = journeys.search_click_through(searches, clicks).collect()
    assert [tuple(r) for r in rows] == [("tea", 1, followed, float(followed))]


def test_funnel_steps_count_in_order_only(spark):
    clicks = spark.createDataFrame(
        [("ann", "/prod?id=1", NOON_MS), ("ann", "/cart", NOON_MS), ("ann", "/checkout", NOON_MS),
         ("bob", "/checkout", NOON_MS), ("bob", "/prod", NOON_MS + 1), ("bob", "/cart", NOON_MS + 2),
         ("eve", "/cart", NOON_MS), ("eve", "/prod", NOON_MS + 1),
         ("eve", "/checkout", NOON_MS + 2), ("joe", "/cart", NOON_MS + 3 * 86_400_000)],
        "username string, url string, event_ms long")
    rows = journeys.page_funnel(clicks, journeys.CHECKOUT_PAGES).orderBy("step").collect()
    assert [(r.day, r.step, r.users) for r in rows] == [
        (NOON.date(), 1, 3), (NOON.date(), 2, 2), (NOON.date(), 3, 1)]


def _shared_wants(wanted: set[tuple[int, int]], n: int) -> set[tuple]:
    """Best partners per item by counting every pair."""
    items: dict[int, list[int]] = {}
    for user, item in wanted:
        items.setdefault(user, []).append(item)
    shared = Counter(p for own in items.values() for p in permutations(own, 2))
    best: dict[int, list] = {}
    for (a, b), count in sorted(shared.items(), key=lambda p: (p[0][0], -p[1], p[0][1])):
        if count >= 2 and len(best.setdefault(a, [])) < n:
            best[a].append((a, len(best[a]) + 1, b, count))
    return {row for rows in best.values() for row in rows}


@pytest.mark.parametrize("few_items", [0, 4, 12, 1000])
def test_partners_do_not_depend_on_how_large_users_are_counted(spark, few_items):
    rng = random.Random(5)
    wanted = {(user, rng.randrange(40)) for user in range(30) for _ in range(rng.choice([1, 3, 5]))}
    wanted |= {(user, item) for user in (100, 101, 102) for item in range(user % 100, 40, 2)}
    rows = recommendations.items_wanted_together(
        spark.createDataFrame(sorted(wanted), "user_id long, item_id long"), 3, few_items)
    got = {tuple(r)[:4] for r in rows.collect()}
    assert got == _shared_wants(wanted, 3)


@pytest.mark.parametrize("few_items", [0, 12, 1000])
def test_every_partner_of_a_users_items_counts(spark, few_items):
    rng = random.Random(8)
    wanted = {(user, rng.randrange(60)) for user in range(60) for _ in range(rng.choice([2, 9, 15]))}
    wanted |= {(user, item) for user in (100, 101, 102) for item in range(user % 100, 60, 2)}
    items: dict[int, set[int]] = {}
    for user, item in wanted:
        items.setdefault(user, set()).add(item)
    users = Counter(item for _, item in wanted)
    shared = Counter(p for own in items.values() for p in permutations(own, 2))
    rows = recommendations.recommend_items(
        spark.createDataFrame(sorted(wanted), "user_id long, item_id long"), 5, few_items)
    got: dict[int, dict[int, float]] = {}
    for r in rows.orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, {})[r.item_id] = r.score
    for user, own in items.items():
        score = {b: users[b] / len(items) + sum(shared[a, b] / (users[a] + 5) for a in own
                                                if shared[a, b] >= 2) for b in set(users) - own}
        best = sorted(score.values(), reverse=True)[:5]
        assert list(got[user].values()) == pytest.approx(best)
        assert [score[item] for item in got[user]] == pytest.approx(best)


def test_recommendations_are_the_same_when_items_are_dealt_over_parts(spark, monkeypatch):
    rng = random.Random(9)
    wanted = {(user, rng.randrange(50)) for user in range(40) for _ in range(rng.choice([2, 6]))}
    wanted |= {(user, item) for user in (100, 101, 102) for item in range(user % 100, 50, 2)}
    learned = spark.createDataFrame(sorted(wanted), "user_id long, item_id long")

    def scores() -> list[float]:
        rows = recommendations.recommend_items(learned, 5, 12).orderBy("user_id", "rank")
        return [r.score for r in rows.collect()]

    whole = scores()
    monkeypatch.setattr(baskets, "FACTS_IN_PART", 100)
    assert scores() == pytest.approx(whole)


def test_recommendations_fill_every_list_and_find_held_out_wants(spark, data_root):
    folder = f"{data_root}/sf0.1"
    lists: dict[int, list] = {}
    for r in recommendations.recommend_items_job(spark, folder).orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append(r)
    wanted = recommendations.wants(recommendations.read_behavior(spark, folder))
    held_out = {tuple(r) for r in recommendations.latest_wants(wanted).collect()}
    learned = {(r.user_id, r.item_id) for r in wanted.collect()} - held_out
    assert set(lists) == {user for user, _ in learned}
    for user, rows in lists.items():
        assert [r.rank for r in rows] == list(range(1, 11))
        assert len({r.item_id for r in rows}) == 10
        assert not any((user, r.item_id) in learned for r in rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    users = Counter(item for _, item in learned)
    popular = {item for item, _ in sorted(users.items(), key=lambda i: (-i[1], i[0]))[:10]}
    hits = sum((user, r.item_id) in held_out for user, rows in lists.items() for r in rows)
    assert hits >= sum(item in popular for _, item in held_out)
    quality = spark.table("recommendation_quality").first()
    assert (quality.held_out, quality.hits) == (len(held_out), hits)


def test_user_is_blocked_at_the_fifth_click_of_a_day(spark):
    def at(day: int, second: int) -> dt.datetime:
        return dt.datetime(2026, 3, day, 0, 0, second, tzinfo=dt.timezone.utc)

    times = [at(1, 1)] * 4 + [at(2, s) for s in (5, 1, 2, 2, 3, 4)] + [at(3, 1)]
    clicks = spark.createDataFrame([(u, t) for u in ("ann", "bot", None) for t in times],
                                   "username string, arrived_at timestamp")
    blacklist = spark.createDataFrame([("bot", True), ("bot", False), ("ann", False), (None, True)],
                                      "username string, blocked boolean")
    rows = (ads.overactive_users(clicks, blacklist, 5)
            .withColumn("blocked_at", F.unix_seconds("blocked_at")).collect())
    assert [tuple(r) for r in rows] == [("ann", int(at(2, 4).timestamp()), 9, 2)]


def test_new_keywords_trend_and_missing_days_count_nothing(spark):
    days = [("2026-03-01", "a", "old"), ("2026-03-01", "b", "old"), ("2026-03-08", "a", "old"),
            ("2026-03-08", "a", "new"), ("2026-03-08", "a", "new"), ("2026-03-07", "a", "new"),
            ("2026-03-09", "a", "old"), ("2026-03-09", "", "x"), (None, "a", "x")]
    rows = spark.createDataFrame(days, "day string, username string, keyword string").withColumn(
        "day", F.col("day").cast("date"))
    got = [(r.day.day, r["rank"], r.keyword, r.users, r.week_users)
           for r in search.trending_keywords(rows).collect()]
    assert sorted(got) == [(8, 1, "new", 1, 1), (8, 2, "old", 1, 2), (9, 1, "old", 1, 1)]
