"""Timelines cut into stretches, overlapping intervals, and streams that stop and go on."""

from __future__ import annotations

import datetime as dt
import random
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clicklens.operators.timelines import overlapping, running_max, running_sum
from clicklens.plans import attribution, carts
from clicklens.session import run_folder

START = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
MINUTE_MS = 60_000
START_MS = int(START.timestamp() * 1000)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_values_do_not_depend_on_the_stretches(spark, width):
    rng = random.Random(width)
    rows = [(rng.choice("ab"), at, i, rng.choice([None, 1, 5, 9]))
            for i, at in enumerate(rng.choices(range(-60, 60), k=200))]
    df = spark.createDataFrame(rows, "key string, at long, id long, value long").repartition(3)
    stretch = F.floor(F.col("at") / F.lit(width))
    sums = running_sum(df, "key", stretch, ["at", "id"], "value", "sum")
    best = running_max(df, "key", stretch, ["at", "id"], "value", "max")
    got = {r.id: (r.sum or 0, r.max) for r in sums.join(best.select("id", "max"), on="id").collect()}
    assert len(got) == len(rows)
    for key, at, i, _ in rows:
        known = [v for k, t, j, v in rows if k == key and (t, j) <= (at, i) and v is not None]
        assert got[i] == (sum(known), max(known, default=None))


@pytest.mark.parametrize("slot", [3, 10, 500])
def test_each_overlap_is_found_once(spark, slot):
    rng = random.Random(slot)

    def some(n):
        return [(i, a, a + rng.choice([0, 1, 4, 90])) for i, a in enumerate(rng.choices(range(-50, 300), k=n))]

    left, right = some(80), some(60)
    pairs = overlapping(spark.createDataFrame(left, "l long, a long, b long"),
                        spark.createDataFrame(right, "r long, c long, d long"),
                        ("a", "b"), ("c", "d"), slot)
    got = sorted((p.l, p.r) for p in pairs.collect())
    assert got == sorted((i, j) for i, a, b in left for j, c, d in right if max(a, c) < min(b, d))


def test_matches_separated_by_a_stop_are_found_and_unmatched_clicks_kept(spark):
    work = run_folder(spark, "two-streams")

    def at(minute):
        return START + dt.timedelta(minutes=minute)

    def run(clicks, searches, close):
        spark.createDataFrame(clicks, "username string, ad_id long, arrived_at timestamp"
                              ).coalesce(1).write.mode("append").parquet(f"{work}/ads")
        spark.createDataFrame(searches, "username string, keyword string, logged_at timestamp"
                              ).coalesce(1).write.mode("append").parquet(f"{work}/searches")
        rows = attribution.ad_clicks_near_searches(
            spark.readStream.schema("username string, ad_id long, arrived_at timestamp")
            .parquet(f"{work}/ads"),
            spark.readStream.schema("username string, keyword string, logged_at timestamp")
            .parquet(f"{work}/searches"), f"{work}/job", close=close)
        return sorted((r.ad_id, r.keyword or "") for r in rows.collect())

    first = run([("ann", 1, at(0)), ("bob", 2, at(0)), (None, 3, at(0))],
                [("ann", "tea", at(-10)), ("ann", "late", at(11)), ("ann", "", at(0))], False)
    assert (1, "tea") in first and (2, "") not in first
    # the partner of a click of the first run, and a click for a search of the first run
    assert run([("ann", 4, at(20)), ("eve", 5, at(500))], [("bob", "cup", at(10))], True) == [
        (1, "tea"), (2, "cup"), (3, ""), (4, "late"), (5, "")]


def test_most_searches_wait_in_one_stretch_only(spark):
    searches = spark.range(36_000).select(F.timestamp_seconds("id").alias("searched_at"))
    copies = attribution.searches_by_stretch(searches, 600)
    assert copies.count() < 1.4 * 36_000


def test_reminders_come_without_a_new_click_and_survive_a_stop(spark):
    work = run_folder(spark, "reminders")

    def run(clicks, close=False):
        rows = [(user, url, START_MS + minute * MINUTE_MS) for user, url, minute in clicks]
        schema = "username string, url string, event_ms long"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/clicks")
        found = carts.cart_reminders(spark.readStream.schema(schema).parquet(f"{work}/clicks"),
                                     f"{work}/job", delay="30 minutes", close=close)
        return sorted((r.username, (r.cart_ms - START_MS) // MINUTE_MS,
                       (r.last_click_ms - START_MS) // MINUTE_MS) for r in found.collect())

    assert run([("ann", "/cart?x=1", 0), ("bob", "/cart", 0), ("bob", "/checkout", 0),
                ("eve", "/cart", 0), ("", "/cart", 5)]) == []
    # Time goes on through another user; ann's late click holds her reminder back.
    assert run([("ann", "/home", 55), ("joe", "/home", 96)]) == [("", 5, 5), ("eve", 0, 0)]
    assert run([("joe", "/cart", 97)], close=True) == [
        ("", 5, 5), ("ann", 0, 55), ("eve", 0, 0), ("joe", 97, 97)]


class OpenState:
    """The state of a user seen for the first time, on a stream that has ended."""

    exists = False

    def getCurrentWatermarkMs(self):
        return START_MS


def test_reminders_take_time_in_proportion_to_the_clicks():
    visits = 60_000  # made up: each fills a cart, pays and fills another
    first = START_MS - (np.arange(visits) + 2) * 3 * carts.WAIT_MS
    clicks = pd.DataFrame({"event_ms": np.concatenate([first, first + 1, first + 2]),
                           "page": np.repeat(["/cart", "/checkout", "/cart"], visits),
                           "is_mark": False})
    begun = time.process_time()
    due = pd.concat(carts.remind_of_carts(("ann",), [clicks], OpenState()))
    assert time.process_time() - begun < 10
    assert sorted(due["cart_ms"]) == sorted(first + 2)
    assert (due["remind_ms"] == due["cart_ms"] + carts.WAIT_MS).all()
