"""Items that users want together, and what to recommend to each user.

A user wants an item that they put in the cart, marked as a favourite or
bought (``cart``, ``fav`` or ``buy``, compared exactly).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import baskets, ranking
from clicklens.plans.behavior import read_behavior
from clicklens.session import run_folder
from clicklens.sinks.catalog import save_table
from clicklens.sinks.files import write_parquet

WANTING = ["cart", "fav", "buy"]


def wants(log: DataFrame) -> DataFrame:
    """One row per user and wanted item, with the earliest time of the want."""
    return (log.where(F.col("behavior").isin(WANTING)).groupBy("user_id", "item_id")
            .agg(F.min("ts").alias("ts")))


def _pairs_of_few(few: DataFrame) -> DataFrame:
    """Pairs a < b of the items of each user, with the number of users."""
    other = few.select("user_id", F.col("item_id").alias("b"))
    return (few.select("user_id", F.col("item_id").alias("a")).join(other, on="user_id")
            .where(F.col("a") < F.col("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))


def _alike_sets(many: DataFrame) -> DataFrame:
    """Sets of users (``users``, ``other``) with ``n`` users in common, two at least."""
    sets = many.where(F.size("users") >= 2).select("users").distinct()
    each = sets.select("users", F.explode("users").alias("user_id"))
    return (each.join(each.select(F.col("users").alias("other"), "user_id"), on="user_id")
            .groupBy("users", "other").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))


def _best_of_many(many: DataFrame, n: int) -> DataFrame:
    """Per item the ``n`` best partners among users with many items alone.

    Items wanted by the same such users have the same partners but for
    themselves. So the sets of users are compared, not the items, and n + 1
    items stand for each set.
    """
    by_set = ranking.top_n_per_group(many.where(F.size("users") >= 2), ["users"],
                                     ["item_id"], n + 1)
    alike = _alike_sets(many)
    members = by_set.select(F.col("users").alias("other"), F.col("item_id").alias("partner_id"))
    best = ranking.top_n_per_group(alike.join(members, on="other"), ["users"],
                                   [F.desc("n"), F.asc("partner_id")], n + 1)
    return (many.join(best.select("users", "partner_id", "n"), on="users")
            .where(F.col("item_id") != F.col("partner_id"))
            .select("item_id", "partner_id", "n"))


def _counted(wanted: DataFrame, few_items: int) -> tuple[DataFrame, DataFrame]:
    """Pairs a < b that a user with few items wants, and the items of the others.

    ``n`` counts all users of a pair, ``n_many`` those with more than
    ``few_items`` items. The second table has these users as a list per item.
    """
    sizes = wanted.groupBy("user_id").agg(F.count(F.lit(1)).alias("items"))
    large = sizes.where(F.col("items") > few_items).select("user_id")
    pairs = _pairs_of_few(wanted.join(large, on="user_id", how="left_anti"))
    many = (wanted.join(large, on="user_id", how="left_semi").groupBy("item_id")
            .agg(F.array_sort(F.collect_list("user_id")).alias("users")))

    def users_of(side: str) -> DataFrame:
        return many.select(F.col("item_id").alias(side), F.col("users").alias(f"users_{side}"))

    both = F.when(F.col("users_a").isNotNull() & F.col("users_b").isNotNull(),
                  F.size(F.array_intersect("users_a", "users_b"))).otherwise(0)
    counted = (pairs.join(users_of("a"), on="a", how="left").join(users_of("b"), on="b", how="left")
               .select("a", "b", (F.col("n") + both).alias("n"), both.alias("n_many")))
    return counted, many


def items_wanted_together(wanted: DataFrame, n: int = 3, few_items: int = 100) -> DataFrame:
    """Per item, the ``n`` others that most users want as well (two at least).

    ``wanted`` has one row per user_id and item_id. Pairs are only formed
    within users of at most ``few_items`` items, which keeps them in proportion
    to the rows. The few users above that (crawlers, resellers) are counted by
    comparing, for two items, the lists of such users who want them. The
    result doesn't depend on ``few_items``.
    """
    pairs, many = _counted(wanted, few_items)
    counted = pairs.where(F.col("n") >= 2)
    # A pair of both kinds has its full count in the first: the greatest holds.
    found = (counted.select(F.inline(F.array(
        F.struct(F.col("a").alias("item_id"), F.col("b").alias("partner_id"), "n"),
        F.struct(F.col("b").alias("item_id"), F.col("a").alias("partner_id"), "n"))))
        .unionByName(_best_of_many(many, n))
        .groupBy("item_id", "partner_id").agg(F.max("n").alias("shared_users")))
    best = ranking.top_n_per_group(found, ["item_id"],
                                   [F.desc("shared_users"), F.asc("partner_id")], n)
    totals = wanted.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_users"))
    return best.join(totals, on="item_id").select(
        "item_id", "rank", "partner_id", "shared_users",
        (F.col("shared_users") / F.col("item_users")).alias("share"))


def items_wanted_together_job(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return items_wanted_together(wants(read_behavior(spark, folder)), n)


# -------------------------------------------------------- recommendations

def latest_wants(wanted: DataFrame) -> DataFrame:
    """The latest want of each user with two or more (ties: the larger item)."""
    return (wanted.groupBy("user_id")
            .agg(F.max(F.struct("ts", "item_id")).alias("last"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2).select("user_id", F.col("last.item_id").alias("item_id")))


def recommend_items(learned: DataFrame, n: int = 10, few_items: int = 100) -> DataFrame:
    """The ``n`` items each user is likeliest to want next, with a score.

    An item scores the share of users who want it, plus how often it is wanted
    together with each of the user's own items (by two users or more). Every
    user is also offered as many of the most wanted items as fill the list once
    their own are taken out.

    Only items wanted together with others can add to a score. Users with the
    same such items share one list, and each list is added up in one task. The
    result doesn't depend on ``few_items``, above which a user's pairs aren't formed.
    """
    totals = learned.groupBy("item_id").agg(F.count(F.lit(1)).alias("users"))
    popular = ranking.sorted_positions(totals, [F.desc("users"), F.asc("item_id")])
    everyone = max(learned.select("user_id").distinct().count(), 1)
    share = F.col("users") / F.lit(everyone)
    pairs, many = _counted(learned, few_items)

    def shared(count: str) -> Column:
        return F.when(F.col(count) >= 2, F.col(count)).otherwise(0)

    # what users with many items add comes from the lists of these users
    near = pairs.where(F.col("n") >= 2).select(
        (shared("n") - shared("n_many")).alias("more"), F.inline(F.array(
            F.struct(F.col("a").alias("item_id"), F.col("b").alias("partner_id")),
            F.struct(F.col("b").alias("item_id"), F.col("a").alias("partner_id"))))).checkpoint()
    holders = many.where(F.size("users") >= 2).checkpoint()
    # Few shared users are weak evidence: count five more who don't share.
    items = (near.select("item_id").union(holders.select("item_id")).distinct()
             .join(totals, on="item_id")
             .select("item_id", share.alias("share"),
                     (1 / (F.col("users") + F.lit(5))).alias("strength")).checkpoint())
    of_users = (learned.join(items.select("item_id"), on="item_id").groupBy("user_id")
                .agg(F.array_sort(F.collect_list("item_id")).alias("basket")))
    best = baskets.best_for_baskets(of_users.select("basket").distinct(), items, near, holders,
                                    n, few_items)
    together = of_users.join(best, on="basket").select(
        "user_id", F.inline(F.arrays_zip(F.col("items").alias("item_id"),
                                         F.col("scores").alias("score"))))
    places = (learned.groupBy("user_id").agg(F.count(F.lit(1)).alias("own"))
              .select("user_id", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                      F.col("own") + F.lit(n))).alias("position")))
    filling = (places.join(popular.select("position", "item_id", share.alias("score")),
                           on="position")
               .join(learned.select("user_id", "item_id"), on=["user_id", "item_id"],
                     how="left_anti").select("user_id", "item_id", "score"))
    # An item of both has its full score in the first: the greatest holds.
    scored = (together.unionByName(filling).groupBy("user_id", "item_id")
              .agg(F.max("score").alias("score")))
    return ranking.top_n_per_group(scored, ["user_id"], [F.desc("score"), F.asc("item_id")],
                                   n).select("user_id", "rank", "item_id", "score")


def recommend_items_job(spark: SparkSession, folder: str, n: int = 10,
                        report: str = "recommendation_quality") -> DataFrame:
    """Recommend from all wants but each user's latest, and test on those.

    The table ``report`` gets one row: wants held out, how many the lists hold
    (hits) and their share.
    """
    work = run_folder(spark, "recommendations")
    wanted = wants(read_behavior(spark, folder))
    held_out = latest_wants(wanted)
    write_parquet(wanted.join(held_out, on=["user_id", "item_id"], how="left_anti"),
                  f"{work}/learned")
    write_parquet(recommend_items(spark.read.parquet(f"{work}/learned"), n), f"{work}/lists")
    lists = spark.read.parquet(f"{work}/lists")
    hit = lists.select("user_id", "item_id", F.lit(1).alias("hit"))
    save_table(held_out.join(hit, on=["user_id", "item_id"], how="left")
               .agg(F.count(F.lit(1)).alias("held_out"), F.count("hit").alias("hits"))
               .withColumn("share", F.try_divide("hits", "held_out")), report)
    quality = spark.table(report).first()
    logging.getLogger(__name__).info("recommended %d of %d held-out wants",
                                     quality.hits, quality.held_out)
    return lists


# ------------------------------------------------- expected-result SQL

ITEMS_WANTED_TOGETHER_SQL = """
WITH w AS (
  SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior IN ('cart', 'fav', 'buy')
), p AS (
  SELECT x.item_id, y.item_id AS partner_id, count(*) AS shared_users
  FROM w x JOIN w y ON x.user_id = y.user_id AND x.item_id <> y.item_id
  GROUP BY ALL HAVING count(*) >= 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id
                                    ORDER BY shared_users DESC, partner_id) AS INTEGER) AS rank
  FROM p QUALIFY rank <= 3
), n AS (SELECT item_id, count(*) AS users FROM w GROUP BY item_id)
SELECT item_id, rank, partner_id, shared_users, shared_users / users AS share
FROM r JOIN n USING (item_id)
"""
