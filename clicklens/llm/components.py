"""Connected components of a link table, computed by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has a link.

    Takes two long columns, ``a`` and ``b``; returns ``node`` and ``root``.
    Each round points larger neighbours at the smallest one, from both ends in
    turn, which halves long chains; the table of links never grows. A round
    ends in a checkpoint in the shared folder, so lost executors cost at most
    one round. Minima are aggregated before they are joined back, so that a
    node with very many links does not need a task of its own.
    """
    work_root(links.sparkSession)
    edges = _distinct(links.where("a <> b"))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        low = low.select("a", F.least("a", "low").alias("low"))
        upward = both.where("b > a").join(low, "a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = upward.groupBy("a").agg(F.min("b").alias("low"))
        downward = upward.join(low, "a").where("b <> low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _distinct(downward.unionByName(low.select("a", F.col("low").alias("b"))))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _distinct(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"),
                        F.least("a", "b").alias("b")).distinct().checkpoint()
