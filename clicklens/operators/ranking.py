"""Ranking: top-N per group, positions within groups, group totals, sorts.

Every ranking takes explicit tie-breakers so results are deterministic.
Top-N per group is written as ``row_number() <= n``, which Spark plans with
``WindowGroupLimit``: each map task keeps only its best ``n`` rows per
group before the shuffle, so a hot group costs ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _sorted_once(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` range-sorted by ``order``, computed once and checkpointed.

    The input row id is the last sort key, so the range partitioner can
    split a run of equal keys (even of identical rows) over several
    partitions. The sorted rows are written to the checkpoint folder: the
    per-partition counts and the positions read that one copy, so both see
    the same partition layout even if the input order or a range sample
    would differ on recomputation or after an executor loss.
    """
    return (df.withColumn("_tie", F.monotonically_increasing_id())
            .orderBy(*order, F.col("_tie"))
            .drop("_tie")
            .checkpoint(eager=True))


def top_n_per_group(df: DataFrame, group: Sequence[str],
                    order_by: Sequence[Column | str], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order_by`` order, numbered 1..n."""
    w = Window.partitionBy(*group).orderBy(*_order(order_by))
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def number_within_group(df: DataFrame, group: Sequence[str],
                        order_by: Sequence[Column | str],
                        position_col: str = "position") -> DataFrame:
    """Number the rows of each group 1, 2, 3, ... without gaps or repeats.

    Skew-safe: rows are range-sorted by (group, order, input row id), so a
    large group, even one whose order keys tie, is spread over several
    partitions. Each row's place in its partition comes
    from a monotonically increasing id; a small table with one row per
    (partition, group) pair holds the pair's first place and row count, and
    a group's offset in a partition is the count of its rows in earlier
    partitions. That table has at most partitions + groups rows.
    """
    low_bits = (1 << 33) - 1
    keys = [F.col(g) for g in group]
    ids = _sorted_once(df, keys + _order(order_by)).withColumn(
        "_id", F.monotonically_increasing_id())
    ids = (ids.withColumn("_pid", F.shiftright("_id", 33))
           .withColumn("_local", F.col("_id").bitwiseAND(F.lit(low_bits))))
    pairs = ids.groupBy("_pid", *group).agg(F.min("_local").alias("_first"),
                                            F.count(F.lit(1)).alias("_n"))
    offsets = pairs.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.partitionBy(*group).orderBy("_pid")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    o = offsets.select(F.col("_pid").alias("_o_pid"),
                       *[F.col(g).alias(f"_o_{g}") for g in group],
                       "_first", "_offset")
    cond = F.col("_pid") == F.col("_o_pid")
    for g in group:   # null-safe: a null group is a group too
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = ids.join(o, on=cond, how="inner")
    return (joined.withColumn(position_col,
                              F.col("_offset") + F.col("_local") - F.col("_first") + 1)
            .drop("_pid", "_local", "_first", "_offset", "_id", "_o_pid",
                  *[f"_o_{g}" for g in group]))


def with_group_total(df: DataFrame, group: Sequence[str], measure: str,
                     total_col: str) -> DataFrame:
    """Attach the sum of ``measure`` over each group to every row.

    Aggregated per group and joined back on the group key; the group totals
    are one row per group, so the join side is much smaller than ``df``. Rows
    with a null group key form a group like any other.
    """
    totals = df.groupBy(*[F.col(g).alias(f"_t_{g}") for g in group]).agg(
        F.sum(measure).alias(total_col))
    same = [F.col(g).eqNullSafe(F.col(f"_t_{g}")) for g in group]
    return df.join(totals, on=same, how="inner").drop(*[f"_t_{g}" for g in group])


def global_top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order (``TakeOrderedAndProject``)."""
    return df.orderBy(*_order(order_by)).limit(k)


def sorted_positions(df: DataFrame, order_by: Sequence[Column | str],
                     position_col: str = "position") -> DataFrame:
    """Sort all rows and number them 1, 2, 3, ... in that order.

    Distributed: the sort range-partitions the rows (computed once, see
    ``_sorted_once``), each row gets a monotonically increasing id (partition index in the high bits, place in
    the partition in the low bits), each partition's row count is taken,
    and a partition's first position is the sum of the counts of the
    partitions before it. That offset table has one row per partition, a
    bound fixed by the plan rather than the data, so it is broadcast. The
    result stays in sorted order: partitions in range order, rows sorted
    inside each one.
    """
    low_bits = (1 << 33) - 1
    sorted_df = _sorted_once(df, _order(order_by)).withColumn(
        "_id", F.monotonically_increasing_id())
    sorted_df = (sorted_df.withColumn("_pid", F.shiftright("_id", 33))
                 .withColumn("_local", (F.col("_id").bitwiseAND(F.lit(low_bits))) + 1))
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (sorted_df.join(F.broadcast(offsets), on="_pid")
            .withColumn(position_col, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset", "_id")
            .sortWithinPartitions(position_col))
