"""Grouped aggregates: counts, sums, distinct counts and grouped lists.

All of them plan as a partial aggregate in each map task followed by a final
aggregate after the shuffle, so a hot key sends at most one row per map task
(distinct counts: one row per distinct value per map task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_sum(df: DataFrame, keys: Sequence[str], value: str,
              alias: str | None = None) -> DataFrame:
    """Sum of ``value`` per key; null when all of a key's values are null."""
    return df.groupBy(*keys).agg(F.sum(value).alias(alias or value))


def group_count(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per key (null keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def distinct_count(df: DataFrame, keys: Sequence[str], value: str,
                   alias: str = "uv", skip_null_keys: bool = True) -> DataFrame:
    """Exact number of distinct non-null ``value`` per key.

    Planned as a group-by on (keys, value) followed by a count per key, so
    each step aggregates partially before its shuffle.
    """
    if skip_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.count_distinct(F.col(value)).alias(alias))


def approx_distinct_count(df: DataFrame, keys: Sequence[str], value: str,
                          alias: str = "uv_estimate", log_slots: int = 14) -> DataFrame:
    """Approximate distinct count per key, from one HyperLogLog sketch each.

    With ``2 ** log_slots`` slots the standard error is about 0.8 %. A sketch
    starts as a list of hashes, so counts of a few hundred are exact unless two
    values share a hash slot.
    """
    rows = df.where(F.col(value).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, log_slots)).alias(alias))


def list_with_total(df: DataFrame, group: Sequence[str], item: str,
                    measure: str, list_alias: str, total_alias: str) -> DataFrame:
    """Per group: the (item, measure) pairs sorted by item, and their sum."""
    return df.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(F.col(item), F.col(measure))))
        .alias(list_alias),
        F.sum(measure).alias(total_alias))
