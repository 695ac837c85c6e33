"""What is known so far along each key's timeline, and intervals that overlap.

A window over all rows of a key would put a very busy user into one task. Here a
timeline is cut into stretches: each stretch is reduced to one value, the values are
carried on from stretch to stretch, and only the rows of one stretch are sorted
together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running(rows: DataFrame, key: str, stretch: Column, order_by: Sequence[Column | str],
             combine: Callable[[Column | str], Column],
             join: Callable[[Column, Column], Column], value: str, into: str) -> DataFrame:
    rows = rows.withColumn("_stretch", stretch)
    parts = rows.groupBy(key, "_stretch").agg(combine(value).alias("_part"))
    before = parts.select(key, "_stretch", combine("_part").over(
        Window.partitionBy(key).orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    here = combine(value).over(Window.partitionBy(key, "_stretch").orderBy(*order_by)
                               .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.join(before, on=[key, "_stretch"]).withColumn("_here", here)
            .withColumn(into, join(F.col("_before"), F.col("_here")))
            .drop("_stretch", "_before", "_here"))


def running_max(rows: DataFrame, key: str, stretch: Column, order_by: Sequence[Column | str],
                value: str, into: str) -> DataFrame:
    """Add the largest ``value`` of the key's rows up to and with each row.

    ``stretch`` never falls along ``order_by``. With a struct that begins with a time
    this is the latest entry. Nulls are skipped; rows with a null key are left out.
    """
    return _running(rows, key, stretch, order_by, F.max, F.greatest, value, into)


def running_sum(rows: DataFrame, key: str, stretch: Column, order_by: Sequence[Column | str],
                value: str, into: str) -> DataFrame:
    """Add the sum of ``value`` over the key's rows up to and with each row; nulls count 0."""
    def join(before: Column, here: Column) -> Column:
        return F.coalesce(before, F.lit(0)) + F.coalesce(here, F.lit(0))

    return _running(rows, key, stretch, order_by, F.sum, join, value, into)


def overlapping(left: DataFrame, right: DataFrame, left_bounds: tuple[str, str],
                right_bounds: tuple[str, str], slot: int) -> DataFrame:
    """All pairs of half-open intervals that share time, each pair once.

    Both sides are copied into every ``slot`` of time that they touch, and a pair is
    taken in the slot in which the later of the two begins. The copies stay few if
    intervals are short, or made of events at a least rate, as sessions are.
    """
    def slots(rows: DataFrame, bounds: tuple[str, str]) -> DataFrame:
        first, last = (F.floor(t / F.lit(slot)) for t in (F.col(bounds[0]), F.col(bounds[1]) - 1))
        return (rows.where(F.col(bounds[0]) < F.col(bounds[1]))
                .withColumn("_slot", F.explode(F.sequence(first, last))))

    (a, b), (c, d) = left_bounds, right_bounds
    return (slots(left, left_bounds).join(slots(right, right_bounds), on="_slot")
            .where((F.col(a) < F.col(d)) & (F.col(c) < F.col(b))
                   & (F.col("_slot") == F.floor(F.greatest(a, c) / F.lit(slot))))
            .drop("_slot"))
