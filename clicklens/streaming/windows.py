"""Event-time windows: tumbling and sliding counts as flat columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.layout import spread


def window_counts(df: DataFrame, time_col: Column | str, size: str,
                  slide: str | None, keys: Sequence[str],
                  count_alias: str = "count",
                  measure: tuple[str, Column] | None = None) -> DataFrame:
    """Rows (or a sum) per window and key, with flat window bounds.

    Windows are epoch-aligned, include their start and exclude their end.
    A sliding window assigns each row to ``size / slide`` windows.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    w = F.window(t, size, slide) if slide else F.window(t, size)
    agg = (F.sum(measure[1]).alias(measure[0]) if measure
           else F.count(F.lit(1)).alias(count_alias))
    grouped = df.groupBy(w.alias("w"), *keys).agg(agg)
    return grouped.select(F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), *keys,
                          measure[0] if measure else count_alias)


def sliding_windows(steps: DataFrame, size: str, slide: str, keys: Sequence[str],
                    measure: str) -> DataFrame:
    """Sliding windows from the counts of their steps (tumbling windows of ``slide``).

    ``size`` is a multiple of ``slide``. Rows are counted once, per step, and only the
    counts are copied into the windows that cover the step; a step may have several
    counts, which are added up. The counts travel by key and hour, in so many parts
    that each holds a bounded number, and become windows only where they are summed.
    """
    length, step = F.expr(f"INTERVAL {size}"), F.expr(f"INTERVAL {slide}")
    starts = F.sequence(F.col("window_start") + step - length, F.col("window_start"), step)
    hours = F.array_distinct(F.transform(starts, lambda t: F.date_trunc("hour", t)))
    placed = spread(steps.select("window_start", *keys, measure, F.explode(hours).alias("_hour")),
                    steps.count(), "_hour", *keys)
    summed = (placed.select("_hour", F.explode(starts).alias("window_start"), *keys, measure)
              .where(F.date_trunc("hour", "window_start") == F.col("_hour"))
              .groupBy("_hour", "window_start", *keys).agg(F.sum(measure).alias(measure)))
    return summed.select("window_start", (F.col("window_start") + length).alias("window_end"),
                         *keys, measure)
