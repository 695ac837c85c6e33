"""Per-record watermarks: which rows a watermark drops as late.

A row is late when some row before it in stream order has an event time at
or after the end of the row's window plus the allowed delay. That needs the
running maximum of event time over the stream order, excluding the row.

The running maximum is computed in levels so that no step gathers the
stream into one task: the maximum per hour of arrival, a running maximum
over hours (one row per hour), a running maximum over the seconds of each
hour, and finally a running maximum over the rows of each second. The
pieces are combined per row with ``greatest``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BEFORE = (Window.unboundedPreceding, -1)


def running_max_before(df: DataFrame, arrival: str, tiebreak: str, value: str,
                       alias: str = "max_before") -> DataFrame:
    """Add the maximum of ``value`` over all rows earlier in stream order.

    Stream order is ``arrival`` then ``tiebreak``. Null when no row comes
    before. Row-level windows are partitioned by arrival second.
    """
    rows = (df.withColumn("_h", F.date_trunc("hour", F.col(arrival)))
            .withColumn("_s", F.date_trunc("second", F.col(arrival))))
    hours = rows.groupBy("_h").agg(F.max(value).alias("_hm"))
    hour_prefix = hours.select(
        "_h", F.max("_hm").over(Window.orderBy("_h").rowsBetween(*_BEFORE)).alias("_hp"))
    seconds = rows.groupBy("_h", "_s").agg(F.max(value).alias("_sm"))
    second_prefix = seconds.select(
        "_h", "_s",
        F.max("_sm").over(Window.partitionBy("_h").orderBy("_s")
                          .rowsBetween(*_BEFORE)).alias("_sp"))
    row_prefix = rows.withColumn(
        "_rp", F.max(value).over(Window.partitionBy("_s")
                                 .orderBy(F.col(arrival), F.col(tiebreak))
                                 .rowsBetween(*_BEFORE)))
    joined = (row_prefix.join(F.broadcast(hour_prefix), on="_h", how="left")
              .join(second_prefix, on=["_h", "_s"], how="left"))
    return (joined.withColumn(alias, F.greatest("_hp", "_sp", "_rp"))
            .drop("_h", "_s", "_hp", "_sp", "_rp"))


def tumbling_window_end_ms(event_ms: Column, size_ms: int) -> Column:
    """End (exclusive) of the epoch-aligned window of ``size_ms`` holding the event."""
    return (F.floor(event_ms / F.lit(size_ms)) + 1).cast("bigint") * F.lit(size_ms)


def mark_late(df: DataFrame, arrival: str, tiebreak: str, event_ms: str,
              window_ms: int, delay_ms: int = 0, carried_max: Column | None = None,
              alias: str = "is_late") -> DataFrame:
    """Flag rows a watermark of ``max event time - delay`` drops as late.

    ``carried_max`` is the maximum event time of earlier micro-batches (for
    streams processed batch by batch); rows are late when the watermark at
    their arrival has reached their window's end.
    """
    with_max = running_max_before(df, arrival, tiebreak, event_ms, "_max_before")
    before = (F.greatest(F.col("_max_before"), carried_max)
              if carried_max is not None else F.col("_max_before"))
    late = F.coalesce(
        before - F.lit(delay_ms) >= tumbling_window_end_ms(F.col(event_ms), window_ms),
        F.lit(False))
    return with_max.withColumn(alias, late).drop("_max_before")
