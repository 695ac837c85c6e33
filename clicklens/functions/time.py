"""Time conversions and bucket names (all in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_col(ms))


def epoch_seconds(s: Column | str) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(_col(s))


def hour_bucket_name(ts: Column | str) -> Column:
    """The UTC hour of ``ts`` written as ``yyyy-MM-dd--HH``.

    Uses the session time zone, which the jobs pin to UTC.
    """
    return F.date_format(_col(ts), "yyyy-MM-dd--HH")
