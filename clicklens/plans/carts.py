"""Filled carts that led to no purchase, from the behaviour log and the click stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clicklens.operators.timelines import running_sum
from clicklens.session import run_folder
from clicklens.streaming.closing import NEVER_LATE, ClosableRun
from clicklens.tables import read_table, read_table_stream

STRETCH_S = 3600


def abandoned_carts(behavior: DataFrame, stretch_s: int = STRETCH_S) -> DataFrame:
    """Items carted and not bought since, by users who later viewed other items.

    Each user's item is first reduced to its last view, carting and purchase. Read
    backwards in time, the views passed before a carting are those of items that were
    viewed after it; the count is carried on between stretches of ``stretch_s``, so a
    user with millions of items is spread over tasks.
    """
    def last(action: str) -> F.Column:
        return F.max(F.when(F.col("behavior") == action, F.col("ts"))).alias(action)

    items = (behavior.where(F.col("behavior").isin("pv", "cart", "buy"))
             .groupBy("user_id", "item_id").agg(last("pv"), last("cart"), last("buy")))
    nothing = F.lit(None).cast("bigint")
    view = F.struct(F.col("pv").alias("at"), F.lit(1).alias("views"), nothing.alias("item_id"),
                    F.lit(0).alias("own"))
    left_in_cart = F.when(F.col("buy").isNull() | (F.col("buy") < F.col("cart")), F.col("cart"))
    viewed_later = F.coalesce(F.col("pv") > F.col("cart"), F.lit(False)).cast("int")
    carting = F.struct(left_in_cart.alias("at"), F.lit(0).alias("views"), "item_id",
                       viewed_later.alias("own"))
    events = items.select("user_id", F.inline(F.array(view, carting))).where("at IS NOT NULL")
    backwards = F.bitwise_not("at")  # falls as the time rises, without overflow
    counted = running_sum(events, "user_id", F.floor(backwards / F.lit(stretch_s)),
                          [backwards, "views"], "views", "later_views")
    return (counted.where("item_id IS NOT NULL")
            .select("user_id", "item_id", F.col("at").alias("carted_ts"),
                    (F.col("later_views") - F.col("own")).alias("other_items"))
            .where("other_items > 0"))


def abandoned_carts_job(spark: SparkSession, folder: str) -> DataFrame:
    return abandoned_carts(read_table(spark, folder, "user_behavior"))


# -------------------------------------------------------- cart reminders

WAIT_MS = 3_600_000
_NO_TIME = np.iinfo(np.int64).max  # later than any click
REMINDER_SCHEMA = "username string, cart_ms long, last_click_ms long, remind_ms long"
CART_STATE_SCHEMA = "clicks array<long>, carts array<long>, checkouts array<long>"


def remind_of_carts(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
                    ) -> Iterator[pd.DataFrame]:
    """Keyed state function: reminders of the user's visits that are over.

    A visit is over when no click within WAIT_MS of its last one can come any more; a
    timer wakes the function at that time. Of a visit's clicks the state keeps the
    first and last in every stretch of WAIT_MS, and those on the cart and checkout.
    All times are sorted once and looked up, so the work stays in proportion to a
    user's clicks.
    """
    parts = [[np.array(times, np.int64)] for times in (state.get if state.exists else ([],) * 3)]
    for rows in batches:
        own = ~rows["is_mark"].to_numpy().astype(bool)
        times = rows["event_ms"].to_numpy()[own].astype(np.int64)
        page = rows["page"].to_numpy()[own]
        for part, new in zip(parts, (times, times[page == "/cart"], times[page == "/checkout"]),
                             strict=True):
            part.append(new)
    clicks, carts, checkouts = (np.unique(np.concatenate(part)) for part in parts)
    pauses = np.flatnonzero(np.diff(clicks) > WAIT_MS)
    first = clicks[np.append(0, pauses + 1)] if len(clicks) else clicks
    last = clicks[np.append(pauses, len(clicks) - 1)] if len(clicks) else clicks
    over = int(np.searchsorted(last, state.getCurrentWatermarkMs() - WAIT_MS, "right"))
    if over == len(last):
        if state.exists:
            state.remove()
    else:
        open_clicks = clicks[clicks >= first[over]]
        change = np.flatnonzero(np.diff(open_clicks // WAIT_MS))
        ends = np.unique(np.concatenate([[0], change, change + 1, [len(open_clicks) - 1]]))
        state.update((open_clicks[ends].tolist(),
                      *(side[side >= first[over]].tolist() for side in (carts, checkouts))))
        state.setTimeoutTimestamp(int(last[over]) + WAIT_MS)
    first, last = first[:over], last[:over]
    # a cart stays open if it was filled after the visit's last checkout, if there was one
    paid = np.append(checkouts, _NO_TIME)[np.searchsorted(checkouts, last, "right") - 1]
    opened = np.where((paid >= first) & (paid <= last), paid + 1, first)
    cart = np.append(carts, _NO_TIME)[np.searchsorted(carts, opened)]
    due = cart <= last
    if due.any():
        yield pd.DataFrame({"username": key[0], "cart_ms": cart[due], "last_click_ms": last[due],
                            "remind_ms": last[due] + WAIT_MS})


def cart_reminders(clicks: DataFrame, work: str, delay: str = NEVER_LATE,
                   close: bool = True) -> DataFrame:
    """One reminder for each cart left open for an hour after its user's last click.

    Reminders are issued once the stream is ``delay`` past their time, also if the
    user never comes back; clicks that are later than that are dropped. By default no
    click is late, and reminders wait until the stream is closed. With
    ``close=False`` the job can go on later from the same ``work`` folder, with all
    pending reminders.
    """
    job = ClosableRun(clicks.sparkSession, work)
    valid = clicks.where("username IS NOT NULL AND url IS NOT NULL AND event_ms IS NOT NULL")
    timed = valid.select("username", F.substring_index("url", "?", 1).alias("page"), "event_ms",
                         F.timestamp_millis("event_ms").alias("at"))
    reminders = (job.with_mark(timed, "at").withWatermark("at", delay)
                 .groupBy("username").applyInPandasWithState(
                     remind_of_carts, REMINDER_SCHEMA, CART_STATE_SCHEMA, "append",
                     GroupStateTimeout.EventTimeTimeout))
    job.run(lambda: reminders.writeStream.format("parquet").option("path", f"{work}/reminders"),
            close)
    return clicks.sparkSession.read.schema(REMINDER_SCHEMA).parquet(f"{work}/reminders")


def cart_reminders_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return cart_reminders(read_table_stream(spark, folder, "click_events"),
                          work or run_folder(spark, "cart-reminders"))


# ------------------------------------------------- expected-result SQL

ABANDONED_CARTS_SQL = """
WITH c AS (
  SELECT user_id, item_id, max(ts) AS carted_ts FROM user_behavior
  WHERE behavior = 'cart' GROUP BY ALL
)
SELECT c.user_id, c.item_id, carted_ts, count(DISTINCT v.item_id) AS other_items
FROM c JOIN user_behavior v ON v.user_id = c.user_id AND v.behavior = 'pv'
  AND v.ts > carted_ts AND v.item_id <> c.item_id
WHERE NOT EXISTS (SELECT 1 FROM user_behavior b WHERE b.user_id = c.user_id
                  AND b.item_id = c.item_id AND b.behavior = 'buy' AND b.ts >= carted_ts)
GROUP BY ALL
"""

CART_REMINDERS_SQL = """
WITH c AS (
  SELECT DISTINCT username, event_ms AS t, string_split(url, '?')[1] AS page FROM click_events
  WHERE username IS NOT NULL AND url IS NOT NULL AND event_ms IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= 3600000 THEN 0 ELSE 1 END AS fresh
  FROM c WINDOW w AS (PARTITION BY username ORDER BY t, page = '/checkout', page)
), visits AS (
  SELECT *, sum(fresh) OVER (PARTITION BY username ORDER BY t, page = '/checkout', page
                             ROWS UNBOUNDED PRECEDING) AS visit FROM marked
), closed AS (
  SELECT username, visit, max(t) AS last_t, max(t) FILTER (page = '/checkout') AS paid_t
  FROM visits GROUP BY ALL
)
SELECT username, min(t) AS cart_ms, last_t AS last_click_ms, last_t + 3600000 AS remind_ms
FROM visits JOIN closed USING (username, visit)
WHERE page = '/cart' AND (paid_t IS NULL OR t > paid_t) GROUP BY username, visit, last_t
"""
