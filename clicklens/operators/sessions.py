"""Sessions: bursts of events per key separated by more than a gap.

Sessions are built in two steps that compose across micro-batches:

1. ``session_fragments`` counts each input's events per key and stretch of
   time no longer than the gap: fragments (key, first, last, events).
2. ``merge_fragments`` merges fragments of the same key whose gap is at most
   ``gap_ms``, giving the final sessions.

Fragments from different batches (or files) of the same key may overlap or
touch; merging them gives the same sessions as sessionizing all events at
once, so late events are handled by re-merging fragments, never by
keeping raw events in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


CHUNK_MS = 3_600_000


def session_fragments(events: DataFrame, key: str, event_ms: str, gap_ms: int) -> DataFrame:
    """(key, first_ms, last_ms, events) per key and stretch of ``gap_ms``.

    Two events in one stretch always share a session. The aggregate is partial
    in each task, so a busy key sends one row per stretch and task.
    """
    return (events.groupBy(key, F.floor(F.col(event_ms) / F.lit(gap_ms)).alias("_stretch"))
            .agg(F.min(event_ms).alias("first_ms"), F.max(event_ms).alias("last_ms"),
                 F.count(F.lit(1)).alias("events")).drop("_stretch"))


def merge_fragments(fragments: DataFrame, key: str, gap_ms: int,
                    chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Merge fragments into sessions.

    In order of first event, a new session starts where a fragment begins
    more than ``gap_ms`` after every earlier fragment of its key ended. The
    running maximum of ends and the running count of session starts are
    computed per (key, chunk) and carried across chunks through a table
    with one row per (key, chunk), so no window holds all of a key's
    fragments.
    """
    # Fragments starting at the same time overlap: fold them first, which
    # makes first_ms a total order within a key.
    # The folded fragments feed three branches below; a reliable checkpoint
    # (written under spark.checkpoint.dir) computes them once instead of
    # re-running the event scan and session aggregation per branch.
    f = (fragments.groupBy(key, "first_ms")
         .agg(F.max("last_ms").alias("last_ms"), F.sum("events").alias("events"))
         .withColumn("_chunk", F.floor(F.col("first_ms") / F.lit(chunk_ms)))
         .checkpoint(eager=True))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("first_ms")
    across = Window.partitionBy(key).orderBy("_chunk")
    earlier = (Window.unboundedPreceding, -1)

    chunk_ends = f.groupBy(key, "_chunk").agg(F.max("last_ms").alias("_end"))
    chunk_ends = chunk_ends.select(
        key, "_chunk", F.max("_end").over(across.rowsBetween(*earlier)).alias("_end_before"))
    marked = (f.withColumn("_row_before", F.max("last_ms").over(in_chunk.rowsBetween(*earlier)))
              .join(chunk_ends, on=[key, "_chunk"], how="left"))
    before = F.greatest("_end_before", "_row_before")
    marked = marked.withColumn(
        "_new", F.when(F.col("first_ms") - before <= F.lit(gap_ms), 0).otherwise(1))

    chunk_starts = marked.groupBy(key, "_chunk").agg(F.sum("_new").alias("_starts"))
    chunk_starts = chunk_starts.select(
        key, "_chunk", F.coalesce(F.sum("_starts").over(across.rowsBetween(*earlier)),
                                  F.lit(0)).alias("_starts_before"))
    numbered = (marked.withColumn("_run", F.sum("_new").over(
        in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
        .join(chunk_starts, on=[key, "_chunk"], how="left")
        .withColumn("_session", F.col("_starts_before") + F.col("_run")))
    return (numbered.groupBy(key, "_session")
            .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
                 F.sum("events").alias("events"))
            .drop("_session"))


def sessions(events: DataFrame, key: str, event_ms: str, gap_ms: int,
             chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Sessions of a complete set of events."""
    return merge_fragments(session_fragments(events, key, event_ms, gap_ms),
                           key, gap_ms, chunk_ms)
