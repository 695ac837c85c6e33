"""Starting stream queries that run until their input is consumed.

Every query gets a checkpoint folder, so a stopped job resumes where it
stopped: offsets, state and sink commits are all recorded there.
``availableNow`` processes everything present at start in one or more
micro-batches (respecting per-trigger limits) and then stops by itself.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str,
                  timeout_s: float | None = None,
                  settings: AbstractContextManager | None = None) -> StreamingQuery:
    """Start ``writer`` with ``availableNow`` and wait until it ends.

    A query takes over the session's settings when it starts, so ``settings`` (see
    ``session_settings``) need to hold only until then.
    Raises TimeoutError, and stops the query, if ``timeout_s`` runs out first.
    """
    with settings or nullcontext():
        query = (writer.option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream not finished after {timeout_s} s; run it again to go on")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream query failed: {error}")
    return query


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None],
                   output_mode: str = "append") -> DataStreamWriter:
    """A writer that hands each micro-batch (a static DataFrame) to ``fn``."""
    return stream.writeStream.outputMode(output_mode).foreachBatch(fn)
