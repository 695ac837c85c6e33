"""Frequent values within a fixed amount of memory (Misra-Gries summaries)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 32


def lighten(counts: pd.Series, size: int) -> pd.Series:
    """Keep at most ``size`` counters by taking the next largest count off all of them.

    Whatever is taken off one counter is taken off ``size`` others too, so over any
    number of calls and merges no count loses more than a ``size + 1``-th of all rows.
    """
    if len(counts) <= size:
        return counts
    counts = counts - counts.nlargest(size + 1).iloc[-1]
    return counts[counts > 0]


def frequent_values(df: DataFrame, column: str, size: int) -> DataFrame:
    """(value, at_least) of at most ``size`` values of a text column.

    ``at_least`` is never above the number of rows with the value, and at most a
    ``size + 1``-th of all rows below it; values that are left out have no more rows
    than that. Each task keeps ``size`` counters and one batch of rows, and summaries
    are merged some at a time, so no step ever holds all values. Nulls are skipped.
    """
    schema = "value string, at_least long, part int"

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            values, times = batch.column(0).value_counts().flatten()
            new = pd.Series(times.to_numpy(), index=values.to_pandas())
            held = lighten(held.add(new, fill_value=0).astype("int64"), size)
        part = TaskContext.get().partitionId()
        yield pa.record_batch([pa.array(held.index, pa.string()), pa.array(held, pa.int64()),
                               pa.array([part] * len(held), pa.int32())],
                              names=["value", "at_least", "part"])

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        merged = lighten(rows.groupby("value")["at_least"].sum(), size)
        return pd.DataFrame({"value": merged.index, "at_least": merged.to_numpy(), "part": key[0]})

    found = df.select(column).where(F.col(column).isNotNull()).mapInArrow(summarise, schema)
    for groups in (FAN_IN * FAN_IN, FAN_IN, 1):
        found = (found.withColumn("group", F.col("part") % groups).groupBy("group")
                 .applyInPandas(merge, schema))
    return found.drop("part")
