"""Telling a stream query that no more input will come.

Results that wait for the watermark, such as unmatched rows of a join or pending
timers, stay open when the input ends: time only moves on with new rows. A closing
mark is a row with a time far ahead. It goes through its own small file source, so
the same checkpoint serves any number of runs before the one that closes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicklens.streaming.runner import run_available

#: A delay after which no row is late: waiting rows are kept until the stream is closed.
NEVER_LATE = "36500 days"
#: As late as pandas can tell time.
_END_OF_TIME = "TIMESTAMP '2262-01-01 00:00:00+00:00'"


class ClosableRun:
    """One stream query in the folder ``work``, which can be told that its input is complete."""

    def __init__(self, spark: SparkSession, work: str):
        self._spark, self._work = spark, work
        self._marks: list[tuple[str, DataFrame]] = []

    def with_mark(self, stream: DataFrame, time: str) -> DataFrame:
        """The stream with a column ``is_mark`` and, once it is closed, one marked row.

        In that row all text is empty and everything else but ``time`` is null.
        """
        path = f"{self._work}/closing/{len(self._marks)}"
        # The mark has the stream's own columns, so that state is read alike with and
        # without new rows.
        mark = self._spark.range(1).select(*[
            F.expr(_END_OF_TIME if f.name == time else
                   "''" if f.dataType.simpleString() == "string" else "NULL")
            .cast(f.dataType).alias(f.name) for f in stream.schema])
        mark.limit(0).write.mode("ignore").parquet(path)
        self._marks.append((path, mark))
        marks = self._spark.readStream.schema(stream.schema).parquet(path)
        return (stream.withColumn("is_mark", F.lit(False))
                .unionByName(marks.withColumn("is_mark", F.lit(True))))

    def run(self, writer: Callable[[], DataStreamWriter], close: bool) -> None:
        """Run the query over what is there; then, with ``close``, end its time.

        Rows that arrive after closing are late.
        """
        run_available(writer(), f"{self._work}/checkpoint")
        if close:
            for path, mark in self._marks:
                mark.write.mode("append").parquet(path)
            run_available(writer(), f"{self._work}/checkpoint")
