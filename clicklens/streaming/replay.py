"""Replaying a folder of log files as a bounded stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.streaming.runner import run_available


def replay_text_folder(spark: SparkSession, path: str, work: str,
                       files_per_trigger: int = 2) -> DataFrame:
    """Stream the lines of ``path`` a few files per batch, until all are read.

    Output goes through the exactly-once file sink; the lines read back
    equal a batch read of the same files.
    """
    lines = (spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
             .option("lineSep", "\n").text(path))
    writer = (lines.writeStream.format("parquet").option("path", f"{work}/out")
              .outputMode("append"))
    run_available(writer, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")
