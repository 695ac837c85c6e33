"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder in the file system that Spark finds it in."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.getFileStatus(target).isDirectory())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int = 1000) -> DataFrame:
    """The same table as a file stream source, at most so many files per batch.

    The stream watches ``folder`` but only picks files named
    ``<name>.parquet`` (or files inside a ``<name>.parquet`` folder), so a
    table that grows by new part files is consumed incrementally.
    """
    schema: StructType = read_table(spark, folder, name).schema
    path = table_path(folder, name)
    reader = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return (reader.option("pathGlobFilter", f"{name}.parquet")
            .parquet(folder))
