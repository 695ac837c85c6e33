"""Catalog tables: reset a typed table, append files to it, save results.

Tables are data-source tables (``USING parquet``) in the session catalog.
Each one is created at an explicit location: the caller's, or a fresh folder
under the shared work root. A rerun therefore never collides with files an
earlier run left at the warehouse's default location (for example when the
catalog is per session but the warehouse folder persists), and dropping a
table never deletes data the job did not write in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.session import run_folder


def _location(spark: SparkSession, name: str, location: str | None) -> str:
    return location or run_folder(spark, f"table-{name}")


def reset_table(spark: SparkSession, name: str, ddl_columns: str,
                using: str = "parquet", location: str | None = None) -> None:
    """Drop ``name`` if it exists and create it empty with the given columns."""
    path = _location(spark, name, location).replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl_columns}) USING {using} LOCATION '{path}'")


def append_to_table(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by position."""
    df.write.insertInto(name, overwrite=False)


def save_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Save a result as a table, replacing an earlier run's table."""
    spark = df.sparkSession
    (df.write.mode("overwrite")
     .option("path", _location(spark, name, location))
     .saveAsTable(name))
