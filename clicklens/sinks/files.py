"""File writers: text lines, JSON lines, delimited text and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(df: DataFrame, path: str, column: str = "value",
                mode: str = "errorifexists") -> None:
    """Write one string column as UTF-8 text part files, one line per row."""
    df.select(column).write.mode(mode).option("lineSep", "\n").text(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON lines; null fields are left out of each object."""
    df.write.mode(mode).json(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",",
                    mode: str = "errorifexists") -> None:
    """Write rows as delimited text without header; nulls become empty fields."""
    (df.write.mode(mode).option("sep", sep).option("header", "false")
     .option("quote", "\u0000").option("escape", "\u0000")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", "").option("lineSep", "\n")
     .csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)
