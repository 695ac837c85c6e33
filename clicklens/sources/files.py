"""File readers with explicit schemas.

Lines are read with ``\\n`` as the only separator so that a carriage
return at the end of a line stays part of the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value string``), byte-exact apart from the ``\\n``."""
    return spark.read.option("lineSep", "\n").text(path)


def read_delimited(spark: SparkSession, path: str, schema: str,
                   sep: str = ",") -> DataFrame:
    """Delimited text with a fixed schema; empty fields become null.

    Quotes are not interpreted (``quote`` is the NUL character), so a quote
    stays part of its value, as a plain split would keep it.
    """
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", "false")
            .option("quote", "\u0000").option("escape", "\u0000")
            .option("mode", "PERMISSIVE")
            .option("nullValue", "")
            .option("lineSep", "\n")
            .csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines read with an explicit schema (no inference pass)."""
    return spark.read.schema(schema).json(path)
