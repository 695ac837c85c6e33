"""Data layout: partition counts, partition tags, routing rules, writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_tag(alias: str = "partition") -> Column:
    """1-based index of the partition holding the row."""
    return (F.spark_partition_id() + 1).alias(alias)


def tag_before_and_after(df: DataFrame, partitions: int, shrink: bool = False
                         ) -> DataFrame:
    """Tag each row with its partition before and after a layout change.

    ``shrink`` merges partitions without a shuffle (``coalesce``); otherwise
    rows are redistributed evenly (``repartition``).
    """
    tagged = df.withColumn("partition_before", F.spark_partition_id() + 1)
    moved = tagged.coalesce(partitions) if shrink else tagged.repartition(partitions)
    return moved.withColumn("partition_after", F.spark_partition_id() + 1)


def route_by_rule(df: DataFrame, rule: Column, partitions: int,
                  alias: str = "partition") -> DataFrame:
    """Place each row in the partition that ``rule`` names (0-based int).

    ``repartitionById`` sends a row to exactly the partition id computed by
    the rule; a hash repartition on the rule's value would not.
    """
    with_target = df.withColumn(alias, rule.cast("int"))
    return with_target.repartitionById(partitions, F.col(alias))


def parity_rule(key: str) -> Column:
    """0 for even values, 1 for odd ones (negative values included)."""
    return F.pmod(F.col(key), F.lit(2))


def with_writers(df: DataFrame, writers: int) -> DataFrame:
    """Fix the number of concurrent writers (and at most that many files)."""
    return df.repartition(writers)


#: Rows that one task should hold when it builds several more from each.
ROWS_PER_TASK = 100_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring equal keys together, in as many partitions as ``rows`` rows need.

    The number of partitions grows with the rows and not a partition's size, and
    adaptive execution doesn't merge them again, as it would by their size before
    they are built up.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, -(-rows // ROWS_PER_TASK)), *keys)
