"""Incremental aggregates that count every row, however late.

Each micro-batch aggregates only its own rows and writes the partial
result to ``<path>/batch=<id>``, replacing that folder if the batch is
replayed after a failure, so a batch is counted exactly once. Nothing is
kept in executor state, so arbitrarily late rows still land in their
window. Readers merge the partials with a second aggregate; its input is
one row per key per batch, far smaller than the raw stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows, replacing an earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def partial_sink(path: str, aggregate: Callable[[DataFrame], DataFrame],
                 compact_every: int | None = None, keys: Sequence[str] = (),
                 measures: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``aggregate(batch)`` per batch.

    With ``compact_every``, every that many batches the partials so far are
    summed per ``keys`` into a compacted snapshot (see ``compact``), so
    readers merge one snapshot plus the batches after it.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(aggregate(batch), path, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, path, keys, measures, batch_id)
    return sink


def compacted_root(path: str) -> str:
    return f"{path.rstrip('/')}.compacted"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def latest_compaction(spark: SparkSession, path: str,
                      before: int | None = None) -> int | None:
    """The last batch id folded into a compacted snapshot (optionally only
    snapshots older than ``before``), if any."""
    root = compacted_root(path)
    if not _exists(spark, root):
        return None
    snaps = spark.read.parquet(root).select("upto").distinct()
    if before is not None:
        snaps = snaps.where(F.col("upto") < F.lit(before))
    return snaps.agg(F.max("upto")).first()[0]


def compact(spark: SparkSession, path: str, keys: Sequence[str],
            measures: Sequence[str], upto: int) -> None:
    """Sum the previous snapshot and batches up to ``upto`` into
    ``<path>.compacted/upto=<upto>``. Rewritten whole if repeated; no batch
    folder is removed, readers skip the folded ones by partition pruning."""
    merged = merge_sums(read_merged_input(spark, path, upto), keys, measures)
    merged.write.mode("overwrite").parquet(f"{compacted_root(path)}/upto={upto}")


def read_merged_input(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """Rows to merge: the latest snapshot (if any) and the batches after it
    (up to ``upto`` when given), without the bookkeeping columns."""
    # A compaction up to ``upto`` builds on an older snapshot only, so a
    # replayed compaction never reads the folder it rewrites.
    base = latest_compaction(spark, path, before=upto)
    batches = read_partials(spark, path)
    if base is not None:
        batches = batches.where(F.col("batch") > F.lit(base))
    if upto is not None:
        batches = batches.where(F.col("batch") <= F.lit(upto))
    rows = batches.drop("batch")
    if base is not None:
        snapshot = (spark.read.parquet(compacted_root(path))
                    .where(F.col("upto") == F.lit(base)).drop("upto"))
        rows = snapshot.unionByName(rows)
    return rows


def read_merged(spark: SparkSession, path: str, keys: Sequence[str],
                measures: Sequence[str]) -> DataFrame:
    """The merged sums over every batch written so far."""
    return merge_sums(read_merged_input(spark, path), keys, measures)


def read_partials(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All written partial rows, with the ``batch`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def merge_sums(partials: DataFrame, keys: Sequence[str],
               measures: dict[str, Column | str] | Sequence[str]) -> DataFrame:
    """Sum the partial measures per key."""
    if isinstance(measures, dict):
        aggs = [F.sum(v).alias(k) for k, v in measures.items()]
    else:
        aggs = [F.sum(m).alias(m) for m in measures]
    return partials.groupBy(*keys).agg(*aggs)
