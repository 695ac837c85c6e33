"""Shuffle numeric rows by key in columns, many rows to a record.

Tasks that produce millions of small rows (hashes with a document each) send
them as one record per bucket and flush, a byte string per column. That takes a
third of the space of single rows, and the receiving task works on whole numpy
arrays. Bytes of equal weight lie together, which makes them easy to compress. Keys are spread by hash, so the number of buckets bounds a bucket's size
as long as each flush sends a key once: callers combine equal keys first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 128 << 20  # text per bucket
LEAST_BUCKETS = 64
FLUSH_ROWS = 2_000_000  # what a task holds before it sends


def bucket_count(documents: DataFrame) -> int:
    """Enough buckets that each stands for at most ``BUCKET_BYTES`` of text."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(LEAST_BUCKETS, size // BUCKET_BYTES)


def schema(n_columns: int) -> str:
    return ", ".join(["bucket int", *(f"c{i} binary" for i in range(n_columns))])


def flushed(parts: Iterator[tuple[np.ndarray, ...]], rows: int = FLUSH_ROWS
            ) -> Iterator[list[np.ndarray]]:
    """Join tuples of columns until they hold about ``rows`` rows; none is empty."""
    held, size = [], 0

    def joined() -> list[np.ndarray]:
        columns = [np.concatenate(c) for c in zip(*held, strict=True)]
        held.clear()  # the parts are not kept while the caller works on the whole
        return columns

    for part in parts:
        held.append(part)
        size += len(part[0])
        del part
        if size > rows:
            yield joined()
            size = 0
    if size:
        yield joined()


def spread(keys: np.ndarray, n_buckets: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One record per bucket; rows keep their order within a bucket."""
    bucket = (keys >> np.uint64(8)) % np.uint64(n_buckets)
    order = np.argsort(bucket, kind="stable")
    own, start = np.unique(bucket[order], return_index=True)
    stop = np.append(start[1:], len(order))
    del bucket

    def packed(column: np.ndarray) -> pa.Array:
        return pa.array([_bytes(column[order[a:b]])
                         for a, b in zip(start.tolist(), stop.tolist(), strict=True)], pa.binary())

    return pa.record_batch([pa.array(own.astype(np.int32)), *map(packed, columns)],
                           names=["bucket", *(f"c{i}" for i in range(len(columns)))])


def _bytes(column: np.ndarray) -> bytes:
    return column.view(np.uint8).reshape(len(column), -1).T.tobytes()


def _array(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def gather(records: DataFrame, kinds: list[type],
           use: Callable[..., Iterator[pa.RecordBatch]], result: str) -> DataFrame:
    """Bring buckets together and call ``use`` with the columns of each as arrays."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for _, group in groupby(rows, key=lambda row: row[0].as_py()):
            parts = [[_array(x.as_buffer(), kind) for x, kind in zip(row[1:], kinds, strict=True)]
                     for row in group]
            yield from use(*map(np.concatenate, zip(*parts, strict=True)))

    return records.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(each, result)
