"""Bloom filters of 64-bit keys: built by Spark tasks, broadcast, probed in bulk.

The top byte of a key names one of 256 segments. All keys of a segment meet in
one task, which sets their bits; the driver only joins finished segments, whose
total size the caller fixes. The size therefore never depends on how many keys
there are: more keys only raise the share of false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = 256
PROBES = 4


def filter_bytes(n_keys: int, bits_per_key: int, max_bytes: int) -> int:
    """A power of two near ``bits_per_key`` bits a key, at most ``max_bytes``."""
    wanted = max(1 << 14, n_keys * bits_per_key // 8)
    return min(1 << (wanted - 1).bit_length(), 1 << (max_bytes.bit_length() - 1))


def _bits(keys: np.ndarray, segment_bits: int, probe: int) -> np.ndarray:
    step = (keys >> np.uint64(20)) | np.uint64(1)
    return (keys + np.uint64(probe) * step) & np.uint64(segment_bits - 1)


def add(segment: np.ndarray, keys: np.ndarray) -> None:
    """Set the bits of keys of one segment in that segment's bytes."""
    for probe in range(PROBES):
        bit = _bits(keys, len(segment) * 8, probe)
        np.bitwise_or.at(segment, (bit >> np.uint64(3)).astype(np.int64),
                         np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))


def joined(segments: Iterable[tuple[int, bytes]], size: int) -> np.ndarray:
    """One filter of ``size`` bytes or more from (segment, bytes); others stay empty.

    Segments have powers of two as lengths, and the longest sets the size. Shorter
    ones are repeated, which answers as before, since places wrap round at the end.
    """
    parts = list(segments)
    step = max([size // SEGMENTS, *(len(flags) for _, flags in parts)])
    whole = np.zeros(step * SEGMENTS, np.uint8)
    for segment, flags in parts:
        whole[segment * step:(segment + 1) * step] = np.resize(
            np.frombuffer(flags, np.uint8), step)
    return whole


def build(keys: DataFrame, column: str, size: int) -> np.ndarray:
    """The filter, as ``size`` bytes, of the keys in a long column."""
    segment_bits = size * 8 // SEGMENTS

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            segment = (own >> np.uint64(56)).astype(np.int64)
            order = np.argsort(segment, kind="stable")
            own, segment = own[order], segment[order]
            for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(segment)) + 1):
                if len(part):
                    flags = parts.setdefault(int(segment[part[0]]),
                                             np.zeros(segment_bits // 8, np.uint8))
                    add(flags, own[part])
        for segment, flags in parts.items():
            yield pa.record_batch([pa.array([segment], pa.int32()),
                                   pa.array([flags.tobytes()], pa.binary())],
                                  names=["segment", "flags"])

    placed = (keys.select(F.col(column).cast("long").alias("key"))
              .repartition(F.shiftrightunsigned("key", 56)))
    return joined(placed.mapInArrow(fill, "segment int, flags binary").collect(), size)


def contains(flags: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key whether it may have been added (never false for one that was)."""
    segment_bits = len(flags) * 8 // SEGMENTS
    found = np.zeros(len(keys), bool)
    left = np.arange(len(keys))
    for probe in range(PROBES):
        own = keys[left]
        bit = (own >> np.uint64(56)) * np.uint64(segment_bits) + _bits(own, segment_bits, probe)
        hit = (flags[(bit >> np.uint64(3)).astype(np.int64)]
               >> (bit & np.uint64(7)).astype(np.uint8)) & 1
        left = left[hit.astype(bool)]
    found[left] = True
    return found
