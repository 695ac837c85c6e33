"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

A text becomes 64 bits, one per bit position of its shingles' hashes. Texts
are linked if their fingerprints differ in at most ``max_bits`` bits, and
groups are the connected components of those links.

Links are sought between distinct fingerprints only. The 64 bits are cut into
blocks; two linked fingerprints agree on all but ``max_bits`` of them, so they
meet under one choice of left-out blocks. Whatever the data, a meeting place
holds at most as many fingerprints as the left-out bits have values. There,
each fingerprint gets its table of Hamming distances to reference fingerprints;
a pair with any coordinate more than ``max_bits`` apart is discarded, and the
survivors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.components import connected_components
from clicklens.llm.wordhash import mix
from clicklens.session import work_root
from clicklens.tables import read_table

HASH_SEED = 42
_BLOCK = 8  # bits
_PIVOTS = mix(np.arange(1, 17, dtype=np.uint64))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: lower-case words in runs of ``shingle``.

    A bit is set if it is set in over half of the runs' XXH64 values. A text
    with fewer words is one run; a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(begins, ends[min(shingle, len(words)) - 1:].tolist(), strict=False)],
                      np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, row_key and print (the fingerprint as a signed long) of every row.

    ``row_key`` tells apart rows that share an id, or have none, by their text.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")),
                                 np.uint64, batch.num_rows)
            yield pa.record_batch([*batch.columns[:2], pa.array(prints.view(np.int64))],
                                  names=["doc_id", "row_key", "print"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            _row_key().alias("row_key"), "text").mapInArrow(
        each, "doc_id long, row_key long, print long")


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``max_bits`` apart.

    ``prints`` holds distinct fingerprints in ``print``. Pairs found in one
    task are returned as a forest: enough links to connect them, not all pairs.
    """
    left_out = list(combinations(range(64 // _BLOCK), max_bits))
    masks = np.array([(1 << 64) - 1 - sum(((1 << _BLOCK) - 1) << (_BLOCK * b) for b in blocks)
                      for blocks in left_out], np.uint64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for number, mask in enumerate(masks):
                meeting = mix((own & mask) ^ mix(np.full(len(own), number + 1, np.uint64)))
                yield pa.record_batch([pa.array(meeting.view(np.int64)), batch.column(0)],
                                      names=["meeting", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, new, strict=True)]
            last = int(np.searchsorted(held[0], held[0][-1]))  # its rows may go on
            yield _linked(held[0][:last], held[1][:last].view(np.uint64), max_bits)
            held = [x[last:] for x in held]
        yield _linked(held[0], held[1].view(np.uint64), max_bits)

    return (prints.select("print").mapInArrow(place, "meeting long, print long")
            .repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(compare, "a long, b long"))


def _linked(meeting: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    table = np.bitwise_count(prints[:, None] ^ _PIVOTS).astype(np.int8)
    found = [np.zeros((2, 0), np.int64)]
    left, step = np.arange(len(prints)), 1
    while True:
        left = left[left + step < len(prints)]
        left = left[meeting[left] == meeting[left + step]]
        if not len(left):
            break
        near = left[np.abs(table[left] - table[left + step]).max(axis=1) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        found.append(np.stack([near, near + step]))
        step += 1
    pairs = np.concatenate(found, axis=1)
    values, ends = np.unique(prints[pairs].ravel(), return_inverse=True)
    ends, root = ends.reshape(2, -1), np.arange(len(values))
    while True:  # the smallest reachable value of each, by halving paths
        low = np.minimum(root[ends[0]], root[ends[1]])
        new = root.copy()
        for side in ends:
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(values)))
    return pa.record_batch([pa.array(values[moved].view(np.int64)),
                            pa.array(values[root[moved]].view(np.int64))], names=["a", "b"])


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The near-duplicate group of every row.

    Returns doc_id, row_key, print, group (a number that its rows share) and
    component_id, the smallest doc_id of the group.

    One row per input row. Null texts, empty texts and texts of blanks share
    the fingerprint 0 and are linked like any others. Null ids take part but
    are never the smallest; a group of null ids only has a null component.
    Columns other than doc_id and text are ignored.
    """
    work_root(documents.sparkSession)
    rows = fingerprints(documents, shingle).checkpoint()
    classes = rows.groupBy("print").agg(F.min("doc_id").alias("low"))
    roots = connected_components(near_links(classes, max_bits))
    classes = classes.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "low", F.coalesce("root", "print").alias("root"))
    lowest = classes.groupBy("root").agg(F.min("low").alias("component_id"))
    named = classes.join(lowest, "root").select("print", "component_id",
                                                F.col("root").alias("group"))
    return rows.join(named, "print").select("doc_id", "row_key", "print", "group", "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle: int = 3,
                           max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: the smallest id of each group stays.

    Keeps the input's columns. Of several rows with that smallest id one stays.
    In a group of null ids only, one row stays.
    """
    groups = near_duplicate_groups(documents, shingle, max_bits)
    copies = groups.where("doc_id <=> component_id").groupBy("group", "row_key").agg(
        F.count("*").alias("n_rows"))
    kept = copies.groupBy("group").agg(F.min(F.struct("row_key", "n_rows")).alias("row")).select(
        "row.row_key", "row.n_rows")
    rows = documents.join(kept, _row_key() == kept["row_key"])
    once = rows.where(kept["n_rows"] == 1).select(documents["*"])
    return once.unionByName(rows.where(kept["n_rows"] > 1).select(documents["*"])
                            .dropDuplicates(["doc_id", "text"]))


def document_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         "component_id")
