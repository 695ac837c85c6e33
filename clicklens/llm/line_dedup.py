"""Delete lines that a document shares, in the same order, with an earlier one.

Documents meet through the hashes of runs: from each line forwards and
backwards, the fewest neighbouring lines that are long enough to be deleted.
These runs cover every line of a block that two documents share, whichever
documents held its single lines before. Every run of a later document names one
partner: the first document that holds it. So a run in thousands of copies gives
one pair per copy, not all pairs. Each pair is aligned with a patience diff:
lines unique to both sides are matched in order and anchor the rest, and blocks
of aligned lines are deleted from the later document. Where all common lines
repeat, nothing can anchor them; there the shared runs themselves are deleted.
A pair carries only the lines from its first shared run to its last.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clicklens.llm.wordhash import range_hash
from clicklens.session import work_root
from clicklens.tables import read_table


def patience_matches(a: Sequence[int], b: Sequence[int]
                     ) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
    """Positions (in a, in b) of aligned equal lines, in order, and the open ranges.

    In an open range (of a, of b) no common line is unique to both sides.
    """
    matches, unsettled, ranges = [], [], [(0, len(a), 0, len(b))]
    while ranges:
        a_low, a_high, b_low, b_high = whole = ranges.pop()
        while a_low < a_high and b_low < b_high and a[a_low] == b[b_low]:
            matches.append((a_low, b_low))
            a_low, b_low = a_low + 1, b_low + 1
        while a_low < a_high and b_low < b_high and a[a_high - 1] == b[b_high - 1]:
            a_high, b_high = a_high - 1, b_high - 1
            matches.append((a_high, b_high))
        if a_low == a_high or b_low == b_high:
            continue
        times_a, times_b = Counter(a[a_low:a_high]), Counter(b[b_low:b_high])
        place = {b[j]: j for j in range(b_low, b_high) if times_b[b[j]] == 1}
        common = [(i, place[a[i]]) for i in range(a_low, a_high)
                  if times_a[a[i]] == 1 and a[i] in place]
        if anchors := _longest_rising(common):
            stops = [(a_low, b_low), *anchors, (a_high, b_high)]
            ranges += [(i, next_i, j, next_j)
                       for (i, j), (next_i, next_j) in pairwise(stops)]
        elif not times_a.keys().isdisjoint(times_b):
            unsettled.append(whole)
    return sorted(matches), unsettled


def shared_runs(a: Sequence[int], b: Sequence[int], chars: dict[int, int],
                min_chars: int) -> set[int]:
    """Positions in ``b`` of runs of at least ``min_chars`` characters that ``a`` holds too."""
    def runs(lines: Sequence[int]) -> Iterator[tuple[int, int]]:
        """The shortest run from each line, as far as its lines have ``chars``."""
        stop = size = 0
        for start in range(len(lines)):
            while stop < len(lines) and (size < min_chars or stop == start):
                size += chars.get(lines[stop], 0)
                stop += 1
            if size >= min_chars:
                yield start, stop
            size -= chars.get(lines[start], 0)

    found = set()
    for step in (1, -1):  # runs from the front of a block miss its last lines
        left, right = a[::step], b[::step]
        known = {tuple(left[i:j]) for i, j in runs(left)}
        for i, j in runs(right):
            if tuple(right[i:j]) in known:
                found.update(range(i, j) if step == 1 else range(len(b) - j, len(b) - i))
    return found


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest choice of pairs, given by first place, whose second rises too."""
    tops: list[int] = []
    at_top: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before[k] = at_top[pile - 1] if pile else -1
        tops[pile:pile + 1] = [j]
        at_top[pile:pile + 1] = [k]
    chain, k = [], at_top[-1] if at_top else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def common_blocks(earlier: Sequence[int], later: Sequence[int], chars: Sequence[int],
                  min_chars: int) -> list[int]:
    """Positions in ``later`` of aligned runs with at least ``min_chars`` characters."""
    matches, unsettled = patience_matches(earlier, later)
    size = dict(zip(later, chars, strict=True)) if unsettled else {}
    found = [b_low + k for a_low, a_high, b_low, b_high in unsettled for k in shared_runs(
        earlier[a_low:a_high], later[b_low:b_high], size, min_chars)]
    block: list[int] = []
    last = (-2, -2)
    for i, j in [*matches, (-1, -1)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(chars[k] for k in block) >= min_chars:
                found += block
            block = []
        block.append(j)
        last = (i, j)
    return sorted(set(found))


def shortest_runs(keys: np.ndarray, chars: np.ndarray, offsets: np.ndarray,
                  min_chars: int) -> tuple[np.ndarray, ...]:
    """(document, hash, first line, end) of the shortest runs with ``min_chars`` characters.

    One run begins at each line and one ends at each, as far as the document
    reaches; its lines are ``offsets[i]:offsets[i + 1]``.
    """
    total = np.concatenate([[0], np.cumsum(chars, dtype=np.int64)])
    of, line = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), np.arange(len(keys))
    stop = np.searchsorted(total, total[:-1] + max(min_chars, 1))
    start = np.searchsorted(total, total[1:] - max(min_chars, 1), "right") - 1
    ahead = stop <= offsets[of + 1]
    back = start >= offsets[of]
    back[back] = stop[start[back]] != line[back] + 1  # others are there from their first line
    begin = np.concatenate([line[ahead], start[back]])
    end = np.concatenate([stop[ahead], line[back] + 1])
    first = offsets[of[begin]]
    return of[begin], range_hash(keys, begin, end), begin - first, end - first


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_lines(documents: DataFrame, min_chars: int = 100) -> DataFrame:
    """row_id and removed: places of the lines to delete, among lines with a word."""
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(" \t\r\v\f"))),
                     lambda x: x != "")
    work_root(documents.sparkSession)
    sheets = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), _row_key().alias("row_id"),
        lines.alias("lines")).select(
        "doc_id", "row_id", F.transform("lines", lambda x: F.xxhash64(x)).alias("keys"),
        F.transform("lines", lambda x: F.char_length(x)).alias("chars")).checkpoint()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, chars = batch.column("keys"), batch.column("chars")
            offsets = np.concatenate([[0], np.cumsum(
                keys.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)])
            of, run, begin, end = shortest_runs(
                keys.flatten().to_numpy().view(np.uint64), chars.flatten().to_numpy(), offsets,
                min_chars)
            yield pa.record_batch([
                batch.column("doc_id").take(pa.array(of)), batch.column("row_id").take(pa.array(of)),
                pa.array(run.view(np.int64)), pa.array(begin.astype(np.int32)),
                pa.array(end.astype(np.int32))], names=["doc_id", "row_id", "run", "begin", "end"])

    held = sheets.mapInArrow(runs, "doc_id long, row_id long, run long, begin int, end int")
    first = (held.groupBy("run").agg(F.min(F.struct("doc_id", "row_id", "begin", "end")).alias("first"),
                                     F.max("doc_id").alias("last"))
             .where("first.doc_id < last").select("run", "first"))
    pairs = (held.join(first, "run").where("doc_id > first.doc_id")
             .groupBy("row_id", F.col("first.row_id").alias("source")).agg(
                 F.min("begin").alias("begin"), F.max("end").alias("end"),
                 F.min("first.begin").alias("source_begin"), F.max("first.end").alias("source_end")))
    once = sheets.select("row_id", "keys", "chars").dropDuplicates(["row_id"])

    def stretch(lines: str, begin: str, end: str) -> Column:
        return F.slice(lines, F.col(begin) + 1, F.col(end) - F.col(begin))

    sides = (pairs.join(once.select(F.col("row_id").alias("source"), F.col("keys").alias("earlier")),
                        "source")
             .select("row_id", "begin", "end",
                     stretch("earlier", "source_begin", "source_end").alias("earlier"))
             .join(once, "row_id").select("row_id", "begin", "earlier", *[
                 stretch(c, "begin", "end").alias(c) for c in ("keys", "chars")]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = []
            for row in zip(*batch.columns[1:], strict=True):
                begin, *lines = (x.as_py() for x in row)
                removed.append([begin + k for k in common_blocks(*lines, min_chars)])
            yield pa.record_batch([batch.column(0), pa.array(removed, pa.list_(pa.int32()))],
                                  names=["row_id", "removed"])

    return (sides.mapInArrow(align, "row_id long, removed array<int>").where("size(removed) > 0")
            .groupBy("row_id").agg(F.array_distinct(F.flatten(F.collect_list("removed")))
                                   .alias("removed")))


def _free_name(name: str, taken: list[str]) -> str:
    while name in {t.lower() for t in taken}:
        name += "_"
    return name


def remove_repeated_lines(documents: DataFrame, min_chars: int = 100) -> DataFrame:
    """All documents, with their columns, without lines an earlier one holds.

    Adds n_lines (lines with a word) and n_removed_lines. Lines are compared
    without blanks at their ends; a block of aligned lines is deleted if it has
    at least ``min_chars`` characters. "Earlier" means a smaller doc_id: rows
    with a null id, a null text or the same id are left as they are. The counts are
    the last two columns; names that the table already uses get an underscore more.
    An empty table gives an empty result.
    """
    found = repeated_lines(documents, min_chars)
    names = documents.columns
    counted = [_free_name(c, names) for c in ("n_lines", "n_removed_lines")]
    joined = documents.join(found, _row_key() == found["row_id"], "left").select(
        *[documents[c] for c in names], found["removed"].alias(counted[0]))
    place = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(place).to_pylist(), []
            for row, removed in enumerate(batch.column(len(names))):
                lines = (texts[row] or "").split("\n")
                full = [k for k, line in enumerate(lines) if line.strip(" \t\r\v\f")]
                gone = {full[k] for k in removed.as_py() or ()}
                if gone:
                    texts[row] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
                counts.append((len(full), len(gone)))
            total, gone_lines = np.array(counts, np.int64).reshape(-1, 2).T
            columns = list(batch.columns[:len(names)])
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.record_batch([*columns, pa.array(total), pa.array(gone_lines)],
                                  names=[*names, *counted])

    schema = StructType([*documents.schema.fields, *(StructField(c, LongType()) for c in counted)])
    return joined.mapInArrow(cut, schema)


def documents_without_repeated_lines(spark, folder: str) -> DataFrame:
    """Line dedup of all documents: what is left of each text, and line counts."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents)
