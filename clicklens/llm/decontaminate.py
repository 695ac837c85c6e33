"""Find benchmark passages in documents, also with some words replaced.

Spaced seeds: fixed masks pick some words of a short span and ignore the rest,
so a hash of the picked words survives a replaced word in an ignored place.
Seeds of benchmark items and of documents are joined on their hash; around each
hit the two texts are compared word by word, and an overlap counts if it is
long enough and nearly all of its words agree.

Benchmark items go to the tasks in blocks of bounded size, each block against
all documents, so neither side is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clicklens.llm.wordhash import PLAIN, Words, chunks, hash_windows, hash_words, mix
from clicklens.tables import read_table

#: Which words of a span a seed reads. However a fifth of the words of 13 or more
#: is replaced, at least one of these masks still reads equal words only.
MASKS = ("1101100011", "111010011", "1011010101", "10010111")
SHORT_ITEM = 5  # words; shorter items say too little to be found
_FLAG_BITS = 24
_ROUNDING = 1e-9  # what sums of shares may be off by
_WEIGHTS = mix(np.arange(101, 117, dtype=np.uint64)) | np.uint64(1)


def _seeds(words: Words, mask: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every place where a mask fits into a text."""
    picked = [i for i, c in enumerate(MASKS[mask]) if c == "1"]
    stop = np.repeat(words.offsets[1:], np.diff(words.offsets))
    n = max(0, len(words.hashes) - len(MASKS[mask]) + 1)
    total = np.full(n, mask + 1, np.uint64)
    for k, place in enumerate(picked):
        total += words.hashes[place:place + n] * _WEIGHTS[k]
    at = np.flatnonzero(stop[:n] - np.arange(n) >= len(MASKS[mask]))
    return at, mix(total)[at]


class Passages:
    """Benchmark items prepared for search: their words and sorted seeds."""

    def __init__(self, items: list[Row], min_words: int, min_equal: float):
        self.ids = np.array([i.item_id for i in items], np.int64)
        self.words = hash_words(pa.array([i.text for i in items], pa.string()), PLAIN)
        self.sizes = np.diff(self.words.offsets)
        self.min_words, self.min_equal = min_words, min_equal
        widest = max(map(len, MASKS))
        short = {int(n) for n in self.sizes if SHORT_ITEM <= n < widest}
        #: Items shorter than a mask are sought as a whole, by their length.
        self.kinds = [*range(len(MASKS)), *(-n for n in sorted(short))]
        found = [self._of(self.words, kind) for kind in self.kinds]
        if short:
            of = self.words.text_of_word()
            found = [(at, h) if kind >= 0 else
                     (at[self.sizes[of[at]] == -kind], h[self.sizes[of[at]] == -kind])
                     for kind, (at, h) in zip(self.kinds, found, strict=True)]
        at, seeds = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(seeds)
        self.at, self.seeds = at[order], seeds[order]
        self.flags = np.zeros(1 << _FLAG_BITS, bool)
        self.flags[self._flag(seeds)] = True

    @staticmethod
    def _of(words: Words, kind: int) -> tuple[np.ndarray, np.ndarray]:
        return _seeds(words, kind) if kind >= 0 else hash_windows(words, -kind)

    @staticmethod
    def _flag(seeds: np.ndarray) -> np.ndarray:
        return (seeds >> np.uint64(64 - _FLAG_BITS)).astype(np.int64)

    def overlaps(self, words: Words) -> np.ndarray:
        """Columns (text, item, first word in words, length, equal words)."""
        places = [np.zeros((3, 0), np.int64)]
        for kind in self.kinds:
            at, seeds = self._of(words, kind)
            hit = np.flatnonzero(self.flags[self._flag(seeds)])
            low = np.searchsorted(self.seeds, seeds[hit])
            times = np.searchsorted(self.seeds, seeds[hit], "right") - low
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            item_at, text_at = self.at[np.repeat(low, times) + nth], np.repeat(at[hit], times)
            item = np.searchsorted(self.words.offsets, item_at, "right") - 1
            text = np.searchsorted(words.offsets, text_at, "right") - 1
            # hits of one overlap agree on where the item would begin
            places.append(np.stack([text, item, text_at - item_at + self.words.offsets[item]]))
        unique = np.unique(np.concatenate(places, axis=1), axis=1)
        found = [o for o in map(self._compare, [words] * unique.shape[1], *unique.tolist()) if o]
        return np.array(found, np.int64).reshape(-1, 5).T

    def _compare(self, words: Words, text: int, item: int, begin: int) -> tuple | None:
        size, first = int(self.sizes[item]), self.words.offsets[item]
        low = max(begin, words.offsets[text])
        high = min(begin + size, words.offsets[text + 1])
        equal = (words.hashes[low:high]
                 == self.words.hashes[first + low - begin:first + high - begin])
        need = min(self.min_words, size)
        at = np.flatnonzero(equal)
        if len(at) < self.min_equal * need - _ROUNDING:
            return None
        # the longest run between equal words whose share is high enough: a run's
        # share is, if the balance at its end is not below the one at its start
        balance = np.concatenate([[0], np.cumsum(equal - self.min_equal)])
        lowest = np.minimum.accumulate(balance[at])
        starts = at[np.searchsorted(-lowest, -balance[at + 1] - _ROUNDING)]
        best = int((at - starts).argmax())
        start, end = int(starts[best]), int(at[best]) + 1
        if len(equal) == size and balance[-1] >= -_ROUNDING:
            start, end = 0, size  # the whole item, also with its first or last word replaced
        if end - start < need:
            return None
        return text, item, low + start, end - start, int(equal[start:end].sum())


def _blocks(benchmark: DataFrame, block_mb: int) -> Iterator[list[Row]]:
    """The benchmark's items in blocks of about ``block_mb`` of text."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // (block_mb << 20)
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        if rows:
            yield rows


def contaminated_passages(documents: DataFrame, benchmark: DataFrame, min_words: int = 13,
                          min_equal: float = 0.8, block_mb: int = 16) -> DataFrame:
    """Overlaps of documents with benchmark items: only contaminated documents appear.

    Returns doc_id, item_id, first_word (place in the document, from 0),
    n_words and n_equal. An overlap has at least ``min_words`` words, or the
    whole item if that is shorter, of which a share ``min_equal`` agree. It is
    the longest such run that begins and ends on equal words, or the whole item.
    Case and ASCII punctuation are ignored. Null texts hold nothing; repeated
    rows are reported as often as they occur; items under five words are not
    searched. ``block_mb`` bounds the benchmark text that is broadcast at once.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    context = documents.sparkSession.sparkContext
    schema = "doc_id long, item_id long, first_word long, n_words long, n_equal long"
    result = None
    for rows in _blocks(benchmark, block_mb):
        sought = context.broadcast(Passages(rows, min_words, min_equal))

        def search(batches: Iterator[pa.RecordBatch], sought=sought) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch):
                    words = hash_words(part.column("text"), PLAIN)
                    text, item, at, n, equal = sought.value.overlaps(words)
                    yield pa.record_batch(
                        [part.column("doc_id").take(pa.array(text)),
                         *map(pa.array, (sought.value.ids[item], at - words.offsets[text],
                                         n, equal))],
                        names=["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        found = texts.mapInArrow(search, schema)
        result = found if result is None else result.unionByName(found)
    return result if result is not None else documents.sparkSession.createDataFrame([], schema)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, min_words: int = 13,
                      min_equal: float = 0.8, block_mb: int = 16) -> DataFrame:
    """The documents without any overlap, with all their columns.

    Same rules as :func:`contaminated_passages`. Each task filters its own
    rows, so documents are not shuffled.
    """
    context, kept = documents.sparkSession.sparkContext, documents
    for rows in _blocks(benchmark, block_mb):
        sought = context.broadcast(Passages(rows, min_words, min_equal))

        def clean(batches: Iterator[pa.RecordBatch], sought=sought) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch):
                    keep = np.ones(part.num_rows, bool)
                    keep[sought.value.overlaps(hash_words(part.column("text"), PLAIN))[0]] = False
                    yield part.filter(pa.array(keep))

        kept = kept.mapInArrow(clean, documents.schema)
    return kept


def benchmark_overlaps(spark, folder: str) -> DataFrame:
    """Overlaps of all documents with the benchmark."""
    return contaminated_passages(read_table(spark, folder, "documents"),
                                 read_table(spark, folder, "benchmark"))
