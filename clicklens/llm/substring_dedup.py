"""Remove long word sequences that an earlier document already holds.

Every run of ``window`` words is an edge of a De Bruijn graph over words. An
edge that occurs in several documents is a repeat, and repeats that follow one
another without a branch compact into paths. Each removed stretch carries its
source coordinates: the earlier document and the word where it starts there. An
edge only counts as repeated if the words at these coordinates have the same
digest, so texts made to collide under the fast hashes remove nothing.

Steps, none of which gathers a group of copies in one place:

1. each document sends the smallest hash of every stretch of short word runs
   (its seeds, one run in about five); seeds of two documents go into a Bloom
   filter, so texts without repeats send nothing further;
2. edges that may repeat are compared inside each task first: all but the one
   of the smallest document are settled there, so an edge of a huge group of
   copies leaves a task once;
3. the others meet in buckets named by their seed. Neighbouring edges mostly
   share a seed, so paths stay together while they are compacted;
4. the stretches to remove join their documents, which are cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm import bloom, buckets
from clicklens.llm.wordhash import Words, chunks, hash_windows, hash_words, mix, spaced
from clicklens.session import work_root
from clicklens.tables import read_table

_SEVERAL = np.iinfo(np.int64).min  # in place of a document: more than one
_SPAN = ("at", "n", "source_doc", "source_at")


def _smallest(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of every ``length`` neighbours."""
    out, have = values, 1
    while have < length:
        step = min(have, length - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def _window_seeds(words, window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, window hash, seed hash) of every window."""
    at, whole = hash_windows(words, window)
    if not len(at):
        return at, whole, whole
    part_at, part = hash_windows(words, seed)
    by_word = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    by_word[part_at] = part
    # smallest hashes are low numbers: mix them again to spread them evenly
    return at, whole, mix(_smallest(by_word, window - seed + 1)[at])


def _digests(words: Words, at: np.ndarray, window: int) -> np.ndarray:
    """A 64-bit digest of the words of each window."""
    data, start = spaced(words)
    text = memoryview(data)
    return np.frombuffer(b"".join([
        blake2b(text[a:b], digest_size=8).digest()
        for a, b in zip(start[at].tolist(), start[at + window].tolist(), strict=True)]), np.uint64)


def _row_key() -> Column:
    """Tells apart rows that share a document id but not their text."""
    return F.hash("text")


def _repeated_seeds(texts: DataFrame, n_buckets: int, window: int, seed: int) -> DataFrame:
    """The seeds (column seed) that occur in at least two documents."""
    def combined(seeds: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each seed once, with its document or, if there are several, _SEVERAL."""
        order = np.argsort(seeds)
        seeds, docs = seeds[order], docs[order]
        start = np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1]))
        low, high = np.minimum.reduceat(docs, start), np.maximum.reduceat(docs, start)
        return seeds[start], np.where(low == high, low, _SEVERAL)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, low, doc, _, _ in buckets.flushed(_window_columns(batches, window, seed, None)):
            new = np.append(True, (low[1:] != low[:-1]) | (doc[1:] != doc[:-1]))
            seeds, docs = combined(low[new], doc[new])
            yield buckets.spread(seeds, n_buckets, [seeds, docs])

    def meet(seeds: np.ndarray, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
        seeds, docs = combined(seeds, docs)
        yield pa.record_batch([pa.array(seeds[docs == _SEVERAL].view(np.int64))], names=["seed"])

    return buckets.gather(texts.mapInArrow(send, buckets.schema(2)), [np.uint64, np.int64], meet,
                          "seed long")


def _window_columns(batches: Iterator[pa.RecordBatch], window: int, seed: int,
                    flags: np.ndarray | None) -> Iterator[tuple[np.ndarray, ...]]:
    """(edge, digest, seed, doc_id, row_key, first word) of the windows whose seed is flagged.

    Without flags all windows come, and their digests are 0.
    """
    for batch in batches:
        for part in chunks(batch):
            words = hash_words(part.column("text"))
            at, edge, low = _window_seeds(words, window, seed)
            digest = np.zeros(len(at), np.uint64)
            if flags is not None:
                hit = bloom.contains(flags, low)
                at, edge, low = at[hit], edge[hit], low[hit]
                digest = _digests(words, at, window)
            text = words.text_of_word()[at]
            ids, keys = (part.column(c).to_numpy(zero_copy_only=False)[text]
                         for c in ("doc_id", "row_key"))
            yield edge, digest, low, ids, keys, (at - words.offsets[text]).astype(np.int32)


def repeated_spans(documents: DataFrame, window: int = 13, seed: int = 6,
                   max_filter_mb: int = 64) -> DataFrame:
    """Stretches of windows that also start in a document with a smaller id.

    Returns doc_id, row_key and spans: an array of (at, n, source_doc,
    source_at), for n windows from the word ``at`` on.
    """
    work_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             _row_key().alias("row_key")).where("doc_id is not null")
    n_buckets = buckets.bucket_count(texts)
    shared = _repeated_seeds(texts, n_buckets, window, seed).checkpoint()
    size = bloom.filter_bytes(shared.count(), 16, max_filter_mb << 20)
    flags = texts.sparkSession.sparkContext.broadcast(bloom.build(shared, "seed", size))
    names = ["doc_id", "row_key", "at", "n", "source_doc", "source_at"]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edge, digest, low, doc, key, at in buckets.flushed(
                _window_columns(batches, window, seed, flags.value)):
            still_open, first, spans = _compact(edge, digest, doc, key, at)
            # an open edge has n = 0 and no source
            rows = np.concatenate([first, still_open])
            n, source, source_at = (np.concatenate([c, np.zeros(len(still_open), c.dtype)])
                                    for c in spans)
            yield buckets.spread(low[rows], n_buckets, [
                edge[rows], digest[rows], doc[rows], key[rows], at[rows], n, source, source_at])

    def meet(edge: np.ndarray, digest: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        done = [c[columns[3] > 0] for c in columns]
        rows = np.flatnonzero(columns[3] == 0)
        doc, key, at = (c[rows] for c in columns[:3])
        order = np.lexsort((at, key, doc))
        doc, key, at = doc[order], key[order], at[order]
        _, first, spans = _compact(edge[rows][order], digest[rows][order], doc, key, at)
        found = [doc[first], key[first], at[first], *spans]
        yield pa.record_batch([pa.array(np.concatenate(c)) for c in
                               zip(done, found, strict=True)], names=names)

    stretches = buckets.gather(
        texts.mapInArrow(settle, buckets.schema(8)),
        [np.uint64, np.uint64, np.int64, np.int32, np.int32, np.int32, np.int64, np.int32], meet,
        "doc_id long, row_key int, at int, n int, source_doc long, source_at int")
    return stretches.groupBy("doc_id", "row_key").agg(
        F.collect_list(F.struct(*names[2:])).alias("spans"))


def _compact(edge: np.ndarray, digest: np.ndarray, doc: np.ndarray, key: np.ndarray,
             at: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Settle edges whose words a smaller document holds too, and compact them into paths.

    Rows lie in the order of their documents. Returns the rows that stay open,
    the first row of each path, and per path its edges, source document and
    first word there. A path ends where its source does not go on.
    """
    if not len(edge):
        none = np.zeros(0, np.int64)
        return none, none, (at, doc, at)
    order = np.lexsort((at, doc, digest, edge))
    new = np.append(True, (np.diff(edge[order]) != 0) | (np.diff(digest[order]) != 0))
    holder = np.empty(len(edge), np.int64)
    holder[order] = order[new][np.cumsum(new) - 1]
    settled = doc > doc[holder]
    source, source_at = doc[holder], at[holder]
    start = np.append(True, (np.diff(at) != 1) | (np.diff(doc) != 0) | (np.diff(key) != 0)
                      | (np.diff(source) != 0) | (np.diff(source_at) != 1)
                      | (settled[1:] != settled[:-1]))
    first = np.flatnonzero(start)
    length = np.diff(np.append(first, len(edge))).astype(np.int32)
    length, first = length[settled[first]], first[settled[first]]
    return np.flatnonzero(~settled), first, (length, source[first], source_at[first])


def remove_repeats(documents: DataFrame, window: int = 13, seed: int = 6,
                   max_filter_mb: int = 64) -> DataFrame:
    """Every document without the words that repeat an earlier document.

    Takes doc_id and text (other columns are ignored); returns doc_id, n_words,
    n_removed, kept_text (kept words joined by one space) and n_paths, the
    number of unbranched repeated paths. A word goes if any window that covers
    it also starts in a document with a smaller id; windows are judged on the
    input. A null text has no words. A null id is never smaller than another,
    so such rows are returned whole; rows with one id never remove each other.
    An empty table gives an empty result.
    """
    spans = repeated_spans(documents, window, seed, max_filter_mb).checkpoint()
    # only documents that may have spans travel to meet them
    row = F.xxhash64("doc_id", "row_key")
    size = bloom.filter_bytes(spans.count(), 16, max_filter_mb << 20)
    flags = documents.sparkSession.sparkContext.broadcast(
        bloom.build(spans.select(row.alias("row")), "row", size))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             _row_key().alias("row_key")).withColumn("row", row)

    def pick(batches: Iterator[pa.RecordBatch], travels: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.filter(pa.array(bloom.contains(flags.value, rows) == travels))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield _cut(part, window)

    result = "doc_id long, n_words long, n_removed long, n_paths long, kept_text string"
    whole = texts.mapInArrow(lambda batches: cut(pick(batches, False)), result)
    joined = (texts.mapInArrow(lambda batches: pick(batches, True), texts.schema)
              .join(spans, ["doc_id", "row_key"], "left"))
    return whole.unionByName(joined.select("doc_id", "text", *[
        F.col(f"spans.{c}").alias(c) for c in _SPAN]).mapInArrow(cut, result))


def _cut(part: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = hash_words(part.column("text"))
    counts = np.diff(words.offsets)
    removed, paths, kept = [], [], []
    spans = [part.column(name) for name in _SPAN if name in part.schema.names]
    for i, low in enumerate(words.offsets[:-1]):
        n = counts[i]
        keep = np.ones(n, bool)
        n_paths = 0
        if spans and spans[0][i].is_valid:
            columns = [x[i].values.to_numpy(zero_copy_only=False).astype(np.int64) for x in spans]
            at, length, source, source_at = np.stack(columns)[:, np.argsort(columns[0])]
            goes_on = ((np.diff(at) == length[:-1]) & (np.diff(source) == 0)
                       & (np.diff(source_at) == length[:-1]))
            n_paths = len(at) - int(goes_on.sum())
            cover = np.zeros(n + 1, np.int64)
            np.add.at(cover, at, 1)
            np.subtract.at(cover, at + length + window - 1, 1)
            keep = np.cumsum(cover[:n]) == 0
        rows = np.flatnonzero(keep) + low
        text = words.data
        kept.append(b" ".join([text[a:b].tobytes() for a, b in
                               zip(words.begin[rows].tolist(), words.end[rows].tolist(),
                                   strict=True)]).decode())
        removed.append(n - len(rows))
        paths.append(n_paths)
    return pa.record_batch(
        [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
         pa.array(paths, pa.int64()), pa.array(kept, pa.string())],
        names=["doc_id", "n_words", "n_removed", "n_paths", "kept_text"])


def kept_text_digests(spark, folder: str) -> DataFrame:
    """Substring dedup of all documents, with a digest of each kept text."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", "n_paths",
                       F.sha2("kept_text", 256).alias("kept_sha256"))
