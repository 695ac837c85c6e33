"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Counts of words and word pairs are quantised on a logarithmic scale. A gram of
level q enters a Bloom filter as q keys, one per level, so its count is read
back by asking for level 1, 2, ... until the answer is no. The filter goes to
every task and gives interpolated pair probabilities.

The filter grows with the corpus. Pairs are divided into blocks of a set size by
their hash. Each block is sent by itself and scores the tokens whose pair it
holds; a text's score is the sum over the blocks.

Exact word counts are kept too, for the plain word model that scores are
compared with. Words above a fixed share of all tokens are few by arithmetic
and are broadcast; the tokens of all others meet their counts by a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm import bloom, buckets
from clicklens.llm.wordhash import LOWER, chunks, hash_words, mix
from clicklens.session import work_root
from clicklens.tables import read_table

END = mix(np.array([7], np.uint64))[0]  # the token after the last word of a text
LEVELS = 64
_PRIOR = 0.1
_TOP_BYTE = np.uint64(0xFF << 56)
_RATIOS = np.concatenate([[0.0], 2.0 ** (np.arange(127) / 3 - 10)])
_GRID = np.concatenate([[0.0], np.geomspace(1e-4, 0.5, 14), np.linspace(0.55, 0.98, 9)])


def level_of(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts.astype(np.float64))[1]


def _level_keys(grams: np.ndarray, level: int) -> np.ndarray:
    step = mix(np.array([level + 1000], np.uint64))
    return (grams & _TOP_BYTE) | (mix(grams ^ step) & ~_TOP_BYTE)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(token hashes, token offsets per text): lower-case words, then one end each."""
    words = hash_words(texts, LOWER)
    offsets = words.offsets + np.arange(len(words.offsets))
    tokens = np.full(offsets[-1], END, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[offsets[1:] - 1] = False
    tokens[inside] = words.hashes
    return tokens, offsets


def pairs_of(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(previous token, hash of the pair) for each token; a text begins after an end."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return before, mix(before * np.uint64(0x9E3779B97F4A7C15) + mix(tokens))


def block_of(pairs: np.ndarray, n_blocks: int) -> np.ndarray:
    """The block of the filter that holds a pair."""
    return (pairs & np.uint64(0xFFFFFFFF)) % np.uint64(n_blocks)


@dataclass
class NgramFilter:
    """What scoring needs of one block: filter bits, mean counts per level, and pair weights."""

    words: Broadcast      # filter bytes of the words
    pairs: Broadcast      # filter bytes of the block's pairs
    block: int
    n_blocks: int
    means: np.ndarray     # [words or pairs, level]: the mean count at a level
    n_tokens: int
    n_distinct: int
    weights: np.ndarray   # of pair counts against word counts, by the context's level

    def parts(self, tokens: np.ndarray, seen: int = 0) -> tuple[np.ndarray, ...]:
        """(place, level of the context, pair and word probability) of the block's tokens.

        ``seen`` is taken off pair counts: 1 for texts that were counted.
        """
        before, grams = pairs_of(tokens)
        own = np.flatnonzero(block_of(grams, self.n_blocks) == self.block)
        words, of_word = np.unique(np.concatenate([tokens[own], before[own]]), return_inverse=True)
        of_word, of_context = of_word[:len(own)], of_word[len(own):]
        level = _levels(self.words.value, words)
        count = self.means[0][level]
        word = (count + _PRIOR) / (self.n_tokens + _PRIOR * (self.n_distinct + 1))
        pairs, of_pair = np.unique(grams[own], return_inverse=True)
        pair_count = np.maximum(self.means[1][_levels(self.pairs.value, pairs)] - seen, 0)[of_pair]
        pair = np.minimum(1, pair_count / np.maximum(count[of_context] - seen, 1))
        return own, level[of_context], pair, word[of_word]

    def score(self, tokens: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the one before it; 0 in other blocks."""
        own, level, pair, word = self.parts(tokens)
        weight = self.weights[level]
        scores = np.zeros(len(tokens))
        scores[own] = np.log10(weight * pair + (1 - weight) * word)
        return scores


def _levels(flags: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The level at which the filter holds each gram, 0 for none."""
    found = np.zeros(len(grams), np.int64)
    left = np.arange(len(grams))
    for level in range(1, LEVELS):
        left = left[bloom.contains(flags, _level_keys(grams[left], level))]
        if not len(left):
            break
        found[left] = level
    return found


def is_held_out(doc_id: Column, parts: int = 10) -> Column:
    """Whether a document is kept out of training: the CRC of its id, by remainder."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == 0


def count_grams(training: DataFrame, n_blocks: int, block_bytes: int) -> DataFrame:
    """Count words and pairs; returns rows of three kinds (see ``kind``).

    "word": key and n of each distinct word. "level": a level of words (key
    under 64) or pairs, with n grams and their total count. "flags": a segment
    of a block of pairs, with key = block * 256 + segment. A segment that gets more
    keys than it has room for (8 bits a key) doubles until all fit. Buckets grow in
    number with the blocks.
    """
    segment_bytes = block_bytes // bloom.SEGMENTS
    pair_buckets, word_buckets = n_blocks * bloom.SEGMENTS, n_blocks * bloom.SEGMENTS // 4

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((tokens_of(part.column("text"))[0],) for batch in batches
                 for part in chunks(batch))
        for tokens, in buckets.flushed(texts):
            yield counted(tokens, False)
            yield counted(pairs_of(tokens)[1], True)

    def counted(grams: np.ndarray, are_pairs: bool) -> pa.RecordBatch:
        grams, n = np.unique(grams, return_counts=True)
        place = (_place(grams, n_blocks) if are_pairs else
                 np.uint64(pair_buckets) + (grams >> np.uint64(8)) % np.uint64(word_buckets))
        return buckets.spread(place << np.uint64(8), pair_buckets + word_buckets, [
            grams, np.full(len(grams), are_pairs, np.uint8), n.astype(np.uint32)])

    def meet(keys: np.ndarray, is_pair: np.ndarray, counts: np.ndarray
             ) -> Iterator[pa.RecordBatch]:
        by_key = np.argsort(keys)
        keys, counts = keys[by_key], counts[by_key].astype(np.int64)
        start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[start], np.add.reduceat(counts, start)
        level = level_of(counts)
        if is_pair[0]:  # a bucket holds either words or pairs
            flags = np.zeros(max(segment_bytes, 1 << (int(level.sum()) - 1).bit_length()), np.uint8)
            place = _place(keys[:1], n_blocks).astype(np.int64)
            for q in range(1, int(level.max(initial=0)) + 1):
                bloom.add(flags, _level_keys(keys[level >= q], q))
            yield _rows("flags", place, np.zeros(1, np.int64), None, [flags.tobytes()])
        else:
            yield _rows("word", keys.view(np.int64), counts)
        own = np.unique(level)
        yield _rows("level", own + int(is_pair[0]) * LEVELS, np.bincount(level)[own],
                    np.bincount(level, weights=counts)[own].astype(np.int64))

    return buckets.gather(training.select("text").mapInArrow(send, buckets.schema(3)),
                          [np.uint64, np.uint8, np.uint32], meet,
                          "kind string, key long, n long, total long, flags binary")


def _place(pairs: np.ndarray, n_blocks: int) -> np.ndarray:
    return block_of(pairs, n_blocks) * np.uint64(bloom.SEGMENTS) + (pairs >> np.uint64(56))


def _rows(kind: str, key: np.ndarray, n: np.ndarray, total: np.ndarray | None = None,
          flags: list[bytes] | None = None) -> pa.RecordBatch:
    size = len(key)
    return pa.record_batch([
        pa.array([kind] * size, pa.string()), pa.array(key, pa.int64()), pa.array(n, pa.int64()),
        pa.nulls(size, pa.int64()) if total is None else pa.array(total),
        pa.nulls(size, pa.binary()) if flags is None else pa.array(flags, pa.binary())],
        names=["kind", "key", "n", "total", "flags"])


def train(training: DataFrame, block_bytes: int = 64 << 20
          ) -> tuple[list[NgramFilter], DataFrame]:
    """The blocks of the filter and the exact word counts (key, n) of the training texts.

    Pairs take about half a bit per byte of text, in as many blocks of
    ``block_bytes`` as that needs; blocks grow where texts have more different pairs
    than usual. All words have one filter more, of about a byte a word.
    """
    spark = training.sparkSession
    work_root(spark)
    size = training.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_bytes = bloom.filter_bytes(size // 16, 8, block_bytes)
    n_blocks = bloom.filter_bytes(size // 16, 8, max(size, block_bytes)) // n_bytes
    counts = count_grams(training, n_blocks, n_bytes).checkpoint()
    grams = np.zeros((2, 2, LEVELS), np.int64)  # number and total count by kind and level
    levels = counts.where("kind = 'level'").groupBy("key").agg(F.sum("n"), F.sum("total"))
    for cell, n, total in levels.collect():
        grams[(slice(None), *divmod(cell, LEVELS))] = n, total
    words = counts.where("kind = 'word'").select("key", "n")
    word_flags = spark.sparkContext.broadcast(_word_filter(words, grams[0][0]))
    blocks = []
    for block in range(n_blocks):
        segments = counts.where(f"kind = 'flags' and key div {bloom.SEGMENTS} = {block}").select(
            F.col("key") % bloom.SEGMENTS, "flags")
        blocks.append(NgramFilter(  # only tasks hold a block once it is sent
            word_flags, spark.sparkContext.broadcast(bloom.joined(segments.collect(), n_bytes)), block,
            n_blocks, np.stack([_means(*kind) for kind in grams.swapaxes(0, 1)]),
            int(grams[1][0].sum()), int(grams[0][0].sum()), np.zeros(LEVELS)))
    weights = _fit_weights(training, blocks)
    return [replace(block, weights=weights) for block in blocks], words


def _means(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The mean count at each level; a level without grams reads as the one below."""
    filled = np.maximum.accumulate(np.where(n > 0, np.arange(LEVELS), 0))
    return (total / np.maximum(n, 1))[filled]


def _word_filter(words: DataFrame, n_at_level: np.ndarray) -> np.ndarray:
    """Filter bytes of all words, with 8 bits for each key."""
    n_keys = int(n_at_level @ np.arange(LEVELS))
    size = bloom.filter_bytes(n_keys, 8, max(2 * n_keys, 1 << 14))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, level = batch.column(0).to_numpy().view(np.uint64), level_of(batch.column(1).to_numpy())
            for q in range(1, int(level.max(initial=0)) + 1):
                own = _level_keys(word[level >= q], q)
                yield pa.record_batch([pa.array(own.view(np.int64))], names=["key"])

    return bloom.build(words.mapInArrow(keys, "key long"), "key", size)


def _fit_weights(training: DataFrame, blocks: list[NgramFilter]) -> np.ndarray:
    """Per level of the context the weight that makes the training texts likeliest.

    Their own pairs are taken off the counts. A weight's gain depends on how many
    times likelier the pair makes a token than the word alone; tokens are counted
    by that ratio, in steps of a third of a power of two.
    """
    def ratios(model: NgramFilter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(LEVELS * len(_RATIOS), np.int64)
            for batch in batches:
                for part in chunks(batch):
                    _, level, pair, word = model.parts(tokens_of(part.column("text"))[0], seen=1)
                    step = np.rint(3 * np.log2(np.maximum(pair / word, _RATIOS[1]) / _RATIOS[1])) + 1
                    step = np.where(pair > 0, np.minimum(step, len(_RATIOS) - 1), 0).astype(np.int64)
                    total += np.bincount(level * len(_RATIOS) + step, minlength=len(total))
            own = np.flatnonzero(total)
            yield pa.record_batch([pa.array(own), pa.array(total[own])], names=["cell", "n"])
        return count

    rows = reduce(DataFrame.unionByName, [
        training.select("text").mapInArrow(ratios(block), "cell long, n long") for block in blocks])
    times = np.zeros(LEVELS * len(_RATIOS))
    for cell, n in rows.groupBy("cell").agg(F.sum("n")).collect():
        times[cell] = n
    gains = times.reshape(LEVELS, -1) @ np.log(np.outer(_RATIOS, _GRID) + 1 - _GRID)
    return _GRID[gains.argmax(axis=1)]


def score_documents(documents: DataFrame, training: DataFrame, block_bytes: int = 64 << 20,
                    max_shared_words: int = 1 << 23) -> DataFrame:
    """Score whole texts with a model of the training texts.

    Returns one row per document: doc_id, row_key, n_tokens (words, and one end
    per text), n_known (tokens that occur in training), train_tokens,
    base_score (the word model with exact counts, 0.1 added to each) and score
    (the pair model), both as log10 of the text's probability. A null text is
    empty: it has its end only. Without training texts both models are uniform
    over nothing, and every token has probability 1.

    A word with at least 1 / ``max_shared_words`` of all tokens is shared with
    all tasks (there can be no more than that many); tokens of rarer words are
    sent to their counts. ``block_bytes`` is what a task holds of the pair model
    at a time; the texts are read once for each block.
    """
    (model, *others), words = train(training, block_bytes)
    context = documents.sparkSession.sparkContext
    least = model.n_tokens / max_shared_words
    table = words.where(F.col("n") >= least).toArrow()
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    frequent = context.broadcast((keys[order], table.column("n").to_numpy()[order]))
    whole = np.log10(model.n_tokens + _PRIOR * (model.n_distinct + 1))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.xxhash64("doc_id", "text").alias("row_key"))

    def places(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in the table of frequent words, whether it is there) of each token."""
        own, back = np.unique(tokens, return_inverse=True)
        at = np.searchsorted(frequent.value[0], own)
        at[at == len(frequent.value[0])] = 0
        there = (frequent.value[0][at] == own) if len(frequent.value[0]) else at < 0
        return at[back], there[back]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                tokens, offsets = tokens_of(part.column("text"))
                at, there = places(tokens)
                base = np.zeros(len(tokens))
                base[there] = np.log10(frequent.value[1][at[there]] + _PRIOR)
                sums = [np.add.reduceat(x, offsets[:-1]) for x in (
                    base - whole, model.score(tokens), there.astype(np.int64))]
                yield pa.record_batch([
                    part.column("doc_id"), part.column("row_key"), pa.array(np.diff(offsets)),
                    *map(pa.array, sums)],
                    names=["doc_id", "row_key", "n_tokens", "base", "score", "known"])

    n_buckets = buckets.bucket_count(texts)

    def rare_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for part in chunks(batch):
                tokens, offsets = tokens_of(part.column("text"))
                rare = np.flatnonzero(~places(tokens)[1])
                text = np.searchsorted(offsets, rare, "right") - 1
                yield tokens[rare], part.column("row_key").to_numpy()[text]

    def send_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, rows in buckets.flushed(rare_tokens(batches)):
            yield buckets.spread(tokens, n_buckets, [tokens, rows, np.zeros_like(rows)])

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, n = (c.to_numpy() for c in batch.columns)
            yield buckets.spread(key.view(np.uint64), n_buckets, [key, np.zeros_like(n), n])

    def meet(word: np.ndarray, row: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        known = np.flatnonzero(n)
        known = known[np.argsort(word[known])]
        asked = np.flatnonzero(n == 0)
        count = np.zeros(len(asked), np.int64)
        if len(known):
            at = np.searchsorted(word[known], word[asked]) % len(known)
            count = np.where(word[known][at] == word[asked], n[known][at], 0)
        rows, back = np.unique(row[asked], return_inverse=True)
        yield pa.record_batch([
            pa.array(rows), pa.array(np.bincount(back, np.log10(count + _PRIOR), len(rows))),
            pa.array(np.bincount(back, count > 0, len(rows)).astype(np.int64))],
            names=["row_key", "rare_base", "rare_known"])

    def score_block(block: NgramFilter) -> DataFrame:
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch):
                    tokens, offsets = tokens_of(part.column("text"))
                    yield pa.record_batch([part.column("row_key"), pa.array(
                        np.add.reduceat(block.score(tokens), offsets[:-1]))],
                        names=["row_key", "more_score"])
        return texts.mapInArrow(score, "row_key long, more_score double")

    records = texts.mapInArrow(send_rare, buckets.schema(3)).unionByName(
        words.where(F.col("n") < least).mapInArrow(send_counts, buckets.schema(3)))
    rare = buckets.gather(records, [np.uint64, np.int64, np.int64], meet,
                          "row_key long, rare_base double, rare_known long")
    more = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  map(score_block, others), rare.withColumn("more_score", F.lit(0.0)))
    more = more.groupBy("row_key").agg(*[
        F.sum(c).alias(c) for c in ("rare_base", "rare_known", "more_score")])
    scored = texts.mapInArrow(score, "doc_id long, row_key long, n_tokens long, base double, "
                              "score double, known long")
    times = F.count("*").over(Window.partitionBy("row_key"))  # repeated rows ask together

    def with_more(own: str, added: str) -> Column:
        return F.col(own) + F.coalesce(F.col(added) / F.col("times"), F.lit(0.0))

    return scored.withColumn("times", times).join(more, "row_key", "left").select(
        "doc_id", "row_key", "n_tokens",
        with_more("known", "rare_known").cast("long").alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        with_more("base", "rare_base").alias("base_score"),
        with_more("score", "more_score").alias("score"))


def document_scores(spark, folder: str) -> DataFrame:
    """Scores of all documents by a model of those that are not held out."""
    documents = read_table(spark, folder, "documents")
    held_out = is_held_out(F.col("doc_id"))
    scores = score_documents(documents, documents.where(~held_out))
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")
