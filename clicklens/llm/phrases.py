"""Collocations: phrases whose words stand together more often than by chance.

Every task indexes its texts, some megabytes at a time, and extends phrases word by
word. Spark adds the counts of all tasks up. A phrase is only frequent if its parts
are, so each step takes the frequent phrases of the step before as a Bloom filter of
bounded size: what the filter lets through by mistake is dropped after counting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import bloom
from clicklens.llm.word_index import WordIndex
from clicklens.llm.wordhash import LOWER, chunks, hash_words, mix
from clicklens.operators.ranking import top_n_per_group
from clicklens.session import work_root
from clicklens.tables import read_table

SHARD_BYTES = 2 << 20
FILTER_BYTES = 16 << 20
_BREAK = 10
#: Lower-cases A to Z and turns everything that ends a piece into a line feed.
_PIECES = LOWER.copy()
_PIECES[[*b".,;:!?", 11, 12, 13]] = _BREAK


def _shards(batches: Iterator[pa.RecordBatch], seed: int, shard_bytes: int
            ) -> Iterator[tuple[pa.RecordBatch, object, np.ndarray, np.ndarray]]:
    """(rows, words, key of each word, number of its piece) for some megabytes of text each.

    A key stands for a word in its language.
    """
    salts: dict[str, int] = {}
    for batch in batches:
        for part in chunks(batch, max_bytes=shard_bytes):
            words = hash_words(part.column("text"), _PIECES)
            own = part.column("lang").to_pylist()
            for lang in set(own) - set(salts):
                salts[lang] = xxhash.xxh64_intdigest(lang.encode(), seed)
            text = words.text_of_word()
            keys = mix(words.hashes ^ np.array([salts[x] for x in own], np.uint64)[text])
            pieces = np.cumsum(words.data == _BREAK)[words.begin] + text
            yield part, words, keys, pieces


def _word_counts(documents: DataFrame, seed: int, shard_bytes: int) -> DataFrame:
    """(key, lang, word, n) of every word."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, keys, _ in _shards(batches, seed, shard_bytes):
            own, at, times = np.unique(keys, return_index=True, return_counts=True)
            data = words.data.tobytes()
            text = [data[a:b].decode() for a, b in zip(words.begin[at].tolist(),
                                                       words.end[at].tolist(), strict=True)]
            lang = part.column("lang").take(pa.array(words.text_of_word()[at]))
            yield pa.record_batch([pa.array(own.view(np.int64)), lang, pa.array(text, pa.string()),
                                   pa.array(times)], names=["key", "lang", "word", "n"])

    return (documents.mapInArrow(counted, "key long, lang string, word string, n long")
            .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")))


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a ^ (b << np.uint64(1) | b >> np.uint64(63))


def _pair_key_column(a: str, b: str) -> Column:
    turned = F.shiftleft(b, 1).bitwiseOR(F.shiftrightunsigned(b, 63))
    return F.col(a).bitwiseXOR(turned)


def _phrase_counts(documents: DataFrame, seed: int, shard_bytes: int, length: int,
                   min_count: int,
                   extend: Callable[[WordIndex, np.ndarray], tuple[np.ndarray, np.ndarray]]
                   ) -> DataFrame:
    """(k0, k1, ..., n) of the phrases that ``extend`` finds in a shard and that are frequent."""
    names = [f"k{i}" for i in range(length)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, keys, pieces in _shards(batches, seed, shard_bytes):
            if not len(keys):
                continue
            alphabet, ids = np.unique(keys, return_inverse=True)
            breaks = np.flatnonzero(np.diff(pieces)) + 1
            text = np.insert(np.append(ids + 1, 0), breaks, 0)
            words, times = extend(WordIndex(text, len(alphabet)), alphabet)
            found = alphabet.view(np.int64)[words - 1]
            yield pa.record_batch([*(pa.array(c) for c in found.T), pa.array(times)],
                                  names=[*names, "n"])

    schema = ", ".join([*(f"{name} long" for name in names), "n long"])
    return (documents.mapInArrow(counted, schema).groupBy(*names).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count).checkpoint())


def frequent_phrases(documents: DataFrame, min_count: int = 10, shard_bytes: int = SHARD_BYTES
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words, and phrases of two and of three words, found ``min_count`` times or more.

    Words have key, lang, word and n, with the rare ones too; phrases have the keys
    of their words (k0, k1, ...) and n.
    """
    spark = documents.sparkSession
    work_root(spark)
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    for seed in count():  # until no two words share a key, so that keys decide exactly
        words = _word_counts(documents, seed, shard_bytes).checkpoint()
        n_words, n_keys = words.agg(F.count("key"), F.count_distinct("key")).first()
        if n_words == n_keys:
            break

    def shared_filter(keys: DataFrame) -> object:
        size = bloom.filter_bytes(keys.count(), 12, FILTER_BYTES)
        return spark.sparkContext.broadcast(bloom.build(keys, "key", size))

    common = shared_filter(words.where(F.col("n") >= min_count).select("key"))

    def two(index: WordIndex, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        frequent = bloom.contains(common.value, alphabet)
        pairs = index.preceded(index.single_words().where(frequent))
        pairs = pairs.where(frequent[pairs.words[:, 0] - 1])
        return pairs.words, pairs.counts

    pairs = _phrase_counts(documents, seed, shard_bytes, 2, min_count, two)
    common_pairs = shared_filter(pairs.select(_pair_key_column("k0", "k1").alias("key")))

    def three(index: WordIndex, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def frequent(words: np.ndarray) -> np.ndarray:
            keys = alphabet[words - 1]
            return bloom.contains(common_pairs.value, _pair_key(keys[:, 0], keys[:, 1]))

        words = bloom.contains(common.value, alphabet)
        found = index.preceded(index.single_words().where(words))
        found = index.followed(found.where(frequent(found.words)))
        found = found.where(frequent(found.words[:, 1:]))
        return found.words, found.counts

    return words, pairs, _phrase_counts(documents, seed, shard_bytes, 3, min_count, three)


def _score(count: str, first: str, rest: str) -> Column:
    """A million times count squared over first times rest, rounded down, in whole numbers."""
    a, left, right = (f"CAST({c} AS DECIMAL(38, 0))" for c in (count, first, rest))
    return F.expr(f"(1000000 * {a} * {a}) div ({left} * {right})")


def collocations(documents: DataFrame, min_count: int = 10, top: int = 2000,
                 covered_percent: int = 50, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The best phrases of two or three words in each language.

    Texts are lower-cased (A to Z), cut into pieces at punctuation and line ends, and
    into words at blanks; phrases lie within a piece and may overlap. The score of a
    phrase compares its count ``a`` with those of its two parts, ``l`` and ``r``, at
    the cut where it is lowest. A phrase of two words is left out if a frequent one of
    three holds it and has at least ``covered_percent`` of its count. Returns lang,
    rank, phrase, a, l, r, n (all words of the language) and score. Languages that are
    null count as ``und``; null texts are empty. Repeated rows count each time. An empty
    table gives an empty result. Tasks index ``shard_bytes`` of text at a time.
    """
    words, pairs, triples = frequent_phrases(documents, min_count, shard_bytes)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    common = words.where(F.col("n") >= min_count)
    first = common.select(F.col("key").alias("k0"), "lang", F.col("word").alias("first"),
                          F.col("n").alias("n_first"))
    last = common.select(F.col("key").alias("k1"), F.col("word").alias("last"),
                         F.col("n").alias("n_last"))
    pairs = pairs.join(first, on="k0").join(last, on="k1").checkpoint()
    left = pairs.select("k0", "k1", "lang", F.concat_ws(" ", "first", "last").alias("begin"),
                        F.col("n").alias("n_begin"), "n_first")
    right = pairs.select(F.col("k0").alias("k1"), F.col("k1").alias("k2"), "last",
                         F.col("n").alias("n_end"), "n_last")
    after_one, after_two = _score("n", "n_first", "n_end"), _score("n", "n_begin", "n_last")
    long = (triples.join(left, on=["k0", "k1"]).join(right, on=["k1", "k2"])
            .withColumns({"after_one": after_one, "after_two": after_two}))
    at_one = F.col("after_one") <= F.col("after_two")
    long_scored = long.select(
        "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), F.col("n").alias("a"),
        F.when(at_one, F.col("n_first")).otherwise(F.col("n_begin")).alias("l"),
        F.when(at_one, F.col("n_end")).otherwise(F.col("n_last")).alias("r"),
        F.least("after_one", "after_two").alias("score"))
    held = (triples.select("k0", "k1", "n")
            .unionByName(triples.select(F.col("k1").alias("k0"), F.col("k2").alias("k1"), "n"))
            .groupBy("k0", "k1").agg(F.max("n").alias("longer")))
    short = (pairs.join(held, on=["k0", "k1"], how="left")
             .where(100 * F.coalesce("longer", F.lit(0)) < covered_percent * F.col("n"))
             .select("lang", F.concat_ws(" ", "first", "last").alias("phrase"),
                     F.col("n").alias("a"), F.col("n_first").alias("l"), F.col("n_last").alias("r"),
                     _score("n", "n_first", "n_last").alias("score")))
    best = top_n_per_group(long_scored.unionByName(short), ["lang"],
                           [F.desc("score"), F.desc("a"), "phrase"], top)
    return best.join(totals, on="lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of every language over all documents."""
    return collocations(read_table(spark, folder, "documents"))
