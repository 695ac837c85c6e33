"""Find toxic passages as maximal scoring segments, and score whole documents.

Labelled texts give each word a log-odds ratio between toxic and clean texts,
shrunk by a Dirichlet prior. A linear scan over a text finds every maximal
segment of high total. Extreme-value statistics of clean text say how often
chance gives such a segment in a text of that length; the evidence of all
significant segments together becomes the document's probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.wordhash import PLAIN, Words, chunks, hash_words, range_hash
from clicklens.tables import read_table

_STEMS = (5, 4)      # leading bytes that stand for words never seen
_STEM_BASE = 0xA0761D6478BD642F
_MIN_Z = 3.0
_DRIFT = 0.5         # what every other word takes off a segment


def word_units(words: Words) -> list[np.ndarray]:
    """The hash of every word, then of its stems; short words are their own stem."""
    data = words.data.astype(np.uint64) + np.uint64(1)
    return [words.hashes, *(range_hash(data, words.begin, np.minimum(words.begin + n, words.end),
                                       _STEM_BASE + 2 * n) for n in _STEMS)]


def log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int,
             prior: float = 5.0) -> tuple[np.ndarray, np.ndarray]:
    """(log-odds ratio, its z-score) of units by the texts of each kind that hold them.

    The prior adds ``prior`` texts to each unit, split as the texts are.
    """
    share = n_toxic / (n_toxic + n_clean)
    a, b = toxic + prior * share, clean + prior * (1 - share)
    ratio = np.log(a / (n_toxic + prior * share)) - np.log(b / (n_clean + prior * (1 - share)))
    return ratio, ratio / np.sqrt(1 / a + 1 / b)


def maximal_segments(places: np.ndarray, scores: np.ndarray, drift: float
                     ) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end, score) in linear time.

    ``places`` are the words with a positive score; every other word scores
    ``-drift``. A segment is maximal if no extension and no part scores more.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for place, score in zip(places.tolist(), scores.tolist(), strict=True):
        begin, before = place, total - drift * (place - last)
        total, last = before + score, place + 1
        while True:
            # the nearest segment that began at a lower total; links skip the others
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            begin, before = found[k][0], found[k][2]
            del found[k:]
        found.append((begin, last, before, total, k))
    return [(begin, end, after - before) for begin, end, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Scores of toxic units, and the calibration of segments and documents."""

    units: np.ndarray    # sorted hashes
    scores: np.ndarray
    decay: float = 1.0   # chance segments of score s: rate * words * exp(-decay * s)
    rate: float = 1.0
    line: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0]))

    def word_scores(self, words: Words) -> np.ndarray:
        """The score of each word: its own, else that of its longest known stem, else 0."""
        found = np.zeros(len(words.hashes))
        if len(self.units):
            for unit in word_units(words):
                at = np.searchsorted(self.units, unit) % len(self.units)
                found = np.where((found == 0) & (self.units[at] == unit), self.scores[at], found)
        return found

    def segments(self, words: Words) -> Iterator[list[tuple[int, int, float]]]:
        """The maximal segments of each text, places counted within the text."""
        scores = self.word_scores(words)
        hits = np.flatnonzero(scores)
        cuts = np.searchsorted(hits, words.offsets)
        for first, low, high in zip(words.offsets[:-1], cuts[:-1], cuts[1:], strict=True):
            own = hits[low:high]
            yield maximal_segments(own - first, scores[own], _DRIFT)

    def surprise(self, score: float, n_words: int) -> float:
        """Minus the log of how many such segments chance gives in a text this long."""
        return self.decay * score - math.log(self.rate * n_words)

    def evidence(self, segments: list[tuple[int, int, float]], n_words: int) -> float:
        """What the significant segments of a text add up to; 0 without any."""
        values = (self.surprise(score, n_words) for _, _, score in segments)
        return sum(v for v in values if v > 0)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-(self.line[0] + self.line[1] * math.log1p(evidence))))


def _sample(labels: DataFrame, per_class: int) -> DataFrame:
    """doc_id and toxic of at most ``per_class`` labelled documents of each kind."""
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")))
    parts = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id")
             .limit(per_class) for kind in (0, 1)]
    return parts[0].unionByName(parts[1]).select(F.col("doc_id").alias("labelled_id"), "toxic")


def train(documents: DataFrame, labels: DataFrame, per_class: int = 20_000) -> ToxicityModel:
    """Fit the model on labelled documents.

    Uses at most ``per_class`` documents of each kind, chosen by a hash of
    their ids: three quarters for the words, the rest for the calibration.
    Without labels of both kinds nothing is found toxic.
    """
    sample = F.broadcast(_sample(labels, per_class))
    texts = documents.join(sample, documents["doc_id"] == sample["labelled_id"]).select(
        documents["text"], sample["toxic"], (F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
        .alias("calibrates"))
    texts = texts.where("text is not null")
    sizes = {(c, t): n for c, t, n in texts.groupBy("calibrates", "toxic").count().collect()}
    model = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    if any((c, t) not in sizes for c in (False, True) for t in (0, 1)):
        return model

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = hash_words(part.column("text"), PLAIN)
                text = words.text_of_word().astype(np.uint64)
                rows = np.concatenate([np.unique(np.stack([unit, text]), axis=1)
                                       for unit in word_units(words)], axis=1)
                toxic = part.column("toxic").to_numpy()[rows[1].astype(np.int64)]
                units, back = np.unique(rows[0], return_inverse=True)
                yield pa.record_batch([pa.array(units.view(np.int64)), *(
                    pa.array(np.bincount(back, toxic == kind, len(units)).astype(np.int64))
                    for kind in (1, 0))], names=["unit", "in_toxic", "in_clean"])

    least = 3  # in fewer toxic texts no unit reaches the least z-score
    table = (texts.where("not calibrates").select("text", "toxic")
             .mapInArrow(count, "unit long, in_toxic long, in_clean long").groupBy("unit")
             .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
             .where(F.col("in_toxic") >= least)
             .where(F.col("in_toxic") * sizes[False, 0] > F.col("in_clean") * sizes[False, 1])
             .toArrow())
    unit, toxic, clean = (c.to_numpy() for c in table.columns)
    ratio, z = log_odds(toxic, clean, sizes[False, 1], sizes[False, 0])
    sure = np.flatnonzero((z >= _MIN_Z) & (ratio > 1))
    sure = sure[np.argsort(unit[sure].view(np.uint64))]
    model.units, model.scores = unit[sure].view(np.uint64), ratio[sure]
    _calibrate(model, texts.where("calibrates").select("text", "toxic"),
               dict(labels.groupBy("toxic").count().collect()))
    return model


def _calibrate(model: ToxicityModel, texts: DataFrame, population: dict[int, int]) -> None:
    """Set the extreme-value rate and decay from clean texts, then the logistic line."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = hash_words(part.column("text"), PLAIN)
                yield pa.record_batch(
                    [part.column("toxic"), pa.array(np.diff(words.offsets)),
                     pa.array([[s for *_, s in found] for found in model.segments(words)],
                              pa.list_(pa.float64()))], names=["toxic", "n_words", "scores"])

    rows = texts.mapInArrow(search, "toxic int, n_words long, scores array<double>").collect()
    clean = [r for r in rows if r.toxic == 0]
    scores = np.array([s for r in clean for s in r.scores])
    least = float(model.scores.min()) if len(model.scores) else 1.0
    model.decay = (len(scores) + 1) / (float((scores - least).clip(0).sum()) + 1)
    model.rate = ((len(scores) + 1) * math.exp(model.decay * least)
                  / (1 + sum(r.n_words for r in clean)))
    x = np.array([[1, math.log1p(model.evidence([(0, 0, s) for s in r.scores], r.n_words))]
                  for r in rows])
    y = np.array([r.toxic for r in rows])
    weight = np.array([population[k] / max(1, int((y == k).sum())) for k in (0, 1)])[y]
    weight *= len(y) / weight.sum()
    line = np.zeros(2)
    for _ in range(50):  # Newton's method with a weak pull towards zero
        p = 1 / (1 + np.exp(-x @ line))
        slope = x.T @ (weight * (y - p)) - 0.01 * line
        line += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.01 * np.eye(2), slope)
    model.line = line


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text.

    Returns doc_id, score (the probability that a reader marks the text as
    toxic), n_passages and passages: the significant toxic segments as
    (first_word, end_word, surprise), words counted without punctuation. Null
    and empty texts have no passages and the score of a text without any.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()),
                               ("surprise", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for part in chunks(batch):
                words = hash_words(part.column("text"), PLAIN)
                scores, passages = [], []
                for n, found in zip(np.diff(words.offsets).tolist(), own.segments(words),
                                    strict=True):
                    scores.append(own.probability(own.evidence(found, n)))
                    rated = ((a, b, own.surprise(s, n)) for a, b, s in found)
                    passages.append([{"first_word": a, "end_word": b, "surprise": s}
                                     for a, b, s in rated if s > 0])
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(scores, pa.float64()),
                     pa.array(list(map(len, passages)), pa.int64()), pa.array(passages, kind)],
                    names=["doc_id", "score", "n_passages", "passages"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, n_passages long, "
        "passages array<struct<first_word: long, end_word: long, surprise: double>>")


def is_held_out(doc_id: Column, parts: int = 5) -> Column:
    """Whether a document's label is kept out of training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == 0


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels that are not held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    scores = score_toxicity(documents, train(documents, labels))
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_passages",
                         "passages")
