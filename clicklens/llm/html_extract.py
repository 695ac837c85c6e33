"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a chain of leaf blocks, each main text or not. Features are the tags
around a block with their class names, and a few facts about its text. Weights
are trained on labelled pages; Viterbi decoding labels the blocks of a page
together, so that a doubtful block follows its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.html_blocks import Block, blocks
from clicklens.llm.labelled_pages import MAIN, labelled_pages
from clicklens.tables import read_table


#: Tags that tell what they hold, like names do.
_TELLING = frozenset("article main section nav aside header footer form dialog".split())


@lru_cache(100_000)
def _place_features(around: tuple[tuple[str, str], ...]) -> tuple[str, ...]:
    tags = [tag for tag, _ in around if tag not in ("html", "body")]
    names = {f"name {part}" for _, own in around for part in own.split()}
    # The innermost element with a name or a telling tag says most: an advert in an
    # article is an advert.
    tag, own = next((x for x in reversed(around) if x[1] or x[0] in _TELLING), ("", ""))
    inner = {f"inner name {part}" for part in own.split()} or {f"inner {tag}"}
    return ("any", *sorted({f"in {tag}" for tag in tags}), *sorted(names), *sorted(inner),
            f"last {tags[-1] if tags else ''}")


def features(block: Block) -> tuple[str, ...]:
    """The names of a block's binary features."""
    facts = [f"linked {round(2 * block.linked)}"]
    if len(block.text) > 200:
        facts.append("long")
    return (*_place_features(block.around), *facts)


@dataclass
class ChainModel:
    """Weights for "main text" against "other", and of label changes."""

    weights: dict[str, float]
    moves: np.ndarray  # [label before, label]

    def gains(self, page: list[Block]) -> np.ndarray:
        known = self.weights
        return np.array([sum(known.get(f, 0.0) for f in features(b)) for b in page])

    def decode(self, page: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        (stay, rise), (fall, keep) = self.moves.tolist()
        other = main = 0.0
        steps = []
        for gain in self.gains(page).tolist():
            from_main = (main + fall > other + stay, main + keep > other + rise)
            steps.append(from_main)
            other, main = (max(other + stay, main + fall),
                           max(other + rise, main + keep) + gain)
        labels = []
        label = main > other
        for step in reversed(steps):
            labels.append(label)
            label = step[label]
        return labels[::-1]


def train(pages: list[tuple[list[Block], list[bool]]], rounds: int = 12,
          rate: float = 0.2, pull: float = 1e-3) -> ChainModel:
    """Maximise the likelihood of the labels by stochastic gradient steps."""
    names = sorted({f for page, _ in pages for b in page for f in features(b)})
    number = {f: i for i, f in enumerate(names)}
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    chains = [([[number[f] for f in features(b)] for b in page], np.array(labels, int))
              for page, labels in pages if page]
    for turn in range(rounds):
        step = rate / (1 + turn)
        for ids, labels in chains:
            gains = np.array([weights[i].sum() for i in ids])
            single, double = _marginals(gains, moves)
            for own, miss in zip(ids, labels - single, strict=True):
                weights[own] += step * miss
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
            moves += step * (seen - double) / len(ids)
            weights *= 1 - step * pull
    return ChainModel(dict(zip(names, weights.tolist(), strict=True)), moves)


def _marginals(gains: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(chance of main text per block, expected count of each label change)."""
    own = np.exp(np.stack([np.zeros_like(gains), gains], axis=1)
                 - np.maximum(gains, 0)[:, None])
    change = np.exp(moves)
    n = len(gains)
    ahead, back = np.empty((n, 2)), np.ones((n, 2))
    ahead[0] = own[0] / own[0].sum()
    for i in range(1, n):
        ahead[i] = own[i] * (ahead[i - 1] @ change)
        ahead[i] /= ahead[i].sum()
    for i in range(n - 2, -1, -1):
        back[i] = change @ (own[i + 1] * back[i + 1])
        back[i] /= back[i].sum()
    both = ahead * back
    double = ahead[:-1, :, None] * change * (own[1:] * back[1:])[:, None, :]
    double /= double.sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), double.sum(axis=0)


def default_model(n_pages: int = 400) -> ChainModel:
    """A model trained on the package's labelled pages."""
    pages = []
    for html in labelled_pages(n_pages):
        page = blocks(html)
        labels = [b.text.startswith(MAIN) for b in page]
        for block in page:
            block.text = block.text.replace(MAIN, "")
        pages.append((page, labels))
    return train(pages)


def main_text(html: str | None, model: ChainModel) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    page = blocks(html or "")
    return "\n".join(b.text for b, main in zip(page, model.decode(page), strict=True) if main)


def extract_pages(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """page_id, url, text and n_chars of every page (page_id, url, html).

    Null or empty pages give an empty text. Repeated rows are kept, other
    columns ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), shared.value) for html in batch.column("html")]
            yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string()),
                                   pa.array(list(map(len, texts)), pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def extracted_pages(spark, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_pages(read_table(spark, folder, "pages"))
