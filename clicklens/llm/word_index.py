"""An index of word sequences that finds every phrase and what stands next to it.

The index keeps the Burrows-Wheeler transform of a text of word ids in both
directions. A phrase is a range of rows in each; one step extends the ranges of
many phrases at once by every word that precedes or follows them, with counts.
Rows are sorted by three words, so phrases of up to three words can be asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 3


@dataclass
class Phrases:
    """Phrases of equal length: their word ids, counts, and first rows in both directions."""

    words: np.ndarray     # one row a phrase
    counts: np.ndarray
    begin: np.ndarray     # in the order of what the phrase begins with
    mirrored: np.ndarray  # in the order of what it ends with, read backwards

    def where(self, kept: np.ndarray) -> Phrases:
        return Phrases(self.words[kept], self.counts[kept], self.begin[kept], self.mirrored[kept])


def _transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word before each row, row of the sequence that begins one word earlier).

    The text is read as a ring; id 0 parts its pieces.
    """
    text = text.astype(np.int64)
    order = np.lexsort((np.roll(text, -2), text << 32 | np.roll(text, -1)))
    before = text[order - 1]
    earlier = np.empty(len(text), np.int64)
    earlier[np.argsort(before, kind="stable")] = np.arange(len(text))
    return before, earlier


class WordIndex:
    """Index of ``text``, word ids from 1 to ``n_words``; 0 ends a piece."""

    def __init__(self, text: np.ndarray, n_words: int):
        self._forward = _transform(text)
        self._backward = _transform(text[::-1])
        self._counts = np.bincount(text, minlength=n_words + 1)

    def single_words(self) -> Phrases:
        begin = np.cumsum(self._counts) - self._counts
        ids = np.arange(1, len(self._counts))
        return Phrases(ids[:, None], self._counts[1:], begin[1:], begin[1:])

    def preceded(self, phrases: Phrases) -> Phrases:
        """Every phrase with each word that stands before it."""
        word, owner, counts, begin, mirrored = _extend(
            self._forward, phrases.begin, phrases.mirrored, phrases.counts)
        return Phrases(np.column_stack([word, phrases.words[owner]]), counts, begin, mirrored)

    def followed(self, phrases: Phrases) -> Phrases:
        """Every phrase with each word that stands after it."""
        word, owner, counts, mirrored, begin = _extend(
            self._backward, phrases.mirrored, phrases.begin, phrases.counts)
        return Phrases(np.column_stack([phrases.words[owner], word]), counts, begin, mirrored)


def _extend(transform: tuple[np.ndarray, np.ndarray], begin: np.ndarray, other: np.ndarray,
            counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(word, phrase, count, first row, first row in the other direction) of all extensions."""
    before, earlier = transform
    owner = np.repeat(np.arange(len(counts)), counts)
    start = np.cumsum(counts) - counts
    rows = np.arange(len(owner)) + np.repeat(begin - start, counts)
    key = owner << 32 | before[rows]
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    size = np.diff(first, append=len(key))
    word, phrase = key[first] & 0xFFFFFFFF, key[first] >> 32
    # In the other direction the extensions of a phrase lie in its range, by word.
    there = other[phrase] + first - start[phrase]
    real = word > 0
    return tuple(c[real] for c in (word, phrase, size, earlier[rows[order[first]]], there))
