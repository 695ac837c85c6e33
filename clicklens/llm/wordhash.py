"""Vectorised hashing of the words of many texts at once.

Python tasks receive texts as Arrow columns. Instead of looping over words,
these helpers mark word boundaries on the raw UTF-8 bytes and hash every word
of a chunk with prefix sums, so the cost per word is a few machine operations.
A word is a run of bytes other than the space and the bytes 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

WORD = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = 0xD1B54A32D192ED03 | 1
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[32, 9, 10, 11, 12, 13]] = True
#: Byte maps that texts may pass through first: lower-case A to Z, and the same
#: with ASCII punctuation and control characters as blanks.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class Words:
    """The words of a run of texts: hashes, byte ranges, and words per text."""

    hashes: np.ndarray   # uint64, one per word
    begin: np.ndarray    # first byte of each word in data
    end: np.ndarray      # byte after each word
    offsets: np.ndarray  # words of text i are offsets[i]:offsets[i + 1]
    data: np.ndarray     # the bytes of all texts, one after the other

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        have = (both[0], both[1])
        if size <= 2 * CHUNK_BYTES:  # one very long text does not stay in memory
            _POWERS[base] = have
    return have


def range_hash(values: np.ndarray, begin: np.ndarray, end: np.ndarray,
               base: int = _WINDOW_BASE) -> np.ndarray:
    """The hash of each range begin:end of 64-bit values, at a cost free of its length."""
    up, down = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin])


def hash_words(texts: pa.Array, fold: np.ndarray | None = None) -> Words:
    """Hash every word of the texts, mapped by ``fold``; a null text has no words."""
    texts = texts.fill_null("")
    offset = texts.offset
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    marks = np.frombuffer(texts.buffers()[1], kind)[offset:offset + len(texts) + 1]
    marks = marks.astype(np.int64)
    raw = texts.buffers()[2]
    data = (np.frombuffer(raw, np.uint8)[marks[0]:marks[-1]] if raw is not None
            else np.zeros(0, np.uint8))
    marks = marks - marks[0]
    if fold is not None:
        data = fold[data]
    inside = ~_IS_BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = marks[:-1][marks[:-1] < marks[1:]]      # first bytes of non-empty texts
    first[cuts] = inside[cuts]
    tails = cuts[cuts > 0] - 1
    last[tails] = inside[tails]
    begin = np.flatnonzero(first)
    end = np.flatnonzero(last) + 1
    hashes = range_hash(data.astype(np.uint64) + np.uint64(1), begin, end, _BASE)
    return Words(hashes, begin, end, np.searchsorted(begin, marks), data)


def hash_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of ``length`` words within one text."""
    n = len(words.hashes)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    stop = np.repeat(words.offsets[1:], np.diff(words.offsets))
    at = np.flatnonzero(stop - np.arange(n) >= length)
    return at, range_hash(words.hashes, at, at + length)


def spaced(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words with a blank after each, and where each word starts there.

    The starts have one more entry, the end of the last word's blank.
    """
    length = words.end - words.begin
    start = np.append(0, np.cumsum(length + 1))
    moved = np.repeat(words.begin - start[:-1], length)  # from data to the new place
    place = np.arange(len(moved)) + np.repeat(np.arange(len(length)), length)
    text = np.full(start[-1], 32, np.uint8)
    text[place] = words.data[place + moved]
    return text, start


def chunks(batch: pa.RecordBatch, column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text each.

    A longer single text is a run of its own: texts are never cut.
    """
    texts = batch.column(column)
    sizes = pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    low = 0
    while low < len(sizes):
        before = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, before + max_bytes, "right")))
        yield batch.slice(low, high - low)
        low = high
