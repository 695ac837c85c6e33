"""Token ids of whole documents, cut into pieces of bounded length."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklens.llm.bpe import merge_ranks
from clicklens.llm.wordhash import chunks

_CACHE_WORDS = 3 << 18
#: Where the tokenizer splits texts, apart from blanks.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same within lower-case words, with zero bytes between words.
_PIECES = regex.compile(r"\x00|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}\x00]+")
_ASCII_PIECES = re.compile(r"\x00|'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9\x00]+")


class WordTokenizer:
    """Token ids of texts by way of their words, each encoded once and kept.

    Right for a lower-casing BPE with word ends that splits texts at blanks and
    between letters, digits and punctuation; any other is refused. Words that are not
    yet known are encoded all at once. The memory for known words is bounded: a full
    table starts anew.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        steps = [s["type"] for s in (parsed["normalizer"] or {}).get("normalizers", [])]
        splits = (parsed["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (steps != ["NFC", "Replace", "Lowercase"] or parsed["model"]["end_of_word_suffix"] != "</w>"
                or splits[0].get("pattern") != {"Regex": _SPLIT}):
            raise ValueError("not a lower-casing BPE tokenizer with word ends")
        ranks = merge_ranks(parsed["model"])
        self._merge = tiktoken.Encoding("definition", pat_str="[^ ]+ ", mergeable_ranks=ranks,
                                        special_tokens={}).encode_to_numpy
        self._word_end = ranks[b"\x00 "]
        self._tokenizer = Tokenizer.from_str(definition)
        self._added = tuple(t["content"].encode() for t in parsed["added_tokens"])
        self._known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes], text: str, pieces: re.Pattern | regex.Pattern) -> None:
        """Keep the ids of ``words``; ``text`` has them normalised, each before a zero byte."""
        ids = self._merge(" ".join(pieces.findall(text)) + " ", disallowed_special=())
        ends = np.flatnonzero(ids == self._word_end)
        data = ids.astype("<u4").tobytes()
        spans = map(slice, [0, *(4 * ends[:-1] + 4).tolist()], (4 * ends).tolist())
        self._known.update(zip(words, map(data.__getitem__, spans), strict=True))

    def learn(self, words: set[bytes]) -> None:
        """Encode the words not yet known."""
        if len(self._known) + len(words) > _CACHE_WORDS:
            self._known.clear()
        new = words.difference(self._known)
        together = b" ".join(new)
        if any(mark in together for mark in (b"\x00", *self._added)):
            for word in [w for w in new if b"\x00" in w or any(t in w for t in self._added)]:
                ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
                self._known[word] = np.array(ids, "<u4").tobytes()
                new.remove(word)
        plain = list(filter(bytes.isascii, new))
        if plain:
            self._learn(plain, b"\x00".join(plain).decode().lower() + "\x00", _ASCII_PIECES)
        rest = list(new.difference(plain))
        if rest:
            text = b"\x00".join(rest).decode() + "\x00"
            self._learn(rest, self._tokenizer.normalizer.normalize_str(text), _PIECES)

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit values."""
        split = [t.split() for t in texts]
        self.learn(set().union(*split))
        for words in split:
            yield b"".join(map(self._known.__getitem__, words))


def token_pieces(documents: DataFrame, tokenizer: str | None = None, max_tokens: int = 4096,
                 end_id: int = 1) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut only longer ones.

    ``tokenizer`` is the path of a tokenizer definition on the driver (default:
    word_bpe_49k.json in the folder TOKENIZER_DIR); its content goes to the
    tasks. Returns doc_id, piece (from 0), start (ids of the document before
    it), length and ids_crc32 (of the ids as unsigned 32-bit values). A null
    text is empty, so it is one piece holding the end id.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end, step = np.array([end_id], "<u4").tobytes(), 4 * max_tokens

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(definition.value)
        for batch in batches:
            for part in chunks(batch):
                rows = []
                texts = [t.as_buffer().to_pybytes() if t.is_valid else b""
                         for t in part.column("text")]
                for doc, ids in enumerate(encoder.encode(texts)):
                    ids += end
                    rows += [(doc, at // step, at // 4, len(ids[at:at + step]) // 4,
                              zlib.crc32(ids[at:at + step])) for at in range(0, len(ids), step)]
                cut = np.array(rows, np.int64).reshape(-1, 5)
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(cut[:, 0])), pa.array(cut[:, 1], pa.int32()),
                     pa.array(cut[:, 2]), pa.array(cut[:, 3]), pa.array(cut[:, 4])],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")
