"""Huffman codes and token files: exact round trips, and codes no longer than the best."""

from __future__ import annotations

import heapq
import os
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklens.llm import huffman
from clicklens.llm.token_files import read_token_files, write_token_files
from clicklens.session import run_folder


def best_size(counts: list[int]) -> int:
    """Bits that a Huffman code without a limit takes."""
    heap, total = [c for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, both)
        total += both
    return total


@pytest.mark.parametrize("n,max_bits", [(1, 18), (2, 18), (3, 2), (200, 8), (300, 18), (5000, 13)])
def test_codes_are_best_within_their_limit_and_read_back(n, max_bits):
    rng = np.random.default_rng(n)
    counts = np.concatenate([[0, 0], (1e6 / np.arange(1, n + 1) ** 1.5).astype(np.int64) + 1])
    lengths = huffman.code_lengths(counts, max_bits)
    assert lengths.max() <= max_bits and (lengths[:2] == 0).all()
    assert n == 1 or np.sum(0.5 ** lengths[2:].astype(float)) == 1
    if max_bits == 18 and n > 1:
        assert int((lengths * counts).sum()) == best_size(counts.tolist())
    table = huffman.decoding_table(lengths)
    for size in (0, 1, 511, 512, 513, 5000):
        ids = rng.choice(np.arange(2, n + 2), size)
        bits, starts = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
        assert len(bits) == (int(lengths[ids].sum()) + 7) // 8
        assert (huffman.decode(bits, starts, size, table) == ids).all()


def test_a_limit_costs_as_little_as_possible():
    counts = [1, 1, 2, 3, 5, 8, 13]  # these give the deepest tree
    for limit in (3, 4, 5):
        best = min(sum(c * n for c, n in zip(counts, lengths))
                   for lengths in product(range(1, limit + 1), repeat=len(counts))
                   if sum(0.5 ** n for n in lengths) <= 1)
        assert int(huffman.code_lengths(np.array(counts), limit) @ np.array(counts)) == best


@pytest.mark.parametrize("block_ids", [50, 1 << 20])
def test_files_hold_every_document_in_order(spark, odd_documents, odd_rows, block_ids):
    special = [(21, "a <|endoftext|> b"), (22, "a  b \n\n c\t\t"), (23, " 's it's"),
               (24, "x" * 3000), (25, "　数据 \x1c y")]
    more = spark.createDataFrame(special, "doc_id long, text string")
    path = run_folder(spark, "tokens")
    write_token_files(odd_documents.unionByName(more, allowMissingColumns=True), path,
                      block_ids=block_ids)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [*odd_rows, *special]
    expected = sorted((doc is not None, doc or 0, [
        *tokenizer.encode(text or "", add_special_tokens=False).ids, 0]) for doc, text in rows)
    got = read_token_files(spark, path).orderBy("start").collect()
    read = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert sorted((r.doc_id is not None, r.doc_id or 0, i) for r, i in zip(got, read)) == expected
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert [r.start for r in got] == np.cumsum([0, *map(len, read)])[:-1].tolist()
    row = read_token_files(spark, path).select(F.crc32("ids"), "ids").first()
    assert row[0] == zlib.crc32(row[1])


def test_no_documents_give_empty_files(spark, no_documents):
    path = run_folder(spark, "tokens")
    write_token_files(no_documents, path)
    assert read_token_files(spark, path).collect() == []
