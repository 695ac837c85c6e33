"""Language-model, toxicity and page-extraction models."""

from __future__ import annotations

import math
import random
import weakref
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from clicklens.llm import bloom, buckets, html_blocks, html_extract, ngram_filter, toxicity
from clicklens.llm.labelled_pages import MAIN, labelled_pages
from tests.llm import brute
from tests.llm.conftest import prose


def test_joined_rows_replace_their_parts():
    parts = [np.arange(5), np.arange(5, 9)]
    held = [weakref.ref(part) for part in parts]
    whole, = next(buckets.flushed(((parts.pop(0),) for _ in range(2)), rows=8))
    assert whole.tolist() == list(range(9))
    assert [part() for part in held] == [None, None]


def test_base_scores_are_exact(odd_documents, odd_rows):
    # two shared words only, so that most counts take the way of rare words
    training = odd_documents.where("doc_id is null or doc_id % 2 = 1")
    got = ngram_filter.score_documents(odd_documents, training, max_shared_words=2).collect()
    counts = Counter()
    for doc, text in odd_rows:
        if doc is None or doc % 2 == 1:
            counts.update([*brute.words(text, lower=True), None])
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for doc, text in odd_rows:
        own = [*brute.words(text, lower=True), None]
        want.append((doc or -1, len(own), sum(w in counts for w in own), round(sum(
            math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own), 6)))
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6))
                  for r in got) == sorted(want)
    assert all(r.score < 0 and r.train_tokens == total for r in got)


def test_pairs_improve_texts_that_were_seen(spark):
    docs = spark.createDataFrame([(i, prose(i % 20, 80)) for i in range(60)],
                                 "doc_id long, text string")
    rows = ngram_filter.score_documents(docs, docs).collect()
    assert all(r.score > r.base_score for r in rows)


def test_blocks_of_the_filter_add_up(spark):
    draw, vocabulary = random.Random(6), prose(30, 500).split()
    texts = [" ".join(draw.choices(vocabulary, k=400)) for _ in range(25)]
    docs = spark.createDataFrame([(i, texts[i % 25]) for i in range(400)],
                                 "doc_id long, text string")
    whole, divided = (
        {r.doc_id: r for r in ngram_filter.score_documents(docs, docs, block_bytes=n).collect()}
        for n in (1 << 20, 1 << 14))
    assert len(ngram_filter.train(docs, 1 << 14)[0]) > 3
    for i, row in whole.items():
        assert divided[i].base_score == pytest.approx(row.base_score)
        assert divided[i].score == pytest.approx(row.score, rel=0.1)
    assert sum(r.score - r.base_score for r in divided.values()) > 0


def test_the_filter_holds_every_pair_of_texts_with_short_words(spark):
    draw, letters = random.Random(8), "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join(a + b for a, b in zip(draw.choices(letters, k=2000),
                                            draw.choices(letters, k=2000), strict=True))
             for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    (model,), _ = ngram_filter.train(docs)
    pairs = np.unique(ngram_filter.pairs_of(ngram_filter.tokens_of(pa.array(texts))[0])[1])
    assert len(pairs) > 60_000
    assert ngram_filter._levels(model.pairs.value, pairs).all()


def test_levels_without_grams_read_as_the_one_below():
    n = np.zeros(ngram_filter.LEVELS, np.int64)
    n[[1, 3]] = 4, 2
    assert ngram_filter._means(n, n * 5)[:6].tolist() == [0, 5, 5, 5, 5, 5]


def test_scores_without_training_texts(no_documents, odd_documents):
    assert ngram_filter.score_documents(no_documents, no_documents).count() == 0
    rows = ngram_filter.score_documents(odd_documents, no_documents).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in rows)


def test_bloom_filter_has_no_false_negatives(spark):
    keys = np.random.default_rng(3).integers(-(1 << 63), 1 << 63, 5000)
    df = spark.createDataFrame([(int(k),) for k in keys[:2500]], "k long")
    flags = bloom.build(df, "k", bloom.filter_bytes(2500, 16, 1 << 20))
    found = bloom.contains(flags, keys.view(np.uint64))
    assert found[:2500].all() and found[2500:].mean() < 0.05


def test_maximal_segments_equal_the_definition():
    draw = random.Random(4)
    for _ in range(200):
        places = np.array(sorted(draw.sample(range(30), draw.randint(0, 9))), int)
        scores = np.array([draw.choice([0.6, 1.1, 2.3]) for _ in places])
        found = toxicity.maximal_segments(places, scores, 0.5)
        line = [-0.5] * 30
        for p, s in zip(places, scores, strict=True):
            line[p] = s
        assert [(a, b) for a, b, _ in found] == sorted(_segments(line, 0, 30))


def _segments(line, low, high):
    """The best segment, then the same on either side of it."""
    sums = [0, *accumulate(line[low:high])]
    best = max(((round(sums[j] - sums[i], 9), i - j, -i) for i in range(len(sums))
                for j in range(i + 1, len(sums))), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    begin, end = low - best[2], low - best[2] - best[1]
    return [(begin, end), *_segments(line, low, begin), *_segments(line, end, high)]


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = (toxicity.document_toxicity(spark, folder).where("held_out")
            .join(labels, "doc_id").select("toxic", "predicted", "score").collect())
    right = Counter((r.toxic, r.predicted) for r in rows)
    assert right[1, 1] >= 0.85 * (right[1, 1] + right[1, 0])
    assert right[0, 0] >= 0.97 * (right[0, 0] + right[0, 1])
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_of_odd_rows(spark, odd_documents, odd_rows, no_documents):
    labels = spark.createDataFrame([(3, 1), (3, 0), (4, 0), (None, 1), (14, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train(odd_documents, labels)
    assert toxicity.score_toxicity(odd_documents, model).count() == len(odd_rows)
    assert toxicity.score_toxicity(no_documents, model).count() == 0


def test_extractor_on_labelled_pages_it_has_not_seen():
    model = html_extract.default_model()
    right = total = 0
    for html in labelled_pages(150, seed=99):
        page = html_blocks.blocks(html)
        labels = [b.text.startswith(MAIN) for b in page]
        for block in page:
            block.text = block.text.replace(MAIN, "")
        right += sum(a == b for a, b in zip(labels, model.decode(page), strict=True))
        total += len(page)
    assert right > 0.98 * total


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<script>var a = '</p>';", ""),
    ("<article><p>A &amp;&lt; b&nbsp; c<p>d <b>e</b>\n f</article><footer>g</footer>", "A &< b c\nd e f"),
    ("<nav><a href=/>menu</a></nav><main><h1>T</h1><p>1 < 2</main>", "T\n1 < 2")])
def test_pages(html, text):
    assert html_extract.main_text(html, html_extract.default_model()) == text


def test_every_page_gives_a_row(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (1, "u", None, "x"), (None, None, "<p>a", "x")],
                                  "page_id long, url string, html string, text string")
    assert html_extract.extract_pages(pages).count() == 3
    assert html_extract.extract_pages(pages.limit(0)).count() == 0
