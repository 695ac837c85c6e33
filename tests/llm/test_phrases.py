"""The word index and collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from clicklens.llm import phrases
from clicklens.llm.word_index import WordIndex


@pytest.mark.parametrize("n_words,size", [(1, 1), (1, 9), (3, 200), (40, 2000)])
def test_phrases_are_extended_on_both_sides_with_their_counts(n_words, size):
    text = np.append(np.random.default_rng(size).integers(0, n_words + 1, size), 0)
    index = WordIndex(text, n_words)

    def plain(length):
        runs = [tuple(text[i:i + length].tolist()) for i in range(len(text) - length + 1)]
        return Counter(r for r in runs if 0 not in r)

    def found(p):
        assert len({tuple(w) for w in p.words.tolist()}) == len(p.words)
        return {tuple(w): n for w, n in zip(p.words.tolist(), p.counts.tolist()) if n}

    one = index.single_words()
    assert found(one) == plain(1)
    for grow in (index.preceded, index.followed):
        two = grow(one)
        assert found(two) == plain(2)
        assert found(index.preceded(two)) == plain(3)
        assert found(index.followed(two)) == plain(3)


def expected(rows, min_count, top, percent):
    grams, total = Counter(), Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(own)
            for k in (1, 2, 3):
                grams.update((lang, *own[i:i + k]) for i in range(len(own) - k + 1))
    candidates = {g: n for g, n in grams.items() if len(g) > 2 and n >= min_count}
    longer = Counter()
    for g, n in candidates.items():
        if len(g) == 4:
            for part in (g[:3], (g[0], *g[2:])):
                longer[part] = max(longer[part], n)
    by_lang = {}
    for g, a in candidates.items():
        if 100 * longer[g] >= percent * a:
            continue
        cuts = []
        for k in range(2, len(g)):
            left, right = grams[g[:k]], grams[(g[0], *g[k:])]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        by_lang.setdefault(g[0], []).append((-score, -a, " ".join(g[1:]).encode(), left, right))
    return {(lang, i, p.decode(), -a, left, right, total[lang], -s) for lang, own in by_lang.items()
            for i, (s, a, p, left, right) in enumerate(sorted(own)[:top], start=1)}


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations_match_plain_counting(spark, top):
    # made-up texts over few words, so that phrases recur; several shards
    rng = random.Random(3)
    vocabulary = ["the", "The", "new", "york", "été", "数据", "of", "a", "b,", "c.", "x\x1cy", "\n",
                  " ", "\t", "rare", "-", "to!be"]
    rows = [(rng.choice(["en", "en", "de", None]),
             " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for _ in range(300)]
    rows += [("en", None), (None, ""), ("fr", "once only"), ("", "a b a b a b a b a b a b a b a b a b a b"),
             ("und", "new york " * 30)]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = phrases.collocations(documents.repartition(3), 10, top, shard_bytes=3000).collect()
    want = expected(rows, 10, top, 50)
    assert len(want) >= min(top, 20) and {tuple(r) for r in got} == want


def test_no_documents_have_no_phrases(spark, no_documents):
    none = no_documents.selectExpr("doc_id", "text", "source AS lang")
    assert phrases.collocations(none).collect() == []
