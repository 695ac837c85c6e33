"""Substring, SimHash and line dedup against plain versions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clicklens.llm import line_dedup, simhash_dedup, substring_dedup
from clicklens.llm.wordhash import hash_words, range_hash
from tests.llm import brute
from tests.llm.conftest import prose


def test_substring_dedup_equals_the_plain_version(odd_documents, odd_rows):
    got = substring_dedup.remove_repeats(odd_documents).collect()
    assert Counter((r.doc_id, r.n_words, r.kept_text) for r in got) == Counter(
        brute.without_repeats(odd_rows))
    assert all(r.n_removed == r.n_words - len(brute.words(r.kept_text)) for r in got)


def test_repeated_stretches_name_their_source(spark):
    shared = prose(7, 60)
    docs = spark.createDataFrame([(1, prose(8, 20) + " " + shared), (2, shared), (3, prose(9, 50))],
                                 "doc_id long, text string")
    spans = [s for r in substring_dedup.repeated_spans(docs).collect() for s in r.spans]
    assert sum(s.n for s in spans) == 60 - 12
    assert {(s.source_doc, s.source_at - s.at) for s in spans} == {(1, 20)}


def test_texts_made_to_collide_remove_nothing(spark):
    # Made up for the test: a Thue-Morse sequence and its opposite, which get
    # one value under any polynomial hash of 64 bits.
    bits = [bin(i).count("1") % 2 for i in range(4096)]
    one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    assert len(set(hash_words(pa.array([one, other])).hashes.tolist())) == 1
    before, after = prose(3, 12), prose(4, 12)
    rows = [(i, f"{before} {word} {after}") for i, word in enumerate([one, other, one], start=1)]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {1: 0, 2: 0, 3: 25}


def test_seeds_fill_all_segments_of_a_filter_evenly():
    words = hash_words(pa.array([prose(11, 200_000)]))
    seeds = np.unique(substring_dedup._window_seeds(words, 13, 6)[2])
    filled = np.bincount((seeds >> np.uint64(56)).astype(int), minlength=256)
    assert filled.min() > 0.5 * filled.mean() and filled.max() < 1.5 * filled.mean()


def test_near_duplicate_groups_equal_the_plain_version(odd_documents, odd_rows):
    prints = [brute.simhash(t) for _, t in odd_rows]
    group = brute.groups(prints)
    low = {g: min((d for (d, _), h in zip(odd_rows, group, strict=True)
                   if h == g and d is not None), default=None) for g in group}
    want = Counter((d, p, low[g]) for (d, _), p, g in zip(odd_rows, prints, group, strict=True))
    got = simhash_dedup.near_duplicate_groups(odd_documents).collect()
    assert Counter((r.doc_id, r.print % (1 << 64), r.component_id) for r in got) == want


def test_links_of_many_close_fingerprints_lose_none(spark):
    draw = np.random.default_rng(5)
    centre = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (2000, 3)).astype(np.uint64)
    prints = np.unique(centre[draw.integers(0, 40, 2000)] ^ np.bitwise_xor.reduce(flips, axis=1))
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    roots = {r.node % (1 << 64): r.root for r in simhash_dedup.connected_components(
        simhash_dedup.near_links(df)).collect()}
    group = brute.groups(prints.tolist())
    seen = {}
    for p, g in zip(prints.tolist(), group, strict=True):
        own = roots.get(p, int(np.uint64(p).view(np.int64)))
        assert seen.setdefault(g, own) == own
    assert len(set(seen.values())) == len(seen)


def test_one_document_of_each_group_stays(odd_documents):
    groups = simhash_dedup.near_duplicate_groups(odd_documents).collect()
    kept = simhash_dedup.keep_one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(
        {r.component_id for r in groups})


def test_later_documents_lose_aligned_lines(spark):
    first, second = prose(11, 60), prose(12, 60)
    short = "a common short line"
    docs = spark.createDataFrame(
        [(1, first + "\n" + short), (2, second + "\n" + first), (3, short + "\n" + prose(13, 30)),
         (4, first.split("\n")[0] + "\nits own line\n" + "\n".join(first.split("\n")[1:]))],
        "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert left[1] == first + "\n" + short
    assert left[2] == second
    assert left[3].startswith(short)
    assert short not in left[4] and "its own line" in left[4]
    assert first.split("\n")[3] not in left[4]


def test_blocks_go_whose_lines_came_from_different_documents(spark):
    lines = [prose(40 + i, 12)[:60].ljust(60, "x") for i in range(3)]
    docs = spark.createDataFrame(
        [*((i + 1, line) for i, line in enumerate(lines)), (4, "\n".join(lines)),
         (5, "\n".join(["its own line", *lines]))], "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert left == {1: lines[0], 2: lines[1], 3: lines[2], 4: "\n".join(lines), 5: "its own line"}


def test_blocks_of_lines_that_repeat_go(spark):
    line = prose(50, 12)[:60].ljust(60, "x")
    docs = spark.createDataFrame(
        [(1, "\n".join(["a", line, "b", line, line, "c"])), (2, "\n".join(["d", line, line, "e"])),
         (3, "\n".join(["f", line, "g"]))], "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert left[2] == "d\ne" and left[3] == f"f\n{line}\ng"


def test_a_page_that_quotes_many_others(spark):
    quotes = [prose(2000 + i, 30) for i in range(300)]
    page = "\n".join(f"its own line {i}\n{quote}" for i, quote in enumerate(quotes))
    docs = spark.createDataFrame([*enumerate(quotes), (999, page)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert left.pop(999) == "\n".join(f"its own line {i}" for i in range(300))
    assert left == dict(enumerate(quotes))


def test_line_dedup_finds_every_long_run_of_an_earlier_text(spark):
    draw = np.random.default_rng(9)
    lines = [prose(60 + i, 8)[:45].ljust(45, "x") for i in range(12)]
    rows = [[int(k) for k in draw.integers(0, 12, draw.integers(1, 9))] for _ in range(60)]
    docs = spark.createDataFrame([(i, "\n".join(lines[k] for k in row)) for i, row in
                                  enumerate(rows)], "doc_id long, text string")
    left = {r.doc_id: r.n_removed_lines for r in line_dedup.remove_repeated_lines(docs).collect()}
    for i, row in enumerate(rows):  # three lines have 100 characters
        held = {tuple(r[k:k + 3]) for r in rows[:i] for k in range(len(r) - 2)}
        gone = {k + n for k in range(len(row) - 2) if tuple(row[k:k + 3]) in held for n in range(3)}
        assert left[i] == len(gone)


def test_shortest_runs_cover_every_shared_block():
    draw = np.random.default_rng(3)
    for _ in range(300):
        block = draw.integers(1, 70, draw.integers(1, 9))
        if block.sum() < 100:
            continue
        chars = [np.concatenate([draw.integers(1, 70, 4), block, draw.integers(1, 70, 4)])
                 for _ in range(2)]
        keys = [np.arange(len(c), dtype=np.uint64) + np.uint64(side * 100)
                for side, c in enumerate(chars)]
        keys[1][4:-4] = keys[0][4:-4]
        size = len(keys[0])
        of, run, _, _ = line_dedup.shortest_runs(np.concatenate(keys), np.concatenate(chars),
                                           np.array([0, size, 2 * size]), 100)
        common = set(run[of == 0]) & set(run[of == 1])
        covered = set()
        for i in range(4, size - 4):
            for j in range(i + 1, size - 3):
                if range_hash(keys[0], np.array([i]), np.array([j]))[0] in common:
                    covered.update(range(i, j))
        assert covered == set(range(4, size - 4))


def test_line_counts_keep_clear_of_the_tables_own_columns(odd_documents):
    table = odd_documents.selectExpr("*", "'own' AS N_Lines")
    got = line_dedup.remove_repeated_lines(table)
    assert got.columns[-3:] == ["N_Lines", "n_lines_", "n_removed_lines"]
    assert {r.N_Lines for r in got.select("N_Lines").collect()} == {"own"}


def test_line_dedup_of_odd_rows(odd_documents, odd_rows):
    got = line_dedup.remove_repeated_lines(odd_documents)
    assert got.columns == [*odd_documents.columns, "n_lines", "n_removed_lines"]
    rows = got.collect()
    assert len(rows) == len(odd_rows)
    whole = Counter(odd_rows)
    for r in rows:
        if r.n_removed_lines == 0:
            assert whole[r.doc_id, r.text] > 0
        else:
            assert any(i is not None and i < r.doc_id for i, _ in odd_rows)
    assert {r.text for r in rows if r.doc_id == 5} == {""}      # a copy of document 3


@pytest.mark.parametrize("a, b, matches", [
    ("", "", 0), ("abc", "abc", 3), ("abcd", "xbcy", 2), ("aab", "aab", 3), ("ab", "ba", 1),
    ("abcxdef", "abcydef", 6)])
def test_patience_matches(a, b, matches):
    found, _ = line_dedup.patience_matches([*map(ord, a)], [*map(ord, b)])
    assert len(found) == matches
    assert all(a[i] == b[j] for i, j in found)
    assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(found, found[1:], strict=False))


def test_empty_tables(no_documents):
    assert substring_dedup.remove_repeats(no_documents).count() == 0
    assert simhash_dedup.near_duplicate_groups(no_documents).count() == 0
    assert simhash_dedup.keep_one_of_each_group(no_documents).count() == 0
    assert line_dedup.remove_repeated_lines(no_documents).count() == 0
