"""The Merkle manifest against a tree built level by level."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

from clicklens.llm.merkle_manifest import completed_nodes, document_proofs, node_position


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings_of(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        run = level[at & ~1:(at & ~1) + 2]
        own = at & 1
        out.append(("".join(run[:own]), "".join(run[own + 1:])))
        at >>= 1
    return out


def expected(rows) -> set[tuple]:
    def leaf(row, more=0):
        doc, text, source, lang, n_chars = row
        n_chars = None if n_chars is None else n_chars + more
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}"
                  for v in (doc, source, lang, n_chars, text)]
        return sha(*fields)

    trees = {}
    for lang in {r[3] for r in rows}:
        trees[lang] = sorted((r for r in rows if r[3] == lang),
                             key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {lang: levels_of([leaf(r) for r in own]) for lang, own in trees.items()}
    top = levels_of([built[lang][-1][0] for lang in names])
    out = set()
    for lang, own in trees.items():
        for at, row in enumerate(own):
            path = siblings_of(built[lang], at) + siblings_of(top, names.index(lang))
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            node = leaf(row, 1 if changed else 0)
            for before, after in path:
                node = sha(before, node, after)
            out.add((row[0], leaf(row), built[lang][-1][0], top[-1][0],
                     sha(*[a + b for a, b in path]), node, node == top[-1][0]))
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 11, 13, 16])
def test_nodes_lie_where_their_position_says(n):
    levels = levels_of([f"leaf {i}" for i in range(n)])
    log = completed_nodes(levels[0], len(levels) - 1)
    assert len(log) == sum(map(len, levels))
    for level, nodes in enumerate(levels):
        at = node_position(level, np.arange(len(nodes)), n)
        assert [log[i] for i in at] == nodes


@pytest.mark.parametrize("levels", [3, 10])
def test_proofs_match_a_tree_built_level_by_level(spark, levels):
    # made-up rows: trees of 1 to 37 leaves, a null tree, nulls and repeats in all columns
    sizes = {"en": 37, "de": 8, "fr": 1, "": 2, "é": 5, None: 3}
    rows = [(i * 3 + n, f"text {i}\n", f"s{i}", lang, 7 if i % 5 else None)
            for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(None, None, None, None, None), (5, "", None, "en", 0), (5, "", None, "en", 0),
             (5, "数据", "a:1", "en", 2)]
    documents = spark.createDataFrame(
        [(*r, 1, "x") for r in rows],
        "doc_id long, text string, source string, lang string, n_chars int, at int, tree string")
    got = document_proofs(documents.repartition(5), levels).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == expected(rows)
    assert not all(r.verified for r in got)


def test_no_documents_have_no_manifest(spark):
    none = spark.createDataFrame(
        [], "doc_id long, text string, source string, lang string, n_chars int")
    assert document_proofs(none).collect() == []
