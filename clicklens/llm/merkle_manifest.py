"""A Merkle manifest: one digest for a data set, and a short proof for each document.

Leaves are dealt to builders in aligned runs. A builder appends the nodes of its
subtree to a log in the order in which they are complete, so each run is one
segment of a postorder log; the roots of all runs are the leaves of the next tier.
Where a node lies in its segment follows from the sizes of the subtrees before it.
Proofs are read from the log at the positions of the siblings, without a search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.ranking import number_within_group
from clicklens.session import work_root
from clicklens.tables import read_table

#: Levels of one builder's subtree, which bounds its leaves to 1,024.
LEVELS = 10
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_SIBLINGS = "array<struct<before: string, after: string>>"


def digest(*parts: Column | str) -> Column:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(fields: Sequence[Column]) -> Column:
    """Digest of a record: each field as its size in bytes, a colon and the value; null as -."""
    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                          F.lit("-"))

    return digest(*[part(f) for f in fields])


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def completed_nodes(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes of the subtree over ``leaves``, in the order in which they are complete.

    Two neighbours give one node; a last one without a neighbour is hashed alone.
    """
    log: list[str] = []
    waiting: list[tuple[int, str]] = []  # complete left neighbours and their levels
    for i, node in enumerate(leaves):
        level = 0
        log.append(node)
        last = i == len(leaves) - 1
        while waiting and waiting[-1][0] == level or last and level < height:
            before = waiting.pop()[1] if waiting and waiting[-1][0] == level else ""
            node, level = _hash(before + node), level + 1
            log.append(node)
        waiting.append((level, node))
    return log


def node_position(level: int, index: np.ndarray, n_leaves: int) -> np.ndarray:
    """Place in the log of the nodes ``index`` of a level, over a subtree of ``n_leaves``.

    Up to a node's own level, all nodes over the leaves so far are complete. Of
    the levels above, index/2 + index/4 + ... = index - (ones in index) are.
    """
    covered = np.minimum((index + 1) << level, n_leaves)
    below = sum(-(-covered >> j) for j in range(level + 1))
    return below - 1 + index - np.bitwise_count(index)


def _height(block: int, n_leaves: int, levels: int) -> int:
    # Only the first run of a tree can be its only one, and then ends at its own root.
    return levels if block else (n_leaves - 1).bit_length()


def append_log(leaves: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """The log of the trees over ``leaves`` (tree, at, digest), one table for each tier.

    ``at`` numbers a tree's leaves from 0. Each row of a tier is a segment (tree,
    block, nodes); the last node is the root of the run. The last tier has one
    segment for each tree. No leaves give an empty log.
    """
    def build(key: tuple, run: pa.Table) -> pa.Table:
        own = run.sort_by("at").column("digest").to_pylist()
        tree, block = (k.as_py() for k in key)
        nodes = completed_nodes(own, _height(block, len(own), levels))
        return pa.table({"tree": [tree], "block": [block], "nodes": [nodes]})

    work_root(leaves.sparkSession)
    tiers: list[DataFrame] = []
    while not tiers or not tiers[-1].where("block > 0").isEmpty():
        if tiers:
            leaves = tier_roots(tiers[-1])
        runs = leaves.select("tree", "at", "digest", F.shiftright("at", levels).alias("block"))
        tiers.append(runs.groupBy("tree", "block").applyInArrow(
            build, "tree string, block long, nodes array<string>").checkpoint())
    return tiers


def tier_roots(tier: DataFrame) -> DataFrame:
    """The roots of a tier's runs, as leaves (tree, at, digest) of the next tier."""
    return tier.select("tree", F.col("block").alias("at"), F.element_at("nodes", -1).alias("digest"))


def _read_proofs(leaves: DataFrame, tier: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Add siblings and subroot to ``leaves`` of one tier; ``above`` has those of its roots."""
    segments = tier.join(above.withColumnRenamed("at", "block"), on=["tree", "block"])
    runs = leaves.withColumn("block", F.shiftright("at", levels))
    names = leaves.columns

    def extract(key: tuple, run: pa.Table, segment: pa.Table) -> pa.Table:
        nodes = np.array(segment.column("nodes")[0].as_py(), object)
        upper = segment.column("siblings")[0].as_py()
        n_leaves = len(run)
        height = _height(key[1].as_py(), n_leaves, levels)
        at = run.column("at").to_numpy() & ((1 << levels) - 1)
        sides = np.full((2, n_leaves, height + len(upper)), "", object)
        for level in range(height):
            index = at >> level
            found = np.flatnonzero((index ^ 1) < -(-n_leaves >> level))
            sibling = index[found] ^ 1
            sides[sibling & 1, found, level] = nodes[node_position(level, sibling, n_leaves)]
        for level, node in enumerate(upper, start=height):
            sides[0, :, level], sides[1, :, level] = node["before"], node["after"]
        both = pa.StructArray.from_arrays([pa.array(s.ravel(), pa.string()) for s in sides],
                                          names=["before", "after"])
        starts = pa.array(np.arange(n_leaves + 1) * sides.shape[2], pa.int32())
        subroot = pa.repeat(segment.column("subroot")[0], n_leaves)
        return run.select(names).append_column("siblings", pa.ListArray.from_arrays(starts, both)
                                               ).append_column("subroot", subroot)

    result = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema),
                        f"siblings {_SIBLINGS}", "subroot string"])
    return (runs.groupBy("tree", "block").cogroup(segments.groupBy("tree", "block"))
            .applyInArrow(extract, result))


def read_proofs(leaves: DataFrame, log: list[DataFrame], roots: DataFrame,
                levels: int = LEVELS) -> DataFrame:
    """Each leaf with its siblings from the leaf up, and the root of its tree.

    ``roots`` has tree, at (0), siblings and subroot: what lies above each tree.
    """
    above = roots
    for below, tier in zip(log[-2::-1], log[:0:-1], strict=True):
        above = _read_proofs(tier_roots(below).drop("digest"), tier, above, levels)
    return _read_proofs(leaves, log[0], above, levels)


def fold(leaf: Column | str, siblings: Column | str) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(siblings, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, side: digest(side["before"], node, side["after"]))


def manifest(leaves: DataFrame, tree: str, order_by: Sequence[str], leaf: str = "leaf",
             levels: int = LEVELS) -> tuple[DataFrame, str | None]:
    """Build the manifest of ``leaves`` and read back every proof.

    Rows with the same value of ``tree`` (null is one of them) form a tree, in the
    order of ``order_by``, nulls first, then of the leaf. The roots of all trees,
    by their values as UTF-8 bytes, null first, form the last tree. Returns the
    rows with siblings and subroot, and the digest of everything: None without rows.
    """
    # A first letter keeps null apart from all values, and before them.
    keyed = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")),
                                                 F.lit("-")))
    placed = (number_within_group(keyed, ["tree"], [*order_by, leaf], "at")
              .withColumn("at", F.col("at") - 1).checkpoint())
    log = append_log(placed.select("tree", "at", F.col(leaf).alias("digest")), levels)
    tops = number_within_group(
        tier_roots(log[-1]).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"),
        ["tree"], ["name"], "at").withColumn("at", F.col("at") - 1).checkpoint()
    top_log = append_log(tops.select("tree", "at", "digest"), levels)
    whole = tier_roots(top_log[-1]).first()
    nothing = F.array().cast(_SIBLINGS)
    end = tier_roots(top_log[-1]).select("tree", "at", nothing.alias("siblings"),
                                         F.col("digest").alias("subroot"))
    roots = read_proofs(tops, top_log, end, levels).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "siblings",
        F.col("digest").alias("subroot"))
    return read_proofs(placed, log, roots, levels), whole.digest if whole else None


def document_proofs(documents: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Check a tamper-evident manifest of documents, one tree for each language.

    For every seventh document (by CRC-32 of its id) the checked record claims one
    character more than the document had when the manifest was built; its proof must
    fail. Returns doc_id, leaf, subroot, root, proof_sha256 (digest of its siblings),
    folded_root (from the checked record) and verified. Repeated rows are leaves of
    their own; a null n_chars stays null, so its record is not changed. An empty
    table gives an empty result.
    """
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    columns = [F.col(c) for c in LEAF_FIELDS]
    claimed = [F.col("n_chars") + 1 if c == "n_chars" else F.col(c) for c in LEAF_FIELDS]
    leaf = record_digest(columns)
    leaves = documents.select("doc_id", "lang", leaf.alias("leaf"), F.when(
        changed, record_digest(claimed)).alias("changed_leaf"))
    proofs, root = manifest(leaves, "lang", ["doc_id"], levels=levels)
    path = F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")
    return (proofs.select("doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"),
                          F.sha2(path, 256).alias("proof_sha256"),
                          fold(F.coalesce("changed_leaf", "leaf"), "siblings").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def manifest_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents against their manifest."""
    return document_proofs(read_table(spark, folder, "documents"))
