"""Pack documents into as few fixed-length sequences as possible.

Each partition packs its pieces best fit decreasing. A dual feasible function
gives a number of sequences below which no packing can go; a partition that
reaches it is certified and final. Where a gap is left, the sequences that are
not full give their pieces back, partitions exchange them, and best fit
decreasing runs again over the exchanged pieces.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.token_pieces import token_pieces
from clicklens.session import work_root
from clicklens.tables import read_table


def lower_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """The fewest sequences that can hold ``counts`` pieces of each length.

    The best of the dual feasible functions that, for a threshold t, count
    pieces longer than capacity - t as whole sequences and drop those under t.
    """
    by_length = np.zeros(capacity + 1, np.int64)
    np.add.at(by_length, lengths, counts)
    number = np.concatenate([[0], np.cumsum(by_length)])
    tokens = np.concatenate([[0], np.cumsum(by_length * np.arange(capacity + 1))])
    t = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - t + 1]
    rest = tokens[capacity - t + 1] - tokens[t]
    return int((whole + -(-rest // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece, sequences numbered from 0.

    Sequences are kept by free room, and a bit set of the rooms in use finds
    the tightest fit in one step.
    """
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = in_use >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            own = rooms[room].pop()
            if not rooms[room]:
                in_use ^= 1 << room
        else:
            room, own, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = own, capacity - room
        left = room - length
        if not rooms[left]:
            in_use |= 1 << left
        rooms[left].append(own)
    return sequence, offset


def _pack(pieces: DataFrame, capacity: int, per_partition: int, n_pieces: int,
          turn: int) -> DataFrame:
    """One round: deal the pieces out at random, pack each share, mark what is final."""
    shares = max(1, math.ceil(n_pieces / per_partition))
    columns = [f for f in pieces.schema.fields if f.name not in _PLACE]
    names = [f.name for f in columns]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in columns]
                       + ["sequence_id long", "offset long", "final boolean"])

    def pack(key: tuple, share: pd.DataFrame) -> pd.DataFrame:
        lengths = share["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        used = np.bincount(sequence, weights=lengths).astype(np.int64)
        certified = len(used) == lower_bound(lengths, np.ones_like(lengths), capacity)
        first = (turn << 56) + (int(key[0]) << 28)
        return share[names].assign(
            sequence_id=first + sequence, offset=offset,
            final=(used[sequence] == capacity) | (certified and shares == 1))

    dealt = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(shares))
    return (pieces.select(*names, dealt.alias("share")).groupBy("share")
            .applyInPandas(pack, schema).checkpoint())


_PLACE = ("sequence_id", "offset", "final")


def pack_pieces(pieces: DataFrame, capacity: int = 4096, per_partition: int = 100_000,
                max_rounds: int = 6) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length, ...).

    Every piece has a length from 1 to ``capacity``. Pieces of a sequence lie
    one after the other from offset 0. ``per_partition`` bounds the pieces that
    one task packs. Rounds end when the open sequences are as few as their
    lower bound, when an exchange saves nothing, or after ``max_rounds``. An
    empty table gives an empty result.
    """
    work_root(pieces.sparkSession)
    packed = _pack(pieces, capacity, per_partition, pieces.count(), 0)
    done = []
    for turn in range(1, max_rounds):
        done.append(packed.where("final"))
        left = packed.where("not final")
        sizes = np.array(left.groupBy("length").count().collect(), np.int64).reshape(-1, 2)
        before = left.select("sequence_id").distinct().count()
        if before == lower_bound(sizes[:, 0], sizes[:, 1], capacity):
            packed = left
            break
        again = _pack(left, capacity, per_partition, int(sizes[:, 1].sum()), turn)
        if again.select("sequence_id").distinct().count() >= before:
            packed = left
            break
        packed = again
    for part in done:
        packed = packed.unionByName(part)
    return packed.drop("final")


def pack_documents(documents: DataFrame, tokenizer: str | None = None,
                   capacity: int = 4096) -> DataFrame:
    """Tokenise whole documents and pack them: one row per piece, with its place.

    See :func:`token_pieces` and :func:`pack_pieces` for columns and odd cases.
    """
    work_root(documents.sparkSession)
    pieces = token_pieces(documents, tokenizer, capacity).checkpoint()
    return pack_pieces(pieces, capacity)


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
