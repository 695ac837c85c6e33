"""Canonical Huffman codes of limited length, written and read in bulk with numpy.

Codes are assigned by (length, id), so the lengths alone describe them. A reader
looks up the next ``max_bits`` bits in one table. Notes of the bit at which every
so many ids begin let it decode all these stretches side by side.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
STRETCH = 512  # ids between two notes of a bit offset


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits for each id, 0 for ids that don't occur: the best code of at most ``max_bits``.

    Package-merge: each turn pairs the lightest items of the turn before and sorts
    them in with the ids; an id gets one bit for each turn that takes it.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids don't fit into codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = np.asarray(counts)[used].astype(np.float64)
    single, packages = [], weights[:0]
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        single.append(order < len(weights))
        merged = merged[order]
        packages = merged[:len(merged) & ~1].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for is_id in reversed(single):
        ids = int(is_id[:take].sum())
        lengths[used[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id, in the last ``lengths`` bits of a number."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=0))
    # Left-aligned codes follow each other without a gap.
    room = np.uint64(1) << (longest - lengths[order].astype(np.int64)).astype(np.uint64)
    left = np.cumsum(room, dtype=np.uint64) - room
    codes[order] = left >> (longest - lengths[order].astype(np.int64)).astype(np.uint64)
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` one after the other, and the bit at which each stretch begins."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    size = lengths[ids].astype(np.int64)
    end = np.cumsum(size)
    begin = end - size
    word, room = begin >> 6, 64 - (begin & 63) - size
    code = codes[ids]
    over = np.flatnonzero(room < 0)  # codes that go on in the next word
    part = code << np.maximum(room, 0).astype(np.uint64)
    part[over] = code[over] >> (-room[over]).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words = np.zeros(int(end[-1] >> 6) + 1, np.uint64)
    words[:word[-1] + 1] = np.bitwise_or.reduceat(part, first)
    words[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
    return words.astype(">u8").tobytes()[:int(end[-1] + 7) >> 3], begin[::STRETCH]


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For every value of the next bits: the id times 32, plus its number of bits."""
    longest = int(lengths.max(initial=1))
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    entries = (order.astype(np.int64) << 5) | lengths[order]
    table = np.zeros(1 << longest, np.int64)
    filled = np.repeat(entries, 1 << (longest - lengths[order].astype(np.int64)))
    table[:len(filled)] = filled
    return table


def decode(bits: bytes, starts: np.ndarray, n_ids: int, table: np.ndarray) -> np.ndarray:
    """The ``n_ids`` ids in ``bits``; stretches begin at the bits ``starts``."""
    longest = len(table).bit_length() - 1
    # One stretch may be short: what it reads beyond its end is cut off below.
    raw = np.frombuffer(bits + bytes(STRETCH * longest // 8 + 8), np.uint8).astype(np.uint32)
    wide = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    at = np.array(starts, np.int64)
    out = np.empty((STRETCH, len(at)), np.int64)
    mask = (1 << longest) - 1
    for step in range(min(STRETCH, n_ids)):
        entry = table[(wide[at >> 3] >> (32 - longest - (at & 7)).astype(np.uint32)) & mask]
        out[step] = entry
        at += entry & 31
    return (out.T.ravel()[:n_ids] >> 5) if n_ids else np.zeros(0, np.int64)
