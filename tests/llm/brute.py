"""Plain versions of what the operators compute, for small inputs."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None, lower: bool = False) -> list[str]:
    return WORD.findall((text or "").translate(_LOWER if lower else {}))


def without_repeats(rows, window=13):
    """(doc_id, number of words, kept words) with repeats of smaller ids removed."""
    first = {}
    for doc, text in rows:
        own = words(text)
        for i in range(len(own) - window + 1):
            if doc is not None:
                key = tuple(own[i:i + window])
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in rows:
        own = words(text)
        gone = set()
        for i in range(len(own) - window + 1):
            if doc is not None and first[tuple(own[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, len(own), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return out


def simhash(text, shingle=3):
    own = words(text, lower=True)
    if not own:
        return 0
    runs = [" ".join(own[i:i + shingle]) for i in range(max(1, len(own) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int], bits=2) -> list[int]:
    """For each fingerprint a number of its component."""
    values, group = np.array(prints, np.uint64), np.arange(len(prints))
    while True:
        new = np.array([group[np.bitwise_count(values ^ v) <= bits].min() for v in values])
        if (new == group).all():
            return group.tolist()
        group = new


def repeated_words(text, window=8):
    own = words(text)
    runs = [tuple(own[i:i + window]) for i in range(len(own) - window + 1)]
    times = Counter(runs)
    return len({k for i, r in enumerate(runs) if times[r] > 1 for k in range(i, i + window)})
