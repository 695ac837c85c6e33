"""BPE definitions of the tokenizers library as merge ranks, which tiktoken runs faster.

tiktoken joins the two neighbours whose union has the lowest id. That gives the same
ids as the list of merges wherever ids were given in the order of the merges.
"""

from __future__ import annotations

#: How byte-level vocabularies write bytes as letters: printable ones as they are,
#: the others, in order, from code point 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {chr(b): b for b in _PRINTABLE} | {
    chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def merge_ranks(model: dict) -> dict[bytes, int]:
    """Bytes and id of every token; a blank stands for the end of a word, if tokens mark it.

    Raises ValueError for a model whose ids don't follow its merges.
    """
    vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
    ids = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if model["type"] != "BPE" or ids != sorted(ids) or ids and min(ids) < len(vocab) - len(ids):
        raise ValueError("ids of this tokenizer don't follow its merges")
    ranks = {}
    for token, i in vocab.items():
        ends = bool(suffix) and token.endswith(suffix) and token != suffix
        letters = token.removesuffix(suffix) if ends else token
        ranks[bytes(map(_BYTES.__getitem__, letters)) + b" " * ends] = i
    return ranks
