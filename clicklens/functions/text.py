"""Splitting and formatting text columns.

Log lines are split the way ``String.split`` on the JVM splits them: inner
and leading empty pieces are kept, trailing empty pieces are dropped, a
non-empty line made only of separators yields no pieces and the empty line
yields one empty piece. Spark's ``split`` keeps trailing empty pieces, so
the trailing separators are stripped first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Split ``line`` at every occurrence of the literal ``sep``.

    Returns ``array<string>``; null for a null line.
    """
    line = _col(line)
    quoted = re.escape(sep)
    if len(sep) == 1:
        stripped = F.rtrim(line, F.lit(sep))
    else:
        stripped = F.regexp_replace(line, f"(?:{quoted})+\\z", "")
    only_separators = (line != F.lit("")) & (stripped == F.lit(""))
    return (F.when(line.isNull(), F.lit(None).cast("array<string>"))
            .when(only_separators, F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted)))


def split_words(line: Column | str) -> Column:
    """Words of a text line: pieces between single space characters.

    ``"a  b"`` gives ``["a", "", "b"]``, ``" a"`` gives ``["", "a"]``,
    ``"   "`` gives ``[]`` and ``""`` gives ``[""]``. Case, tabs and
    punctuation stay inside the words.
    """
    line = _col(line)
    stripped = F.rtrim(line)
    return (F.when(line.isNull(), F.lit(None).cast("array<string>"))
            .when((line != F.lit("")) & (stripped == F.lit("")),
                  F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ")))


def field_at(line: Column | str, sep: str, index: int) -> Column:
    """The 0-based ``index``-th piece of ``line`` split at ``sep``.

    Null when the line has fewer pieces, not counting empty ones at its end;
    never fails.
    """
    return F.get(split_fields(line, sep), index)


def join_fields(*cols: Column | str, sep: str = ", ") -> Column:
    """Join values as text with ``sep``; a null value becomes empty text."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(""))
                              for c in cols])
