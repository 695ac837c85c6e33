"""Rows that every operator must take: made up, with odd values on purpose."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, source string, host string, row_id string, bucket int"


def prose(seed: int, words: int, per_line: int = 12) -> str:
    """Made-up text that no other seed gives."""
    draw = random.Random(seed)
    made = ["".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + per_line]) for i in range(0, words, per_line))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int | None, str | None]]:
    long = prose(1, 150)
    words = long.split()
    near = long.replace(words[70], "changed", 1)
    return [(5, long), (3, long), (9, near), (9, near), (7, None), (8, ""), (10, " \n\t "),
            (None, prose(2, 40)), (None, None), (11, "one"), (12, "a b"),
            (13, prose(3, 30) + "\n" + long), (14, prose(4, 4000)), (4, prose(5, 25)),
            (15, "word " * 60), (16, prose(3, 30)), (2, "Été ÀÉ ß 数据 x\x1cy z " + prose(6, 20)),
            (17, prose(6, 20).upper())]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """The rows as documents, with columns whose names operators use inside."""
    rows = [(i, t, f"s{(i or 0) % 2}" if i != 4 else None, "h", "r", 1) for i, t in odd_rows]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
