"""Column functions on small made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clicklens.functions.parsing import (json_member, json_object, lenient_date,
                                         strict_integer)
from clicklens.functions.text import field_at, join_fields, split_fields, split_words
from clicklens.functions.time import hour_bucket_name


def java_split(s: str, sep: str) -> list[str]:
    """Expected pieces: JVM String.split with a literal separator (trailing empties dropped)."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINES = ["a b", "a  b", " a", "a ", "   ", "", "x\ty z", "Hello, hello!", "straße 数据",
         "  lead and trail  ", "a b c"]


def test_split_words_matches_jvm_split(spark):
    df = spark.createDataFrame([(s,) for s in LINES] + [(None,)], "v string")
    got = {r.v: r.w for r in df.select("v", split_words("v").alias("w")).collect()}
    for s in LINES:
        assert got[s] == java_split(s, " "), s
    assert got[None] is None


def test_split_fields_tabs(spark):
    cases = ["a\tb\t\t", "a\tb\t\r", "\t\t", "", "\ta", "a\t\tb"]
    df = spark.createDataFrame([(s,) for s in cases], "v string")
    got = {r.v: r.f for r in df.select("v", split_fields("v", "\t").alias("f")).collect()}
    for s in cases:
        assert got[s] == java_split(s, "\t"), repr(s)


def test_field_at_short_lines_give_null(spark):
    df = spark.createDataFrame([("a\tb\tc\td",), ("a\tb",), ("",), ("a\tb\t",), ("\t\t\t",),
                                ("a\tb\t\td",), ("a\tb\tc\r",)], "v string")
    got = [r.f for r in df.select(field_at("v", "\t", 2).alias("f")).collect()]
    assert got == ["c", None, None, None, None, "", "c\r"]


def test_lenient_date(spark):
    rows = [("2026-3-5", dt.date(2026, 3, 5)), ("2026-03-05", dt.date(2026, 3, 5)),
            ("2026-02-30", None), ("n/a", None), ("03/05/2026", None),
            (" 2026-03-05", None), ("2026-03-05\r", None), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "v string")
    got = [r.d for r in df.select(lenient_date("v").alias("d")).collect()]
    assert got == [r[1] for r in rows]


def test_strict_integer(spark):
    rows = [(" 12 ", 12), ("-4", -4), ("NaN", None), ("12a", None), ("null", None),
            ("", None), ("  ", None), (None, None), ("99999999999999999999", None),
            ("+3", None), ("0", 0)]
    df = spark.createDataFrame([(r[0],) for r in rows], "v string")
    got = [r.n for r in df.select(strict_integer("v").alias("n")).collect()]
    assert got == [r[1] for r in rows]


def test_json_members_by_kind(spark):
    rows = [('{"name":"a","level":3}', "a", 3), ('{"level":"3","name":"b"}', "b", None),
            ('{"name":"c","level":2.5}', "c", None), ("{}", None, None),
            ('{"name": 7, "level": 1, "extra": [1, 2]}', None, 1)]
    df = spark.createDataFrame([(r[0],) for r in rows], "v string")
    obj = json_object(F.col("v"))
    got = df.select(json_member(obj, "name", "string").alias("n"),
                    json_member(obj, "level", "integer").alias("l")).collect()
    assert [(r.n, r.l) for r in got] == [(r[1], r[2]) for r in rows]


def test_json_object_rejects_non_objects(spark):
    df = spark.createDataFrame([('{"name":"x"',), ("k=v",), ("[1]",), (None,), ('"s"',)],
                               "v string")
    assert all(r.o is None for r in df.select(json_object(F.col("v")).alias("o")).collect())


def test_join_fields_and_hour_bucket(spark):
    df = spark.createDataFrame([("ann", 31, None, 1772323240749)],
                               "name string, age int, sex string, ms long")
    r = df.select(join_fields("name", "age", "sex").alias("line"),
                  hour_bucket_name(F.timestamp_millis("ms")).alias("b")).first()
    assert r.line == "ann, 31, "
    assert r.b == "2026-03-01--00"


def test_search_line_validity_matches_the_split_rule(spark):
    from clicklens.plans import search
    # made-up raw log lines, valid and broken in every way the parser knows
    lines = ["2026-03-01\tann\tdesk lamp\tnorhaven\tandroid\t1.0",
             "2026-3-1\tann\tlamp\t\t\t1.2", "2026-03-01\tann\tlamp\tc\tp\t",
             "2026-03-01\tann\tlamp\tc\tp\t\t\t", "2026-03-01\tann\tlamp\tc\tp\t\tx",
             "2026-02-30\tann\tlamp\tc\tp\tv", "n/a\tann\tlamp\tc\tp\tv",
             "2026-03-01\t\tlamp\tc\tp\tv", "2026-03-01\tann\t\tc\tp\tv",
             "2026-03-01 ann lamp c p v", "", "\t\t\t\t\t\t", "# comment",
             "2026-03-01\tann\tlamp\tc\tp\tv\r", "2026-03-01\tann\tlamp\tc\tp\tv\textra"]
    df = spark.createDataFrame([(v,) for v in lines] + [(None,)], "value string")
    kept = search.parse_search_lines(df).count()
    rejected = {r.value: r.reason for r in search.quarantine_search_lines(df).collect()}
    expected_ok = {lines[0], lines[1], lines[4], lines[13], lines[14]}
    assert kept == len(expected_ok)
    assert kept + len(rejected) == len(lines) + 1
    assert set(lines) - set(rejected) == expected_ok
    assert rejected[lines[2]] == "too_few_fields"
    assert rejected[lines[5]] == "bad_date"
    assert rejected[lines[7]] == "empty_user"
    assert rejected[lines[8]] == "empty_keyword"
    assert rejected[None] == "null_line"
    assert "invalid" not in rejected.values()
