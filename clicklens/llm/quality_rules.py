"""Quality rules: per-text checks and boilerplate lines found across documents.

A line that many different documents of one host carry is page furniture, not
content. Lines are normalised and hashed, the distinct documents of each line
are counted per host, lines above the limits are removed, and a document that
loses most of its words with them is rejected. Everything is built-in column
expressions and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.tables import read_table

_WORD = r"[^\x20\x09-\x0D]+"
_BLANKS = r"[\x20\x09-\x0D]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in many places of an expression."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _BLANKS), lambda word: word != "")


def run_hashes(words: Column, length: int) -> Column:
    """Hash of every run of ``length`` words; fewer words are one run.

    Words are read in place: cutting a list out for each run costs twice the time.
    """
    starts = F.slice(words, 1, F.greatest(F.size(words) - (length - 1), F.lit(1)))
    return F.transform(starts, lambda word, at: F.xxhash64(
        word, *[F.get(words, at + i) for i in range(1, length)]))


def repeated_words(words: Column, window: int = 8) -> Column:
    """How many words lie in a run of ``window`` words that the text repeats.

    Runs are hashed and sorted with their positions; equal neighbours mark the
    repeated runs, and the gaps between their positions give the covered words.
    """
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("h"),
                                                                         at.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _with(placed, lambda runs: _with(
                F.array_sort(F.transform(
                    F.filter(runs, lambda run, i: _same(runs, i, -1, run) | _same(runs, i, 1, run)),
                    lambda run: run["at"])),
                lambda at: F.aggregate(
                    F.transform(at, lambda here, i: F.least(F.lit(window), F.coalesce(
                        F.get(at, i + 1) - here, F.lit(window)))),
                    F.lit(0), lambda total, n: total + n))))

    return F.when(F.size(words) < window + 1, F.lit(0)).otherwise(
        _with(run_hashes(words, window), covered))


def _same(runs: Column, i: Column, step: int, run: Column) -> Column:
    return F.coalesce(F.get(runs, i + step)["h"] == run["h"], F.lit(False))


def text_measures(text: Column) -> Column:
    """A struct of word, symbol, repeated-line and repeated-word counts.

    A null text counts as empty: every measure is 0.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return _with(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words")))


def _plain(line: Column) -> Column:
    plain = F.regexp_replace(F.lower(line), r"[0-9]+", "0")
    return F.trim(F.regexp_replace(plain, _BLANKS, " "))


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case, digits and runs of blanks."""
    return F.xxhash64(_plain(line))


def _plain_lines(text: Column) -> Column:
    """``_plain`` of every line with a word; the whole text is mapped at once."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[0-9]+", "0")
    plain = F.regexp_replace(plain, r"[\x20\x09\x0B-\x0D]+", " ")
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)),
                    lambda line: line != "")


def _keyed_lines(text: Column) -> Column:
    return F.transform(_plain_lines(text), lambda plain: F.struct(
        F.xxhash64(plain).alias("key"), F.size(F.split(plain, " ")).alias("n_words")))


def _printed_lines(text: Column) -> Column:
    """Key, words and print of each line; a few changed words mostly leave the print.

    The print is the smallest hash among the line's runs of three words.
    """
    return F.transform(_plain_lines(text), lambda plain: _with(
        F.split(plain, " "), lambda words: F.struct(
            F.xxhash64(plain).alias("key"), F.size(words).alias("n_words"),
            F.array_min(run_hashes(words, 3)).alias("print"))))


def boilerplate_lines(documents: DataFrame, host: str = "source", min_documents: int = 20,
                      min_line_words: int = 3) -> DataFrame:
    """host and key of lines in too many different documents of a host.

    A line is boilerplate if it has at least ``min_line_words`` words and at least
    ``min_documents`` different documents of the host carry it. Other documents of
    the host make no difference. Copies and near-copies of one document count
    once, so the lines of a text that was copied a thousand times are not taken
    for boilerplate. Pages that share only their furniture each count: documents
    are told apart by their rarest lines, past the first tenth of their words,
    which near-copies may have changed. Some near-copies differ by more than that,
    so different documents must also be at least half of the line's distinct texts.
    """
    lines = documents.select(F.col(host).alias("host"), F.array_sort(F.array_distinct(
        _printed_lines(F.col("text")))).alias("lines")).select(
        "host", F.xxhash64("host", "lines").alias("id"), F.explode("lines").alias("line"))
    lines = lines.select("host", "id", "line.key", "line.n_words",
                         F.xxhash64("host", "line.print").alias("print")).distinct()
    times = lines.groupBy(F.col("print").alias("of_print")).agg(F.count("*").alias("times"))
    own = Window.partitionBy("id")
    rarest = own.orderBy("times", "print").rowsBetween(Window.unboundedPreceding, 0)
    different = (lines.join(times, F.col("print") == F.col("of_print"))
                 .withColumn("so_far", F.sum("n_words").over(rarest))
                 .withColumn("all_words", F.sum("n_words").over(own))
                 .withColumn("mark", F.min(F.when(10 * F.col("so_far") > F.col("all_words"),
                                                  F.struct("times", "print"))).over(own))
                 .where(F.col("n_words") >= min_line_words)
                 .groupBy("host", "key", F.col("mark.print").alias("mark"))
                 .agg(F.count("*").alias("n_texts")))
    counted = different.groupBy("host", "key").agg(F.count("*").alias("n_documents"),
                                                   F.sum("n_texts").alias("n_texts"))
    return counted.where((F.col("n_documents") >= min_documents)
                         & (2 * F.col("n_documents") >= F.col("n_texts"))).select("host", "key")


def row_key() -> Column:
    """Tells documents apart, also those that share an id or have none."""
    return F.xxhash64("doc_id", "text")


def boilerplate_of_documents(documents: DataFrame, host: str = "source", min_documents: int = 20,
                             min_line_words: int = 3) -> DataFrame:
    """For each document with boilerplate: row_id, n_boilerplate_words, boilerplate_keys."""
    lines = documents.select(row_key().alias("row_id"), F.col(host).alias("host"),
                             F.posexplode(_keyed_lines(F.col("text"))).alias("at", "line"))
    lines = lines.select("row_id", "host", "at", "line.key", "line.n_words")
    common = boilerplate_lines(documents, host, min_documents, min_line_words).select(
        F.col("host").alias("of"), F.col("key").alias("common"))
    found = lines.join(common, (F.col("key") == F.col("common"))
                       & F.col("host").eqNullSafe(F.col("of")))
    return (found.select("row_id", "at", "key", "n_words").distinct()  # rows may repeat
            .groupBy("row_id").agg(F.sum("n_words").alias("n_boilerplate_words"),
                                   F.collect_set("key").alias("boilerplate_keys")))


def _failed(measures: Column, min_words: int, max_repeated_percent: int) -> Column:
    return ((measures["n_words"] < min_words)
            | (100 * measures["n_repeat_words"] > max_repeated_percent * measures["n_words"]))


def quality_verdicts(documents: DataFrame, host: str = "source", min_documents: int = 20,
                     min_line_words: int = 3, min_words: int = 20,
                     max_repeated_percent: int = 30, min_left: float = 0.3) -> DataFrame:
    """One row per document with its measures and whether it is kept.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated runs of eight. ``kept``: not
    base_failed, and at least a share ``min_left`` of the words is left once
    boilerplate lines are gone. Null texts count as empty, so they fail; a null
    host is a host of its own; repeated rows each get the same verdict.
    """
    found = boilerplate_of_documents(documents, host, min_documents, min_line_words)
    measured = documents.select("doc_id", row_key().alias("row"),
                                text_measures(F.col("text")).alias("m"))
    removed = F.coalesce("n_boilerplate_words", F.lit(0))
    failed = _failed(F.col("m"), min_words, max_repeated_percent)
    return measured.join(found, F.col("row") == F.col("row_id"), "left").select(
        "doc_id", "m.*", failed.alias("base_failed"), removed.alias("n_boilerplate_words"),
        (~failed & (F.col("m.n_words") - removed >= min_left * F.col("m.n_words"))).alias("kept"))


def clean_documents(documents: DataFrame, host: str = "source", min_documents: int = 20,
                    min_line_words: int = 3, min_words: int = 20,
                    max_repeated_percent: int = 30, min_left: float = 0.3) -> DataFrame:
    """The kept documents, without their boilerplate lines.

    Same rules as :func:`quality_verdicts`. All columns of the input stay; only
    the text of documents with boilerplate changes.
    """
    found = boilerplate_of_documents(documents, host, min_documents, min_line_words)
    joined = documents.join(found, row_key() == found["row_id"], "left")
    removed = F.coalesce(found["n_boilerplate_words"], F.lit(0))
    text = documents["text"]
    verdict = _with(text_measures(text), lambda m: ~_failed(m, min_words, max_repeated_percent)
                    & (m["n_words"] - removed >= min_left * m["n_words"]))
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(
        found["boilerplate_keys"], line_key(line))), "\n")
    cleaned = F.when(found["row_id"].isNull(), text).otherwise(left)
    return joined.where(verdict).select(
        *[cleaned.alias(c) if c == "text" else documents[c] for c in documents.columns])


def document_quality(spark, folder: str) -> DataFrame:
    """Quality verdicts of all documents."""
    return quality_verdicts(read_table(spark, folder, "documents"))
