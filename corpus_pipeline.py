"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as Parquet and read
again, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.decontaminate import drop_contaminated
from clicklens.llm.line_dedup import remove_repeated_lines
from clicklens.llm.packing import pack_documents
from clicklens.llm.quality_rules import clean_documents
from clicklens.llm.simhash_dedup import keep_one_of_each_group
from clicklens.session import run_folder
from clicklens.tables import read_table


def _with_size(docs: DataFrame) -> DataFrame:
    """Bring n_chars, if there is one, in line with a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor documents, and cut boilerplate lines out of the others."""
    return _with_size(clean_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines that earlier documents hold; drop documents with none left."""
    left = remove_repeated_lines(docs)
    total, removed = left.columns[-2:]
    return _with_size(left.where((F.col(removed) == 0) | (F.col(removed) < F.col(total)))
                      .drop(total, removed))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs, shingle=3, max_bits=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    work = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
