"""Token ids of a corpus on disk: Huffman-coded blocks that can be read on their own.

``write_token_files`` makes a folder with three tables, so it works on every store
that Spark writes to and survives lost tasks:

* ``ids``: plain ids in blocks, from which the counts of all ids are taken,
* ``code``: the number of bits of each id that occurs,
* ``blocks``: for each block its place (part, block), its documents and their
  number of ids, the coded ids and the bit at which every 512th id begins.

Documents lie in ascending order of doc_id, null first.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklens.llm import huffman
from clicklens.llm.bpe import merge_ranks
from clicklens.session import run_folder
from clicklens.tables import read_table

BLOCK_IDS = 1 << 20
#: Where byte-level tokenizers split texts.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_DOCS = "part int, block int, doc_ids array<long>, n_ids array<long>"


class ByteLevelEncoder:
    """Token ids by a byte-level BPE definition of the tokenizers library.

    Merges run in tiktoken, which gives the same ids in a fifth of the time. Texts
    that hold one of the definition's added tokens go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        split = parsed["pre_tokenizer"] or {}
        if (parsed["normalizer"] or split.get("type") != "ByteLevel" or not split["use_regex"]
                or split["add_prefix_space"] or parsed["model"].get("end_of_word_suffix")):
            raise ValueError("not a plain byte-level BPE tokenizer")
        ranks = merge_ranks(parsed["model"])
        self._merge = tiktoken.Encoding("definition", pat_str=_SPLIT, mergeable_ranks=ranks,
                                        special_tokens={}).encode_to_numpy
        self._added = [t["content"] for t in parsed["added_tokens"]]
        self._definition, self._tokenizer = definition, None
        self.n_ids = max([*ranks.values(), *(t["id"] for t in parsed["added_tokens"])]) + 1

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self._added):
            if self._tokenizer is None:
                self._tokenizer = Tokenizer.from_str(self._definition)
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._merge(text, disallowed_special=())


def _blocks(documents: Iterator[tuple[int | None, np.ndarray]], size: int
            ) -> Iterator[tuple[list, list, np.ndarray]]:
    """Join whole documents until a block holds ``size`` ids."""
    docs, parts, held = [], [], 0
    for doc, ids in documents:
        docs.append(doc)
        parts.append(ids)
        held += len(ids)
        if held >= size:
            yield docs, [len(p) for p in parts], np.concatenate(parts)
            docs, parts, held = [], [], 0
    if docs:
        yield docs, [len(p) for p in parts], np.concatenate(parts)


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None,
                      end_id: int = 0, block_ids: int = BLOCK_IDS) -> None:
    """Tokenise whole texts, end each with ``end_id`` and write them to the folder ``path``.

    ``tokenizer`` is the path of a byte-level BPE definition on the driver (default:
    byte_bpe_50k.json in the folder TOKENIZER_DIR). A null text is empty. Repeated
    rows are written each time. A block holds whole documents and is closed once it
    has ``block_ids`` ids. An empty table gives files without blocks.
    """
    definition_path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(definition_path, encoding="utf-8") as file:
        text = file.read()
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(text)
    n_ids = ByteLevelEncoder(text).n_ids
    narrow = "<u2" if n_ids <= 1 << 16 else "<u4"

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(definition.value)
        part = TaskContext.get().partitionId()
        end = np.array([end_id], np.uint32)
        rows = ((doc.as_py(), np.concatenate([encoder.encode(text.as_py() or ""), end]))
                for batch in batches for doc, text in zip(*batch.columns, strict=True))
        for number, (docs, sizes, ids) in enumerate(_blocks(rows, block_ids)):
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                                   pa.array([docs], pa.list_(pa.int64())),
                                   pa.array([sizes], pa.list_(pa.int64())),
                                   pa.array([ids.astype(narrow).tobytes()], pa.binary())],
                                  names=["part", "block", "doc_ids", "n_ids", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(n_ids, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                times += np.bincount(np.frombuffer(ids.as_buffer(), narrow), minlength=n_ids)
        used = np.flatnonzero(times)
        yield pa.record_batch([pa.array(used), pa.array(times[used])], names=["id", "times"])

    # Rows with the same id are told apart by their texts, so their order is always the same.
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tie = F.xxhash64("text")
    (rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
     .mapInArrow(tokenise, f"{_DOCS}, ids binary").write.parquet(f"{path}/ids"))
    plain = spark.read.parquet(f"{path}/ids")
    counted = (plain.select("ids").mapInArrow(count, "id long, times long")
               .groupBy("id").agg(F.sum("times").alias("times")).toPandas())
    times = np.zeros(n_ids, np.int64)
    times[counted["id"].to_numpy()] = counted["times"].to_numpy()
    lengths = huffman.code_lengths(times)
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, bits int"
                          ).coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast((lengths, huffman.canonical_codes(lengths)))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = np.frombuffer(batch.column("ids")[row].as_buffer(), narrow)
                bits, starts = huffman.encode(ids, *code.value)
                own = batch.slice(row, 1)
                yield pa.record_batch([*own.columns[:4], pa.array([bits], pa.binary()),
                                       pa.array([starts], pa.list_(pa.int64()))],
                                      names=[*own.schema.names[:4], "bits", "starts"])

    plain.mapInArrow(compress, f"{_DOCS}, bits binary, starts array<long>").write.parquet(
        f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a folder of token files: doc_id, start and ids.

    ``start`` is the number of ids of all documents before; ``ids`` has them as
    little-endian unsigned 32-bit values. Every block is decoded on its own.
    """
    code = np.array(spark.read.parquet(f"{path}/code").collect(), np.int64).reshape(-1, 2)
    lengths = np.zeros(int(code[:, 0].max(initial=0)) + 1, np.uint8)
    lengths[code[:, 0]] = code[:, 1]
    shared = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.parquet(f"{path}/blocks")
    # Ids before each block: within its part, and of all parts before; one row a part.
    sized = blocks.select("part", "block", F.aggregate(
        "n_ids", F.lit(0).cast("long"), lambda a, b: a + b).alias("held"))
    parts = sized.groupBy("part").agg(F.sum("held").alias("held"))
    before = (Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("held").over(
        Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("part_start"))
    places = sized.join(parts, on="part").select("part", "block", (F.col("part_start") + F.coalesce(
        F.sum("held").over(Window.partitionBy("part").orderBy("block").rowsBetween(*before)),
        F.lit(0))).alias("block_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(shared.value)
        for batch in batches:
            for row in range(len(batch)):
                docs, sizes, bits, starts, first = (c[row] for c in batch.columns)
                ends = np.cumsum(sizes.values.to_numpy())
                ids = huffman.decode(bits.as_buffer().to_pybytes(), starts.values.to_numpy(),
                                     int(ends[-1]), table).astype("<u4").tobytes()
                begins = ends - sizes.values.to_numpy()
                yield pa.record_batch(
                    [docs.values, pa.array(begins + first.as_py()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())],
                              pa.binary())], names=["doc_id", "start", "ids"])

    return (blocks.join(places, on=["part", "block"])
            .select("doc_ids", "n_ids", "bits", "starts", "block_start")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files; per document where it lies and what is read back."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
