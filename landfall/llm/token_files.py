"""Token-id files: documents encoded into Parquet lists, in document order.

Ids are a list column with dictionary pages, compressed with zstd, in row groups of
bounded size; document id, position and length are plain columns beside it. Parquet's
page indexes let a reader fetch positions alone, or the ids of a range of documents,
without touching other pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall._shipping import ship_with_tasks
from landfall.llm.words import piece_ids, read_tokenizer

ship_with_tasks(__name__)

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
#: Texts that are encoded together.
TEXTS = 500


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, spaces_count: bool = True) -> None:
    """Encode ``docs`` (doc_id, text) and write one row per document under ``path``.

    Rows are range-partitioned and sorted by doc_id (nulls first, repeated ids side by
    side), so file order is document order. Each row has the file's number (``part``), the
    ids before the document in that file (``start_in_part``), ``n_tokens`` and ``tokens``,
    which end with ``end_id``. Null and empty texts hold the end id alone. Other columns
    are ignored; an empty table gives an empty file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        encoder = piece_ids(shared.value, spaces_count)
        end = np.array([end_id], dtype="<u4").tobytes()
        before = 0
        for batch in (whole.slice(at, TEXTS) for whole in batches for at in range(0, whole.num_rows, TEXTS)):
            ids = [encoder.encode(text) + end for text in batch.column(1).to_pylist()]
            lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            stops = np.cumsum(lengths)
            tokens = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], stops]), pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(before + stops - lengths),
                 pa.array(lengths), tokens],
                names=["doc_id", "part", "start_in_part", "n_tokens", "tokens"])
            before += int(stops[-1])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>")
     .write.option("compression", "zstd").option("parquet.enable.dictionary", "true")
     .option("parquet.dictionary.page.size", str(1 << 20)).option("parquet.block.size", str(ROW_GROUP_BYTES))
     .option("parquet.page.size", str(PAGE_BYTES)).parquet(path))


def document_positions(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, part, start (ids of all documents before it) and n_tokens; reads no token page."""
    rows = spark.read.parquet(path).select("doc_id", "part", "start_in_part", "n_tokens")
    # One row per file: small however many documents there are.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = F.coalesce(F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
            .select("doc_id", "part", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens"))


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Documents and their ids, optionally of a range of doc_ids (pruned by the page indexes)."""
    rows = spark.read.parquet(path)
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    if last is not None:
        rows = rows.where(F.col("doc_id") <= last)
    return rows.select("doc_id", "tokens")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read back from the files."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for batch in batches:
            lists = batch.column("tokens")
            stops = lists.offsets.to_numpy()
            values = np.ascontiguousarray(lists.values.to_numpy(), dtype="<i4").view(np.uint8)
            sums = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(stops[:-1], stops[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("start_in_part"), batch.column("n_tokens"),
                 pa.array(sums, pa.int64())], names=["doc_id", "part", "start_in_part", "n_tokens", "ids_crc32"])

    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = F.coalesce(F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = rows.mapInArrow(checksums, "doc_id long, part int, start_in_part long, n_tokens long, ids_crc32 long")
    return (sums.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32"))
