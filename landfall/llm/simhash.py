"""SimHash near-duplicates, compared at the anchors of a covering code.

Two 64-bit fingerprints that differ in at most two bits differ in at most one bit in
one of their halves. On 31 bits of each half the perfect Hamming code serves as anchors:
every value has exactly one anchor within distance one (its home) and all values one bit
away from it lie within distance two of that anchor. So each fingerprint visits the
anchors within radius plus threshold, about 16 per half, and is compared with those at home there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall._shipping import ship_with_tasks
from landfall.llm.components import component_labels
from landfall.llm.screen import screened
from landfall.session import run_dir

ship_with_tasks(__name__)

CODE_BITS = 31


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number; 0 without words.

    A-Z are lower-cased, words are separated by ASCII white space, repeated shingles count
    each time, and a text with fewer words than a shingle is one shingle.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code words within distance two of each 31-bit value.

    Returns the words, one row of 16 per value with the home anchor first, and which of
    them exist: a value that is itself a code word has no other within distance two.
    """
    values = values.astype(np.int64) & ((1 << CODE_BITS) - 1)
    syndrome = np.zeros_like(values)
    for bit in range(CODE_BITS):
        syndrome ^= (values >> bit & 1) * (bit + 1)
    flip = np.concatenate([[0], 1 << np.arange(CODE_BITS, dtype=np.int64)])
    # pairs[s]: the 15 pairs of bit positions whose numbers XOR to s
    pairs = np.zeros((CODE_BITS + 1, 15), dtype=np.int64)
    for s in range(1, CODE_BITS + 1):
        pairs[s] = [flip[i] | flip[i ^ s] for i in range(1, CODE_BITS + 1) if i < i ^ s]
    words = np.concatenate([(values ^ flip[syndrome])[:, None], values[:, None] ^ pairs[syndrome]], axis=1)
    exists = np.ones(words.shape, dtype=bool)
    exists[syndrome == 0, 1:] = False
    return words, exists


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number) of every row of ``docs`` (doc_id, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x, shingle) for x in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        compute, "doc_id long, fingerprint long")


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in one or two bits.

    A fingerprint becomes about 32 visits, far more than Spark expects from the size of ``prints``,
    so the join is told to merge: a broadcast would gather all visits in Spark's driver.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for half in (0, 1):
                # One bit of each half is outside the code; ignoring it loses no pair.
                words, exists = anchors(own.view(np.uint64) >> np.uint64(32 * half))
                home = np.zeros(words.shape, dtype=bool)
                home[:, 0] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array((words << 1 | half)[exists]), pa.array(np.repeat(own, 16)[exists.ravel()]), pa.array(home[exists])],
                    names=["anchor", "fingerprint", "home"])

    visits = prints.select("fingerprint").mapInArrow(visit, "anchor long, fingerprint long, home boolean")
    a, b = visits.where("home").alias("a"), visits.alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    return (a.join(b.hint("merge"), (F.col("a.anchor") == F.col("b.anchor")) & (near > 0) & (near <= 2))
            .select(F.least("a.fingerprint", "b.fingerprint").alias("a"), F.greatest("a.fingerprint", "b.fingerprint").alias("b"))
            .distinct())


def components(prints: DataFrame, root: str) -> DataFrame:
    """fingerprint and component_id (the smallest doc_id that links lead to) for ``prints`` (doc_id, fingerprint)."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = component_labels(links(distinct), f"{root}/components").hint("merge")
    # Only fingerprints with links are in labels; the others are components of their own.
    named = distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label"))
    smallest = named.groupBy("label").agg(F.min("first").alias("component_id"))
    return named.join(smallest.hint("merge"), "label").select("fingerprint", "label", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most two bits.

    One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id that links lead to. Texts without words, null texts
    included, have fingerprint zero and link like any other. Null doc_ids never name a
    component that has another; an empty table gives no rows.
    """
    spark = docs.sparkSession
    root = run_dir(spark, "simhash")
    fingerprints(docs, shingle).write.parquet(f"{root}/fingerprints")
    prints = spark.read.parquet(f"{root}/fingerprints")
    return prints.join(components(prints, root).hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the smallest doc_id, nulls last.

    Rows are chosen one by one, so documents that share an id, or have none, don't affect each
    other. Only rows of groups move; all others stay in the tasks that read them.
    """
    spark = docs.sparkSession
    root = run_dir(spark, "near-dedup")

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in texts], dtype=np.uint64).view(np.int64))

    docs.withColumn("_fingerprint", printed(F.col("text").cast("string"))).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    components(rows.select("doc_id", F.col("_fingerprint").alias("fingerprint")), root).write.parquet(f"{root}/groups")
    sizes = rows.groupBy(F.col("_fingerprint").alias("fingerprint")).count()
    groups = spark.read.parquet(f"{root}/groups").join(sizes.hint("merge"), "fingerprint")
    shared = groups.groupBy("label").agg(F.sum("count").alias("size")).where("size > 1")
    members = groups.join(shared.hint("merge"), "label", "left_semi").select(F.col("fingerprint").alias("_member"), F.col("label").alias("_label"))
    members.write.parquet(f"{root}/members")
    members = spark.read.parquet(f"{root}/members")
    rows = screened(rows, F.xxhash64("_fingerprint"), members.select(F.xxhash64("_member")))
    order = F.struct((-F.col("doc_id")).alias("id"), F.xxhash64(*docs.columns).alias("rest"))
    # Rows with one fingerprint collapse where they are read, before they meet the rest of their group.
    best = F.max_by(F.struct(F.struct(*docs.columns).alias("row"), order.alias("order")), order).alias("best")
    alike = rows.where("_wanted").groupBy("_fingerprint").agg(best).join(members.hint("merge"), F.col("_fingerprint") == F.col("_member"), "left")
    chosen = alike.groupBy(F.coalesce("_label", "_fingerprint")).agg(F.max_by("best.row", "best.order").alias("_row"))
    return rows.where("not _wanted").select(*docs.columns).unionByName(chosen.select("_row.*"))
