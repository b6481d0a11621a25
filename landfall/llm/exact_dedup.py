"""Exact deduplication of texts against an immutable snapshot and within a new batch.

Texts are equal when they are identical without white space. Only small entries (id,
length, SHA-256 digest) move for every document. A static binary-fuse filter per bucket
of the snapshot screens the batch's digests; positives join the snapshot's exact buckets.
Duplicates inside the batch, and inside the snapshot, are grouped separately. Whole texts
move only where a screen of fixed size says that their digest may repeat; there their bytes
are compared, after copies have collapsed in the task that reads them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall._shipping import ship_with_tasks
from landfall.llm.fuse_filter import build_filter, may_hold
from landfall.llm.screen import screened
from landfall.session import run_dir

ship_with_tasks(__name__)

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Digests per filter bucket: a bucket is built and probed in one task.
BUCKET_KEYS = 500_000


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _key(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(d[:8]) for d in digests), dtype="<u8")


def snapshot_filters(digests: DataFrame) -> DataFrame:
    """One filter per bucket of a snapshot's distinct digests (bucket, digest)."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": group["bucket"].iloc[:1], "filter": [build_filter(_key(group["digest"]))]})

    return digests.select("bucket", "digest").groupBy("bucket").applyInPandas(build, "bucket long, filter binary")


def screen(digests: DataFrame, filters: DataFrame) -> DataFrame:
    """The digests (bucket, digest) that the snapshot may hold."""

    def probe(batch: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if batch.empty or held.empty:
            return batch.iloc[:0]
        return batch[may_hold(held["filter"].iloc[0], _key(batch["digest"]))]

    return (digests.select("bucket", "digest").groupBy("bucket").cogroup(filters.groupBy("bucket"))
            .applyInPandas(probe, "bucket long, digest binary"))


def repeated_digests(snapshot: DataFrame, batch: DataFrame, root: str, digest=sha256) -> tuple[DataFrame, DataFrame]:
    """Small entries of all rows, and the digests that more than one row has.

    Entries: doc_id, old (from the snapshot), chars, digest and light, a 64-bit hash of the
    normalised text. Both tables are written under ``root``.
    """
    spark = batch.sparkSession
    rows = (snapshot.select("doc_id", "text", F.lit(True).alias("old"))
            .unionByName(batch.select("doc_id", "text", F.lit(False).alias("old"))))
    text = normalised(F.col("text"))
    (rows.select("doc_id", "old", F.length(F.coalesce("text", F.lit(""))).alias("chars"), text.alias("whole"))
     .select("doc_id", "old", "chars", digest(F.col("whole")).alias("digest"), F.xxhash64("whole").alias("light"))
     .write.parquet(f"{root}/entries"))
    entries = spark.read.parquet(f"{root}/entries")

    buckets = entries.count() // BUCKET_KEYS + 1
    sides = (entries.groupBy("digest", "old").count()
             .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets))))
    old, new = sides.where("old"), sides.where("not old")
    positives = screen(new, snapshot_filters(old)).join(old.select("digest"), "digest", "left_semi").select("digest")
    positives.union(sides.where("count > 1").select("digest")).distinct().write.parquet(f"{root}/repeated")
    return entries, spark.read.parquet(f"{root}/repeated")


def exact_groups(snapshot: DataFrame, batch: DataFrame, digest=sha256) -> DataFrame:
    """Group equal texts of a snapshot and a new batch, both (doc_id, text).

    One row per input row: doc_id, keep_id (the row of its group that stays: most
    characters in the original text, then smallest doc_id), group_size, kept and
    text_sha256. Null texts count as empty; empty texts equal each other. Rows that share
    a doc_id share its fate. Null doc_ids stay only where their group has no other.
    """
    spark = batch.sparkSession
    root = run_dir(spark, "exact-dedup")
    entries, repeated = repeated_digests(snapshot, batch, root, digest)
    rows = snapshot.select("doc_id", "text").unionByName(batch.select("doc_id", "text"))
    text = normalised(F.col("text"))

    # Texts of one digest are all equal if the first and the last of them are.
    wanted = entries.join(repeated, "digest", "left_semi").select("light").distinct()
    texts = screened(rows.select(text.alias("whole")), F.xxhash64("whole"), wanted).where("_wanted")
    ends = texts.groupBy(digest(F.col("whole")).alias("digest")).agg(F.min("whole").alias("first"), F.max("whole").alias("last"))
    clashes = ends.where("first <> last").select("digest")
    clashes.write.parquet(f"{root}/clashes")
    clashes = spark.read.parquet(f"{root}/clashes")
    best = F.max(F.struct("chars", (-F.col("doc_id")).alias("rank"))).alias("best")
    size = F.count(F.lit(1)).alias("group_size")

    def marked(members: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
        keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(-F.col("best.rank"))
        return members.join(groups, keys, "left").select(
            "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")

    hexed = F.lower(F.hex("digest")).alias("text_sha256")
    groups = entries.join(repeated, "digest", "left_semi").groupBy("digest").agg(best, size)
    if clashes.isEmpty():
        result = marked(entries.select("*", hexed), groups, ["digest"])
    else:
        # Different texts with one digest: their whole texts are the key.
        plain = entries.join(clashes, "digest", "left_anti").select("*", hexed)
        whole = (rows.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), digest(text).alias("digest"),
                             text.alias("whole")).join(clashes, "digest", "left_semi").select("*", hexed))
        result = marked(plain, groups, ["digest"]).union(
            marked(whole, whole.groupBy("whole").agg(best, size), ["whole"]))
    return result.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def split_history(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A table without history as snapshot and new batch: halves by a hash of doc_id."""
    half = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(2)), F.lit(0))
    return docs.where(half == 0), docs.where(half == 1)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns stay.

    The row with the longest original text stays, then the smallest doc_id (nulls last). Rows
    are chosen one by one, so documents that share an id, or have none, don't affect each
    other, and of wholly equal rows one stays.
    """
    entries, repeated = repeated_digests(*split_history(docs), run_dir(docs.sparkSession, "drop-copies"))
    wanted = entries.join(repeated, "digest", "left_semi").select("light").distinct()
    rows = screened(docs, F.xxhash64(normalised(F.col("text"))), wanted)
    row = F.struct(*docs.columns)
    order = F.struct(F.length(F.coalesce("text", F.lit(""))).alias("chars"), (-F.col("doc_id")).alias("id"), F.xxhash64(*docs.columns).alias("rest"))
    # Copies collapse in the tasks that read them; the whole text is the key, so bytes are compared.
    best = rows.where("_wanted").groupBy(normalised(F.col("text")).alias("_whole")).agg(F.max_by(row, order).alias("_row"))
    return rows.where("not _wanted").select(*docs.columns).unionByName(best.select("_row.*"))
