"""Stupid-backoff language-model scores from the counts of all words and word pairs.

Texts are stored as blocks of word numbers. Every block asks for the corpus counts of its
distinct words and word pairs by 64-bit hash; the askings are dealt out by hash, summed and
answered block by block, so a pair that is in every text costs one entry a block. A
document's own occurrences don't count in its favour: a pair that only it holds backs off
to how frequent the second word is.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall._shipping import ship_with_tasks
from landfall.session import run_dir

ship_with_tasks(__name__)

BACKOFF = 0.4
#: Words after which a block of texts is closed; bounds a task's memory.
BLOCK_WORDS = 700_000
#: Words of the corpus for each part of the count table; a part is summed in one task.
PART_WORDS = 1_500_000
#: Stands before the first word of a text; no word holds white space.
START = " "


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, first all lowest bytes, then all second ones, and so on, which compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(held: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def word_blocks(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) as blocks: block, doc_ids, sizes, words, hashes and n_words.

    Words are lower-cased and separated by white space. ``words`` holds places in ``hashes``,
    whose last entry is the start of a text, and is compressed; ``sizes`` are the texts' numbers of words.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        places: defaultdict[str, int] = defaultdict()
        places.default_factory = places.__len__
        doc_ids: list[int | None] = []
        texts: list[np.ndarray] = []
        held = 0

        def row() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, [*places, START]), np.uint64, len(places) + 1)
            sizes = np.array([len(x) for x in texts], np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([pack(sizes)]),
                 pa.array([zlib.compress(pack(np.concatenate(texts)), 1)]), pa.array([pack(hashes)]), pa.array([held], pa.int64())],
                names=["block", "doc_ids", "sizes", "words", "hashes", "n_words"])

        for part in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                found = (text or "").lower().split()
                doc_ids.append(doc_id)
                texts.append(np.fromiter(map(places.__getitem__, found), np.int32, len(found)))
                held += len(found)
                if held >= BLOCK_WORDS:
                    yield row()
                    block, held = block + 1, 0
                    for x in (places, doc_ids, texts):
                        x.clear()
        if doc_ids:
            yield row()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        number, "block long, doc_ids array<long>, sizes binary, words binary, hashes binary, n_words long")


def unpack_block(sizes: bytes, words: bytes, hashes: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return unpack(sizes, "i8"), unpack(zlib.decompress(words), "i4"), unpack(hashes, "u8")


def block_pairs(sizes: np.ndarray, words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word of a block, and the hash of the two."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = len(hashes) - 1
    return before, hashes[before] * np.uint64(0x9E3779B97F4A7C17) + hashes[words]


def corpus_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """block, part and times: the corpus counts of the block's words and distinct pairs, sorted by hash."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block, *packed = (batch.column(i)[at].as_py() for i in range(4))
                sizes, words, hashes = unpack_block(*packed)
                pairs, times = np.unique(block_pairs(sizes, words, hashes)[1], return_counts=True)
                keys = np.concatenate([hashes, pairs])
                times = np.concatenate([np.bincount(words, minlength=len(hashes) - 1), [len(sizes)], times])
                order = np.argsort(keys, kind="stable")
                keys, times = keys[order], times[order]
                part = ((keys >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
                cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * (len(cuts) - 1), pa.int64()), pa.array(part[cuts[:-1]]),
                     pa.array([pack(keys[a:b]) for a, b in zip(cuts, cuts[1:])]), pa.array([pack(times[a:b]) for a, b in zip(cuts, cuts[1:])])],
                    names=["block", "part", "keys", "times"])

    def answer(asked: pa.Table) -> pa.Table:
        keys = [unpack(x.as_py(), "u8") for x in asked.column("keys")]
        times = np.concatenate([unpack(x.as_py(), "i8") for x in asked.column("times")])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        # Sums in floating point are exact up to 2 ** 53.
        held = np.bincount(place, weights=times, minlength=len(distinct)).astype(np.int64)[place]
        cuts = np.cumsum([0, *map(len, keys)])
        return pa.table({"block": asked.column("block"), "part": asked.column("part"), "times": [pack(held[a:b]) for a, b in zip(cuts, cuts[1:])]})

    return (blocks.select("block", "sizes", "words", "hashes").mapInArrow(ask, "block long, part long, keys binary, times binary")
            .groupBy("part").applyInArrow(answer, "block long, part long, times binary"))


def backoff_scores(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, seen_pairs and score (mean log probability of a word) of each document.

    Every word and every pair of the corpus counts, however rare. For a pair that other documents
    hold, a word's probability is the pair's count there over the first word's count; otherwise BACKOFF
    times the second word's share of the corpus. Texts without words (null, empty) have n_words 0 and a
    null score. Rows that share a doc_id are scored as one document.
    """
    spark = docs.sparkSession
    stored = f"{run_dir(spark, 'backoff')}/blocks"
    word_blocks(docs).write.parquet(stored)
    blocks = spark.read.parquet(stored)
    total = blocks.agg(F.sum("n_words")).first()[0] or 0

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        sizes, words, hashes = unpack_block(*(block.column(name)[0].as_py() for name in ("sizes", "words", "hashes")))
        before, pairs = block_pairs(sizes, words, hashes)
        distinct, place = np.unique(pairs, return_inverse=True)
        order = np.argsort(np.concatenate([hashes, distinct]), kind="stable")
        held = np.empty(len(order), np.int64)
        held[order] = np.concatenate([unpack(x.as_py(), "i8") for x in counts.sort_by("part").column("times")])
        single, paired = held[:len(hashes)], held[len(hashes):]
        doc = np.repeat(np.arange(len(sizes)), sizes)
        _, at, times = np.unique(doc * len(distinct) + place, return_index=True, return_counts=True)
        others = paired[place[at]] - times
        seen = others > 0
        chance = np.where(seen, np.maximum(others, 1) / single[before[at]], BACKOFF * single[words[at]] / max(1, total))

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc[at], weights=values, minlength=len(sizes))

        return pa.table({"doc_id": block.column("doc_ids").combine_chunks().flatten(), "n_words": sizes,
                         "seen_pairs": summed(times * seen).astype(np.int64), "total": summed(times * np.log(chance))})

    scored = (blocks.groupBy("block").cogroup(corpus_counts(blocks, total // PART_WORDS + 1).groupBy("block"))
              .applyInArrow(score, "doc_id long, n_words long, seen_pairs long, total double"))
    sums = scored.groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in ("n_words", "seen_pairs", "total")))
    return sums.select("doc_id", "n_words", "seen_pairs", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("score"))
