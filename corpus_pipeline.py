"""Corpus preparation: from raw documents to packed training sequences.

Each stage is (spark, docs, folder of tables) -> DataFrame; ``run`` writes each stage's rows
under the cluster's shared folder and hands them to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import exact_dedup, line_quality, packing, secret_spans, simhash
from landfall.llm.tables import tokenizer_file
from landfall.session import run_dir
from landfall.sources.tables import read_table

#: Words whose token ids a worker remembers; a dictionary of 2 ** 19 slots holds no more.
WORDS = (1 << 19) * 2 // 3 - 1


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line model, trained on the folder's labels, rejects."""
    return line_quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secret_spans.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences.

    Workers keep their memory between stages, so they remember fewer words here than in a job of its own.
    """
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), remembered=WORDS)


STAGES = [
    ("quality", keep_good_quality),
    ("exact dedup", drop_equal_texts),
    ("near dedup", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed sequences' pieces."""
    root = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
