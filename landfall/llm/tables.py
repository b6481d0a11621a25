"""The language-model data jobs over the tables of a folder, as functions of (spark, folder).

``documents`` (doc_id, text), ``labels``, ``pages`` and ``embeddings`` are read whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (backoff, bpe_lexicon, collocations, curriculum, exact_dedup, line_quality, packing, secret_spans, simhash, spelling,
                          token_files, url_filter, vector_search, words)
from landfall.session import run_dir
from landfall.sources.tables import read_table

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of the spans of the known kinds."""
    found = secret_spans.find_secrets(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_random")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, by rule or by the learned classifier."""
    return url_filter.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def token_file_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files and report what the files hold."""
    path = run_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_checksums(spark, path)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = vector_search.integer_vectors(read_table(spark, sf_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def equal_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each group that stays."""
    return exact_dedup.exact_groups(*exact_dedup.split_history(read_table(spark, sf_dir, "documents")))


def lexicon_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the lexicon tokenizer; digests of ids and text."""
    docs = read_table(spark, sf_dir, "documents")
    tokenizer = words.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    return bpe_lexicon.encode_documents(docs, tokenizer, bpe_lexicon.frequent_words(docs), decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints link them."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    scored = line_quality.score_quality(docs, line_quality.fit_quality(docs, read_table(spark, sf_dir, "labels")))
    return scored.select("doc_id", line_quality.held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean log probability of each document's words under the corpus's own word pairs."""
    return backoff.backoff_scores(read_table(spark, sf_dir, "documents"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt to training time, with sources weighing 1, 2 and 3 in turn."""
    return curriculum.mix_documents(read_table(spark, sf_dir, "documents"))


def spelling_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of all documents with their more frequent spelling."""
    return spelling.spelling_variants(read_table(spark, sf_dir, "documents"))


def frequent_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.collocations(read_table(spark, sf_dir, "documents"))
