"""Linked tables of papers, authors and countries, with the evidence that ties each paper to each country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators import documents

EVIDENCE = ["by_affiliation", "by_email", "by_mention"]


def affiliation_countries(content: Column) -> Column:
    """``affiliation.location.country`` of each author of a paper's JSON, in order; null where it is no text."""
    authors = documents.strict_object(content, "metadata: struct<authors: array<struct<affiliation: variant>>>")["metadata"]["authors"]

    def country(author: Column) -> Column:
        held = F.try_variant_get(author["affiliation"], "$.location.country", "variant")
        return F.when(F.schema_of_variant(held) == "STRING", F.try_variant_get(held, "$", "string"))

    return F.transform(authors, country)


def paper_countries(members: DataFrame, authors: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per paper and country with at least one kind of evidence, each true or false.

    ``members`` holds titles and full texts, ``authors`` emails and the countries of
    affiliations. A paper is one paper_id; evidence from all its members counts.
    """
    # Few different texts name the countries of very many authors: each is matched once.
    places = authors.where("affiliation_country is not null").select("paper_id", "affiliation_country").distinct()
    names = places.select(F.col("affiliation_country").alias("title")).distinct().select(
        F.col("title").alias("meta_filename"), F.col("title").alias("paper_id"), "title", F.lit(None).cast("string").alias("full_text"))
    named = documents.title_countries(names, countries).select(F.col("meta_filename").alias("affiliation_country"), "country_code")
    found = {
        "by_affiliation": places.join(named, "affiliation_country"),
        "by_email": documents.email_countries(authors.withColumn("meta_filename", F.col("paper_id")), countries),
        "by_mention": documents.title_countries(members, countries),
    }
    rows = None
    for kind, pairs in found.items():
        part = pairs.where("country_code is not null").select("paper_id", "country_code", *(F.lit(kind == k).alias(k) for k in EVIDENCE))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("paper_id", "country_code").agg(*(F.bool_or(k).alias(k) for k in EVIDENCE))


def load_research_store(members: DataFrame, countries: DataFrame, output_root: str) -> DataFrame:
    """Load unpacked paper ``members`` (archive, member, content) into linked tables under ``output_root``.

    ``papers`` has one row per paper_id, from its first member by name; ``authors`` one per
    author of a paper, with the email and the country of the affiliation; ``paper_countries``,
    which is returned, ties papers to countries. All are linked by paper_id. A paper that is
    delivered again adds no rows. Each member is parsed once: the kept ones are written to
    ``members`` first.
    """
    spark = members.sparkSession
    kept = documents.kept_papers(members.withColumn("_places", affiliation_countries(F.col("content"))), ["_places"])
    kept.select("meta_filename", "paper_id", "title", "full_text", "_authors", "_places").write.parquet(f"{output_root}/members")
    kept = spark.read.parquet(f"{output_root}/members")

    first = F.min(F.struct("meta_filename", "title", "full_text")).alias("first")
    kept.groupBy("paper_id").agg(first).select("paper_id", "first.title", "first.full_text", "first.meta_filename").write.parquet(f"{output_root}/papers")
    kept.select("paper_id", "_places", F.posexplode("_authors").alias("_pos", "_a")).select(
        "paper_id", (F.col("_pos") + 1).alias("author_pos"), documents.author_name(F.col("_a.first"), F.col("_a.last")).alias("author_name"),
        documents.clean_email(F.col("_a.email")).alias("author_email"), F.get("_places", F.col("_pos")).alias("affiliation_country"),
    ).distinct().write.parquet(f"{output_root}/authors")

    paper_countries(kept, spark.read.parquet(f"{output_root}/authors"), countries).write.parquet(f"{output_root}/paper_countries")
    return spark.read.parquet(f"{output_root}/paper_countries")
