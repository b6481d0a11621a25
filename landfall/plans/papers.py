"""Papers jobs: paper members from delivery archives or already-unpacked files."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import documents, research
from landfall.plans.feed_archives import raise_on_rejects
from landfall.session import ensure_checkpoints, run_dir
from landfall.sinks.tables import replace_table
from landfall.sources.archives import scan_paper_archives
from landfall.sources.large_archives import read_members
from landfall.sources.lineage import ms_instant
from landfall.sources.tables import read_table

log = logging.getLogger(__name__)

AUTHOR_COLUMNS = ["paper_id", "author_pos", "author_name", "author_email", "title", "full_text"]
SERVED_COLUMNS = [*AUTHOR_COLUMNS, "meta_sha1_hash", "meta_filename", "meta_ingested_at"]


def paper_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """``paper_files`` with repeated (archive, member, content) rows counted once."""
    files = read_table(spark, base_dir, "paper_files").dropDuplicates(["archive", "member", "content"])
    return files.filter(documents.is_json_member())


def countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "country_codes")


def authors_of_files(spark, base_dir) -> DataFrame:
    return documents.papers_authors(paper_members(spark, base_dir))


# ---------------------------------------------------------------- unpacked members


def paper_member_quarantine(spark, base_dir):
    """Unpacked paper members that give no author rows, each with its reason."""
    return documents.member_quarantine(paper_members(spark, base_dir))


def flatten_json(spark, base_dir):
    """Parts of every complete paper; members that are not, are set aside with a reason."""
    members = paper_members(spark, base_dir)
    documents.member_rejects(members).write.parquet(run_dir(spark, "flatten_json_rejects"))
    return documents.flatten_json(members)


def paper_title(spark, base_dir):
    return documents.paper_title(paper_members(spark, base_dir))


def full_text(spark, base_dir):
    return documents.full_text(paper_members(spark, base_dir))


def id_matches_filename(spark, base_dir):
    return documents.id_matches_filename(paper_members(spark, base_dir))


def explode_authors(spark, base_dir):
    return documents.explode_authors(paper_members(spark, base_dir))


def author_fields(spark, base_dir):
    return documents.author_fields(documents.explode_authors(paper_members(spark, base_dir)))


def papers_authors(spark, base_dir):
    """The author table, written beside the members that were set aside or skipped."""
    root = run_dir(spark, "papers_authors")
    paper_member_quarantine(spark, base_dir).write.parquet(f"{root}/quarantine")
    authors_of_files(spark, base_dir).select(*AUTHOR_COLUMNS, "meta_filename").write.parquet(f"{root}/authors")
    return spark.read.parquet(f"{root}/authors")


def email_count(spark, base_dir):
    return documents.email_count(authors_of_files(spark, base_dir))


def emails_per_paper(spark, base_dir):
    return documents.emails_per_paper(authors_of_files(spark, base_dir))


def email_countries(spark, base_dir):
    return documents.email_countries(authors_of_files(spark, base_dir), countries(spark, base_dir))


def kept_papers(spark, base_dir) -> DataFrame:
    """One row per kept paper member: the author table's paper-level columns."""
    return documents.kept_papers(paper_members(spark, base_dir)).select("meta_filename", "paper_id", "title", "full_text")


def title_countries(spark, base_dir):
    return documents.title_countries(kept_papers(spark, base_dir), countries(spark, base_dir))


def research_by_country(spark, base_dir):
    """Both counts start from one author table, staged once in the shared folder."""
    c = countries(spark, base_dir)
    ensure_checkpoints(spark)
    authors = authors_of_files(spark, base_dir).checkpoint(eager=True)
    kept = authors.filter(F.col("author_pos") == 1).select("meta_filename", "paper_id", "title", "full_text")
    return documents.research_by_country(documents.email_countries(authors, c), documents.title_countries(kept, c), c)


def country_collaboration(spark, base_dir):
    """Pairs of countries whose authors write papers together."""
    return documents.country_collaboration(email_countries(spark, base_dir))


def research_store(spark, base_dir):
    """Linked tables of papers, authors and countries; returns what ties papers to countries."""
    return research.load_research_store(paper_members(spark, base_dir), countries(spark, base_dir), run_dir(spark, "research_store"))


# ---------------------------------------------------------------- archives


def judge_archives(scan: DataFrame) -> DataFrame:
    """Apply the papers' rules to scanned archives (a stored table, as it is read twice).

    Rows of kind ``status``, one per archive: ``scan_status`` says whether all its JSON members
    are JSON objects, ``parse_status`` whether they also have all keys and one is named after
    its paper. Rows of kind ``member``: the members of archives whose ``scan_status`` is ok.
    """
    members = documents.parse_members(scan.where("member is not null")).select(
        *scan.columns, F.col("_parts").isNotNull().alias("is_object"), F.col("_doc.paper_id").alias("json_paper_id"),
        documents.missing_keys().alias("missing_keys"), F.coalesce(documents.base_id() == F.col("_doc.paper_id"), F.lit(False)).alias("name_matches"))
    found = members.groupBy("path").agg(
        F.bool_and("is_object").alias("objects"), F.bool_and(F.size("missing_keys") == 0).alias("whole"), F.bool_or("name_matches").alias("named"))
    archives = scan.where("status is not null").select("path", "status").join(found, "path", "left").withColumn(
        "scan_status", F.when(F.col("status") != "ok", F.col("status")).when(~F.col("objects"), "malformed_member").otherwise("ok")).withColumn(
        "parse_status", F.when(F.col("scan_status") != "ok", F.col("scan_status")).when(~F.col("whole"), "missing_keys")
        .when(~F.col("named"), "no_matching_member").otherwise("ok")).select("path", "scan_status", "parse_status")
    kept = members.drop("status").join(archives.where("scan_status = 'ok'"), "path").withColumn("kind", F.lit("member"))
    return kept.unionByName(archives.withColumn("kind", F.lit("status")), allowMissingColumns=True)


def paper_files_of_archives(archives: DataFrame) -> DataFrame:
    """JSON members of archives that pass the scan rules, with the archive statuses; the unpacked members are stored once."""
    spark = archives.sparkSession
    folder = run_dir(spark, "paper_members")
    scan_paper_archives(archives).write.parquet(folder)
    return judge_archives(spark.read.parquet(folder))


def zip_json_scan(archives: DataFrame) -> DataFrame:
    members = documents.parse_members(paper_files_of_archives(archives).filter(F.col("kind") == "member"))
    authors, sections = F.col("_doc.metadata.authors"), F.col("_doc.body_text")
    return members.select(
        "path", "member", F.col("_doc.paper_id").alias("paper_id"), F.col("_doc.metadata.title").alias("title"),
        F.when(authors.isNotNull(), F.size(authors)).cast("int").alias("n_authors"),
        F.when(sections.isNotNull(), F.size(sections)).cast("int").alias("n_sections"), "member_bytes")


def papers_parse(archives: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Extract stage: kept members of accepted archives, nested parts as JSON text, lineage."""
    members = paper_files_of_archives(archives).filter(
        (F.col("kind") == "member") & (F.col("parse_status") == "ok") & F.col("name_matches"))
    return documents.parse_members(members).select(
        F.col("json_paper_id").alias("paper_id"),
        *documents.nested_parts(),
        "meta_sha1_hash",
        F.concat_ws(":", "path", "member").alias("meta_filename"),
        F.lit(ms_instant(ingested_at)).cast("timestamp").alias("meta_ingested_at"),
    )


def accepted_members(scan: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Members of the archives that pass the parse rules, with lineage."""
    return scan.filter((F.col("kind") == "member") & (F.col("parse_status") == "ok")).select(
        F.col("path").alias("archive"), "member", "content", "meta_sha1_hash",
        F.lit(ms_instant(ingested_at)).cast("timestamp").alias("meta_ingested_at"))


def ingest_papers(spark: SparkSession, archives: DataFrame, output_root: str,
                  ingested_at: dt.datetime | None = None, served_table: str = "cord19__transformed",
                  on_error: str = "quarantine") -> str:
    """Whole papers job: unpack, keep matching members, flatten to authors, load.

    Writes ``rejects`` (archives with reason), ``skipped`` (name mismatches),
    ``quarantine`` (papers without authors or with a null section text),
    ``parsed`` and ``authors`` under ``output_root``, then replaces the served
    table unless the author table is empty. Returns the served table's name.
    With ``on_error="fail"`` a rejected archive or quarantined paper stops the
    job once the rejects are written.
    """
    at = ms_instant(ingested_at)
    scanned = paper_files_of_archives(archives)
    scanned.write.mode("overwrite").parquet(f"{output_root}/scan")
    scan = spark.read.parquet(f"{output_root}/scan")
    scan.filter((F.col("kind") == "status") & (F.col("parse_status") != "ok")).select(
        "path", F.col("parse_status").alias("reason")).write.mode("overwrite").parquet(f"{output_root}/rejects")

    members = accepted_members(scan, at)
    documents.name_mismatches(members).write.mode("overwrite").parquet(f"{output_root}/skipped")
    documents.paper_quarantine(members).write.mode("overwrite").parquet(f"{output_root}/quarantine")
    if on_error == "fail":
        raise_on_rejects(spark.read.parquet(f"{output_root}/rejects"), "archives")
        raise_on_rejects(spark.read.parquet(f"{output_root}/quarantine"), "papers")
    kept = documents.json_objects(members).filter(documents.base_id() == F.col("_doc.paper_id"))
    kept.select(
        F.col("_doc.paper_id").alias("paper_id"),
        *documents.nested_parts(),
        "meta_sha1_hash", F.concat_ws(":", "archive", "member").alias("meta_filename"), "meta_ingested_at",
    ).write.mode("overwrite").parquet(f"{output_root}/parsed")

    authors = documents.papers_authors(members, lineage=["meta_sha1_hash", "meta_ingested_at"]).select(
        *SERVED_COLUMNS)
    authors.write.mode("overwrite").parquet(f"{output_root}/authors")
    authors = spark.read.parquet(f"{output_root}/authors")
    counts = documents.email_count(authors).collect()[0]
    log.info("author rows %s, with email %s", counts["n_author_rows"], counts["n_with_email"])
    documents.emails_per_paper(authors).write.mode("overwrite").parquet(f"{output_root}/emails_per_paper")
    replace_table(spark, authors, served_table, f"{output_root}/served_authors", skip_empty=True)
    return served_table


def bulk_ingest(files: DataFrame, output_root: str, archive: str = "path", member: str = "member") -> DataFrame:
    """Author table of very large paper deliveries; ``files`` holds their paths.

    Bad members are set aside alone, unlike in ``ingest_papers``. Writes ``members``,
    ``unreadable`` (archives and members that give no text), ``quarantine`` (all other members
    without author rows, name mismatches included, with the reason) and ``authors`` under
    ``output_root``; returns the authors. ``archive`` and ``member`` are SQL expressions of
    each member's origin, where it isn't the file and the name inside it.
    """
    spark = files.sparkSession
    read_members(files).select(
        F.expr(archive).alias("archive"), F.expr(member).alias("member"), "content", "problem").write.mode("overwrite").parquet(f"{output_root}/members")
    members = spark.read.parquet(f"{output_root}/members")
    members.where("problem is not null").drop("content").write.mode("overwrite").parquet(f"{output_root}/unreadable")
    texts = members.where("problem is null").drop("problem")
    documents.member_quarantine(texts).write.mode("overwrite").parquet(f"{output_root}/quarantine")
    documents.papers_authors(texts).select(*AUTHOR_COLUMNS, "meta_filename").write.mode("overwrite").parquet(f"{output_root}/authors")
    return spark.read.parquet(f"{output_root}/authors")


def paper_archives(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "paper_archives")


def paper_archive_validation(archives: DataFrame) -> DataFrame:
    """Per paper delivery file: whether it can be read (scan rules) and loaded (parse rules)."""
    status = paper_files_of_archives(archives).filter(F.col("kind") == "status")
    return status.select("path", "scan_status", "parse_status")


def paper_archive_validation_query(spark, base_dir):
    return paper_archive_validation(paper_archives(spark, base_dir))


def zip_json_scan_query(spark, base_dir):
    return zip_json_scan(paper_archives(spark, base_dir))


def papers_parse_query(spark, base_dir):
    folder = run_dir(spark, "papers_parsed")
    papers_parse(paper_archives(spark, base_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def papers_ingest(spark, base_dir):
    name = ingest_papers(spark, paper_archives(spark, base_dir), run_dir(spark, "papers_ingest"))
    return spark.table(name)


def load_paper_files(spark: SparkSession, paths: list[str], output_root: str,
                     ingested_at: dt.datetime | None = None, served_table: str = "cord19__transformed",
                     on_error: str = "quarantine") -> str:
    """Entry point: ingest every paper archive under ``paths``; returns the served table name."""
    from landfall.sources.archives import read_archive_files

    return ingest_papers(spark, read_archive_files(spark, paths, glob="*"), output_root, ingested_at, served_table,
                         on_error)
