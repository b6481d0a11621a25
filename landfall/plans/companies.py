"""Companies jobs over article and tagging-response tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import entities, replies
from landfall.session import ensure_checkpoints, run_dir, use_utc
from landfall.sinks.text import write_company_lines, read_company_lines
from landfall.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def article_body(spark, base_dir):
    return entities.article_bodies(_t(spark, base_dir, "articles"))


def article_quarantine(spark, base_dir):
    """Articles without a valid body, with the reason (malformed, no_body, empty_body)."""
    return entities.article_rejects(_t(spark, base_dir, "articles"))


def response_quarantine(spark, base_dir):
    """Stored responses rejected whole: malformed XML or a company missing a required field."""
    return entities.response_rejects(_t(spark, base_dir, "tag_responses"))


def tag_companies(spark, base_dir):
    return entities.tag_companies(article_body(spark, base_dir), _t(spark, base_dir, "company_aliases"))


def rdf_company_rows(spark, base_dir):
    return entities.rdf_company_rows(_t(spark, base_dir, "tag_responses"))


def required_fields(spark, base_dir):
    return entities.required_fields(_t(spark, base_dir, "tag_responses"))


def company_fields(spark, base_dir):
    return entities.company_fields(_t(spark, base_dir, "tag_responses"))


def enrich_ipo_date(spark, base_dir):
    aliases = _t(spark, base_dir, "company_aliases")
    companies = aliases.groupBy("org_perm_id").agg(F.bool_or("is_public").alias("is_public"))
    raw = entities.ipo_date_raw(_t(spark, base_dir, "company_profiles")).select(
        F.col("org_perm_id").alias("_pid"), "ipo_date_raw")
    joined = companies.join(raw, (F.col("org_perm_id") == F.col("_pid")) & F.col("is_public"), "left")
    return joined.select("org_perm_id", "is_public", "ipo_date_raw")


def normalize_ipo_date(spark, base_dir):
    return entities.profile_dates(_t(spark, base_dir, "company_profiles"))


def company_line(spark, base_dir):
    aliases = _t(spark, base_dir, "company_aliases").select(*entities.COMPANY_COLUMNS).distinct()
    enriched = entities.enrich_ipo_date(aliases, _t(spark, base_dir, "company_profiles"))
    return entities.with_line(enriched).select(*entities.COMPANY_COLUMNS, "ipo_date", "line")


def companies_from_articles(spark, base_dir):
    """Companies of every article; writes rejected articles and each article's lines beside them."""
    return companies_job(spark, entities.article_rejects(_t(spark, base_dir, "articles")), entities.companies_from_articles(
        _t(spark, base_dir, "articles"), _t(spark, base_dir, "company_aliases"), _t(spark, base_dir, "company_profiles")))


def companies_from_responses(spark, base_dir):
    """Companies of stored responses; writes rejected responses and each article's lines beside them."""
    return companies_job(spark, entities.response_rejects(_t(spark, base_dir, "tag_responses")), entities.companies_from_responses(
        _t(spark, base_dir, "tag_responses"), _t(spark, base_dir, "company_profiles")))


def companies_job(spark: SparkSession, rejects: DataFrame, rows: DataFrame) -> DataFrame:
    """Write ``rejects``, ``companies`` and ``lines`` (per article, ordered); returns the companies."""
    root = run_dir(spark, "companies")
    rejects.write.parquet(f"{root}/rejects")
    rows.write.parquet(f"{root}/companies")
    rows = spark.read.parquet(f"{root}/companies")
    lines_per_article(rows).write.parquet(f"{root}/lines")
    return rows


def sort_companies(spark, base_dir):
    return entities.rank_by_id_text(companies_from_articles(spark, base_dir).select("article_id", "org_perm_id"))


def tagging_agreement(spark, base_dir):
    """Bodies and decoded responses each feed two branches; both are staged once."""
    ensure_checkpoints(spark)
    bodies = article_body(spark, base_dir).checkpoint(eager=True)
    decoded = entities.decoded_responses(_t(spark, base_dir, "tag_responses")).checkpoint(eager=True)
    dictionary = entities.tag_companies(bodies, _t(spark, base_dir, "company_aliases"))
    return entities.tagging_agreement(bodies, dictionary, entities.rows_of_decoded(decoded),
                                      entities.accepted_of_decoded(decoded))


def approx_top_companies(spark, base_dir, k: int = 20):
    """The k companies named in most articles (exact counts, a distributed top-k)."""
    counts = tag_companies(spark, base_dir).groupBy("org_perm_id").agg(F.count(F.lit(1)).alias("n_articles"))
    return counts.orderBy(F.col("n_articles").desc(), F.col("org_perm_id").asc()).limit(k)


def ticker_news_daily(spark, base_dir):
    """Daily news volume per ticker beside that of the month before."""
    use_utc(spark)
    return entities.ticker_news_daily(_t(spark, base_dir, "articles"), _t(spark, base_dir, "company_aliases"))


def remote_company_tagging(spark, base_dir):
    """The tagging service's reply for each article body, from the recorded replies."""
    return replies.tag_articles(article_body(spark, base_dir), replies.recorded(_t(spark, base_dir, "tagging_replies"), "article_id"),
                                run_dir(spark, "tagging_replies"))


def remote_profile_lookup(spark, base_dir):
    """The profile service's reply for each public company, from the recorded replies."""
    return replies.look_up_profiles(entities.company_attributes(_t(spark, base_dir, "company_aliases")),
                                    replies.recorded(_t(spark, base_dir, "profile_replies"), "org_perm_id"), run_dir(spark, "profile_replies"))


def company_lines_export(spark, base_dir):
    rows = companies_from_articles(spark, base_dir)
    folder = run_dir(spark, "company_lines")
    write_company_lines(rows, folder)
    return read_company_lines(spark, folder)


def lines_per_article(rows: DataFrame) -> DataFrame:
    """(article_id, lines): each article's company lines ordered by company id as text.

    The list of one article holds only the companies that article names.
    """
    return rows.groupBy("article_id").agg(
        F.sort_array(F.collect_list(F.struct("org_perm_id", "line"))).alias("_l")).select(
        "article_id", F.transform("_l", lambda x: x["line"]).alias("lines"))


def company_lines_job(spark: SparkSession, articles: DataFrame, aliases: DataFrame, profiles: DataFrame,
                      output_root: str) -> DataFrame:
    """Entry point over an article table: tag, resolve, print; returns lines per article.

    Writes ``rejects`` (articles without a valid body, with the reason),
    ``companies`` (one row per article and company) and ``lines`` (text files,
    many articles to a file, ordered by company id as text).
    """
    entities.article_rejects(articles).write.mode("overwrite").parquet(f"{output_root}/rejects")
    rows = entities.companies_from_articles(articles, aliases, profiles)
    rows.write.mode("overwrite").parquet(f"{output_root}/companies")
    rows = spark.read.parquet(f"{output_root}/companies")
    write_company_lines(rows, f"{output_root}/lines")
    return lines_per_article(rows)


def response_lines_job(spark: SparkSession, responses: DataFrame, profiles: DataFrame, output_root: str) -> DataFrame:
    """Companies from stored responses: writes rejected responses, rows and line files."""
    entities.response_rejects(responses).write.mode("overwrite").parquet(f"{output_root}/rejects")
    rows = entities.companies_from_responses(responses, profiles)
    rows.write.mode("overwrite").parquet(f"{output_root}/companies")
    rows = spark.read.parquet(f"{output_root}/companies")
    write_company_lines(rows, f"{output_root}/lines")
    return lines_per_article(rows)
