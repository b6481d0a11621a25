"""Companies named in news articles: tagging, resolution, IPO dates and printed lines.

Two routes lead to company records per article. Dictionary tagging matches
article bodies against an alias table; stored responses of a tagging service
are decoded into the records they describe. Both are then enriched with the
IPO date from company profile documents and printed as one line per company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.markup import COMPANY_TYPE, article_body, company_descriptions
from landfall.operators.documents import strict_object
from landfall.operators.matching import match_phrases

COMPANY_COLUMNS = ["org_perm_id", "org_name", "ticker_symbol", "is_public"]
OUTPUT_COLUMNS = ["article_id", *COMPANY_COLUMNS, "ipo_date", "line"]

# ISO 8601 extended date, optionally with a time and a zone; the date part is kept.
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?$"
)


# ---------------------------------------------------------------- articles


def with_body(articles: DataFrame) -> DataFrame:
    return articles.withColumn("_b", article_body("xml"))


def article_bodies(articles: DataFrame) -> DataFrame:
    """(article_id, body) of every valid article."""
    return with_body(articles).filter(F.col("_b.reason").isNull()).select("article_id", F.col("_b.body").alias("body"))


def article_rejects(articles: DataFrame) -> DataFrame:
    """(article_id, reason) of articles without a valid body."""
    return with_body(articles).filter(F.col("_b.reason").isNotNull()).select(
        "article_id", F.col("_b.reason").alias("reason"))


def tag_companies(bodies: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (article_id, org_perm_id) whose alias tokens occur in the body."""
    found = match_phrases(bodies, "body", ["article_id"], aliases, "alias", ["org_perm_id"])
    return found.select("article_id", "org_perm_id").distinct()


def company_attributes(aliases: DataFrame) -> DataFrame:
    """One row per company: least name and ticker, public if any alias row says so."""
    return aliases.groupBy("org_perm_id").agg(
        F.min("org_name").alias("org_name"),
        F.min("ticker_symbol").alias("ticker_symbol"),
        F.bool_or("is_public").alias("is_public"),
    )


# ---------------------------------------------------------------- stored responses


def decoded_responses(responses: DataFrame, company_type: str = COMPANY_TYPE) -> DataFrame:
    """Distinct responses with their company descriptions and per-response status."""
    distinct = responses.dropDuplicates(["article_id", "rdf_xml"])
    return distinct.withColumn("_r", company_descriptions("rdf_xml", company_type))


def _missing_labels(d: Column) -> Column:
    def gone(c: Column) -> Column:
        return c.isNull() | (c == "")
    return F.concat_ws(", ", F.when(gone(d["org_name"]), F.lit("Name")),
                       F.when(gone(d["org_perm_id"]), F.lit("PermID")),
                       F.when(gone(d["ispublic_raw"]), F.lit("IsPublic")))


def response_companies(decoded: DataFrame) -> DataFrame:
    """One row per company description of a well-formed response.

    ``missing`` names the absent or empty required fields of the description and
    ``_accepted`` says whether every company of its response is complete (a
    response with an incomplete company is rejected whole).
    """
    complete = F.forall("_r.descriptions", lambda d: _missing_labels(d) == "")
    return decoded.filter(F.col("_r.well_formed")).select(
        "article_id", complete.alias("_accepted"), F.explode("_r.descriptions").alias("d")).select(
        "article_id", "_accepted", "d.*", _missing_labels(F.col("d")).alias("missing"))


def _accepted(companies: DataFrame) -> DataFrame:
    return companies.filter(F.col("_accepted")).drop("_accepted")


def accepted_of_decoded(decoded: DataFrame) -> DataFrame:
    """Article ids with at least one accepted response (possibly naming no company)."""
    ok = F.col("_r.well_formed") & F.forall("_r.descriptions", lambda d: _missing_labels(d) == "")
    return decoded.filter(ok).select("article_id").distinct()


def accepted_responses(responses: DataFrame, company_type: str = COMPANY_TYPE) -> DataFrame:
    return accepted_of_decoded(decoded_responses(responses, company_type))


def rows_of_decoded(decoded: DataFrame) -> DataFrame:
    """Company records of the accepted responses among decoded ones; duplicates kept."""
    comps = _accepted(response_companies(decoded))
    return comps.select(
        "article_id", "desc_pos", "org_perm_id", "org_name",
        F.when(F.col("ticker_raw") != "", F.col("ticker_raw")).alias("ticker_symbol"),
        (F.lower(F.col("ispublic_raw")) == "true").alias("is_public"))


def rdf_company_rows(responses: DataFrame, company_type: str = COMPANY_TYPE) -> DataFrame:
    """Company records of accepted responses; duplicates kept (a multiset)."""
    return rows_of_decoded(decoded_responses(responses, company_type))


def required_fields(responses: DataFrame, company_type: str = COMPANY_TYPE) -> DataFrame:
    """Company descriptions lacking a name, id or public flag, naming what is missing."""
    comps = response_companies(decoded_responses(responses, company_type))
    return comps.filter(F.col("missing") != "").select(
        "article_id", "desc_pos", "missing",
        F.concat(F.lit("Missing required elements: "), F.col("missing")).alias("message"))


def company_fields(responses: DataFrame, company_type: str = COMPANY_TYPE) -> DataFrame:
    comps = _accepted(response_companies(decoded_responses(responses, company_type)))
    return comps.select(
        "article_id", "desc_pos", "ispublic_raw",
        (F.lower(F.col("ispublic_raw")) == "true").alias("is_public"),
        "ticker_raw",
        F.when(F.col("ticker_raw") != "", F.col("ticker_raw")).alias("ticker_symbol"))


def response_rejects(responses: DataFrame, company_type: str = COMPANY_TYPE) -> DataFrame:
    """One row per distinct rejected response: malformed XML, or incomplete companies.

    ``response_sha1`` identifies the response text; the reason of an incomplete
    response lists each incomplete company by its position.
    """
    decoded = decoded_responses(responses, company_type)
    problems = F.filter(
        F.transform("_r.descriptions", lambda d: F.when(
            _missing_labels(d) != "",
            F.concat(F.lit("company "), d["desc_pos"].cast("string"), F.lit(": Missing required elements: "),
                     _missing_labels(d)))),
        lambda m: m.isNotNull())
    reason = F.when(~F.col("_r.well_formed"), F.lit("malformed")).when(
        F.size(problems) > 0, F.array_join(problems, "; "))
    return decoded.select("article_id", F.sha1("rdf_xml").alias("response_sha1"), reason.alias("reason")).filter(
        F.col("reason").isNotNull())


# ---------------------------------------------------------------- profiles and lines


def ipo_date_raw(profiles: DataFrame) -> DataFrame:
    """(org_perm_id, ipo_date_raw): the string value of hasIPODate, else null."""
    member = strict_object(F.col("profile"), "hasIPODate: variant")["hasIPODate"]
    raw = F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))
    return profiles.select("org_perm_id", raw.alias("ipo_date_raw"))


def normalize_ipo_date(raw: Column) -> Column:
    """The date part of an ISO timestamp as written (no zone shift); other text kept."""
    day = F.substring(raw, 1, 10)
    iso = raw.rlike(ISO_DATE_TIME) & F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    return F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string")).when(iso, day).otherwise(raw)


def profile_dates(profiles: DataFrame) -> DataFrame:
    raw = ipo_date_raw(profiles)
    return raw.select("org_perm_id", "ipo_date_raw", normalize_ipo_date(F.col("ipo_date_raw")).alias("ipo_date"))


def enrich_ipo_date(companies: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``ipo_date`` for public companies; private ones and missing profiles get null.

    Profiles are unique by id, so this left join keeps every company row once.
    """
    dates = profile_dates(profiles).select(F.col("org_perm_id").alias("_pid"), F.col("ipo_date").alias("_ipo"))
    joined = companies.join(dates, (F.col("org_perm_id") == F.col("_pid")) & F.col("is_public"), "left")
    return joined.withColumn("ipo_date", F.col("_ipo")).drop("_pid", "_ipo")


def company_line(df: DataFrame) -> Column:
    """id,'name',ticker,ipo_date with NULL for a missing or empty ticker or date."""
    def or_null(c: str) -> Column:
        return F.coalesce(F.when(F.col(c) != "", F.col(c)), F.lit("NULL"))
    return F.concat_ws(",", F.col("org_perm_id"), F.concat(F.lit("'"), F.col("org_name"), F.lit("'")),
                       or_null("ticker_symbol"), or_null("ipo_date"))


def with_line(df: DataFrame) -> DataFrame:
    return df.withColumn("line", company_line(df))


def rank_by_id_text(df: DataFrame) -> DataFrame:
    """1-based rank of each company within its article, ids compared as text."""
    w = Window.partitionBy("article_id").orderBy(F.col("org_perm_id").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def companies_from_articles(articles: DataFrame, aliases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Companies each valid article names, resolved and printed (one row per pair)."""
    found = tag_companies(article_bodies(articles), aliases)
    resolved = found.join(company_attributes(aliases), "org_perm_id")
    return with_line(enrich_ipo_date(resolved, profiles)).select(*OUTPUT_COLUMNS)


def companies_from_responses(responses: DataFrame, profiles: DataFrame,
                             company_type: str = COMPANY_TYPE) -> DataFrame:
    rows = rdf_company_rows(responses, company_type)
    return with_line(enrich_ipo_date(rows, profiles)).select(*OUTPUT_COLUMNS)


def tagging_agreement(bodies: DataFrame, dictionary: DataFrame, response_rows: DataFrame,
                      answered: DataFrame) -> DataFrame:
    """Per compared article, which route found each company: both, dictionary or response.

    Compared articles have a valid body and at least one accepted response
    (``answered``: article ids).
    """
    compared = bodies.select("article_id").join(answered, "article_id", "left_semi")
    d = dictionary.join(compared, "article_id", "left_semi").withColumn("_d", F.lit(True))
    r = response_rows.select("article_id", "org_perm_id").distinct().join(
        compared, "article_id", "left_semi").withColumn("_r", F.lit(True))
    both = d.join(r, ["article_id", "org_perm_id"], "full")
    return both.select(
        "article_id", "org_perm_id",
        F.when(F.col("_d") & F.col("_r"), F.lit("both")).when(F.col("_d"), F.lit("dictionary"))
        .otherwise(F.lit("response")).alias("found_by"))


def ticker_news_daily(articles: DataFrame, aliases: DataFrame, days: int = 30) -> DataFrame:
    """Articles per stock ticker and UTC day, with the ticker's articles of the ``days`` days before.

    ``articles`` is (article_id, xml, received_at). n_articles counts distinct articles, n_texts
    distinct bodies, so a text published again under another id counts once a day.
    """
    bodies = article_bodies(articles)
    named = (tag_companies(bodies, aliases).join(company_attributes(aliases).where("ticker_symbol <> ''").select("org_perm_id", "ticker_symbol"), "org_perm_id")
             .select("article_id", "ticker_symbol").distinct())
    # Texts are compared by their SHA-256 digests, so only those are dealt out.
    texts = bodies.select("article_id", F.sha2("body", 256).alias("text")).join(
        articles.select("article_id", F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())).alias("news_day")), "article_id")
    daily = named.join(texts, "article_id").groupBy("ticker_symbol", "news_day").agg(
        F.count_distinct("article_id").alias("n_articles"), F.count_distinct("text").alias("n_texts"))
    month = Window.partitionBy("ticker_symbol").orderBy(F.unix_date("news_day")).rangeBetween(-days, -1)
    return daily.withColumn("n_articles_before", F.coalesce(F.sum("n_articles").over(month), F.lit(0)))
