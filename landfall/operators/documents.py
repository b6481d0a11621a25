"""Research papers: nested JSON documents flattened into author rows.

A paper member holds one JSON object with ``paper_id``, ``metadata`` (title and
authors), ``body_text`` (sections), ``ref_entries``, ``back_matter`` and
``bib_entries``. Parsing is ``from_json`` with a declared schema (no inference);
the nested parts are kept as JSON text where a stage stores them whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.matching import drop_contained, match_phrases

PAPER_KEYS = ["paper_id", "metadata", "body_text", "ref_entries", "back_matter", "bib_entries"]
NESTED_PARTS = PAPER_KEYS[1:]

AUTHOR = T.StructType([
    T.StructField("first", T.StringType()),
    T.StructField("middle", T.ArrayType(T.StringType())),
    T.StructField("last", T.StringType()),
    T.StructField("suffix", T.StringType()),
    T.StructField("email", T.StringType()),
])

# Texts, numbers and nesting of any length; only standard JSON counts.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"} | {
    limit: str((1 << 31) - 1) for limit in ("maxStringLen", "maxNumLen", "maxNestingDepth")}

# The parts of a paper the author table needs; everything else stays JSON text.
PAPER_FIELDS = T.StructType([
    T.StructField("paper_id", T.StringType()),
    T.StructField("metadata", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("authors", T.ArrayType(AUTHOR)),
    ])),
    T.StructField("body_text", T.ArrayType(T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("section", T.StringType()),
    ]))),
])


def is_json_member(member_col: str = "member") -> Column:
    return F.lower(F.col(member_col)).endswith(".json")


def base_id(member_col: str = "member") -> Column:
    """Member base name (after the last '/') up to its first '.'."""
    return F.substring_index(F.substring_index(F.col(member_col), "/", -1), ".", 1)


def strict_object(text: Column, fields: str | T.StructType) -> Column:
    """``fields`` of a text that is exactly one JSON object of any length, else null.

    The text is read as the only element of an array, so anything after the object makes
    it invalid.
    """
    schema = f"array<struct<{fields}>>" if isinstance(fields, str) else T.ArrayType(fields)
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, STRICT_JSON)
    return F.when(F.size(found) == 1, found[0])


def parse_members(members: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``_parts``, ``_keys`` and ``_doc``, all null unless the text is a JSON object.

    ``_parts`` holds the six top-level values as text (strings without quotes), ``_keys`` which
    of them are there, nulls included, and ``_doc`` the fields of the author table. A part nested
    more than 1,000 levels deep can't be held as text and counts as missing.
    """
    text = F.col(content_col)
    parts = members.withColumn("_parts", strict_object(text, ", ".join(f"{k}: string" for k in PAPER_KEYS)))
    # A null part is either missing or a JSON null; only then are the keys themselves read.
    whole = F.forall(F.array(*(F.col(f"_parts.{k}") for k in PAPER_KEYS)), lambda part: part.isNotNull())
    held = F.filter(F.array(*(F.when(F.col(f"_parts.{k}").isNotNull(), F.lit(k)) for k in PAPER_KEYS)), lambda k: k.isNotNull())
    found = F.coalesce(F.map_keys(F.from_json(text, "map<string,string>", STRICT_JSON)), held)
    keys = F.when(whole, F.array(*map(F.lit, PAPER_KEYS))).when(F.col("_parts").isNotNull(), found)
    return parts.withColumn("_keys", keys).withColumn("_doc", strict_object(text, PAPER_FIELDS)).withColumn("_text", text)


def plain_value(key: str) -> Column:
    """A top-level value of ``parse_members`` as variant, if it is no list or object."""
    nested = F.col(f"_parts.{key}").rlike(r"^[\[{]")
    return F.when(F.coalesce(nested, F.lit(False)), F.lit(None)).otherwise(strict_object(F.col("_text"), f"{key}: variant")[key])


def nested_parts() -> list[Column]:
    """Each nested part as JSON text that parses back to the same value."""
    return [F.coalesce(F.to_json(plain_value(k)), F.col(f"_parts.{k}")).alias(k) for k in NESTED_PARTS]


def json_objects(members: DataFrame) -> DataFrame:
    return parse_members(members).filter(F.col("_parts").isNotNull())


def missing_keys() -> Column:
    return F.array_except(F.array(*map(F.lit, PAPER_KEYS)), F.col("_keys"))


def flatten_json(members: DataFrame) -> DataFrame:
    """Paper id and the five nested parts as JSON text; needs all six keys."""
    ok = json_objects(members).filter(F.size(missing_keys()) == 0)
    return ok.select(
        "archive", "member",
        F.col("_doc.paper_id").alias("paper_id"),
        *nested_parts(),
    )


def member_rejects(members: DataFrame) -> DataFrame:
    """Members that are not JSON objects, or lack required keys, with the reason."""
    parsed = parse_members(members)
    return parsed.select(
        "archive", "member",
        F.when(F.col("_parts").isNull(), F.lit("unparseable"))
        .when(F.size(missing_keys()) > 0, F.concat(F.lit("missing keys: "), F.array_join(missing_keys(), ", ")))
        .alias("reason"),
    ).filter(F.col("reason").isNotNull())


def member_quarantine(members: DataFrame) -> DataFrame:
    """Members that give no author rows, with the first reason that applies.

    Reasons: not_json, missing_key (``missing_keys`` lists them), name_mismatch, no_authors, null_section.
    """
    lacking = F.array_join(missing_keys(), ", ")
    reason = (F.when(F.col("_parts").isNull(), "not_json")
              .when(lacking != "", "missing_key")
              .when(~base_id().eqNullSafe(F.col("_doc.paper_id")), "name_mismatch")
              .when(F.coalesce(F.size("_doc.metadata.authors"), F.lit(0)) <= 0, "no_authors")
              .when(full_text_columns()["has_null_section"], "null_section"))
    return parse_members(members).select(
        "archive", "member", F.col("_doc.paper_id").alias("paper_id"), reason.alias("reason"),
        F.when(reason == "missing_key", lacking).alias("missing_keys")).filter(F.col("reason").isNotNull())


def paper_title(members: DataFrame) -> DataFrame:
    return json_objects(members).select(
        "archive", "member", F.col("_doc.paper_id").alias("paper_id"), F.col("_doc.metadata.title").alias("title"))


def full_text_columns(body_col: str = "_doc.body_text") -> dict[str, Column]:
    body = F.col(body_col)
    has_null = F.coalesce(F.exists(body, lambda s: s["text"].isNull()), F.lit(False))
    return {
        "n_sections": F.coalesce(F.when(body.isNotNull(), F.size(body)), F.lit(0)).cast("int"),
        "has_null_section": has_null,
        "full_text": F.when(has_null, F.lit(None).cast("string")).otherwise(
            F.coalesce(F.array_join(F.transform(body, lambda s: s["text"]), " "), F.lit(""))),
    }


def full_text(members: DataFrame) -> DataFrame:
    cols = full_text_columns()
    return json_objects(members).select(
        "archive", "member", F.col("_doc.paper_id").alias("paper_id"),
        *[c.alias(n) for n, c in cols.items()])


def id_matches_filename(members: DataFrame) -> DataFrame:
    is_string = F.schema_of_variant(plain_value("paper_id")) == "STRING"
    paper_id = F.col("_doc.paper_id")
    return json_objects(members).filter(is_string).select(
        "archive", "member", paper_id.alias("paper_id"), base_id().alias("base_id"), (base_id() == paper_id).alias("matches"))


def explode_authors(members: DataFrame) -> DataFrame:
    """One row per author of each paper member, in list order, raw name parts."""
    objs = json_objects(members)
    return objs.select(
        "archive", "member", F.col("_doc.paper_id").alias("paper_id"),
        F.posexplode(F.col("_doc.metadata.authors")).alias("_pos", "_a"),
    ).select(
        "archive", "member", "paper_id",
        (F.col("_pos") + 1).cast("int").alias("author_pos"),
        F.col("_a.first").alias("first"),
        F.coalesce(F.col("_a.middle"), F.array().cast("array<string>")).alias("middle"),
        F.col("_a.last").alias("last"),
        F.col("_a.suffix").alias("suffix"),
        F.col("_a.email").alias("email"),
    )


def author_name(first: Column, last: Column) -> Column:
    """First and last joined by one space; a null part is left out, both null gives ''."""
    return F.concat_ws(" ", first, last)


def clean_email(email: Column) -> Column:
    return F.when(email != "", email)


def author_fields(authors: DataFrame) -> DataFrame:
    return authors.select("archive", "member", "author_pos",
                          author_name(F.col("first"), F.col("last")).alias("author_name"),
                          clean_email(F.col("email")).alias("author_email"))


def kept_papers(members: DataFrame, lineage: list[str] = ()) -> DataFrame:
    """One row per kept paper member: title, full text and the list of authors (``_authors``).

    Kept members are JSON objects with all six keys whose base name equals paper_id, with
    authors and without a null section text.
    """
    objs = json_objects(members).filter((F.size(missing_keys()) == 0) & (base_id() == F.col("_doc.paper_id")))
    ft = full_text_columns()
    return objs.select(
        *lineage,
        F.concat_ws(":", "archive", "member").alias("meta_filename"),
        F.col("_doc.paper_id").alias("paper_id"),
        F.col("_doc.metadata.title").alias("title"),
        ft["full_text"].alias("full_text"),
        ft["has_null_section"].alias("_null_section"),
        F.col("_doc.metadata.authors").alias("_authors"),
    ).filter(~F.col("_null_section") & (F.coalesce(F.size("_authors"), F.lit(0)) > 0))


def papers_authors(members: DataFrame, lineage: list[str] = ()) -> DataFrame:
    """Transform stage: one row per author of each kept paper member.

    Kept members are JSON objects with all six keys whose base name equals
    paper_id. Papers without authors or with a null section text give no rows
    (see ``paper_quarantine``). ``meta_filename`` is ``archive:member``.
    """
    lineage = list(lineage)
    papers = kept_papers(members, lineage)
    return papers.select(
        "paper_id", "title", "full_text", "meta_filename", *lineage,
        F.posexplode("_authors").alias("_pos", "_a"),
    ).select(
        "paper_id",
        (F.col("_pos") + 1).cast("int").alias("author_pos"),
        author_name(F.col("_a.first"), F.col("_a.last")).alias("author_name"),
        clean_email(F.col("_a.email")).alias("author_email"),
        "title",
        "full_text",
        *lineage,
        "meta_filename",
    )


def paper_quarantine(members: DataFrame) -> DataFrame:
    """Kept-name papers that the author table leaves out, with the reason."""
    objs = json_objects(members).filter(F.size(missing_keys()) == 0).filter(base_id() == F.col("_doc.paper_id"))
    ft = full_text_columns()
    return objs.select(
        F.concat_ws(":", "archive", "member").alias("meta_filename"),
        F.when(F.coalesce(F.size("_doc.metadata.authors"), F.lit(0)) <= 0, F.lit("no_authors"))
        .when(ft["has_null_section"], F.lit("null_section_text")).alias("reason"),
    ).filter(F.col("reason").isNotNull())


def name_mismatches(members: DataFrame) -> DataFrame:
    """Members skipped because their base name differs from paper_id."""
    objs = json_objects(members).filter(F.size(missing_keys()) == 0)
    return objs.filter(~base_id().eqNullSafe(F.col("_doc.paper_id"))).select(
        "archive", "member", F.col("_doc.paper_id").alias("paper_id"), base_id().alias("base_id"))


def email_count(authors: DataFrame) -> DataFrame:
    return authors.agg(F.count(F.lit(1)).alias("n_author_rows"), F.count("author_email").alias("n_with_email"))


def emails_per_paper(authors: DataFrame) -> DataFrame:
    """Non-null emails per paper member in author order, duplicates kept.

    The list of one paper's authors is bounded by that paper's author count.
    """
    return (
        authors.filter(F.col("author_email").isNotNull())
        .groupBy("meta_filename")
        .agg(F.first("paper_id").alias("paper_id"),
             F.sort_array(F.collect_list(F.struct("author_pos", "author_email"))).alias("_e"))
        .select("meta_filename", "paper_id", F.transform("_e", lambda e: e["author_email"]).alias("emails"),
                F.size("_e").cast("int").alias("n_emails"))
    )


# ---------------------------------------------------------------- countries


def email_countries(authors: DataFrame, countries: DataFrame) -> DataFrame:
    """Country of each author row from the last label of its email domain."""
    email = F.col("author_email")
    after_at = F.substring_index(email, "@", -1)
    domain = F.when(email.contains("@"), F.lower(F.regexp_replace(after_at, r"(?U)^\s+|\s+$", "")))
    rows = authors.filter(email.isNotNull()).select(
        "meta_filename", "author_pos", "paper_id", domain.alias("email_domain"))
    tlds = countries.select(F.lower("tld").alias("_tld"), "country_code")
    return rows.join(tlds, F.substring_index(F.col("email_domain"), ".", -1) == F.col("_tld"), "left").select(
        "meta_filename", "author_pos", "paper_id", "email_domain", "country_code")


def country_aliases(countries: DataFrame) -> DataFrame:
    return countries.select("country_code", F.explode("aliases").alias("alias"))


def title_countries(papers: DataFrame, countries: DataFrame) -> DataFrame:
    """Countries named in each paper's title, else in its full text.

    ``papers`` has one row per paper member (meta_filename, paper_id, title,
    full_text). A match wholly inside a longer match is ignored.
    """
    places = F.array(*[F.struct(F.lit(c).alias("matched_in"), F.col(c).alias("_text")) for c in ("title", "full_text")])
    texts = papers.select("meta_filename", "paper_id", F.inline(places))
    keys = ["meta_filename", "paper_id", "matched_in"]
    found = drop_contained(match_phrases(texts, "_text", keys, country_aliases(countries), "alias",
                                         ["country_code"]), keys)
    per_place = found.select(*keys, "country_code").distinct()
    # Per paper (a handful of countries): keep title matches, or text matches when
    # the title has none.
    has_title = F.max((F.col("matched_in") == "title").cast("int")).over(Window.partitionBy("meta_filename"))
    return (
        per_place.withColumn("_has_title", has_title)
        .filter((F.col("matched_in") == "title") | (F.col("_has_title") == 0))
        .select("meta_filename", "paper_id", "country_code", "matched_in")
    )


def research_by_country(by_email: DataFrame, by_mention: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct papers per country by author email and by mention."""
    e = by_email.filter(F.col("country_code").isNotNull()).groupBy("country_code").agg(
        F.count_distinct("paper_id").alias("n_papers_by_email"))
    m = by_mention.groupBy("country_code").agg(F.count_distinct("paper_id").alias("n_papers_by_mention"))
    both = e.join(m, "country_code", "full")
    return both.join(countries.select("country_code", "country_name"), "country_code", "left").select(
        "country_code", "country_name",
        F.coalesce("n_papers_by_email", F.lit(0)).cast("bigint").alias("n_papers_by_email"),
        F.coalesce("n_papers_by_mention", F.lit(0)).cast("bigint").alias("n_papers_by_mention"))


def country_collaboration(by_email: DataFrame) -> DataFrame:
    """Papers with authors from both, for every pair of countries in ``by_email`` (paper_id, country_code).

    n_papers have both countries, n_papers_either at least one, and overlap is their ratio. A
    paper counts once however often it came. Each paper gives one small set of countries, and
    its pairs come from that set.
    """
    papers = by_email.where("country_code is not null").groupBy("paper_id").agg(F.array_sort(F.collect_set("country_code")).alias("held"))
    single = papers.select(F.explode("held").alias("country")).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(F.transform("held", lambda a: F.transform(F.filter("held", lambda b: b > a), lambda b: F.struct(a.alias("country_a"), b.alias("country_b")))))
    both = papers.select(F.explode(pairs).alias("pair")).groupBy("pair.country_a", "pair.country_b").agg(F.count(F.lit(1)).alias("n_papers"))
    either = F.col("n_a") + F.col("n_b") - F.col("n_papers")
    return (both.join(single.select(F.col("country").alias("country_a"), F.col("n").alias("n_a")), "country_a")
            .join(single.select(F.col("country").alias("country_b"), F.col("n").alias("n_b")), "country_b")
            .select("country_a", "country_b", "n_papers", either.alias("n_papers_either"), (F.col("n_papers") / either).alias("overlap")))
