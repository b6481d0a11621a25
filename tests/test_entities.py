"""Article bodies, tagging responses, IPO dates and company lines (made-up documents)."""

from __future__ import annotations

import pytest

from landfall.operators import entities

RDF = ('<?xml version="1.0"?><rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" '
       'xmlns:c="http://tags.example.net/pred/">{}</rdf:RDF>')
CO = '<rdf:type rdf:resource="http://tags.example.net/type/er/Company"/>'


def desc(*parts):
    return "<rdf:Description>" + "".join(parts) + "</rdf:Description>"


ARTICLES = [
    (1, "<Document><Title>t</Title><Body>  Acme Corp.Beta &amp; Sons rose; ACME fell  </Body></Document>"),
    (2, "<Document><Title>t</Title></Document>"),
    (3, "<Document><Body></Body></Document>"),
    (4, "<Document><Body>   </Body></Document>"),
    (5, "<Document><Body>Lead <b>bold</b> tail Beta</Body><Body>Acme Corp</Body></Document>"),
    (6, "<Document><Body><![CDATA[Gamma's <raw> text]]></Body></Document>"),
    (7, "<Document><Meta><Body>Acme Corp</Body></Meta></Document>"),
    (8, "<Document><Body>Acme Corp</Body>"),
    (9, "<Document><Body>Acme Corp</Body></Document> junk"),
    (10, '<?xml version="1.0" encoding="UTF-8"?><Document><Body>Émile Ltd</Body></Document><!-- end -->'),
]

ALIASES = [
    ("Acme Corp", "10", "ACME CORP", "ACM", True),
    ("ACME", "10", "ACME CORP", "ACM", True),
    ("Beta & Sons", "9", "Beta & Sons", None, False),
    ("Gamma", "8", "Gamma's, Inc", "", True),
    ("émile ltd", "11", "Émile Ltd", "EML", True),
]

PROFILES = [
    ("10", '{"hasIPODate": "1980-12-12T23:00:00-05:00"}'),
    ("8", '{"hasIPODate": "TBD"}'),
    ("9", '{"hasIPODate": "1999-01-01"}'),
    ("11", '{"hasIPODate": 1999}'),
]


@pytest.fixture(scope="module")
def frames(spark):
    articles = spark.createDataFrame(ARTICLES, "article_id bigint, xml string")
    aliases = spark.createDataFrame(ALIASES, "alias string, org_perm_id string, org_name string, "
                                             "ticker_symbol string, is_public boolean")
    profiles = spark.createDataFrame(PROFILES, "org_perm_id string, profile string")
    return articles, aliases, profiles


def test_bodies_and_rejects(frames):
    articles, _, _ = frames
    bodies = {r["article_id"]: r["body"] for r in entities.article_bodies(articles).collect()}
    assert bodies == {1: "Acme Corp.Beta & Sons rose; ACME fell", 4: "", 5: "Lead", 6: "Gamma's <raw> text",
                      10: "Émile Ltd"}
    rejects = {r["article_id"]: r["reason"] for r in entities.article_rejects(articles).collect()}
    assert rejects == {2: "no_body", 3: "empty_body", 7: "no_body", 8: "malformed", 9: "malformed"}


def test_tagging_and_lines(frames):
    articles, aliases, profiles = frames
    rows = {(r["article_id"], r["org_perm_id"]): r["line"]
            for r in entities.companies_from_articles(articles, aliases, profiles).collect()}
    assert rows == {
        (1, "10"): "10,'ACME CORP',ACM,1980-12-12",
        (1, "9"): "9,'Beta & Sons',NULL,NULL",
        (6, "8"): "8,'Gamma's, Inc',NULL,TBD",
        (10, "11"): "11,'Émile Ltd',EML,NULL",
    }
    ranked = entities.rank_by_id_text(
        entities.companies_from_articles(articles, aliases, profiles).filter("article_id = 1"))
    assert [r["org_perm_id"] for r in ranked.orderBy("rank").collect()] == ["10", "9"]


def test_normalize_ipo_date(spark):
    cases = ["1980-12-12T23:00:00-05:00", "1964-11-11T05:00:00.000Z", "2003-12-15", "TBD", "31/12/1999",
             "1999", "", None, "2023-02-30T00:00:00Z", "2024-01-01T10:00"]
    df = spark.createDataFrame([(c,) for c in cases], "raw string")
    got = [r["d"] for r in df.select(entities.normalize_ipo_date(df["raw"]).alias("d")).collect()]
    assert got == ["1980-12-12", "1964-11-11", "2003-12-15", "TBD", "31/12/1999", "1999", None, None,
                   "2023-02-30T00:00:00Z", "2024-01-01"]


def test_responses(spark):
    ok = RDF.format(
        desc(CO, "<c:name>Acme &amp; Co</c:name><c:permid>10</c:permid><c:ispublic>TRUE</c:ispublic>"
                 "<c:ticker>ACM</c:ticker>")
        + desc('<rdf:type rdf:resource="http://tags.example.net/type/em/Topic"/>', "<c:name>Topic</c:name>")
        + desc(CO, "<c:ispublic> true</c:ispublic><c:permid>9</c:permid><c:name>Nine</c:name><c:ticker></c:ticker>"))
    missing = RDF.format(desc(CO, "<c:name>X</c:name><c:permid>1</c:permid>"))
    responses = spark.createDataFrame(
        [(1, ok), (1, ok), (2, missing), (3, "<rdf:RDF>"), (4, RDF.format(""))], "article_id bigint, rdf_xml string")
    rows = sorted(tuple(r) for r in entities.rdf_company_rows(responses).collect())
    assert rows == [(1, 1, "10", "Acme & Co", "ACM", True), (1, 2, "9", "Nine", None, False)]
    req = [tuple(r) for r in entities.required_fields(responses).collect()]
    assert req == [(2, 1, "IsPublic", "Missing required elements: IsPublic")]
    fields = sorted(tuple(r) for r in entities.company_fields(responses).collect())
    assert fields == [(1, 1, "TRUE", True, "ACM", "ACM"), (1, 2, " true", False, "", None)]
    assert sorted(r["article_id"] for r in entities.accepted_responses(responses).collect()) == [1, 4]


def test_response_rejects(spark):
    missing = RDF.format(desc(CO, "<c:name>X</c:name><c:permid>1</c:permid>") + desc(CO, "<c:permid>2</c:permid>"))
    responses = spark.createDataFrame([(2, missing), (2, missing), (3, "<rdf:RDF>"), (4, RDF.format(""))],
                                      "article_id bigint, rdf_xml string")
    got = sorted((r["article_id"], r["reason"]) for r in entities.response_rejects(responses).collect())
    assert got == [(2, "company 1: Missing required elements: IsPublic; "
                       "company 2: Missing required elements: Name, IsPublic"), (3, "malformed")]


def test_paper_archive_statuses(spark):
    import io
    import json
    import zipfile

    from landfall.plans import papers

    def z(members):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            for k, v in members.items():
                zf.writestr(k, v)
        return buf.getvalue()

    full = {"paper_id": "P1", "metadata": {}, "body_text": [], "ref_entries": {}, "back_matter": [], "bib_entries": {}}
    files = spark.createDataFrame([
        ("ok.zip", z({"p/P1.xml.json": json.dumps(full)})),
        ("nomatch.zip", z({"p/P9.xml.json": json.dumps(full)})),
        ("keys.zip", z({"p/P1.xml.json": json.dumps({"paper_id": "P1"})})),
        ("bad.zip", z({"p/P1.xml.json": "{", "p/P2.xml.json": json.dumps(full)})),
        ("none.zip", z({"manifest.txt": "x"})),
        ("x.zip.part", b"x"),
    ], "path string, content binary")
    got = {r["path"]: (r["scan_status"], r["parse_status"]) for r in papers.paper_archive_validation(files).collect()}
    assert got == {"ok.zip": ("ok", "ok"), "nomatch.zip": ("ok", "no_matching_member"),
                   "keys.zip": ("ok", "missing_keys"), "bad.zip": ("malformed_member", "malformed_member"),
                   "none.zip": ("no_json_member", "no_json_member"), "x.zip.part": ("not_zip_path", "not_zip_path")}


def test_words_of_no_phrase_stay_behind(spark):
    from landfall.operators import matching

    docs = spark.createDataFrame([(1, " ".join(f"word{i}" for i in range(500)) + " Acme Corp"), (2, ""), (3, None)], "id int, text string")
    table = matching.phrase_table(spark.createDataFrame([("Acme Corp", "10"), ("acme", "11")], "alias string, code string"), "alias", ["code"])
    grams = matching.doc_grams(docs, "text", ["id"], [1, 2])
    moved = [r["_gram"] for r in matching.in_some_phrase(grams, table).collect()]
    assert grams.count() == 502 + 501 and {"acme", "acme corp"} <= set(moved) and len(moved) < 10
