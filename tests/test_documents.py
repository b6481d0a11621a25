"""Paper members flattened to authors (all papers here are made up for the tests)."""

from __future__ import annotations

import json

import pytest

from landfall.operators import documents


def paper(pid, authors, sections, **extra):
    doc = {"paper_id": pid, "metadata": {"title": f"Title of {pid} ", "authors": authors},
           "body_text": sections, "ref_entries": {}, "back_matter": [], "bib_entries": {}}
    doc.update(extra)
    return json.dumps(doc, ensure_ascii=False)


MEMBERS = [
    ("a.zip", "papers/P1.xml.json", paper("P1", [
        {"first": "Ann", "middle": ["B."], "last": "Lee", "suffix": "", "email": "ann@uni.ac.uk"},
        {"first": None, "middle": [], "last": "Solo", "suffix": "", "email": ""},
        {"first": "Émile", "middle": [], "last": None, "suffix": ""},
        {"first": None, "middle": [], "last": None, "suffix": "", "email": None},
    ], [{"text": "One.", "section": "s"}, {"text": " Two ", "section": "t"}])),
    ("a.zip", "json/2024/P2.XML.JSON", paper("P2", [{"first": "Z", "last": "Y", "email": " Z@X.DE "}], [])),
    ("a.zip", "papers/P3.xml.json", paper("P3", [], [{"text": "x"}])),
    ("a.zip", "papers/P4.xml.json", paper("P4", [{"first": "A", "last": "B"}], [{"text": None}])),
    ("a.zip", "papers/WRONG.xml.json", paper("P5", [{"first": "A", "last": "B"}], [{"text": "x"}])),
    ("a.zip", "papers/P6.xml.json", json.dumps({"paper_id": "P6", "metadata": {}})),
    ("a.zip", "papers/P7.xml.json", '{"paper_id": "P7", "metadata": {'),
    ("a.zip", "manifest.txt", "not json"),
]


@pytest.fixture(scope="module")
def members(spark):
    df = spark.createDataFrame(MEMBERS, "archive string, member string, content string")
    return df.filter(documents.is_json_member())


def test_author_rows(members):
    rows = {(r["paper_id"], r["author_pos"]): r for r in documents.papers_authors(members).collect()}
    assert set(rows) == {("P1", 1), ("P1", 2), ("P1", 3), ("P1", 4), ("P2", 1)}
    assert [rows[("P1", i)]["author_name"] for i in (1, 2, 3, 4)] == ["Ann Lee", "Solo", "Émile", ""]
    assert [rows[("P1", i)]["author_email"] for i in (1, 2, 3, 4)] == ["ann@uni.ac.uk", None, None, None]
    assert rows[("P1", 1)]["full_text"] == "One.  Two "
    assert rows[("P1", 1)]["title"] == "Title of P1 "
    assert rows[("P2", 1)]["full_text"] == ""
    assert rows[("P1", 1)]["meta_filename"] == "a.zip:papers/P1.xml.json"


def test_quarantine_and_skips(members):
    q = {r["meta_filename"]: r["reason"] for r in documents.paper_quarantine(members).collect()}
    assert q == {"a.zip:papers/P3.xml.json": "no_authors", "a.zip:papers/P4.xml.json": "null_section_text"}
    skipped = [(r["member"], r["base_id"]) for r in documents.name_mismatches(members).collect()]
    assert skipped == [("papers/WRONG.xml.json", "WRONG")]
    rejects = {r["member"]: r["reason"] for r in documents.member_rejects(members).collect()}
    assert rejects["papers/P7.xml.json"] == "unparseable"
    assert rejects["papers/P6.xml.json"].startswith("missing keys: body_text")


def test_full_text_and_flatten(members):
    ft = {r["member"]: r for r in documents.full_text(members).collect()}
    assert ft["papers/P4.xml.json"]["has_null_section"] and ft["papers/P4.xml.json"]["full_text"] is None
    assert ft["papers/P6.xml.json"]["n_sections"] == 0 and ft["papers/P6.xml.json"]["full_text"] == ""
    flat = {r["member"]: r for r in documents.flatten_json(members).collect()}
    assert "papers/P6.xml.json" not in flat
    assert json.loads(flat["papers/P1.xml.json"]["body_text"])[1]["text"] == " Two "


def test_emails(members):
    authors = documents.papers_authors(members)
    counts = documents.email_count(authors).collect()[0]
    assert (counts["n_author_rows"], counts["n_with_email"]) == (5, 2)
    per = {r["paper_id"]: r["emails"] for r in documents.emails_per_paper(authors).collect()}
    assert per == {"P1": ["ann@uni.ac.uk"], "P2": [" Z@X.DE "]}


def test_countries(spark, members):
    countries = spark.createDataFrame(
        [("GB", "United Kingdom", "uk", ["United Kingdom", "British"]), ("DE", "Germany", "de", ["Germany"]),
         ("GN", "Guinea", "gn", ["Guinea"]), ("PG", "Papua New Guinea", "pg", ["Papua New Guinea"])],
        "country_code string, country_name string, tld string, aliases array<string>")
    authors = documents.papers_authors(members)
    got = {(r["paper_id"], r["author_pos"]): (r["email_domain"], r["country_code"])
           for r in documents.email_countries(authors, countries).collect()}
    assert got == {("P1", 1): ("uni.ac.uk", "GB"), ("P2", 1): ("x.de", "DE")}
    papers = spark.createDataFrame(
        [("m1", "p1", "A study in papua-new GUINEA", "Germany"), ("m2", "p2", "Nothing here", "From Guinea and Germany.")],
        "meta_filename string, paper_id string, title string, full_text string")
    found = sorted((r["meta_filename"], r["country_code"], r["matched_in"])
                   for r in documents.title_countries(papers, countries).collect())
    assert found == [("m1", "PG", "title"), ("m2", "DE", "full_text"), ("m2", "GN", "full_text")]
