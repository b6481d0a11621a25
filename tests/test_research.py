"""The research store: made-up papers with hand-written ties, and agreement with the other country counts."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from landfall.operators import research
from landfall.plans import papers

COUNTRIES = [("FR", "France", "fr", ["France"]), ("NE", "Niger", "ne", ["Niger"]), ("GW", "Guinea-Bissau", "gw", ["Guinea-Bissau"])]


def paper(pid, title, *authors, text="x"):
    held = [{"first": "A", "last": str(i), "email": email, "affiliation": affiliation} for i, (email, affiliation) in enumerate(authors)]
    return json.dumps({"paper_id": pid, "metadata": {"title": title, "authors": held}, "body_text": [{"text": text}],
                       "ref_entries": {}, "back_matter": [], "bib_entries": {}})


def place(country):
    return {"location": {"country": country}}


def test_ties_of_made_up_papers(spark, tmp_path):
    p1 = paper("P1", "On FRANCE", ("a@x.fr", place("niger")), (None, place({"name": "France"})), (None, ""))
    rows = [("a", "P1.json", p1), ("b", "P1.json", p1), ("b", "P1.json", p1),
            # Another version of the first paper brings evidence of its own.
            ("c", "P1.xml.json", paper("P1", "No title", ("a@x.NE", {}), text="nothing")),
            ("a", "P2.json", paper("P2", "None", ("", place("France, Niger")), ("b@y.org", place(7)), text="seen in Niger")),
            ("a", "P3.json", paper("P3", "France")), ("a", "other.json", paper("P4", "France", ("a@x.fr", {}))), ("a", "P5.json", "no json")]
    root = str(tmp_path / "store")
    countries = spark.createDataFrame(COUNTRIES, "country_code string, country_name string, tld string, aliases array<string>")
    found = research.load_research_store(spark.createDataFrame(rows, "archive string, member string, content string"), countries, root)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("P1", "FR", False, True, True), ("P1", "NE", True, True, False), ("P2", "FR", True, False, False), ("P2", "NE", True, False, True)]
    stored = spark.read.parquet(f"{root}/papers").collect()
    assert sorted((r["paper_id"], r["title"], r["meta_filename"]) for r in stored) == [("P1", "On FRANCE", "a:P1.json"), ("P2", "None", "a:P2.json")]
    authors = Counter(r["paper_id"] for r in spark.read.parquet(f"{root}/authors").collect())
    assert authors == {"P1": 4, "P2": 2}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_store_agrees_with_research_by_country(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    store = papers.research_store(spark, base).collect()
    counted = {r["country_code"]: (r["n_papers_by_email"], r["n_papers_by_mention"]) for r in papers.research_by_country(spark, base).collect()}
    email, mention = (Counter(r["country_code"] for r in store if r[kind]) for kind in ("by_email", "by_mention"))
    assert {c: (email[c], mention[c]) for c in email.keys() | mention.keys()} == counted
    assert any(r["by_affiliation"] for r in store) and len({r[:2] for r in store}) == len(store)
