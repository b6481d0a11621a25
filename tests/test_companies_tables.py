"""Companies queries agree with SQL statements and with a brute-force tagger."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest
import regex

from landfall.plans import companies, companies_sql
from landfall.sources.tables import read_table
from tests.compare import assert_same

CASES = [
    ("normalize_ipo_date", companies_sql.NORMALIZE_IPO_DATE_SQL),
    ("enrich_ipo_date", companies_sql.ENRICH_IPO_DATE_SQL),
    ("company_line", companies_sql.COMPANY_LINE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, sql):
    base = f"{data_root}/{scale}"
    assert_same(getattr(companies, name)(spark, base), base, sql)


def _body(xml: str):
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    for child in root:
        if child.tag == "Body":
            return child.text.strip() if child.text else None
    return None


def _tokens(text: str) -> list[str]:
    return [t for t in regex.split(r"[^\p{L}\p{N}]+", text.lower()) if t]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_tagging_matches_brute_force(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    articles = read_table(spark, base, "articles").select("article_id", "xml").collect()
    aliases = read_table(spark, base, "company_aliases").select("alias", "org_perm_id").collect()
    phrases = [(tuple(_tokens(a["alias"])), a["org_perm_id"]) for a in aliases]
    phrases = [(p, c) for p, c in phrases if p]
    by_first = {}
    for phrase, company in phrases:
        by_first.setdefault(phrase[0], []).append((phrase, company))
    expected = set()
    for art in articles:
        body = _body(art["xml"])
        if body is None:
            continue
        toks = _tokens(body)
        for i, tok in enumerate(toks):
            for phrase, company in by_first.get(tok, ()):
                if tuple(toks[i:i + len(phrase)]) == phrase:
                    expected.add((art["article_id"], company))
    got = {(r["article_id"], r["org_perm_id"]) for r in companies.tag_companies(spark, base).collect()}
    assert got == expected


def _responses_by_minidom(rows):
    """Company records of accepted responses, decoded with the DOM parser."""
    from xml.dom import minidom
    from xml.parsers.expat import ExpatError

    rdf = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
    pred = "http://tags.example.net/pred/"
    company = "http://tags.example.net/type/er/Company"

    def text(el, name):
        found = [c for c in el.childNodes if c.nodeType == c.ELEMENT_NODE
                 and c.namespaceURI == pred and c.localName == name]
        if not found:
            return None
        first = found[0]
        parts = []
        for c in first.childNodes:
            if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE):
                parts.append(c.data)
            else:
                break
        return "".join(parts)

    out = []
    for article_id, doc in set(rows):
        try:
            root = minidom.parseString(doc.encode("utf-8")).documentElement
        except ExpatError:
            continue
        comps = []
        for d in root.childNodes:
            if not (d.nodeType == d.ELEMENT_NODE and d.namespaceURI == rdf and d.localName == "Description"):
                continue
            types = [c for c in d.childNodes if c.nodeType == c.ELEMENT_NODE
                     and c.namespaceURI == rdf and c.localName == "type"]
            if not types or types[0].getAttributeNS(rdf, "resource") != company:
                continue
            comps.append((text(d, "permid"), text(d, "name"), text(d, "ticker"), text(d, "ispublic")))
        if any(not (c[0] and c[1] and c[3]) for c in comps):
            continue
        for pos, (pid, name, ticker, flag) in enumerate(comps, start=1):
            out.append((article_id, pos, pid, name, ticker or None, flag.lower() == "true"))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_response_rows_match_dom_decoding(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    rows = [(r["article_id"], r["rdf_xml"]) for r in read_table(spark, base, "tag_responses").collect()]
    got = sorted(tuple(r) for r in companies.rdf_company_rows(spark, base).collect())
    assert got == _responses_by_minidom(rows)


def _body_by_dom(xml: str):
    """(body, reason) of one article, decoded with the DOM parser."""
    from xml.dom import minidom
    from xml.parsers.expat import ExpatError

    try:
        root = minidom.parseString(xml.encode("utf-8")).documentElement
    except ExpatError:
        return None, "malformed"
    bodies = [c for c in root.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == "Body"]
    if not bodies:
        return None, "no_body"
    parts = []
    for c in bodies[0].childNodes:
        if c.nodeType == c.ELEMENT_NODE:
            break
        if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE):
            parts.append(c.data)
    text = "".join(parts)
    return (text.strip(), None) if text else (None, "empty_body")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_article_bodies_match_dom_decoding(spark, data_root, scale):
    from landfall.operators import entities

    base = f"{data_root}/{scale}"
    articles = read_table(spark, base, "articles")
    want = {r["article_id"]: _body_by_dom(r["xml"]) for r in articles.collect()}
    got = {r["article_id"]: (r["body"], None) for r in entities.article_bodies(articles).collect()}
    got.update({r["article_id"]: (None, r["reason"]) for r in entities.article_rejects(articles).collect()})
    assert got == want


def test_line_export_reads_back_in_id_text_order(spark, data_root):
    base = f"{data_root}/sf0.001"
    exported = sorted(tuple(r) for r in companies.company_lines_export(spark, base).collect())
    ranked = companies.sort_companies(spark, base).join(
        companies.companies_from_articles(spark, base).select("article_id", "org_perm_id", "line"),
        ["article_id", "org_perm_id"])
    expected = sorted((r["article_id"], r["rank"], r["line"]) for r in ranked.collect())
    assert exported == expected and exported
