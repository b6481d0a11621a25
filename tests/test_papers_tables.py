"""Papers queries over unpacked members agree with plain SQL statements of their rules."""

from __future__ import annotations

import pytest

from landfall.plans import papers, papers_sql
from tests.compare import assert_same

CASES = [
    ("paper_title", papers_sql.PAPER_TITLE_SQL),
    ("full_text", papers_sql.FULL_TEXT_SQL),
    ("explode_authors", papers_sql.EXPLODE_AUTHORS_SQL),
    ("author_fields", papers_sql.AUTHOR_FIELDS_SQL),
    ("papers_authors", papers_sql.PAPERS_AUTHORS_SQL),
    ("email_count", papers_sql.EMAIL_COUNT_SQL),
    ("emails_per_paper", papers_sql.EMAILS_PER_PAPER_SQL),
    ("email_countries", papers_sql.EMAIL_COUNTRIES_SQL),
    ("id_matches_filename", papers_sql.ID_MATCHES_FILENAME_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, sql):
    base = f"{data_root}/{scale}"
    assert_same(getattr(papers, name)(spark, base), base, sql)


def _tokens(text):
    import regex

    return [t for t in regex.split(r"[^\p{L}\p{N}]+", (text or "").lower()) if t]


def _countries_in(text, aliases):
    toks = _tokens(text)
    spans = []
    for alias, code in aliases:
        p = tuple(_tokens(alias))
        n = len(p)
        if n:
            spans += [(i, i + n, code) for i in range(len(toks) - n + 1) if tuple(toks[i:i + n]) == p]
    return {c for s, e, c in spans
            if not any(s2 <= s and e <= e2 and (e2 - s2) > (e - s) for s2, e2, _ in spans)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_title_countries_brute_force(spark, data_root, scale):
    from landfall.sources.tables import read_table

    base = f"{data_root}/{scale}"
    aliases = [(a, r["country_code"]) for r in read_table(spark, base, "country_codes").collect() for a in r["aliases"]]
    expected = set()
    for p in papers.kept_papers(spark, base).collect():
        in_title = _countries_in(p["title"], aliases)
        found, where = (in_title, "title") if in_title else (_countries_in(p["full_text"], aliases), "full_text")
        expected |= {(p["meta_filename"], p["paper_id"], c, where) for c in found}
    got = {tuple(r) for r in papers.title_countries(spark, base).collect()}
    assert got == expected


def test_research_by_country_counts(spark, sf001):
    by_email = papers.email_countries(spark, sf001).filter("country_code IS NOT NULL")
    by_mention = papers.title_countries(spark, sf001)
    e = {}
    for r in by_email.select("country_code", "paper_id").distinct().collect():
        e[r[0]] = e.get(r[0], 0) + 1
    m = {}
    for r in by_mention.select("country_code", "paper_id").distinct().collect():
        m[r[0]] = m.get(r[0], 0) + 1
    got = {r["country_code"]: (r["n_papers_by_email"], r["n_papers_by_mention"])
           for r in papers.research_by_country(spark, sf001).collect()}
    assert got == {c: (e.get(c, 0), m.get(c, 0)) for c in set(e) | set(m)}
