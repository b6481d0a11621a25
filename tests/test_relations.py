"""Country pairs and news volume against plain counting."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

from landfall.operators import documents, entities
from landfall.plans import companies, papers
from landfall.sources.tables import read_table


def test_country_pairs(spark, sf001):
    held = defaultdict(set)
    for r in papers.email_countries(spark, sf001).where("country_code is not null").collect():
        held[r["paper_id"]].add(r["country_code"])
    either = {pair: sum(bool(own & set(pair)) for own in held.values()) for own in held.values() for pair in combinations(sorted(own), 2)}
    both = {pair: sum(set(pair) <= own for own in held.values()) for pair in either}
    got = {(r["country_a"], r["country_b"]): (r["n_papers"], r["n_papers_either"], r["overlap"]) for r in papers.country_collaboration(spark, sf001).collect()}
    assert got == {pair: (both[pair], either[pair], both[pair] / either[pair]) for pair in both} and got
    rows = spark.createDataFrame([("p", "DE"), ("p", "FR"), ("p", "DE"), ("p", None), ("q", "DE"), ("r", "JP")], "paper_id string, country_code string")
    assert [tuple(r) for r in documents.country_collaboration(rows).collect()] == [("DE", "FR", 1, 2, 0.5)]


def test_news_volume(spark, sf0001):
    articles = {r["article_id"]: r["received_at"].date() for r in read_table(spark, sf0001, "articles").collect()}
    texts = {r["article_id"]: r["body"] for r in companies.article_body(spark, sf0001).collect()}
    named = defaultdict(set)
    for r in companies.companies_from_articles(spark, sf0001).where("ticker_symbol <> ''").collect():
        named[r["ticker_symbol"], articles[r["article_id"]]].add(r["article_id"])
    expected = {(ticker, day, len(own), len({texts[a] for a in own}),
                 sum(len(named.get((ticker, day - dt.timedelta(days=back)), ())) for back in range(1, 31))) for (ticker, day), own in list(named.items())}
    got = [tuple(r) for r in companies.ticker_news_daily(spark, sf0001).collect()]
    assert set(got) == expected and len(got) == len(expected) and any(r[4] for r in got)


def test_same_text_and_shared_ticker(spark):
    # Made-up articles: one text twice a day, two companies with one ticker, and a day exactly 30 days on.
    xml = "<D><Body>Acme met Bolt</Body></D>"
    articles = spark.createDataFrame([(1, xml, dt.datetime(2024, 1, 1, 9)), (2, xml, dt.datetime(2024, 1, 1, 23)), (3, xml, dt.datetime(2024, 1, 31)),
                                      (4, xml, dt.datetime(2024, 3, 1)), (5, "<D/>", dt.datetime(2024, 1, 1))], "article_id bigint, xml string, received_at timestamp")
    aliases = spark.createDataFrame([("Acme", "1", "Acme", "AC", True), ("Bolt", "2", "Bolt", "AC", True), ("met", "3", "Met", None, False)],
                                    "alias string, org_perm_id string, org_name string, ticker_symbol string, is_public boolean")
    got = sorted(tuple(r) for r in entities.ticker_news_daily(articles, aliases).collect())
    assert got == [("AC", dt.date(2024, 1, 1), 2, 1, 0), ("AC", dt.date(2024, 1, 31), 1, 1, 2), ("AC", dt.date(2024, 3, 1), 1, 1, 1)]
