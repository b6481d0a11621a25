"""The stored reply table: only open keys are asked again, and failures stay (the services and replies are made up)."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from landfall.operators import replies
from landfall.plans import companies
from landfall.sources.tables import read_table

RDF = '<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#"/>'


def test_only_open_keys_are_asked_again(spark, tmp_path):
    sent = []

    def service(*answers):
        table = spark.createDataFrame(answers, "id bigint, status_code int, reply string")

        def send(requests):
            sent.append(sorted(r["key"] for r in requests.collect()))
            return replies.recorded(table, "id")(requests)
        return send

    bodies = spark.createDataFrame([(i, f"text {i}") for i in range(1, 7)], "article_id bigint, body string")
    path = f"{tmp_path}/replies"
    first = replies.tag_articles(bodies, service((1, 200, RDF), (2, 429, "slow down"), (3, 503, ""), (4, 400, "bad"), (5, 200, "<rdf:RDF")), path)
    assert {r["article_id"]: (r["status_code"], r["outcome"]) for r in first.collect()} == {
        1: (200, "answered"), 2: (429, "failed"), 3: (503, "failed"), 4: (400, "refused"), 5: (200, "unreadable"), 6: (None, "failed")}
    second = {r["article_id"]: r for r in replies.tag_articles(bodies, service((2, 200, RDF), (3, 500, "")), path).collect()}
    assert second[2]["rdf_xml"] == RDF and second[2]["n_attempts"] == 2 and second[3]["status_code"] == 500 and second[1]["n_attempts"] == 1
    third = replies.tag_articles(bodies, service((3, 200, RDF), (6, 200, RDF)), path)
    assert third.where("outcome = 'answered'").count() == 4
    # Nothing is open any more.
    replies.tag_articles(bodies, service(), path)
    assert sent == [[1, 2, 3, 4, 5, 6], [2, 3, 6], [3, 6]]
    # A new article is asked for alone.
    replies.tag_articles(bodies.union(spark.createDataFrame([(7, "new")], bodies.schema)), service((7, 200, RDF)), path)
    assert sent[3:] == [[7]]


def test_no_requests(spark, tmp_path):
    nothing = spark.createDataFrame([], "article_id bigint, body string")
    recorded = replies.recorded(spark.createDataFrame([], "id bigint, status_code int, reply string"), "id")
    assert [replies.tag_articles(nothing, recorded, f"{tmp_path}/none").count() for _ in range(2)] == [0, 0]


def test_recorded_replies_of_the_tables(spark, sf0001):
    got = {r["article_id"]: r for r in companies.remote_company_tagging(spark, sf0001).collect()}
    held = {r["article_id"]: r for r in read_table(spark, sf0001, "tagging_replies").collect()}
    assert set(got) == {r["article_id"] for r in companies.article_body(spark, sf0001).collect()}
    for key, r in got.items():
        assert r["status_code"] == (held[key]["status_code"] if key in held else None)
        assert r["rdf_xml"] in (None, held[key]["reply"] if key in held else None)
    assert {"answered", "failed"} <= {r["outcome"] for r in got.values()}
    profiles = companies.remote_profile_lookup(spark, sf0001)
    public = read_table(spark, sf0001, "company_aliases").where("is_public").select("org_perm_id").distinct()
    assert profiles.count() == public.count() == profiles.select("org_perm_id").distinct().count()
    counts = Counter(r["outcome"] for r in profiles.collect())
    assert counts["answered"] > 0 and profiles.where((F.col("profile").isNull()) & (F.col("outcome") == "answered")).count() == 0
