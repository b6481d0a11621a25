"""Whole jobs from delivery folders and article tables (all inputs made up for the tests)."""

from __future__ import annotations

import io
import json
import zipfile

from pyspark.sql import functions as F

from landfall.plans import companies, papers


def _zip(path, members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(buf.getvalue())


def test_papers_job_from_folder(spark, tmp_path):
    def paper(pid, authors):
        return json.dumps({"paper_id": pid, "metadata": {"title": "T", "authors": authors},
                           "body_text": [{"text": "a"}, {"text": "b"}], "ref_entries": {}, "back_matter": [],
                           "bib_entries": {}})

    land = tmp_path / "papers"
    _zip(land / "d1" / "batch_1.zip", {"papers/P1.xml.json": paper("P1", [{"first": "A", "last": "B"}]),
                                        "papers/P9.xml.json": paper("P2", [{"first": "C", "last": "D"}]),
                                        "manifest.txt": "x"})
    _zip(land / "d2" / "batch_2.zip", {"papers/P3.xml.json": "{broken"})
    name = papers.load_paper_files(spark, [str(land)], str(tmp_path / "out"), served_table="papers_job_test")
    rows = [(r["paper_id"], r["author_name"], r["full_text"]) for r in spark.table(name).collect()]
    assert rows == [("P1", "A B", "a b")]
    skipped = [r["member"] for r in spark.read.parquet(str(tmp_path / "out" / "skipped")).collect()]
    assert skipped == ["papers/P9.xml.json"]
    rejects = [r["reason"] for r in spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()]
    assert rejects == ["malformed_member"]


def test_company_lines_job(spark, tmp_path):
    articles = spark.createDataFrame(
        [(1, "<Document><Body>Acme Corp and Zed Ltd</Body></Document>"), (2, "<Document/>")],
        "article_id bigint, xml string")
    aliases = spark.createDataFrame(
        [("Acme Corp", "9", "Acme Corp", "AC", True), ("Zed", "10", "Zed Ltd", None, False)],
        "alias string, org_perm_id string, org_name string, ticker_symbol string, is_public boolean")
    profiles = spark.createDataFrame([("9", '{"hasIPODate": "2001-02-03T00:00:00Z"}')], "org_perm_id string, profile string")
    out = companies.company_lines_job(spark, articles, aliases, profiles, str(tmp_path / "c")).collect()
    assert [(r["article_id"], r["lines"]) for r in out] == [(1, ["10,'Zed Ltd',NULL,NULL", "9,'Acme Corp',AC,2001-02-03"])]
    rejects = [tuple(r) for r in spark.read.parquet(str(tmp_path / "c" / "rejects")).collect()]
    assert rejects == [(2, "no_body")]


def test_merge_batches_one_at_a_time(spark, tmp_path):
    from landfall.operators import cleaning, upsert

    cols = "archive string, row_no bigint, id bigint, date string, source string, measure_one double, measure_two bigint"
    days = {
        "d/2024/01/03/x.zip": [(1, 5, "2024-01-02", "B", 1.5, 1), (2, 6, "2024-01-02", "B", 2.5, 2)],
        "d/2024/01/02/x.zip": [(1, 5, "2024-01-02", "B", 9.9, 9), (2, 7, "2024-01-01", "C", 3.5, 3)],
        "d/2024/01/04/x.zip": [(1, 5, "2024-01-03", "B", 4.5, 4), (2, 6, "2024-01-02", "B", 8.8, 8)],
    }
    served = str(tmp_path / "served")
    batches = {}
    for i, (archive, rows) in enumerate(sorted(days.items())):
        frame = spark.createDataFrame([(archive, *r) for r in rows], cols)
        batches[archive] = cleaning.clean_feed(frame, keep_row_no=True).select(
            "broker", "stock_id", "trading_datetime", "measure_one", "meta_filename", "row_no", F.lit(archive[2:12]).alias("day"))
        upsert.merge_batches(batches[archive], served, "day")

    def table():
        return sorted(tuple(r) for r in upsert.read_served(spark, served, batches[archive].schema, ["meta_filename", "row_no"]).drop("day").collect())

    first = table()
    allrows = spark.createDataFrame([(a, *r) for a, rs in days.items() for r in rs], cols)
    expected = sorted(tuple(r) for r in cleaning.clean_feed(allrows, keep_row_no=True).select(
        "broker", "stock_id", "trading_datetime", "measure_one", "meta_filename", "row_no").collect())
    assert first == expected
    upsert.merge_batches(batches["d/2024/01/03/x.zip"], served, "day")
    assert table() == first
    # The table holds each batch's rows once, however often it was merged.
    assert spark.read.parquet(served).count() == 6
