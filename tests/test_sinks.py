"""Sinks: CSV stages read back exactly, table loads skip empty input, the gate raises."""

from __future__ import annotations

import pytest

from landfall.operators import quality
from landfall.sinks import staging
from landfall.sinks.csv import read_stage_csv, write_stage_csv
from landfall.sinks.text import read_company_lines, write_company_lines


def test_csv_round_trip(spark, tmp_path):
    # Made-up values with commas, doubled quotes, newlines and edge spaces.
    rows = [("p1", "1", ' A, "quoted"\nname ', None, "  ", "x"), ("p2", "2", "plain", "e@x.org", "", "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    folder = str(tmp_path / "stage")
    write_stage_csv(df, folder)
    back = read_stage_csv(spark, folder, df.columns).collect()
    expect = {tuple(None if v == "" else v for v in r) for r in rows}
    assert {tuple(r) for r in back} == expect


def test_gate_raises_only_when_enabled(spark):
    findings = spark.createDataFrame([("NULL_VALUE_ISSUE", "m1"), ("NULL_VALUE_ISSUE", "m2")],
                                     "error_type string, error_message string")
    assert quality.quality_gate(findings).collect()[0]["passed"] is False
    with pytest.raises(quality.FindingsGateError, match="m1"):
        quality.quality_gate(findings, raise_on_findings=True, sample_size=1)
    empty = findings.limit(0)
    assert quality.quality_gate(empty, raise_on_findings=True).collect()[0]["passed"] is True


def test_company_lines_files(spark, tmp_path):
    rows = spark.createDataFrame([(1, "9", "9,'B',NULL,NULL"), (1, "10", "10,'A',A,NULL"), (2, "8", "8,'C',C,NULL")],
                                 "article_id bigint, org_perm_id string, line string")
    folder = str(tmp_path / "lines")
    write_company_lines(rows, folder)
    back = sorted(tuple(r) for r in read_company_lines(spark, folder).collect())
    assert back == [(1, 1, "10,'A',A,NULL"), (1, 2, "9,'B',NULL,NULL"), (2, 1, "8,'C',C,NULL")]
    raw = b"".join(p.read_bytes() for p in sorted((tmp_path / "lines").rglob("part-*")))
    assert raw.count(b"\n") == 3 and not raw.endswith(b"\n\n")


def test_articles_share_line_files(spark, tmp_path):
    rows = spark.range(3000).selectExpr("id % 1000 AS article_id", "string(id) AS org_perm_id", "concat(id, ',\ta') AS line")
    folder = str(tmp_path / "lines")
    write_company_lines(rows, folder)
    assert len(list((tmp_path / "lines").glob("part-*"))) <= 8
    back = {(r["article_id"], r["line_no"]): r["line"] for r in read_company_lines(spark, folder).collect()}
    assert back == {(a, n + 1): f"{i},\ta" for a in range(1000) for n, i in enumerate(sorted((a, a + 1000, a + 2000), key=str))}


def test_stage_grows_with_its_rows_and_leaves_no_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(staging, "BUCKET_ROWS", 10)
    rows = spark.range(200).selectExpr("id % 50 AS k", "id AS v")
    staged = staging.stage_bucketed(rows, ["k"], str(tmp_path / "stage"), 200)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("landfall_stage_")]
    counts = staged.groupBy("k").count()
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert len(list((tmp_path / "stage").glob("part-*"))) > 8  # more buckets than cores
    assert {r["count"] for r in counts.collect()} == {4}
