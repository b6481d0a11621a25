"""Deduplication row by row: shared and missing ids, clashing columns, repeated rows and empty tables."""

from __future__ import annotations

import pytest

from landfall.llm import exact_dedup, line_quality, screen, simhash

SCHEMA = "doc_id long, text string, digest int, _page string, quality_score double"  # names that clash with inner ones
LONG = " ".join(f"word{i}" for i in range(400))
#: Made-up rows; (id, text, whether exact dedup keeps it).
ROWS = [(1, "a cat sat", True), (1, "another text of the same id", True), (2, "a  cat sat", None), (2, "only here", True), (None, "a cat sat", False),
        (None, "no id", True), (None, "no id", False), (None, None, None), (3, " ", None), (4, LONG, True), (5, LONG, False), (4, LONG, False)]


def made(spark, rows):
    return spark.createDataFrame([(i, text, 7, "p", 0.25) for i, text, *_ in rows], SCHEMA).repartition(4)


def test_exact_copies_are_chosen_by_row(spark):
    left = exact_dedup.drop_copies(made(spark, ROWS))
    assert left.columns == ["doc_id", "text", "digest", "_page", "quality_score"]
    got = sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str)
    # Of "a cat sat" the longest original stays, of the blank texts the longer one.
    assert got == sorted([(2, "a  cat sat"), (1, ROWS[1][1]), (2, "only here"), (None, "no id"), (3, " "), (4, LONG)], key=str)
    assert exact_dedup.drop_copies(made(spark, [])).count() == 0


def test_near_copies_are_chosen_by_row(spark):
    left = simhash.keep_one_per_group(made(spark, ROWS))
    assert left.columns == ["doc_id", "text", "digest", "_page", "quality_score"]
    got = sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str)
    assert got == sorted([(1, "a cat sat"), (1, ROWS[1][1]), (2, "only here"), (None, "no id"), (3, " "), (4, LONG)], key=str)
    assert simhash.keep_one_per_group(made(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [screen.BITS, 1 << 15])
def test_screen_misses_nothing(spark, monkeypatch, bits):
    monkeypatch.setattr(screen, "BITS", bits)
    rows, wanted = spark.range(-3000, 3000).selectExpr("id * 1000003 as hash"), spark.range(-3000, 3000, 7).selectExpr("id * 1000003 as hash")
    from pyspark.sql import functions as F

    got = {r["hash"]: r["_wanted"] for r in screen.screened(rows, F.col("hash"), wanted).collect()}
    expected = {r["hash"] for r in wanted.collect()}
    assert len(got) == 6000 and all(got[h] for h in expected)
    if bits == screen.BITS and bits > 1 << 20:
        assert sum(got.values()) == len(expected)


def test_quality_keeps_columns_and_counts_lines(spark):
    # Made-up prose and junk; one junk document is far beyond the budget of lines.
    docs = [(i, "The committee met on Monday and agreed on a plan for the harbour.\nIt will start in spring." if i % 2 else "$$ ## 1 1 1\n|||| == ^^\n%%") for i in range(60)]
    docs.append((100, "$ # $\n" * 5000))
    table, labels = made(spark, docs), spark.createDataFrame([(i, i % 2) for i in range(60)] + [(100, 0)], "doc_id long, quality int")
    weights = line_quality.fit_quality(table, labels, lines=1000)
    assert weights.any()
    kept = line_quality.keep_good(table, labels)
    assert kept.columns == table.columns and {r["quality_score"] for r in kept.collect()} == {0.25}
