"""Inputs that used to lose whole deliveries: very long values, huge numbers, almost-JSON, infinite measures."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

from landfall.operators import documents, entities, quality
from landfall.plans import papers

HEADER = "id,date,source,measure_one,measure_two,comment\n"
FILES = "path string, content binary"


def zipped(members: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return out.getvalue()


def feed(*rows: str) -> bytes:
    return zipped({"a.csv": HEADER + "\n".join(rows)})


def paper(**changes) -> dict:
    return {"paper_id": "P1", "metadata": {"title": "T", "authors": [{"first": "A", "last": "B"}]}, "body_text": [{"text": "x"}],
            "ref_entries": {}, "back_matter": [], "bib_entries": {}} | changes


def test_papers_are_exactly_one_json_object(spark):
    good = json.dumps(paper())
    long = "y" * 21_000_000
    texts = {"P1.json": good, "q/P1.json": good + " trailing", "r/P1.json": good.replace('"', "'"), "s/P1.json": good[:-1],
             "t/P1.json": json.dumps(paper(body_text=[{"text": long}])), "u/P1.json": json.dumps(paper(ref_entries=None, back_matter="s"))}
    members = spark.createDataFrame([("z", *m) for m in texts.items()], "archive string, member string, content string")
    assert {r["member"] for r in documents.paper_title(members).collect()} == {"P1.json", "t/P1.json", "u/P1.json"}
    full = {r["meta_filename"]: len(r["full_text"]) for r in documents.papers_authors(members).collect()}
    assert full == {"z:P1.json": 1, "z:t/P1.json": 21_000_000, "z:u/P1.json": 1}
    parts = documents.flatten_json(members).where("member = 'u/P1.json'").first()
    assert (parts["ref_entries"], parts["back_matter"], json.loads(parts["metadata"])) == ("null", '"s"', paper()["metadata"])


def test_member_quarantine_reasons(spark):
    lacking = paper()
    del lacking["ref_entries"], lacking["metadata"]
    rows = {"a/P1.json": "[1]", "b/P1.json": json.dumps(lacking), "c/P2.json": json.dumps(paper()), "d/P1.json": json.dumps(paper(metadata={})),
            "e/P1.json": json.dumps(paper(body_text=[{"text": None}])), "f/P1.json": json.dumps(paper())}
    members = spark.createDataFrame([("z", *m) for m in rows.items()], "archive string, member string, content string")
    got = {r["member"][0]: (r["paper_id"], r["reason"], r["missing_keys"]) for r in documents.member_quarantine(members).collect()}
    assert got == {"a": (None, "not_json", None), "b": ("P1", "missing_key", "metadata, ref_entries"), "c": ("P1", "name_mismatch", None),
                   "d": ("P1", "no_authors", None), "e": ("P1", "null_section", None)}


def test_profiles_are_strict_json(spark):
    rows = [("1", '{"hasIPODate": "2001-02-03"}'), ("2", '{"hasIPODate": "2001-02-03"} x'), ("3", '{"hasIPODate": 5}'), ("4", "oops")]
    got = {r[0]: r[1] for r in entities.ipo_date_raw(spark.createDataFrame(rows, "org_perm_id string, profile string")).collect()}
    assert got == {"1": "2001-02-03", "2": None, "3": None, "4": None}


def test_infinite_and_tiny_measures_give_no_outliers(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("B", 1, start + dt.timedelta(days=i), float("inf") if i == 3 else 1.0 + i, i) for i in range(40)]
    rows += [("B", 2, start + dt.timedelta(days=i), 1e-200 * (i + 1), i) for i in range(40)]
    rows += [("B", 3, start + dt.timedelta(days=i), 1000.0 if i == 7 else float(i % 2), i) for i in range(40)]
    clean = spark.createDataFrame(rows, "broker string, stock_id long, trading_datetime timestamp, measure_one double, measure_two long")
    assert [(r["stock_id"], r["value"]) for r in quality.check_zscore(clean).collect()] == [(3, 1000.0)]


def test_unusual_but_valid_papers_are_read_or_listed(spark):
    # Made-up papers: huge numbers, deep nesting, half a surrogate pair, and NaN, which isn't JSON.
    good = json.dumps(paper())
    number = good.replace('"bib_entries": {}', '"bib_entries": {"year": %s}' % ("7" * 5000))
    texts = {"plain": good, "number": number, "nested": good.replace('"ref_entries": {}', '"ref_entries": ' + "[" * 900 + "]" * 900),
             "deep": good.replace('"ref_entries": {}', '"ref_entries": ' + "[" * 50_000 + "]" * 50_000),
             "surrogate": good.replace('"P1"', '"\\ud800"'), "nan": good.replace('"ref_entries": {}', '"ref_entries": NaN')}
    files = spark.createDataFrame([(f"{name}.zip", zipped({"P1.json": good, "x/P1.json": text})) for name, text in texts.items()], FILES)
    members = spark.createDataFrame([(name, "P1.json", text) for name, text in texts.items()], "archive string, member string, content string")
    statuses = {r["path"][:-4]: (r["scan_status"], r["parse_status"]) for r in papers.paper_archive_validation(files).collect()}
    fine = ("ok", "ok")
    assert statuses == {"plain": fine, "number": fine, "nested": fine, "surrogate": fine, "deep": ("ok", "missing_keys"),
                        "nan": ("malformed_member", "malformed_member")}
    parsed = {(r["meta_filename"]): r for r in papers.papers_parse(files).collect()}
    assert set(parsed) == {f"{a}.zip:{m}" for a in ("plain", "number", "nested") for m in ("P1.json", "x/P1.json")} | {"surrogate.zip:P1.json"}
    assert parsed["number.zip:x/P1.json"]["bib_entries"].count("7") == 5000
    # Every paper is loaded or set aside with a reason.
    loaded = {r["meta_filename"].split(":")[0] for r in documents.papers_authors(members).collect()}
    aside = {r["archive"]: r["reason"] for r in documents.member_quarantine(members).collect()}
    assert loaded == {"plain", "number", "nested"} and aside == {"surrogate": "name_mismatch", "nan": "not_json", "deep": "missing_key"}
    profile = spark.createDataFrame([("1", '{"hasIPODate": "2001-02-03", "n": %s, "l": %s}' % ("9" * 2000, "[" * 1200 + "]" * 1200))], "org_perm_id string, profile string")
    assert entities.profile_dates(profile).first()["ipo_date"] == "2001-02-03"


def test_few_brokers_are_never_flagged(spark):
    feeds = [[5, 5, 5, 5, 2], [7, 7, 7, 1], [9, 1], [3], [1000] * 4 + [1], [11, 11, 11, 11, 3], [50, 50, 50, 50, 50, 50, 2]]
    for sizes in feeds:
        rows = spark.createDataFrame([(f"B{i}",) for i, n in enumerate(sizes) for _ in range(n)], "broker string")
        assert [r["broker"] for r in quality.check_low_volume(rows).collect()] == (["B6"] if len(sizes) > 5 else [])


def test_short_series_have_no_outliers(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("B", n, start + dt.timedelta(days=i), 0.1 * n + (1e6 if i == 0 else 0.0), n if i else 10 ** 9) for n in range(2, 29) for i in range(n)]
    feed = spark.createDataFrame(rows, "broker string, stock_id bigint, trading_datetime timestamp, measure_one double, measure_two bigint")
    assert {r["stock_id"] for r in quality.check_zscore(feed).collect()} == {27, 28}
