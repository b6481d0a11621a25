"""Large ZIP archives read in ranges, against zipfile."""

from __future__ import annotations

import json
import zipfile

from landfall.plans import papers


def made_up_archives(folder) -> dict[str, list]:
    """Archives with plain, packed, damaged and odd members; returns their paths."""
    with zipfile.ZipFile(f"{folder}/many.zip", "w") as zf:
        for i in range(2500):
            zf.writestr(f"p{i}.json", json.dumps({"n": i, "t": "é" * (i % 50)}), zipfile.ZIP_DEFLATED if i % 2 else zipfile.ZIP_STORED)
        zf.writestr("readme.txt", "no paper")
        zf.writestr("latin.json", b"\xff\xfe")
        zf.writestr("long.json", "x" * 300_000)
        zf.writestr("folder/Ünï.JSON", "")
        zf.writestr("broken.json", "SPOILED" * 20)
    data = (folder / "many.zip").read_bytes()
    (folder / "many.zip").write_bytes(data.replace(b"SPOILED", b"spoiled", 1))
    (folder / "cut.zip").write_bytes(data[:5000])
    with zipfile.ZipFile(f"{folder}/none.zip", "w") as zf:
        zf.writestr("a.txt", "x")


def test_bulk_ingest_sets_bad_members_aside_alone(spark, tmp_path):
    made_up_archives(tmp_path)
    paper = {"paper_id": "P1", "metadata": {"title": "T", "authors": [{"first": "A", "last": "B"}]}, "body_text": [], "ref_entries": {}, "back_matter": [], "bib_entries": {}}
    with zipfile.ZipFile(tmp_path / "good.zip", "w") as zf:
        zf.writestr("P1.json", json.dumps(paper))
        zf.writestr("P2.json", json.dumps(paper))
        zf.writestr("P3.json", "{")
    files = spark.createDataFrame([(f"{tmp_path}/good.zip",), (f"{tmp_path}/cut.zip",)], "path string")
    authors = papers.bulk_ingest(files, f"{tmp_path}/out").collect()
    assert [(r["paper_id"], r["author_name"], r["meta_filename"]) for r in authors] == [("P1", "A B", f"{tmp_path}/good.zip:P1.json")]
    aside = {r["member"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()}
    assert aside == {"P2.json": "name_mismatch", "P3.json": "not_json"}
    assert [(r["member"], r["problem"]) for r in spark.read.parquet(f"{tmp_path}/out/unreadable").collect()] == [(None, "corrupt")]
