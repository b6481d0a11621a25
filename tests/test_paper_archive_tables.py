"""Paper archive readers against an independent decoding of the same files."""

from __future__ import annotations

import io
import json
import zipfile

import pytest

from landfall.plans import papers
from landfall.sources.tables import read_table

KEYS = ["paper_id", "metadata", "body_text", "ref_entries", "back_matter", "bib_entries"]


def decode(path: str, content: bytes):
    """(scan rows, parse rows) of one archive, written independently of the reader."""
    if not path.lower().endswith(".zip"):
        return [], []
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = [i for i in zf.infolist() if i.filename.lower().endswith(".json")]
        docs = [(i, json.loads(zf.read(i).decode("utf-8"))) for i in names]
    except Exception:
        return [], []
    if not docs or not all(isinstance(d, dict) for _, d in docs):
        return [], []
    scan = []
    for info, d in docs:
        md = d.get("metadata") if isinstance(d.get("metadata"), dict) else {}
        authors, body = md.get("authors"), d.get("body_text")
        scan.append((path, info.filename, d.get("paper_id"), md.get("title"),
                     len(authors) if isinstance(authors, list) else None,
                     len(body) if isinstance(body, list) else None, info.file_size))
    if any(k not in d for _, d in docs for k in KEYS):
        return scan, []
    kept = [(i, d) for i, d in docs if i.filename.rsplit("/", 1)[-1].split(".", 1)[0] == d["paper_id"]]
    parsed = [(d["paper_id"], f"{path}:{i.filename}", tuple(json.dumps(d[k], sort_keys=True) for k in KEYS[1:]))
              for i, d in kept]
    return scan, parsed


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_paper_archives_match_independent_decoding(spark, data_root, scale):
    archives = read_table(spark, f"{data_root}/{scale}", "paper_archives")
    want_scan, want_parse = [], []
    for r in archives.select("path", "content").collect():
        s, p = decode(r["path"], bytes(r["content"]))
        want_scan += s
        want_parse += p
    got_scan = sorted(tuple(r) for r in papers.zip_json_scan(archives).collect())
    assert got_scan == sorted(want_scan, key=lambda t: (t[0], t[1]))
    got_parse = sorted(
        (r["paper_id"], r["meta_filename"], tuple(json.dumps(json.loads(r[k]), sort_keys=True) for k in KEYS[1:]))
        for r in papers.papers_parse(archives).collect())
    assert got_parse == sorted(want_parse)
    assert want_parse
