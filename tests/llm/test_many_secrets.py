"""Secrets in texts that hold very many of them, against a plain Python search (all credentials are made up)."""

from __future__ import annotations

import random
import re
import string
import time

from landfall.llm import secret_spans

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def known_spans(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]{16,}", text)]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]{24,}", text)])


def masked(text, spans):
    out, at = [], 0
    for start, _, stop in spans:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, stop)
    return "".join(out) + text[at:]


def text_of(rng, parts):
    def some(letters, size):
        return "".join(rng.choices(letters, k=size))

    makers = [lambda: "word é\U0001f600", lambda: "secret=abc", lambda: "token: " + some("0123456789abcdef", 30),
              lambda: "api_key=AKIA" + some(string.ascii_uppercase, 16), lambda: "AKIA" + some(string.digits, 17), lambda: some("abcdef", 25)]
    return " ".join(rng.choice(makers)() for _ in range(parts))


def test_spans_and_masks_across_slices(spark, monkeypatch):
    rng = random.Random(3)
    texts = [text_of(rng, parts) for parts in (1, 2, 3, 7, 8, 9, 40, 300)] + [None, "", "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (1, 4, 256):
        monkeypatch.setattr(secret_spans, "SLICE", size)
        found = {r["doc_id"]: r["base_spans"] for r in secret_spans.find_secrets(docs).collect()}
        clean = {r["doc_id"]: r["text"] for r in secret_spans.mask_secrets(docs).collect()}
        for i, text in enumerate(texts):
            spans = known_spans(text or "")
            assert found[i] == ",".join(f"{secret_spans.KINDS[k]}:{a}:{b}" for a, k, b in spans)
            assert clean[i] == (None if text is None else masked(text, spans))


def test_hundred_thousand_secrets_in_one_text(spark):
    text = "é token=abcdef " * 100_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    assert secret_spans.find_secrets(docs).first()["n_assign"] == 100_000
    assert secret_spans.mask_secrets(docs).first()["text"] == "é [secret] " * 100_000
    assert time.monotonic() - began < 60


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secret_spans.find_secrets(docs).count() == 0 and secret_spans.mask_secrets(docs).count() == 0
