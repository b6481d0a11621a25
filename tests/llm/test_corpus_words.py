"""Source mixing, spelling variants and phrases against plain counting on small made-up tables."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from landfall.llm import collocations, curriculum, spelling

SCHEMA = "doc_id long, source string, lang string, text string, word string, rank int, size int, n int, task int"  # some names clash with inner ones
EXTRA = ("x", 1, 2, 3, 4)


def table(spark, rows):
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: few words, many repeats, misspellings, nulls, copies and one very long text."""
    rng = random.Random(3)
    words = ["harbour", "harbor", "hérbour", "lantern", "lanterns", "river", "Rivers", "stone", "stones", "glass", "grass", "abcdefgh", "of", "the", "École",
             "ecole", "stove", "x’y", "你好", "ababab", "bababa", "a" * 40, "a" * 41]
    marks = [" ", " ", " ", " ", " ", ", ", ". ", "\n", "\t", "  "]

    def text(n):
        return "".join(rng.choice(words[:rng.randrange(3, len(words) + 1)]) + rng.choice(marks) for _ in range(n))

    out = [(i, rng.choice(["web", "books", "news", "", None]), rng.choice(["en", "en", "fr", "und", None]), text(rng.randrange(80))) for i in range(400)]
    out += [(1000, "web", "en", text(20_000)), (1001, "tiny", "en", "one two"), (1002, None, None, None), (1003, "web", "fr", ""), (1004, "e", "en", " \n ")]
    return out + [out[5]] * 3 + [(None, "web", "en", "river stone river stone")] * 2


def expected_targets(sizes, weights, repeats=3):
    """Capped shares by repeated dealing out."""
    total, full = sum(sizes.values()), {}
    while True:
        rest, open_weight = total - sum(full.values()), sum(w for s, w in weights.items() if s not in full)
        share = {s: rest * w / open_weight for s, w in weights.items() if s not in full}
        over = {s: repeats * sizes[s] for s in share if share[s] > repeats * sizes[s]}
        if not over:
            return full | share
        full |= over


def test_mix_meets_targets_and_schedule(spark, rows):
    docs = table(spark, rows)
    got = curriculum.mix_documents(docs).collect()
    assert sorted(map(str, (r["doc_id"] for r in got))) == sorted(str(r[0]) for r in rows)
    sizes = Counter()
    for _, source, _, text in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted((s for s in sizes if s is not None)) + [None]
    targets = expected_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(names)})
    by_id = {r[0]: r[1] for r in rows}
    taken = Counter()
    for r in got:
        source = by_id[r["doc_id"]]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source])
        assert r["taken"] == sum(u["words"] for u in r["uses"]) <= 3 * r["size"]
        assert [u["time"] for u in r["uses"]] == sorted(u["time"] for u in r["uses"])
        taken[source] += r["taken"]
    for source, n in taken.items():
        assert abs(n - targets[source]) <= 0.5
    # Halfway through training each source has met the first half of its schedule.
    order = curriculum.training_order(curriculum.mix_documents(docs)).collect()
    assert [u["time"] for u in order] == sorted(u["time"] for u in order) and 0 <= order[0]["time"] and order[-1]["time"] <= 1
    for i, source in enumerate(names):
        if targets[source] > 5000:
            early = sum(u["words"] for u in order if u["time"] < 0.5 and by_id[u["doc_id"]] == source and u["doc_id"] != 1000)
            first, last = curriculum.SLOPES[i % 3]
            assert early / targets[source] == pytest.approx((first + (first + last) / 2) / 4, abs=0.06) or source == "web"
    again = curriculum.mix_documents(docs.repartition(2)).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in got]


def test_mix_of_nothing(spark):
    assert curriculum.mix_documents(table(spark, [])).count() == 0
    empty = curriculum.mix_documents(table(spark, [(1, "a", "en", None), (2, None, None, " ")])).collect()
    assert [(r["size"], r["target"], r["taken"], r["uses"]) for r in empty] == [(0, 0.0, 0, [])] * 2


def spelling_words(rows):
    n = Counter()
    for doc_id, _, _, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 97 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            n[word] += 1
    return {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark, rows):
    n = spelling_words(rows)
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    expected = {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    got = spelling.spelling_variants(table(spark, rows)).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) and len(form) > 5
    assert spelling.spelling_variants(table(spark, [])).count() == 0
    assert spelling.spelling_variants(table(spark, [(1, None, None, None), (2, None, None, "one")])).count() == 0


def test_near_words_of_random_strings():
    rng = random.Random(5)
    for size, letters in ((1, "ab"), (4, "ab"), (6, "abc"), (9, "abÿ")):
        words = sorted({"".join(rng.choice(letters) for _ in range(rng.randrange(1, size + 1))) for _ in range(150)})
        held = [w.encode("latin-1") for w in words]
        pairs = []
        for backwards in (False, True):
            pairs += zip(*(x.tolist() for x in spelling.near_words(held, np.arange(len(held)), backwards)))
        assert sorted(pairs) == sorted((i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_apart(a, b))


def expected_phrases(rows, least, best):
    f, n = defaultdict(Counter), Counter()
    for _, _, lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3, 4):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] >= 80 * a:
                continue
            score, _, left, right = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.mark.parametrize("least,best,block", [(30, 2000, None), (5, 40, 3000), (3, 2000, 500)])
def test_phrases(spark, rows, monkeypatch, least, best, block):
    if block:
        monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    got = sorted(tuple(r) for r in collocations.collocations(table(spark, rows), least, best).collect())
    assert got == expected_phrases(rows, least, best) and len(got) > 50


def test_phrases_of_nothing(spark):
    assert collocations.collocations(table(spark, [])).count() == 0
    assert collocations.collocations(table(spark, [(1, None, None, None), (2, None, "en", "a b a b")])).count() == 0


def test_pairs_in_tiles():
    rng = np.random.default_rng(1)
    # Many pairs of frequent items fill whole tiles; the others are scattered.
    a = np.concatenate([rng.integers(0, 300, 200_000), rng.integers(0, 50_000, 20_000)])
    b = np.concatenate([rng.integers(1000, 1300, 200_000), rng.integers(0, 90_000, 20_000)])
    first, second, times, places = collocations.count_pairs(a, b)
    assert dict(zip(zip(first.tolist(), second.tolist()), times.tolist())) == Counter(zip(a.tolist(), b.tolist())) and len(first) == len(set(zip(first, second)))
    assert (first[places] == a).all() and (second[places] == b).all()


def test_counts_travel_packed(spark, rows):
    docs = table(spark, rows)
    blocks = collocations.word_blocks(docs, 3).cache()
    held = blocks.where("part is null").count()
    numbered = collocations.numbered_items(blocks, 3, 3, True)
    pairs = collocations.next_blocks(blocks, numbered, 3, False).cache()
    # However many items a block holds, it sends and gets one row for each part.
    for sent in (blocks, pairs):
        assert sent.where("part is not null").count() <= 3 * held < sent.where("part is not null").agg({"n": "sum"}).first()[0]
    assert numbered.where("block is not null").count() <= 3 * held
    numbers = np.array([0, -1, 1 << 40, 7] * 5000)
    assert (collocations.unpacked(collocations.packed(numbers)) == numbers).all() and len(collocations.packed(numbers)) < len(numbers)
    assert len(collocations.unpacked(collocations.packed(numbers[:0]))) == 0
