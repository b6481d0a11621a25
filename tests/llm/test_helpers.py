"""Local parts of the language-model jobs against plain re-implementations."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from landfall.llm import bpe_lexicon, fuse_filter, line_quality, packing, simhash, vector_search, words

# Made-up texts with odd white space, special tokens, accents and symbols.
ODD = ["", " ", "  ", "a  b", "\n\nx\n", "a \n b", "<|endoftext|> a<|endoftext|>", "x\x00y z", "e\u0301 \u00f1\u3000b\u00a0c", "it's 't", "\x1c a",
       "tab\t x\r\ny", "a" * 500 + " b", "1234567890123" * 20, "\u4e2d\u6587 \U0001f600\U0001f600", "a\n", "\x85 b", "\u0130 \u03a3 \u0391\u03a3.",
       "\u00c9l\u00e8ve, \u00c9L\u00c8VE!? don't. (so)"]


def texts() -> list[str]:
    rng = random.Random(3)
    letters = [*" \n\t ab'sA\u00e91%_.,\u00a0\u3000\u4e2d", "<|endoftext|>", "the ", "ation "]
    return ODD + ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(2000)]


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_piecewise_ids_are_the_tokenizers(name, spaces):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, whole = words.piece_ids(words.read_tokenizer(path), spaces), Tokenizer.from_file(path)
    for text in texts():
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("known", [0, 40])
def test_lexicon_ids_are_the_tokenizers(known):
    from tokenizers import Tokenizer

    held = words.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary, whole = bpe_lexicon.Vocabulary(held), Tokenizer.from_str(held)
    entries = sorted({w.encode() for t in texts()[::5] for w in t.split()})[:known]
    compiled = bpe_lexicon.compile_lexicon(dict(zip(entries, vocabulary.merge(entries))))
    lexicon = bpe_lexicon.Lexicon(compiled)
    assert lexicon.find([*entries, b"", b"no such word"]).tolist() == [*range(len(entries)), -1, -1]
    encoder = bpe_lexicon.LexiconEncoder(vocabulary, lexicon)
    for text, ids in zip(texts(), encoder.encode(texts())):
        assert np.frombuffer(ids, "<i4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_word_is_merged_once_whatever_follows_it():
    held = words.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = bpe_lexicon.LexiconEncoder(bpe_lexicon.Vocabulary(held), bpe_lexicon.Lexicon(bpe_lexicon.compile_lexicon({})))
    merged = []
    word_ids = encoder.word_ids
    encoder.word_ids = lambda new: merged.extend(new) or word_ids(new)
    # Made-up words.
    encoder.encode(["so qua, qua. qua", "a qua!? vex;"])
    encoder.encode(["no vex, qua:"])
    assert sorted(merged) == [" qua", " vex", "a", "no", "so"]


@pytest.mark.parametrize("n", [0, 1, 7, 5000])
def test_fuse_filter_has_no_false_negatives(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(0, 2 ** 64, n, dtype=np.uint64)
    held = fuse_filter.build_filter(np.concatenate([keys, keys[: n // 2]]))
    assert fuse_filter.may_hold(held, keys).all()
    assert fuse_filter.may_hold(held, rng.integers(0, 2 ** 64, 50_000, dtype=np.uint64)).mean() < 0.01


def test_anchors_cover_every_near_pair():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2 ** 31, 2000)
    home, _ = simhash.anchors(values)
    assert np.bitwise_count(home[:, 0] ^ values).max() <= 1
    neighbours = values ^ (1 << rng.integers(0, 31, 2000))
    visited, exists = simhash.anchors(neighbours)
    assert ((visited == home[:, :1]) & exists).any(axis=1).all()


def test_fingerprint_by_hand():
    import xxhash

    text = "The  cat sat\non THE cat sat on"
    plain = ["the", "cat", "sat", "on", "the", "cat", "sat", "on"]
    hashes = [xxhash.xxh64_intdigest(" ".join(plain[i:i + 3]), 42) for i in range(6)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 6)
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_sequences_fill_without_gaps():
    rng = random.Random(5)
    pieces = [(i, 0, rng.randint(1, 700)) for i in range(400)]
    capacities = [512] * 64 + [8, 1]
    placed, left = packing.fill(pieces, capacities)
    for at, capacity in enumerate(capacities):
        own = sorted((offset, length) for _, _, length, sequence, offset in placed if sequence == at)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) == capacity
    for doc, _, length in pieces:
        parts = sorted([(s, n) for d, s, n, _, _ in placed if d == doc] + [(s, n) for d, s, n in left if d == doc])
        assert [s for s, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) == length
    assert packing.powers_of_two(13) == [8, 4, 1]


def test_block_search_is_exact_with_ties():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (700, 6))
    vectors[100:300] = vectors[0]  # made-up copies
    ids = rng.permutation(700)
    cells, lower, upper = vector_search.approximate(vectors)
    query = np.arange(0, 700, 50)
    found = vector_search.best_in_block(ids[query], vectors[query], ids, vectors, cells, lower, upper, 5)
    got = sorted(zip(*(x.tolist() for x in found)))
    expected = sorted((ids[q], *best) for q in query for best in
                      [(i, s) for s, i in sorted((-int(v @ vectors[q]), int(i)) for i, v in zip(ids, vectors) if i != ids[q])[:5]])
    assert got == [(int(q), i, -s) for q, i, s in expected]


def test_marginals_match_enumeration():
    from itertools import product

    rng = np.random.default_rng(4)
    evidence, starts, same = rng.normal(size=7), np.array([0, 4, 5, 7]), np.array([0.7, -0.3])
    good, pairs = line_quality.marginals(evidence, starts, same)
    for a, b in zip(starts[:-1], starts[1:]):
        weights = {y: np.exp(sum(e for e, v in zip(evidence[a:b], y) if v) + sum(same[0 if u else 1] for u, v in zip(y, y[1:]) if u == v))
                   for y in product((0, 1), repeat=b - a)}
        total = sum(weights.values())
        for t in range(b - a):
            assert np.isclose(good[a + t], sum(w for y, w in weights.items() if y[t]) / total)
            if t:
                assert np.allclose(pairs[a + t], [sum(w for y, w in weights.items() if y[t] == y[t - 1] == v) / total for v in (1, 0)])
