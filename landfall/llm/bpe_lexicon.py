"""Byte-level BPE with a compiled lexicon of frequent words.

The corpus's most frequent words are compiled, with their ids, into a minimal acyclic
transducer: an automaton that shares prefixes and suffixes and whose arcs add up to the
word's number. Workers map it into memory and look up many words at once. Words it lacks
are merged exactly, by the tokenizer's own merges.
"""

from __future__ import annotations

import hashlib
import json
import mmap
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall._shipping import ship_with_tasks
from landfall.llm.words import STOPS, SYMBOLS, cut_pieces, distinct_ids, join_pieces, merge_words, portions
from landfall.llm.workers import kept

ship_with_tasks(__name__)

#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A frequent word occurs once in so many bytes of text or more often, which bounds the lexicon.
FREQUENT_EVERY = 1_000_000
#: Distinct words a task counts, or a worker remembers, before it starts afresh (about 250 bytes each).
REMEMBERED = 500_000
#: Texts that are decoded together.
TEXTS = 300
#: Longer words, in bytes, are left out of the lexicon.
LONG_WORD = 64


class Vocabulary:
    """Token bytes, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        held = json.loads(tokenizer_json)
        ids = held["model"]["vocab"]
        to_byte = {c: b for b, c in SYMBOLS.items()}
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, number in ids.items():
            self.tokens[number] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        self.model = Tokenizer.from_str(tokenizer_json).model

    def token_bytes(self) -> pa.Array:
        """The bytes of each id."""
        return pa.array(self.tokens, pa.large_binary())

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word by its merges alone, as 32-bit little-endian bytes."""
        merged = self.model.tokenize
        found = ([t.id for t in merged(w.decode("latin-1").translate(SYMBOLS))] for w in words)
        return [pack(f"<{len(ids)}i", *ids) for ids in found]


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """The minimal acyclic transducer of ``entries`` (word to 32-bit ids), as one block of bytes.

    Words enter in sorted order; when the next word leaves a branch, the branch's states are
    replaced by equal ones that exist already. Each arc carries how many words come before
    those beyond it, so the arcs of a word sum to its number, which finds its ids.
    """
    words = sorted(w for w in entries if w)
    arcs: list[dict[int, int]] = [{}]
    final = [False]
    known: dict[tuple, int] = {}
    path = [0]

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            form = (final[state], *arcs[state].items())
            same = known.setdefault(form, state)
            if same != state:
                arcs[path[-1]][next(reversed(arcs[path[-1]]))] = same

    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        settle(shared)
        for byte in word[shared:]:
            arcs.append({})
            final.append(False)
            arcs[path[-1]][byte] = len(arcs) - 1
            path.append(len(arcs) - 1)
        final[path[-1]] = True
        last = word
    settle(0)
    states = [0, *(s for s in known.values())]
    number = {s: i for i, s in enumerate(states)}
    beyond: dict[int, int] = {}
    for state in [*known.values(), 0]:  # a state is known only after all it leads to
        beyond[state] = final[state] + sum(beyond[t] for t in arcs[state].values())
    keys, targets, sums = [], [], []
    for state in states:
        passed = int(final[state])
        for byte, target in arcs[state].items():
            keys.append(number[state] << 8 | byte)
            targets.append(number[target])
            sums.append(passed)
            passed += beyond[target]
    order = np.argsort(np.array(keys, dtype=np.int64))
    ids = [np.frombuffer(entries[w], "<i4") for w in words]
    parts = [np.array(keys, np.int64)[order], np.array(targets, np.int64)[order], np.array(sums, np.int64)[order],
             np.array([final[s] for s in states], np.int64), np.cumsum([0, *map(len, ids)]).astype(np.int64),
             np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64)]
    return np.array([len(p) for p in parts], np.int64).tobytes() + b"".join(p.tobytes() for p in parts)


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as f:
            f.write(compiled)
            f.flush()
            held = np.frombuffer(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ), dtype=np.int64)
        stops = 6 + np.concatenate([[0], np.cumsum(held[:6])])
        self.keys, self.targets, self.sums, self.final, self.starts, self.ids = (held[a:b] for a, b in zip(stops[:-1], stops[1:]))

    def entry(self, number: int) -> bytes:
        """Ids of the word with this number."""
        return self.ids[self.starts[number]:self.starts[number + 1]].astype("<i4").tobytes()

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, or -1: all words step through the automaton together."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        number, state = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        if not len(self.keys):
            return np.full(len(words), -1)
        going = np.flatnonzero(lengths)
        step = 0
        while len(going):
            keys = state[going] << 8 | letters[starts[going] + step]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[at] == keys
            state[going[~hit]] = -1
            going, at = going[hit], at[hit]
            state[going], number[going] = self.targets[at], number[going] + self.sums[at]
            step += 1
            going = going[lengths[going] > step]
        return np.where((state > 0) & (self.final[np.maximum(state, 0)] == 1), number, -1)


def is_self_contained(piece: str) -> bool:
    """Whether a piece is split alike in every text: no white space at its ends but one leading space."""
    word = piece[1:] if piece[:1] == " " else piece
    return bool(word) and word == word.strip()


def split_piece(piece: str, split: Callable[[str], list[str]]) -> list[str]:
    """``split`` of a self-contained piece, at once for plain words and words before a stop."""
    word = piece[1:] if piece[:1] == " " else piece
    if word.isalpha():
        return [piece]
    letters = piece.rstrip(STOPS)
    if letters != piece and letters[letters[:1] == " ":].isalpha():
        return [letters, piece[len(letters):]]
    return split(piece)


class LexiconEncoder:
    """Encodes whole texts; remembers the ids of words."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        import regex

        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.split = regex.compile(SPLIT).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        """Start afresh with the special tokens alone."""
        self.known: dict[str, bytes] = {}  # words of letters
        self.rest = {w: pack("<i", n) for w, n in self.vocabulary.special.items()}

    def words(self, text: str) -> list[str]:
        """A text split as the tokenizer splits it, special tokens whole."""
        if self.special and any(s in text for s in self.vocabulary.special):
            return [y for x in self.special.split(text) if x for y in ([x] if x in self.vocabulary.special else self.split(x))]
        return self.split(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit little-endian bytes."""
        ids, stops = self.encode_all(pa.array(texts, pa.string()))
        return [ids[a:b].tobytes() for a, b in zip(stops[:-1], stops[1:])]

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts end to end, and where each text's ids stop (from 0)."""
        return join_pieces(texts, self.piece_ids, self.whole)

    def piece_ids(self, pieces: list[str]) -> list[bytes | None]:
        """Ids of distinct pieces, None for those that are split differently in some texts."""
        if len(self.known) + len(self.rest) > REMEMBERED:
            self.forget()
        ids, fresh = distinct_ids(pieces, self.known, self.word_ids, self.other)
        self.known.update(fresh)
        return ids

    def other(self, piece: str) -> bytes | None:
        """Ids of a piece that is more than one word of letters."""
        return self.whole(piece) if piece == "\n" or is_self_contained(piece) else None

    def whole(self, text: str) -> bytes:
        """Ids of a text split as a whole."""
        words = self.words(text)
        new = set(words).difference(self.known, self.rest)
        letters = [w for w in new if w[w[:1] == " ":].isalpha()]
        self.known.update(zip(letters, self.word_ids(letters)))
        rest = list(new.difference(letters))
        self.rest.update(zip(rest, self.vocabulary.merge([w.encode() for w in rest])))
        return b"".join([self.rest.get(w) or self.known[w] for w in words])

    def word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters: from the lexicon, or merged."""
        numbers = self.lexicon.find([w.encode() for w in words]).tolist()
        merged = iter(merge_words(self.vocabulary.model.tokenize, [w for w, n in zip(words, numbers) if n < 0]))
        return [next(merged) if n < 0 else self.lexicon.entry(n) for n in numbers]


def frequent_words(docs: DataFrame, every: int = FREQUENT_EVERY) -> list[str]:
    """Words, as the tokenizer splits them, that ``docs`` (text) hold once in ``every`` bytes or more often.

    All texts are counted. There can be no more than ``every`` such words, however large the
    corpus is, so they may pass through the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(SPLIT).findall
        found: Counter[str] = Counter()

        def words() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              names=["word", "times"])
            found.clear()
            return rows

        for batch in portions(batches):
            # Cutting before spaces is near enough for counts; encoding is exact in any case.
            numbers, _, pieces = cut_pieces(batch.column(1))
            for piece, times in zip(pieces, np.bincount(numbers, minlength=len(pieces)).tolist()):
                for word in split_piece(piece, split):
                    found[word] += times
            if len(found) > REMEMBERED:
                yield words()
        yield words()

    counted = docs.select(F.lit(None).cast("long"), F.col("text").cast("string")).mapInArrow(count, "word string, times long")
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    frequent = (counted.where(F.octet_length("word") <= LONG_WORD).groupBy("word").agg(F.sum("times").alias("times"))
                .where(F.col("times") >= size / every))
    return [row["word"] for row in frequent.select("word").collect()]


def encoded(batches: Iterator[pa.RecordBatch], encoder: LexiconEncoder) -> Iterator[pa.RecordBatch]:
    """Batches (doc_id, ids) of batches (doc_id, text), some megabytes of text at a time."""
    for batch in portions(batches):
        ids, stops = encoder.encode_all(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(ids))],
                                         names=["doc_id", "ids"])


def decoded(batches: Iterator[pa.RecordBatch], tokens: pa.Array) -> Iterator[pa.RecordBatch]:
    """Batches (doc_id, ids, text) of batches (doc_id, ids); ``tokens`` holds each id's bytes."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            own = batch.slice(at, TEXTS)
            lists = own.column("ids")
            stops = lists.offsets.to_numpy()
            joined = tokens.take(lists.values.slice(stops[0], stops[-1] - stops[0]))
            ends = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)[stops - stops[0]]
            held = (joined.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
            texts = [held[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([own.column("doc_id"), lists, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])


def encode_documents(docs: DataFrame, tokenizer_json: str, words: list[str], decode: bool = False) -> DataFrame:
    """doc_id and ids (array) of each whole text of ``docs`` (doc_id, text).

    ``words`` is the lexicon to compile, usually ``frequent_words``; it changes the speed,
    never the ids. Null and empty texts give no ids. With ``decode``, a column ``text`` holds what
    the ids decode to; the worker that encodes a text then decodes it too.
    """
    vocabulary = Vocabulary(tokenizer_json)
    entries = [w.encode() for w in words if w not in vocabulary.special]
    compiled = compile_lexicon(dict(zip(entries, vocabulary.merge(entries))))
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, compiled))
    name = "lexicon_" + hashlib.sha1(tokenizer_json.encode() + compiled).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(name, lambda: LexiconEncoder(Vocabulary(shared.value[0]), Lexicon(shared.value[1])))
        ids = encoded(batches, encoder)
        return decoded(ids, encoder.vocabulary.token_bytes()) if decode else ids

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>" + ", text string" * decode)


def decode_documents(ids: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, ids and text of encoded documents (doc_id, ids), special tokens included."""
    shared = ids.sparkSession.sparkContext.broadcast(tokenizer_json)
    name = "tokens_" + hashlib.sha1(tokenizer_json.encode()).hexdigest()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decoded(batches, kept(name, lambda: Vocabulary(shared.value).token_bytes()))

    return ids.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
