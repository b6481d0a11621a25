"""Whole-text encoding with a tokenizer file, one distinct word at a time.

Both tokenizer kinds split a text before they merge anything, so a piece that
starts and ends on such a split has the same ids in every text. Encoding each
distinct piece once per worker gives the tokenizer's own ids at a fraction of its
cost. Texts that cannot be cut safely go through the tokenizer whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall._shipping import ship_with_tasks
from landfall.llm.workers import kept

ship_with_tasks(__name__)

#: Distinct pieces in each of the two generations a worker remembers (about 150 bytes each); a
#: dictionary of 2 ** 20 slots grows beyond two thirds.
GENERATION = (1 << 20) * 2 // 3 - 1
#: Marks that may follow a word and are no part of special tokens.
STOPS = ".,;:!?*#$%&"
#: Bytes of text that are cut into pieces together; a longer text goes alone.
PORTION = 8 << 20


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


SYMBOLS = byte_symbols()


def portions(batches: Iterator[pa.RecordBatch], size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices whose texts (the second column) hold about ``size`` bytes."""
    for batch in batches:
        stops = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = int(stops[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(stops, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def cut_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Texts cut before each single space and around each single line end.

    Returns each piece's number among the distinct ones, where each text's pieces stop (from
    0), and the distinct pieces. A null or empty text is one empty piece.
    """
    cut = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), " ", "\0 ")
    lists = pc.split_pattern(pc.replace_substring(cut, "\n", "\0\n\0"), "\0")
    pieces = lists.flatten().dictionary_encode()
    stops = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy().astype(np.int64))])
    return pieces.indices.to_numpy(), stops, pieces.dictionary.to_numpy(zero_copy_only=False).tolist()


def join_pieces(texts: pa.Array, ids_of: Callable[[list[str]], list[bytes | None]],
                whole: Callable[[str], bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``texts`` end to end, and where each text's ids stop (from 0).

    ``ids_of`` gives the ids of distinct pieces, None where they depend on the text around
    the piece; texts with such a piece are encoded by ``whole``.
    """
    numbers, stops, pieces = cut_pieces(texts)
    ids = ids_of(pieces)
    unsafe = np.array([own is None for own in ids], bool)
    held_zero = pc.fill_null(pc.match_substring(texts, "\0"), False).to_numpy(zero_copy_only=False)
    apart = held_zero | (np.add.reduceat(unsafe[numbers], stops[:-1], dtype=np.int64) > 0 if len(texts) else held_zero)
    if apart.any():
        # Such a text becomes one piece of its own and empty ones.
        numbers = numbers.copy()
        ids.append(b"")
        empty = len(ids) - 1
        for n in np.flatnonzero(apart).tolist():
            numbers[stops[n]:stops[n + 1]] = empty
            text = texts[n].as_py()
            if text:
                numbers[stops[n]] = len(ids)
                ids.append(whole(text))
    joined = pa.array(ids, pa.large_binary()).take(pa.array(numbers))
    ends = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)
    held = joined.buffers()[2]
    return np.frombuffer(held, "<i4", int(ends[-1]) // 4) if held else np.zeros(0, "<i4"), ends[stops] // 4


def merge_words(merge: Callable[[str], list], words: list[str]) -> list[bytes]:
    """Ids of words of letters, with or without a space before them, by ``merge`` of a byte-level model."""
    found: list[bytes] = []
    for at in range(0, len(words), 500):
        own = words[at:at + 500]
        tokens = [merge(word.replace(" ", SYMBOLS[32]) if word.isascii() else "".join(map(SYMBOLS.__getitem__, word.encode()))) for word in own]
        ids = np.array([token.id for word in tokens for token in word], "<u4").tobytes()
        stops = [0, *accumulate(4 * len(word) for word in tokens)]
        found += [ids[a:b] for a, b in pairwise(stops)]
    return found


def distinct_ids(pieces: list[str], known: dict[str, bytes], word_ids: Callable[[list[str]], list[bytes]],
                 other: Callable[[str], bytes | None]) -> tuple[list[bytes | None], dict[str, bytes]]:
    """Ids of distinct pieces, and those of the words among them that ``known`` lacks.

    Marks after a word are always split from it, so a word is merged once whatever follows
    it. ``word_ids`` merges words of letters, ``other`` anything else.
    """
    letters = [piece.rstrip(STOPS) for piece in pieces]
    ids = list(map(known.get, letters))
    new = list({word for word, own in zip(letters, ids) if own is None and word[word[:1] == " ":].isalpha()})
    fresh = dict(zip(new, word_ids(new)))
    marks: dict[str, bytes] = {}
    for n, (piece, word) in enumerate(zip(pieces, letters)):
        own = ids[n]
        if own is None:
            own = fresh.get(word)
        if own is None or len(word) < len(piece) and not word[-1].isalpha():
            own = other(piece)
        elif len(word) < len(piece):
            after = piece[len(word):]
            if after not in marks:
                marks[after] = other(after)
            own = own + marks[after]
        ids[n] = own
    return ids, fresh


class UnsafeCut(ValueError):
    """A piece whose ids depend on the text around it."""


class PieceIds(dict):
    """Ids of a piece as little-endian unsigned 32-bit bytes, computed on first use."""

    def __init__(self, tokenizer, spaces_count: bool, generation: int):
        super().__init__()
        self.generation = generation
        self.tokenizer = tokenizer
        self.merged = tokenizer.model.tokenize
        self.spaces_count = spaces_count
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.compute(piece)
        if len(self) >= self.generation:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def compute(self, piece: str) -> bytes:
        word = piece
        if self.spaces_count:
            word = piece[1:] if piece[:1] == " " else piece
            if piece != "\n" and (not word or word != word.strip()):
                raise UnsafeCut(piece)
        if word[-1] in STOPS and word.rstrip(STOPS)[-1:].isalpha():
            # Letters and the marks after them are always split.
            letters = piece.rstrip(STOPS)
            return self[letters] + self[piece[len(letters):]]
        if word.isalpha():
            # One word of letters goes straight to the merges, unless it needs normalising first.
            plain = piece if self.spaces_count else word.lower() if word.isascii() else word
            if self.spaces_count or plain.isascii() or plain == plain.lower() and is_normalized("NFC", plain):
                symbols = plain.replace(" ", SYMBOLS[32]) if plain.isascii() else "".join(map(SYMBOLS.__getitem__, plain.encode()))
                ids = [t.id for t in self.merged(symbols)]
                return pack(f"<{len(ids)}I", *ids)
        return self.whole(piece)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; null counts as empty."""
        if not text:
            return b""
        if self.spaces_count:
            # Cut before each single space and around each single line end.
            if "\0" not in text:
                try:
                    pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
                    return b"".join(map(self.__getitem__, pieces))
                except UnsafeCut:
                    pass
            return self.whole(text)
        # str.split() also cuts at these four, which the tokenizer treats as symbols.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


def piece_ids(tokenizer_json: str, spaces_count: bool, generation: int = GENERATION) -> PieceIds:
    """The worker's encoder for a tokenizer file's text, which remembers up to two ``generation`` pieces.

    ``spaces_count``: byte-level tokenizers keep white space as tokens; others drop it.
    """
    name = "pieces_" + hashlib.sha1(tokenizer_json.encode()).hexdigest()

    def make() -> PieceIds:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return PieceIds(tokenizer, spaces_count, generation)

    return kept(name, make)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
