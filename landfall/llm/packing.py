"""Cost-balanced packing of documents into fixed-length training sequences.

A document piece costs attention a linear and a quadratic share of its length. Pieces
go, longest first, to the cheapest sequence that still has room for them; a piece that
fits nowhere is cut. Sequences fill up completely, so no padding is left.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall._shipping import ship_with_tasks
from landfall.llm.words import GENERATION, piece_ids, read_tokenizer

ship_with_tasks(__name__)

#: Cost of a piece of n tokens: n + QUADRATIC * n * n.
QUADRATIC = 1 / 1024
#: Sequences that are filled together; bounds a task's memory and the choice for a piece.
TOGETHER = 256


def fill(pieces: list[tuple[int, int, int]], capacities: list[int]) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int, int]]]:
    """Fill sequences of the given capacities from ``pieces`` (document, start, length).

    Returns the placed pieces (document, start, length, sequence, offset) and what is left
    over. The pieces must hold at least as many tokens as the sequences.
    """
    room = np.array(capacities, dtype=np.int64)
    cost = np.zeros(len(room))
    used = np.zeros(len(room), dtype=np.int64)
    waiting = [(-length, doc, start) for doc, start, length in pieces if length]
    heapq.heapify(waiting)
    placed = []
    free = int(room.sum())
    while free:
        length, doc, start = heapq.heappop(waiting)
        length = -length
        fits = room >= length
        if fits.any():
            at, taken = int(np.where(fits, cost, np.inf).argmin()), length
        else:
            at = int(room.argmax())
            taken = int(room[at])
            heapq.heappush(waiting, (taken - length, doc, start + taken))
        placed.append((doc, start, taken, at, int(used[at])))
        used[at] += taken
        room[at] -= taken
        cost[at] += taken + QUADRATIC * taken * taken
        free -= taken
    return placed, [(doc, start, -length) for length, doc, start in waiting]


def powers_of_two(n: int) -> list[int]:
    return [1 << bit for bit in range(n.bit_length() - 1, -1, -1) if n >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048, spaces_count: bool = False,
                   remembered: int = GENERATION) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``length`` tokens.

    One row per piece: doc_id, start (the document's ids before it), length, ids_crc32,
    doc_tokens, sequence_id and offset (gapless from 0 in its sequence). A document's ids
    end with ``end_id``; null and empty texts hold that id alone. Each input partition is
    packed by itself, a bounded number of sequences at a time; its last tokens, fewer than
    one sequence, go to shorter sequences whose lengths are powers of two, so that nothing
    is padded. Repeated and null doc_ids are packed as they come. Other columns are ignored.
    ``remembered`` bounds the words whose ids a worker keeps, at about 300 bytes each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        next_sequence = TaskContext.get().partitionId() << 40
        encoder = piece_ids(shared.value, spaces_count, remembered)
        end = np.array([end_id], dtype="<u4").tobytes()
        ids: dict[int, tuple[int | None, bytes]] = {}  # by arrival: doc_id and all its ids
        pieces: list[tuple[int, int, int]] = []
        held = arrived = 0

        def rows(capacities: list[int]) -> pa.RecordBatch:
            nonlocal pieces, held, next_sequence
            placed, pieces = fill(pieces, capacities)
            held -= sum(capacities)
            out = [(ids[doc][0], start, taken, zlib.crc32(ids[doc][1][4 * start:4 * (start + taken)]),
                    len(ids[doc][1]) // 4, next_sequence + at, offset) for doc, start, taken, at, offset in placed]
            next_sequence += len(capacities)
            waiting = {doc for doc, _, _ in pieces}
            for doc in [x for x in ids if x not in waiting]:
                del ids[doc]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                encoded = encoder.encode(text) + end
                ids[arrived] = (doc_id, encoded)
                pieces.append((arrived, 0, len(encoded) // 4))
                held += len(encoded) // 4
                arrived += 1
                while held >= TOGETHER * length:
                    yield rows([length] * TOGETHER)
        if held >= length:
            yield rows([length] * (held // length))
        if held:
            yield rows(powers_of_two(held))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
