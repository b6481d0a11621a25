"""Phrases whose words come together more often than their parts suggest.

Texts become blocks of numbers once. Then the same step runs for two, three and four words:
the frequent items of a length get numbers, frequent ones low numbers, and each block counts
the pairs of neighbouring items. Two items that overlap in all but their outer words make the
phrase that is one word longer, so every longer phrase is a pair, too. A block counts its
pairs by tiles of the rank-by-rank table: tiles with many pairs are arrays addressed directly,
all others are sorted coordinate lists.

The distinct items of a block are dealt out over parts by a hash. A part adds up what all
blocks counted and answers each block with the numbers of its items. Items and answers travel
as packed arrays, a few bytes each. A block carries only the numbers of items that it holds
itself, so neither the vocabulary nor the phrases of the corpus are ever in one place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall._shipping import ship_with_tasks
from landfall.session import run_dir

ship_with_tasks(__name__)

#: Characters that end a piece of text; phrases don't cross them.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: Words after which a block is closed; bounds a task's memory.
BLOCK_WORDS = 1_500_000
#: Ranks along one side of a tile.
TILE = 1024
#: A tile is an array when it holds at least one pair for so many of its cells.
CELLS_PER_PAIR = 32

#: Bytes of text for which there is a further part; a part is added up in one task.
PART_TEXT = 32 << 20

#: A block's items of one part, or its text when there is no part; ``n`` counts them.
BLOCK = "block long, lang string, part int, n long, items binary, times binary"


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, those of equal weight side by side."""
    planes = np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").ravel()


def packed_words(words: list[bytes]) -> bytes:
    """Words, which hold no spaces, as compressed bytes."""
    data = b" ".join(words)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked_words(data: bytes) -> list[bytes]:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True).split(b" ")


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of ranks: first, second, times, and each row's place among them."""
    places = np.empty(len(first), np.int64)
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    known = 0
    across = int(second.max(initial=0)) // TILE + 1
    tile = first // TILE * across + second // TILE
    tiles, sizes = np.unique(tile, return_counts=True)
    dense = tiles[sizes * CELLS_PER_PAIR >= TILE * TILE]
    for one in dense:
        rows = np.flatnonzero(tile == one)
        top, left = one // across * TILE, one % across * TILE
        cell = (first[rows] - top) * TILE + second[rows] - left
        times = np.bincount(cell, minlength=TILE * TILE)
        used = np.flatnonzero(times)
        times[used], times_used = np.arange(len(used)), times[used]
        places[rows] = known + times[cell]
        held.append((top + used // TILE, left + used % TILE, times_used))
        known += len(used)
    rows = np.flatnonzero(~np.isin(tile, dense)) if len(dense) else np.arange(len(first))
    width = int(second.max(initial=0)) + 1
    keys, place, times = np.unique(first[rows] * width + second[rows], return_inverse=True, return_counts=True)
    places[rows] = known + place
    held.append((keys // width, keys % width, times))
    a, b, n = (np.concatenate(part) for part in zip(*held))
    return a, b, n, places


def in_parts(part: np.ndarray, order: np.ndarray, parts: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """New places for items, part by part in ``order``: each item's place, and the items of each part that has any."""
    order = order[np.argsort(part[order], kind="stable")]
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    stops = np.cumsum(np.bincount(part, minlength=parts))
    return places, [(n, own) for n, own in enumerate(np.split(order, stops[:-1])) if len(own)]


def block_rows(block: int, lang: str | None, dealt: list[tuple[int, int, bytes, bytes]], text: np.ndarray | None, words: int = 0) -> pa.RecordBatch:
    """A block's items by part (part, n, items, times), and one more row with its ``text``."""
    rows = [*dealt, *([] if text is None else [(None, words, packed(text), None)])]
    part, n, items, times = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_pydict({
        "block": pa.array([block] * len(rows), pa.int64()), "lang": pa.array([lang] * len(rows), pa.string()), "part": pa.array(part, pa.int32()),
        "n": pa.array(n, pa.int64()), "items": pa.array(items, pa.binary()), "times": pa.array(times, pa.binary())})


def word_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """Texts of ``docs`` (lang, text) as blocks of one language each.

    Rows are the distinct words of a block by part, and one row with its text: the words'
    places in order, with -1 where a piece ends.
    """
    shape = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + ENDS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(ENDS))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        held: dict[str, tuple[defaultdict[bytes, int], list[np.ndarray]]] = {}
        words = 0

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal block
            for lang, (known, texts) in held.items():
                items = np.concatenate(texts) - 1
                names = [*known][1:]
                times = np.bincount(items[items >= 0], minlength=len(names))
                part = np.fromiter(map(crc32, names), np.int64, len(names)) % parts
                places, dealt = in_parts(part, np.arange(len(names)), parts)
                text = np.append(places, -1)[items]
                yield block_rows(block, lang, [(n, len(own), packed_words([names[i] for i in own.tolist()]), packed(times[own])) for n, own in dealt],
                                 text, int(times.sum()))
                block += 1
            held.clear()

        for batch in batches:
            for at in range(batch.num_rows):
                lang = batch.column(0)[at].as_py()
                text = (batch.column(1)[at].as_py() or "").encode()
                found = text.translate(shape).replace(b".", b" . ").split()
                if lang not in held:
                    known: defaultdict[bytes, int] = defaultdict()
                    known.default_factory = known.__len__
                    held[lang] = known, []
                known, texts = held[lang]
                # The end of a piece is item 0, also between two texts.
                end = known[b"."]
                texts.append(np.fromiter(map(known.__getitem__, found), np.int32, len(found)))
                texts.append(np.array([end], np.int32))
                words += len(found) + 1
                if words >= BLOCK_WORDS:
                    yield from rows()
                    words = 0
        yield from rows()

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("string")).mapInArrow(number, BLOCK)


def numbered_items(blocks: DataFrame, least: int, parts: int, words: bool) -> DataFrame:
    """The items that all blocks together hold ``least`` times, and what each block needs to know of them.

    Items are rows with a ``rank``, a number of their own: lang and word, or the ranks of the
    two overlapping parts as ``first`` and ``second``; and f. Rows with a ``block`` hold the
    ranks of its items of one part in their order, -1 for items that are too rare.
    """
    key = "lang string, word string" if words else "first long, second long"

    def add_up(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        sizes = rows["n"].to_numpy()
        times = np.concatenate([unpacked(x.as_py()) for x in rows["times"]])
        if words:
            langs = rows["lang"].combine_chunks().dictionary_encode()
            own = pa.array([word for x in rows["items"] for word in unpacked_words(x.as_py())], pa.binary()).dictionary_encode()
            known = len(own.dictionary)
            keys = np.repeat(langs.indices.to_numpy().astype(np.int64), sizes) * known + own.indices.to_numpy()
        else:
            keys = np.concatenate([np.cumsum(unpacked(x.as_py())) for x in rows["items"]])
        distinct, place = np.unique(keys, return_inverse=True)
        f = np.zeros(len(distinct), np.int64)
        np.add.at(f, place, times)
        found = np.flatnonzero(f >= least)
        found = found[np.argsort(-f[found], kind="stable")]
        rank = np.full(len(distinct), -1, np.int64)
        rank[found] = np.arange(len(found)) * parts + part
        if rank.max() >= 1 << 31:
            raise OverflowError("more than two billion frequent phrases")
        answers = [packed(x) for x in np.split(rank[place], np.cumsum(sizes)[:-1])]
        keys = distinct[found]
        named = ({"lang": langs.dictionary.take(pa.array(keys // known)), "word": own.dictionary.take(pa.array(keys % known)).cast(pa.string())} if words
                 else {"first": pa.array(keys >> 32), "second": pa.array(keys & 0xFFFFFFFF)})
        items = pa.table({"rank": pa.array(rank[found]), **named, "f": pa.array(f[found])})
        told = pa.table({"block": rows["block"], "part": rows["part"], "ranks": pa.array(answers, pa.binary())})
        return pa.concat_tables([told, items], promote_options="default")

    return blocks.where("part is not null").groupBy("part").applyInArrow(add_up, f"block long, part int, ranks binary, rank long, {key}, f long")


def next_blocks(blocks: DataFrame, numbered: DataFrame, parts: int, last: bool) -> DataFrame:
    """Blocks of the phrases one word longer, whose two overlapping parts are both frequent.

    The ``last`` blocks have no text of their own.
    """
    def pair(text: pa.Table, known: pa.Table) -> pa.Table:
        block, dealt, longer = None, [], None
        if text.num_rows and known.num_rows:
            block = text["block"][0].as_py()
            items = unpacked(text["items"][0].as_py())
            known = known.sort_by("part")
            ranks = np.concatenate([unpacked(x.as_py()) for x in known["ranks"]])
            frequent = np.flatnonzero(ranks >= 0)
            order = frequent[np.argsort(ranks[frequent])]
            # Ranks within the block keep the order of the corpus's ranks.
            local = np.full(len(ranks) + 1, -1, np.int64)
            local[order] = np.arange(len(order))
            items = local[items]
            at = np.flatnonzero((items[:-1] >= 0) & (items[1:] >= 0))
            if len(at):
                a, b, times, found = count_pairs(items[at], items[at + 1])
                keys = ranks[order[a]] << 32 | ranks[order[b]]
                mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                part = ((mixed ^ mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
                places, own = in_parts(part, np.argsort(keys), parts)
                dealt = [(n, len(x), packed(np.diff(keys[x], prepend=0)), packed(times[x])) for n, x in own]
                if not last:
                    longer = np.full(len(items), -1, np.int64)
                    longer[at] = places[found]
        return pa.Table.from_batches([block_rows(block, None, dealt, longer)])

    texts = blocks.where("part is null").select("block", "items")
    told = numbered.where("block is not null").select(F.col("block").alias("of"), "part", "ranks")
    return texts.groupBy("block").cogroup(told.groupBy("of")).applyInArrow(pair, BLOCK)


def _whole(x: str) -> str:
    return f"cast({x} as decimal(20, 0))"


def _cut(left: str, right: str, number: int) -> str:
    """A cut after ``number`` words as a struct that orders by score."""
    score = f"(2000000 * {_whole('f')}) div ({_whole(left)} + {_whole(right)})"
    return f"struct(cast({score} as long) as score, {number} as cut, {left} as l, {right} as r)"


def phrase_counts(docs: DataFrame, least: int = 30) -> tuple[DataFrame, list[DataFrame]]:
    """Words of ``docs`` (lang, text) per language, and all phrases of 2, 3 and 4 words found ``least`` times.

    Words: lang, n. Phrases: rank, lang, phrase, f (times), the ranks of the two overlapping
    ``parts`` (numbers in the table of phrases one word shorter), and ``cuts``: the score of
    each way to cut the phrase in two.
    """
    spark = docs.sparkSession
    root = run_dir(spark, "collocations")
    size_of_text = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    parts = max(3 * spark.sparkContext.defaultParallelism, size_of_text // PART_TEXT + 1)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    blocks = stored(word_blocks(docs, parts), "blocks1")
    totals = blocks.where("part is null").groupBy("lang").agg(F.sum("n").alias("n"))
    found = []
    numbered = stored(numbered_items(blocks, least, parts, True), "numbered1")
    known = numbered.where("rank is not null").select(
        "rank", "lang", F.col("word").alias("phrase"), "f", F.col("f").alias("head"), F.col("f").alias("tail"))
    for size in (2, 3, 4):
        blocks = stored(next_blocks(blocks, numbered, parts, size == 4), f"blocks{size}")
        numbered = stored(numbered_items(blocks, least, parts, False), f"numbered{size}")
        a = known.select(F.col("rank").alias("first"), "lang", F.col("phrase").alias("left"), F.col("f").alias("most_left"),
                         F.col("head"), *([F.col("halves").alias("left_halves")] if size == 4 else []))
        b = known.select(F.col("rank").alias("second"), F.col("phrase").alias("right"), F.col("f").alias("most_right"),
                         F.col("tail"), *([F.col("halves").alias("right_halves")] if size == 4 else []))
        # head and tail: how often the first and the last word occur alone.
        cuts = [_cut("head", "most_right", 1)]
        if size == 4:
            cuts.append(_cut("left_halves.first", "right_halves.second", 2))
        if size > 2:
            cuts.append(_cut("most_left", "tail", size - 1))
        phrases = numbered.where("rank is not null").select("rank", "first", "second", "f").join(a, "first").join(b, "second").select(
            "rank", "lang", F.concat_ws(" ", "left", F.substring_index("right", " ", -1)).alias("phrase"), "f", "head", "tail", "first", "second",
            # The counts of the two overlapping parts.
            F.struct(F.col("most_left").alias("first"), F.col("most_right").alias("second")).alias("halves"),
            F.expr(f"array({', '.join(cuts)})").alias("cuts"))
        known = stored(phrases, f"ranked{size}")
        found.append(known)
    return totals, found


def _covered(shorter: DataFrame, longer: list[DataFrame]) -> DataFrame:
    """``shorter`` without phrases that mostly occur inside one of the ``longer`` (rank of the part, f)."""
    inside = longer[0]
    for more in longer[1:]:
        inside = inside.union(more)
    most = inside.groupBy("rank").agg(F.max("f").alias("inside"))
    return shorter.join(most, "rank", "left").where(f"inside is null or 100 * {_whole('inside')} < 80 * {_whole('f')}")


def _parts(phrases: DataFrame) -> DataFrame:
    """The rank of each phrase's two parts with the phrase's own count."""
    return phrases.select(F.explode(F.array("first", "second")).alias("rank"), "f")


def collocations(docs: DataFrame, least: int = 30, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to four words of each language in ``docs`` (lang, text).

    A to Z are lower-cased; words are separated by spaces and tabs, pieces by punctuation and
    line ends. A phrase that occurs a times scores floor(2000000 a / (l + r)), where l and r
    count its two parts at the cut that scores lowest. A phrase is left out when a longer one
    around it has 80 % of its count. Returns lang, rank (from 1), phrase, a, l, r, n (words of
    the language) and score. A null lang is ``und``; null and empty texts hold no words; an
    empty table gives no rows.
    """
    totals, (two, three, four) = phrase_counts(docs, least)
    # A pair is inside a four-word phrase when it is inside one of that phrase's parts.
    deep = _parts(four).withColumnRenamed("rank", "part").join(three.select(F.col("rank").alias("part"), "first", "second"), "part")
    kept = _covered(two, [_parts(three), _parts(deep)]).unionByName(
        _covered(three, [_parts(four)]), allowMissingColumns=True).unionByName(four, allowMissingColumns=True)
    scored = kept.select("lang", "phrase", F.col("f").alias("a"), F.array_min("cuts").alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
