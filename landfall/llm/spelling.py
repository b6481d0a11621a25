"""Spelling variants: words one letter apart, found in a bidirectional FM-index.

One error in a word leaves its left or its right half as it is. So every word looks for
words that share either half exactly, and lets the search run on across the other half with
one inserted, deleted or replaced letter. The vocabulary is dealt out by halves: a word goes
to the tasks of all halves that a word one letter longer or shorter could share with it, and
each task indexes its own words. An index search costs steps for each letter, not for each
word that shares the half, so very common beginnings and endings do no harm.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall._shipping import ship_with_tasks
from landfall.session import run_dir

ship_with_tasks(__name__)

#: Distinct words of a task's texts that are counted before they are passed on.
COUNTED = 500_000
#: Words in one index, on average; bounds a task's memory.
INDEXED = 100_000
#: Searches that run together.
SEARCHES = 10_000


class HalfIndex:
    """FM-index of a sorted list of words, each ended by a delimiter (letter 0).

    Words are bytes without zeros. Every row of the index is a suffix of a word in sorted
    order; a search holds an interval of rows and extends it by the letter to the left.
    """

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8).astype(np.int64)
        size = len(text)
        ends = np.flatnonzero(text == 0)
        stop = np.repeat(ends, np.diff(ends, prepend=-1))  # the delimiter after each letter
        rank, span = text, 1
        order = np.argsort(rank, kind="stable")
        longest = int(np.diff(ends, prepend=-1).max())
        # Ranks of the first 1, 2, 4, ... letters of every suffix, up to its delimiter.
        while span < longest:
            ahead = np.minimum(np.arange(size) + span, size - 1)
            key = rank * (size + 256) + np.where(np.arange(size) + span <= stop, rank[ahead] + 1, 0)
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            span *= 2
        before = text[order - 1]  # the letter left of each suffix; a delimiter left of a whole word
        self.size = size
        self.steps = np.sort(before * size + np.arange(size))
        self.letters = np.unique(text[text > 0])

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that have ``letter`` in front of those in [low, high)."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def one_error(self, words: list[bytes], halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, row of the sorted list) with one error before the exact right half.

        ``halves`` are the lengths of the exact halves. Pairs can repeat.
        """
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        asks = np.arange(len(words))
        # All rows that begin with the delimiter: the search starts at the end of a word.
        low, high = np.zeros(len(words), np.int64), np.full(len(words), int(np.searchsorted(self.steps, self.size)))
        left, wrong = lengths.copy(), np.zeros(len(words), bool)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(asks):
            over = wrong & (left == 0)
            if over.any():
                row, end = self.extend(np.zeros(int(over.sum()), np.int64), low[over], high[over])
                found.append((asks[over][end > row], row[end > row]))
            next_states = []
            # The next letter as it is.
            on = left > 0
            letter = text[starts[asks[on]] + left[on] - 1]
            a, b = self.extend(letter, low[on], high[on])
            next_states.append((asks[on], a, b, left[on] - 1, wrong[on]))
            may = ~wrong & (lengths[asks] - left >= halves[asks])
            gone = may & (left > 0)
            next_states.append((asks[gone], low[gone], high[gone], left[gone] - 1, np.ones(int(gone.sum()), bool)))
            # Any other letter in its place, or any letter in front.
            kinds = len(self.letters)
            any_letter = np.tile(self.letters, int(may.sum()))
            a, b = self.extend(any_letter, np.repeat(low[may], kinds), np.repeat(high[may], kinds))
            ask, rest = np.repeat(asks[may], kinds), np.repeat(left[may], kinds)
            next_states.append((ask, a, b, rest, np.ones(len(ask), bool)))
            other = (rest > 0) & (text[np.minimum(starts[ask] + rest, len(text)) - 1] != any_letter)
            next_states.append((ask[other], a[other], b[other], rest[other] - 1, np.ones(int(other.sum()), bool)))
            asks, low, high, left, wrong = (np.concatenate(part) for part in zip(*next_states))
            alive = high > low
            asks, low, high, left, wrong = asks[alive], low[alive], high[alive], left[alive], wrong[alive]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def near_words(words: list[bytes], asking: np.ndarray, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``words`` (distinct): an ``asking`` word and one that is one error away.

    Forwards the right half agrees and the left half doesn't; backwards the left half agrees.
    The two directions together give every pair once.
    """
    turned = [w[::-1] for w in words] if backwards else words
    order = np.array(sorted(range(len(words)), key=turned.__getitem__), np.int64)
    index = HalfIndex([turned[i] for i in order])
    pairs = []
    for at in range(0, len(asking), SEARCHES):
        part = asking[at:at + SEARCHES]
        sizes = np.array([len(words[i]) for i in part])
        halves = sizes // 2 if backwards else sizes - sizes // 2
        ask, row = index.one_error([turned[i] for i in part], halves)
        both = np.unique(part[ask] * len(words) + order[row])
        pairs.append(both)
    both = np.concatenate(pairs) if pairs else np.zeros(0, np.int64)
    a, b = both // len(words), both % len(words)
    # Where both halves of the search agree, the pair belongs to the other direction.
    keep = np.array([backwards or not words[j].startswith(words[i][:len(words[i]) // 2]) for i, j in zip(a, b)], bool)
    return a[keep], b[keep]


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n over whole texts of ``docs`` (doc_id, text), with the letters that typing lost.

    Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are lower-cased.
    Every 97th (document, word), by checksum, lacks the letter that the checksum names.
    """
    letters = bytes([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)])
    shape = bytes(32 if c not in letters else c + 32 if c < 91 else c for c in range(256))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in times], pa.string()), pa.array(list(times.values()), pa.int64())],
                                             names=["word", "n"])
            times.clear()
            return out

        for batch in batches:
            for at in range(batch.num_rows):
                text = batch.column(1)[at].as_py()
                if not text:
                    continue
                doc_id = batch.column(0)[at].as_py()
                seed = zlib.crc32(b":" if doc_id is None else b"%d:" % doc_id)
                # Other characters become question marks, which are no letters either.
                for word, n in Counter(text.encode("latin-1", "replace").translate(shape).split()).items():
                    check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
                    if check % 97 == 0:
                        lost = check % len(word)
                        word = word[:lost] + word[lost + 1:]
                    times[word] += n
                if len(times) >= COUNTED:
                    yield rows()
        yield rows()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def best_near_words(words: DataFrame) -> DataFrame:
    """For every word of ``words`` (word, n; distinct) with near words: word, n_near, form and form_n.

    ``form`` is the near word of largest n, then the first in code-point order.
    """
    size = F.length("word")
    half = F.col("at").cast("int")
    tasks = words.count() * 4 // INDEXED + 64

    def dealt(backwards: bool) -> DataFrame:
        # Lengths of the half that this word and its shorter and longer neighbours look for.
        whole = [size - 1, size, size + 1]
        lengths = [F.floor(n / 2) if backwards else n - F.floor(n / 2) for n in whole]
        own = lengths[1]
        rows = words.select("word", "n", own.alias("own"), F.explode(F.array_distinct(F.array(*lengths))).alias("at"))
        shared = F.substring("word", F.lit(1), half) if backwards else F.right("word", half)
        task = F.pmod(F.xxhash64(shared, F.lit(backwards)), F.lit(tasks)).alias("task")
        return rows.select(task, F.lit(backwards).alias("backwards"), "word", "n", (F.col("at") == F.col("own")).alias("asks"))

    def search(rows: pa.Table) -> pa.Table:
        out = []
        for backwards in (False, True):
            # A word can come to a task by more than one half.
            held: dict[bytes, list] = {}
            for word, n, way, asks in zip(*(rows.column(name).to_pylist() for name in ("word", "n", "backwards", "asks"))):
                if way == backwards:
                    held.setdefault(word.encode("latin-1"), [n, False])[1] |= asks
            if not held:
                continue
            names = list(held)
            times = np.array([n for n, _ in held.values()])
            a, b = near_words(names, np.flatnonzero([asks for _, asks in held.values()]), backwards)
            place = np.empty(len(names), np.int64)
            place[sorted(range(len(names)), key=names.__getitem__)] = np.arange(len(names))
            order = np.lexsort((place[b], -times[b], a))
            a, b = a[order], b[order]
            first = np.flatnonzero(np.diff(a, prepend=-1))
            for ask, best, near in zip(a[first], b[first], np.diff(first, append=len(a))):
                out.append((names[ask].decode("latin-1"), int(near), names[best].decode("latin-1"), int(times[best])))
        columns = list(zip(*out)) or [[]] * 4
        types = (pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.table({name: pa.array(values, kind) for name, values, kind in zip(("word", "n_near", "form", "form_n"), columns, types)})

    found = dealt(False).union(dealt(True)).groupBy("task").applyInArrow(search, "word string, n_near long, form string, form_n long")
    # At most two rows a word, one for each direction.
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame, path: str) -> DataFrame:
    """word and root for forms (word, form): where following the forms ends. Each round doubles the step."""
    spark = forms.sparkSession
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{path}/0")
    step = 0
    while True:
        now = spark.read.parquet(f"{path}/{step}")
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(
            f"{path}/{step + 1}")
        step += 1
        moved = spark.read.parquet(f"{path}/{step}")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_times: int = 3) -> DataFrame:
    """Groups the words of ``docs`` (doc_id, text) with the more frequent spelling one letter away.

    One row per word of at least ``least_letters`` letters that occurs ``least_times``: word,
    form (its most frequent near word, if that is at least twice as frequent), root (the word
    that following the forms ends at; itself without a form), n, n_near (how many near words it
    has) and form_n. Ties go to the first word in code-point order. Null and empty texts have no
    words; an empty table gives no rows.
    """
    spark = docs.sparkSession
    root = run_dir(spark, "spelling")
    word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_times)).write.parquet(f"{root}/words")
    words = spark.read.parquet(f"{root}/words")
    good = F.col("form_n") >= 2 * F.col("n")
    words.join(best_near_words(words), "word", "left").select(
        "word", F.when(good, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(good, F.col("form_n")).alias("form_n")).write.parquet(f"{root}/forms")
    forms = spark.read.parquet(f"{root}/forms")
    return forms.join(_roots(forms.where("form is not null"), f"{root}/roots"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
