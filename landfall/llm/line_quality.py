"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's evidence comes from its own features and those of the
lines beside it; neighbouring labels attract or repel each other. Forward-backward
marginals give each line's probability of being good; their mean weighted by line length
is calibrated into the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall._shipping import ship_with_tasks

ship_with_tasks(__name__)

CAPITALS = bytes(range(65, 91))
PLAIN = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b) in " .,;:'\"-()\t\r")
DIGITS = b"0123456789"
OWN_FEATURES = 7
#: Weights of a model: a constant, three lines' features, then the two label-pair scores.
SIZE = 1 + 3 * OWN_FEATURES


def own_features(line: str) -> tuple[float, ...]:
    raw = line.encode()
    size = len(raw) or 1
    words = line.split()
    count = len(words) or 1
    return (
        1 - len(raw.translate(None, CAPITALS)) / size,
        len(raw.translate(None, PLAIN)) / size,
        1 - len(raw.translate(None, DIGITS)) / size,
        sum(map(eq, words, words[1:])) / count,
        1 - len(set(words)) / count,
        min(len(line) / count, 40) / 40 if words else 0.0,
        float(not words),
    )


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with its neighbours' beside them, and the lines' lengths."""
    lines = (text or "").split("\n")
    own = np.array([own_features(x) for x in lines])
    edge = np.zeros((1, OWN_FEATURES))
    features = np.concatenate(
        [np.ones((len(lines), 1)), own, np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge])], axis=1)
    return features, np.array([len(x) for x in lines], dtype=np.float64)


def marginals(evidence: np.ndarray, starts: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many documents at once.

    ``evidence``: log-odds of "good" per line, documents one after another from ``starts`` (with
    the end); ``same``: log score of two good and of two bad lines in a row. Returns the probability of
    "good" per line, and per line the expected pairs (both good, both bad) with the line before it.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = starts[:-1][order], lengths[order]
    # Docs still running at step t are a prefix of the order.
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    emit = np.stack([1 / (1 + np.exp(-evidence)), 1 / (1 + np.exp(evidence))], axis=1)
    pair = np.array([[np.exp(same[0]), 1.0], [1.0, np.exp(same[1])]])
    ahead, back = emit.copy(), np.ones_like(emit)
    for t, n in enumerate(running):
        at = first[:n] + t
        if t:
            ahead[at] = (ahead[at - 1] @ pair) * emit[at]
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for t in range(len(running) - 1, 0, -1):
        at = first[:running[t]] + t
        back[at - 1] = (back[at] * emit[at]) @ pair.T
        back[at - 1] /= back[at - 1].sum(axis=1, keepdims=True)
    good = ahead * back
    good = good[:, 0] / good.sum(axis=1)
    pairs = np.zeros_like(emit)
    inner = np.ones(len(evidence), dtype=bool)
    inner[starts[:-1]] = False
    at = np.flatnonzero(inner)
    both = ahead[at - 1][:, :, None] * pair * (emit[at] * back[at])[:, None, :]
    both /= both.sum(axis=(1, 2), keepdims=True)
    pairs[at] = both[:, [0, 1], [0, 1]]
    return good, pairs


def train(features: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 150, decay: float = 1e-3) -> np.ndarray:
    """Weights that make each document's lines carry its label (1 good, 0 bad), by Adam on the likelihood.

    Both labels weigh the same, and so does every document, however many lines it has.
    """
    lengths = np.diff(starts)
    share = {y: max(1, (labels == y).sum()) for y in (0, 1)}
    weight = np.repeat(np.array([1 / share[y] for y in labels]) / lengths, lengths) / 2
    truth = np.repeat(labels, lengths).astype(np.float64)
    inner = np.ones(len(truth))
    inner[starts[:-1]] = 0
    true_pairs = np.stack([truth * inner, (1 - truth) * inner], axis=1)
    w, mean, square = np.zeros(SIZE + 2), np.zeros(SIZE + 2), np.zeros(SIZE + 2)
    for step in range(1, steps + 1):
        good, pairs = marginals(np.clip(features @ w[:SIZE], -30, 30), starts, w[SIZE:])
        slope = np.concatenate([features.T @ (weight * (truth - good)), weight @ (true_pairs - pairs)]) - decay * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w = w + 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        w[SIZE:] = np.clip(w[SIZE:], -3, 3)
    return w


def good_shares(features: np.ndarray, lengths: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities of being good, for each document."""
    good, _ = marginals(np.clip(features @ weights[:SIZE], -30, 30), starts, weights[SIZE:SIZE + 2])
    lengths = lengths + 1  # so that empty texts have a share too
    return np.add.reduceat(good * lengths, starts[:-1]) / np.add.reduceat(lengths, starts[:-1])


def calibrate(shares: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slope and offset that turn a share into the probability of label 1 (both labels equally likely)."""
    x = np.stack([shares, np.ones_like(shares)], axis=1)
    weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    fitted = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ fitted))
        slope = x.T @ (weight * (labels - chance)) - 1e-4 * fitted
        curve = (x * (weight * chance * (1 - chance))[:, None]).T @ x + 1e-4 * np.eye(2)
        fitted = fitted + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return fitted


def document_scores(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """Probability that each document is good, between 0 and 1."""
    if not texts:
        return np.zeros(0)
    found = [line_features(x) for x in texts]
    starts = np.cumsum([0, *(len(x) for _, x in found)])
    shares = good_shares(np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found]), starts, weights)
    return 1 / (1 + np.exp(-np.clip(shares * weights[-2] + weights[-1], -30, 30)))


def held_out(doc_id="doc_id"):
    """Documents kept from training: a quarter, by checksum of the id's text."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1500, lines: int = 200_000) -> np.ndarray:
    """Weights of the line model, from at most ``per_label`` documents and ``lines`` lines of each label.

    ``labels`` is (doc_id, quality 0 or 1); held-out documents, null labels and labels without
    a document are not used. Examples are chosen by a hash of doc_id. Without examples of
    both labels all weights are zero and every document scores one half.
    """
    usable = labels.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    one, zero = (usable.where(F.col("quality") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for y in (1, 0))
    chosen = one.union(zero)  # at most 2 * per_label rows of two numbers
    # The features of all chosen lines go to the driver, so very long documents count by their lines.
    sizes = docs.select("doc_id", F.coalesce(F.length(F.regexp_replace("text", "[^\n]+", "")), F.lit(0)).alias("breaks")).join(F.broadcast(chosen), "doc_id")
    first = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = sizes.withColumn("before", F.sum(F.col("breaks") + 1).over(first)).where(F.col("before") <= lines).select("doc_id", "quality").distinct()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # the lines' lengths travel as one more column
            features = [np.column_stack(line_features(x)).astype("<f4").tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary())], names=["quality", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), F.col("text").cast("string"))
            .mapInArrow(compute, "quality int, features binary").collect())
    if len({row["quality"] for row in rows}) < 2:
        return np.zeros(SIZE + 4)
    found = [np.frombuffer(row["features"], "<f4").reshape(-1, SIZE + 1) for row in rows]
    lines, starts = np.concatenate(found).astype(np.float64), np.cumsum([0, *map(len, found)])
    labels = np.array([row["quality"] for row in rows])
    weights = train(lines[:, :SIZE], starts, labels)
    return np.concatenate([weights, calibrate(good_shares(lines[:, :SIZE], lines[:, SIZE], starts, weights), labels)])


def score_quality(docs: DataFrame, weights: np.ndarray, name: str = "quality_score") -> DataFrame:
    """``docs`` with the score as column ``name``; null texts count as one empty line.

    A column of that name in ``docs`` is replaced.
    """
    @F.pandas_udf("double")
    def score(text):
        import pandas as pd

        values = text.tolist()
        return pd.Series(np.concatenate([np.zeros(0), *(document_scores(values[i:i + 500], weights) for i in range(0, len(values), 500))]))

    return docs.withColumn(name, score(F.col("text").cast("string")))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """``docs`` without the documents whose quality score is under ``least``.

    All documents stay where no model can be trained, because usable labels of one kind or both are missing.
    """
    weights = fit_quality(docs, labels)
    if not weights.any():
        return docs
    return score_quality(docs, weights, "_score").where(F.col("_score") >= least).drop("_score")
