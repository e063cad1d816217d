"""Text quality learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: no text is known to be bad. The share of good
texts among the unlabelled (the class prior) is estimated first; then a logistic
model minimises the non-negative unbiased risk, which takes the good texts' part
out of the unlabelled ones' risk and never lets the remainder count as less than
nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from dataclasses import dataclass
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.shared import SPACES, WordHasher, about

# At most about this many trusted and as many unlabelled texts are used to train on.
TRAINING_TEXTS = 20000
# Shares of a text's bytes that go into its features.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" \t\r\v\f", "line": b"\n", "stop": b".,;:?", "shout": b"!", "bar": b"|", "symbol": b"#*$%&<>=@^~_\\/+",
    "bracket": b"()[]{}\"'`-", "wide": bytes(range(128, 256)),
}
FEATURES = len(BYTE_CLASSES) + 4


def features(texts: pa.Array) -> np.ndarray:
    """A row per text: byte shares, then word variety, repeats of the word before, word length, and length."""
    out = np.zeros((len(texts), FEATURES))
    columns = np.zeros((256, len(BYTE_CLASSES)))
    for k, members in enumerate(BYTE_CLASSES.values()):
        columns[list(members), k] = 1
    hasher = WordHasher(SPACES)
    for first, words, bounds in hasher.slices(texts):
        for i, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
            text, own = texts[first + i].as_py() or b"", words[start:stop]
            size, count = max(1, len(text)), max(1, len(own))
            shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ columns / size
            out[first + i, :len(BYTE_CLASSES)] = np.sqrt(shares)
            # Variety falls with length even in good prose, so it is measured against the square root of the length.
            variety = len(np.unique(own)) / min(count, 20 * np.sqrt(count))
            out[first + i, len(BYTE_CLASSES):] = (
                variety, np.sqrt((own[1:] == own[:-1]).sum() / count), np.log(size / count), np.log1p(count) / 5)
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        """Standardised features, their squares and a constant."""
        x = np.clip((rows - self.centre) / self.scale, -8, 8)
        return np.concatenate([x, x * x / 8, np.ones((len(x), 1))], 1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.inputs(rows) @ self.weights)


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from scores that rank good texts higher.

    Above any threshold the unlabelled have at least the good texts' part, so the
    smallest ratio of the two shares over all thresholds bounds it. A standard
    error is taken off: a prior that is too high hides whole kinds of bad texts,
    one that is a little too low does no harm.
    """
    cuts = np.quantile(trusted, np.linspace(0, 0.5, 21))
    least = min((unlabelled >= c).mean() / (trusted >= c).mean() for c in cuts)
    return float(np.clip(least - np.sqrt(0.25 / len(unlabelled)), 0.05, 0.95))


def descend(good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int = 1500, rate: float = 0.02) -> np.ndarray:
    """Weights that minimise the non-negative risk for ``prior``; without one, that tell trusted from unlabelled."""
    weights = np.zeros(good.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = sigmoid(good @ weights), sigmoid(mixed @ weights)
        up, down = -good.T @ (1 - p) / len(good), mixed.T @ u / len(mixed)  # slopes: good called bad, unlabelled called good
        if prior is None:
            slope = up + down
        else:
            out = prior * (good.T @ p) / len(good)
            left = prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean() - np.log1p(-np.minimum(u, 1 - 1e-9)).mean()
            # A negative remainder means that it was fitted too far: step back.
            slope = prior * up + down - out if left >= 0 else out - down
        slope = slope + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return weights


def fit(trusted: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Estimate the class prior, with a first model tried on the half of the texts it has not seen; then fit the risk."""
    model = QualityModel(trusted.mean(0), trusted.std(0) + 0.02, np.zeros(2 * FEATURES + 1), 0.5)
    good, mixed = model.inputs(trusted), model.inputs(unlabelled)
    if len(good) > 1 and len(mixed) > 1:
        first = descend(good[::2], mixed[::2], None)
        model.prior = class_prior(good[1::2] @ first, mixed[1::2] @ first)
    model.weights = descend(good, mixed, model.prior)
    return model


def sampled(rows: DataFrame, most: int) -> np.ndarray:
    """Features of about ``most`` texts at most, chosen by a hash of the id."""
    found = measured(about(rows, most, "doc_id")).select("features").toArrow().column("features").combine_chunks()
    return np.asarray(found.flatten()).reshape(-1, FEATURES)


def measured(rows: DataFrame) -> DataFrame:
    """(doc_id, held_out, features) of every row."""
    def made(batches):
        for batch in batches:
            values = features(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * FEATURES, pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), lists],
                                             ["doc_id", "held_out", "features"])

    return rows.select(F.col("doc_id").cast("long"), "held_out", F.col("text").cast("binary").alias("text")).mapInArrow(
        made, "doc_id long, held_out boolean, features array<double>")


def train(docs: DataFrame, labels: DataFrame, held_out: Column, most: int = TRAINING_TEXTS) -> QualityModel | None:
    """Learn from the texts that ``labels`` trusts (``quality`` is 1) and from unlabelled text, none held out.

    None without a trusted text.
    """
    rows = docs.select("doc_id", "text", held_out.alias("held_out")).where("not held_out")
    trusted = sampled(rows.join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi"), most)
    return fit(trusted, sampled(rows, most)) if len(trusted) else None


def score(docs: DataFrame, model: QualityModel | None, held_out: Column) -> DataFrame:
    """One row per input row: doc_id, held_out and score, near 1 for a good text.

    Null and empty texts are scored as texts without words. Without a model all scores are 0.5.
    """
    def scored(batches):
        for batch in batches:
            values = model.scores(features(batch.column("text"))) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(values)],
                                             ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, held_out boolean, score double")
