"""Language identification with a small convolutional network over bytes.

A text is lower-cased, encoded as UTF-8 and cut into windows of fixed length.
Filters of several widths slide over each window's bytes; each filter keeps its
largest response, and a softmax layer turns these into language probabilities.
The text's probabilities are the mean over all its windows, weighted by length.
The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.shared import about, rows_where, text_key

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# At most this many labelled texts, and this many bytes of each, are fetched to train on.
TRAINING_TEXTS = 6000
TRAINING_BYTES = 4 * WINDOW


@dataclass
class ByteNetwork:
    """``filters[w]`` has shape (width, 256, FILTERS): a filter's weight for each byte at each offset."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 5) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        filters = [draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        features = len(WIDTHS) * FILTERS
        return cls(languages, filters, np.zeros(features, np.float32),
                   draw.normal(0, 0.1, (features, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter in each window, and the raw responses."""
        responses = []
        for table in self.filters:
            width = len(table)
            total = table[0][windows[:, :WINDOW - width + 1]]
            for k in range(1, width):
                total += table[k][windows[:, k:WINDOW - width + 1 + k]]
            responses.append(total)
        return np.maximum(np.concatenate([r.max(1) for r in responses], 1) + self.bias, 0), responses

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.pooled(windows)[0] @ self.weights + self.offset)

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.01,
              seed: int = 6) -> None:
        """Adam on the cross-entropy; a filter learns from the place of its largest response."""
        draw = np.random.default_rng(seed)
        parameters = [*self.filters, self.bias, self.weights, self.offset]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(windows), batch)
            chosen = windows[rows]
            features, responses = self.pooled(chosen)
            error = softmax(features @ self.weights + self.offset)
            error[np.arange(batch), labels[rows]] -= 1
            error /= batch
            back = (error @ self.weights.T) * (features > 0)
            gradients = []
            for i, (table, response) in enumerate(zip(self.filters, responses)):
                gradient, place = np.zeros_like(table), response.argmax(1)
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(len(table)):
                    seen = np.take_along_axis(chosen, place + k, 1)
                    np.add.at(gradient[k], (seen, np.arange(FILTERS)), part)
                gradients.append(gradient)
            gradients += [back.sum(0), features.T @ error, error.sum(0)]
            for p, g, (mean, square) in zip(parameters, gradients, moments):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, zero-padded at a text's end; each window's text and its length."""
    counts = [-(-len(t) // WINDOW) for t in texts]
    data = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts))
    owner = np.repeat(np.arange(len(texts)), counts)
    sizes = np.full(len(owner), WINDOW)
    ends = np.cumsum(counts) - 1
    for i, (t, n) in enumerate(zip(texts, counts)):
        if n:
            sizes[ends[i]] = len(t) - (n - 1) * WINDOW
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), owner, sizes


def train(labelled: DataFrame, most: int = TRAINING_TEXTS) -> ByteNetwork | None:
    """Train on ``text`` and ``lang`` of about ``most`` rows at most; None without a labelled text."""
    body = F.encode(F.substring(F.lower("text"), 1, TRAINING_BYTES), "UTF-8")
    chosen = about(labelled.where("lang is not null"), most, "doc_id", "lang")
    rows = chosen.where(F.col("text").rlike("\\p{L}")).select("lang", body.alias("body")).orderBy("lang", "body").collect()
    if not rows:
        return None
    languages = sorted({row.lang for row in rows})
    windows, owner, _ = windows_of([bytes(row.body) for row in rows])
    labels = np.array([languages.index(row.lang) for row in rows])[owner]
    network = ByteNetwork.untrained(languages)
    if len(languages) > 1:
        network.train(windows, labels)
    return network


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, text_key, lang_pred, score) for every row; ``und`` with score 0 for a text without letters.

    Without a network (nothing to learn from) every text is ``und``.
    """
    def predicted(batches):
        for batch in batches:
            texts = batch.column("body").to_pylist()
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if t] if network else []
            for first in range(0, len(known), 64):
                some = known[first:first + 64]
                sums = np.zeros((len(some), len(network.languages)))
                windows, owner, sizes = windows_of([texts[i] for i in some])
                for start in range(0, len(windows), 64):
                    part = slice(start, start + 64)
                    np.add.at(sums, owner[part], network.probabilities(windows[part]) * sizes[part, None])
                sums /= sums.sum(1, keepdims=True)
                for i, best in zip(some, sums.argmax(1)):
                    names[i] = network.languages[best]
                scores[some] = np.clip(sums.max(1), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "text_key", "lang_pred", "score"])

    body = F.when(F.col("text").rlike("\\p{L}"), F.encode(F.lower("text"), "UTF-8"))
    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), body.alias("body"))
    return rows.mapInArrow(predicted, "doc_id long, text_key long, lang_pred string, score double")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that the table's own labels teach.

    Rows without a letter go. Where the table has no label at all, nothing can be told and all such rows go.
    """
    found = identify(docs, train(docs))
    return rows_where(docs, found.where(F.col("lang_pred") != UNKNOWN), "left_semi")
