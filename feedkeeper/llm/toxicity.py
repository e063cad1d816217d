"""Severity of toxic language by cumulative-link ordinal regression.

The features are the words and word beginnings that mark toxic documents; the
beginnings catch compounds and inflections. One weight per mark is shared by all
grades; ordered thresholds on the weighted sum separate one grade from the next.
The result is the expected grade.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.licenses import words_of
from feedkeeper.llm.shared import about

# At most about this many labelled documents are used to train on, and this many marks as features.
TRAINING_TEXTS = 20000
MOST_MARKS = 512
# Lengths of the word beginnings, in characters.
BEGINNINGS = (4, 5, 6, 7)
# Of the documents with a mark at least this share must be toxic, with so many standard errors to spare.
LEAST_SHARE = 0.3
ERRORS = 3.0
# Toxic documents are graded 1, 2, ... by how many different marking words they have.
GRADES = (1, 2, 4)


def text_marks(text: bytes | None, known=None) -> Counter:
    """Each word of the text, and each beginning (written ``*begin``) with the number of different words that have it.

    With ``known``, only marks that are in it.
    """
    words = {word.decode() for word in set(words_of(text))}
    starts = ["*" + word[:n] for word in words for n in BEGINNINGS if len(word) > n]
    if known is not None:
        words, starts = words & known, [s for s in starts if s in known]
    found = Counter(starts)
    found.update(words)
    return found


def strengths(marks: dict[str, int], text: bytes | None) -> dict[int, float]:
    """The text's sparse features: by mark number, the logarithm of 1 + its count."""
    return {marks[m]: float(np.log2(1 + n)) for m, n in text_marks(text, marks.keys()).items()}


@dataclass
class SeverityModel:
    """P(grade > k) = sigmoid(weighted sum of the text's marks - thresholds[k])."""

    marks: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, sums: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.thresholds - sums[:, None], -30, 30)))


def fit(values: np.ndarray, grades: np.ndarray, steps: int = 800, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of greatest likelihood, with a light penalty on the weights."""
    top = len(GRADES)
    weights, first, gaps = np.zeros(values.shape[1]), 1.0, np.zeros(top - 1)
    moments = np.zeros((2, len(weights) + top))
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        thresholds = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        above = 1 / (1 + np.exp(np.clip(thresholds - (values @ weights)[:, None], -30, 30)))
        edges = np.concatenate([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))], 1)
        slopes = edges * (1 - edges)
        low, high = edges[rows, grades], edges[rows, grades + 1]
        chance = np.maximum(low - high, 1e-9)
        by_sum = -(slopes[rows, grades] - slopes[rows, grades + 1]) / chance / len(rows)
        by_threshold = np.zeros(top)
        np.add.at(by_threshold, np.maximum(grades - 1, 0), np.where(grades > 0, slopes[rows, grades] / chance, 0))
        np.add.at(by_threshold, np.minimum(grades, top - 1), np.where(grades < top, -slopes[rows, grades + 1] / chance, 0))
        by_threshold /= len(rows)
        later = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([values.T @ by_sum + 1e-3 * weights, [later[0]], later[1:] * np.exp(gaps)])
        moments[0] += 0.1 * (slope - moments[0])
        moments[1] += 0.01 * (slope**2 - moments[1])
        change = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, first, gaps = weights - change[:len(weights)], first - change[len(weights)], gaps - change[len(weights) + 1:]
    return weights, first + np.concatenate([[0], np.cumsum(np.exp(gaps))])


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> SeverityModel | None:
    """Learn from documents whose ``toxic`` label is 0 or 1; None if nothing marks toxic ones."""
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    chosen = about(known, most, "doc_id")
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id").select("toxic", "text")

    def counted(batches):
        for batch in batches:
            seen, toxic = Counter(), Counter()
            for label, text in zip(batch.column("toxic").to_pylist(), batch.column("text")):
                marks = text_marks(text.as_py()).keys()
                seen.update(marks)
                if label:
                    toxic.update(marks)
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64()),
                                              pa.array([toxic[m] for m in seen], pa.int64())], ["mark", "n", "toxic"])

    counts = rows.mapInArrow(counted, "mark string, n long, toxic long").groupBy("mark").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    # The lower end of Wilson's interval for the share of toxic documents among those with the mark.
    n, share, z = F.col("n"), F.col("toxic") / F.col("n"), ERRORS
    least = (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    best = counts.select("mark", least.alias("least")).where(F.col("least") > LEAST_SHARE).orderBy(F.desc("least"), "mark").limit(MOST_MARKS).collect()
    if not best:
        return None
    marks = {row.mark: k for k, row in enumerate(best)}

    def featured(batches):
        for batch in batches:
            found = [strengths(marks, text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([list(f.items()) for f in found], pa.map_(pa.int32(), pa.float64()))],
                ["toxic", "features"])

    sample = rows.mapInArrow(featured, "toxic long, features map<int, double>").collect()
    values, toxic = np.zeros((len(sample), len(marks))), np.array([row.toxic for row in sample])
    for i, row in enumerate(sample):
        values[i, list(row.features)] = list(row.features.values())
    whole_words = [k for mark, k in marks.items() if not mark.startswith("*")]
    different = (values[:, whole_words] > 0).sum(1)
    grades = np.where(toxic == 1, np.maximum(1, np.searchsorted(GRADES, different, "right")), 0)
    return SeverityModel(marks, *fit(values, grades))


def severity(docs: DataFrame, model: SeverityModel | None) -> DataFrame:
    """One row per input row: doc_id, severity (the expected grade), toxic and score (the chance of grade 1 or more).

    Null and empty texts have no marks and get the severity of harmless text. Without a model, severity is 0.
    """
    def graded(batches):
        for batch in batches:
            above = np.zeros((batch.num_rows, 1))
            if model:
                above = model.above(np.array([
                    sum(model.weights[k] * value for k, value in strengths(model.marks, text.as_py()).items())
                    for text in batch.column("text")], float))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(1)), pa.array(above[:, 0] >= 0.5), pa.array(above[:, 0])],
                ["doc_id", "severity", "toxic", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        graded, "doc_id long, severity double, toxic boolean, score double")
