"""Document quality from labelled examples: a Gaussian-kernel ridge fit on text statistics.

1. One pass over the whole texts gives each document a few dozen statistics
   that need no language: shares of character classes, word lengths,
   repetition of words and of word sequences.
2. Random Fourier features turn a linear fit on them into an approximate fit
   with a Gaussian kernel.
3. Every task sums its own part of the normal equations, whose size depends
   on the number of features alone; the sums are added up and solved once.
4. Isotonic regression on labelled documents kept out of that fit turns raw
   scores into probabilities.  It works on a histogram of scores, so its
   input is bounded too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.shingles import mix, word_blocks
from lotwise.llm.storage import stored, text_rows

FEATURES = 300
RIDGE = 1e-3
SCORE_STEPS = 2_000
PASS_MARK = 0.3

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t\r",
    "line": b"\n",
    "stop": b".,;:",
    "mark": b"!?",
    "symbol": b"#$%&*+=~^@_/\\",
    "bar": b"|<>[]{}()",
    "quote": b"\"'-`",
    "high": bytes(range(128, 256)),
}
STATISTICS = [*_CLASSES, "bytes", "words", "word_bytes", "distinct", "commonest", "repeated", "sequences", "upper_words"]
_IN_CLASS = np.array([[b in chars for chars in _CLASSES.values()] for b in range(256)], float)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` for each whole text; all zero for a text without words."""
    rows = []
    for data, bounds, words, firsts in word_blocks(texts):
        pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) > 1 else words[:0]
        for k in range(len(bounds) - 1):
            a, b = firsts[k], firsts[k + 1]
            if a == b:
                rows.append(np.zeros(len(STATISTICS)))
                continue
            counts = np.bincount(data[bounds[k] : bounds[k + 1]], minlength=256)
            n, own = counts.sum(), words[a:b]
            shares = counts @ _IN_CLASS / n
            seen = np.diff(np.flatnonzero(np.concatenate(([True], np.diff(np.sort(own)) != 0, [True]))))
            sequences = len(np.unique(pairs[a : b - 1])) / (b - a - 1) if b - a > 1 else 1.0
            again = np.count_nonzero(own[1:] == own[:-1]) / (b - a)
            letters = shares[0] + shares[1]
            rows.append(
                np.concatenate(
                    (
                        np.sqrt(shares),
                        [np.log1p(n) / 10, np.log1p(b - a) / 10, np.log1p(n / (b - a)) / 3],
                        [len(seen) / (b - a), seen.max() / (b - a), again, sequences, shares[0] / letters if letters else 0.0],
                    )
                )
            )
    return np.array(rows).reshape(len(rows), len(STATISTICS))


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id, stats`` for every row of ``documents`` (``doc_id, text``)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_statistics(batch.column(1))
            ends = pa.array(np.arange(0, found.size + 1, len(STATISTICS), dtype=np.int32))
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], names=["doc_id", "stats"])

    rows = text_rows(documents)
    return rows.mapInArrow(measure, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    """Random features, their weights, and the steps from raw score to probability."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = (stats - self.mean) / self.spread
        return np.hstack((np.cos(scaled @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts)), np.ones((len(stats), 1))))

    def raw_score(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_score(stats), self.raw, self.probability)


def rising_steps(at: np.ndarray, count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Isotonic regression of ``total / count`` on rising ``at``: centre, count and total of each step."""
    steps: list[list[float]] = []
    for x, n, y in zip(at, count, total, strict=True):
        steps.append([x * n, n, y])
        while len(steps) > 1 and steps[-2][2] * steps[-1][1] >= steps[-1][2] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    return np.array([(x / n, n, y) for x, n, y in steps]).reshape(-1, 3).T


def _stats_of(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, len(STATISTICS)))


def fit_quality(examples: DataFrame, calibration: Column) -> QualityModel:
    """Fit on ``examples`` (``stats, label`` with 0 or 1); rows where ``calibration`` holds set the probabilities.

    Without examples every document scores 0.5.  A probability step is
    smoothed by half an example of each label, so none is exactly 0 or 1.
    """
    size = len(STATISTICS)
    spread = examples.agg(
        *(F.avg(F.col("stats")[k]).alias(f"m{k}") for k in range(size)), *(F.stddev_pop(F.col("stats")[k]).alias(f"s{k}") for k in range(size))
    ).first()
    draw = np.random.default_rng(4)
    model = QualityModel(
        mean=np.array([spread[f"m{k}"] or 0.0 for k in range(size)]),
        spread=np.array([max(spread[f"s{k}"] or 0.0, 0.02) for k in range(size)]),
        waves=draw.normal(0, 1 / np.sqrt(2 * size), (size, FEATURES)),
        shifts=draw.uniform(0, 2 * np.pi, FEATURES),
        weights=np.zeros(FEATURES + 1),
        raw=np.zeros(1),
        probability=np.full(1, 0.5),
    )

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_stats_of(batch["stats"]))
            sums += z.T @ np.column_stack((z, batch["label"].to_numpy(float)))
        yield pd.DataFrame({"sums": [sums.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FEATURES + 1) * (FEATURES + 2))
        for batch in batches:
            for own in batch["sums"]:
                sums += np.frombuffer(own)
        yield pd.DataFrame({"sums": [sums.tobytes()]})

    # The parts are added up by a few tasks, so the driver gets 8 matrices at any size of the input.
    fitted = examples.where(~calibration).select("stats", "label").mapInPandas(part, "sums binary").repartition(8).mapInPandas(add, "sums binary")
    sums = sum((np.frombuffer(r.sums) for r in fitted.collect()), np.zeros((FEATURES + 1) * (FEATURES + 2))).reshape(FEATURES + 1, -1)
    seen = max(1.0, sums[-1, -2])
    model.weights = np.linalg.solve(sums[:, :-1] / seen + RIDGE * np.eye(FEATURES + 1) * np.append(np.full(FEATURES, 1.0), 1e-3), sums[:, -1] / seen)

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.clip(model.raw_score(_stats_of(batch["stats"])), -0.5, 1.5)
            yield pd.DataFrame({"step": np.round(found * SCORE_STEPS).astype(int), "label": batch["label"]})

    steps = (
        examples.where(calibration).select("stats", "label").mapInPandas(raw, "step long, label double")
        .groupBy("step").agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy("step").toPandas()
    )
    if len(steps):
        at, n, good = (steps[c].to_numpy(float) for c in ("step", "n", "good"))
        model.raw, n, good = rising_steps(at / SCORE_STEPS, n, good)
        model.probability = np.maximum.accumulate((good + 0.5) / (n + 1))
    return model


def _fold(column: str) -> Column:
    return F.crc32(F.col(column).cast("string")) % 5


def learn_quality(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, QualityModel]:
    """The statistics of all ``documents``, and the model learnt from those with ``labels``.

    ``labels`` (``doc_id, quality``) count except where ``crc32(doc_id as
    text) mod 5`` is 0.  Remainder 1 sets the probabilities, the others the
    fit.  Labels that are null or without document are ignored.
    """
    stats = stored(document_statistics(documents), "statistics")
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))
    examples = stored(stats.join(known.where(_fold("doc_id") != 0), "doc_id").select("doc_id", "stats", "label"), "examples")
    return stats, fit_quality(examples, _fold("doc_id") == 1)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents`` (``doc_id, text``).

    ``score`` (0 to 1) is the estimated chance of label 1, from the text
    alone; null, empty and blank texts all get the score of a text without
    words.  ``predicted`` is 1 from a score of 0.3.  ``held_out`` documents
    taught the model nothing (see :func:`learn_quality`).  Without any labels
    every document scores 0.5.
    """
    stats, model = learn_quality(documents, labels)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": model.score(_stats_of(batch["stats"]))})

    return stats.mapInPandas(score, "doc_id long, score double").select(
        "doc_id",
        F.coalesce(_fold("doc_id") == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= PASS_MARK).cast("int").alias("predicted"),
    )


def keep_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that score at least 0.3, with all their columns.

    Each text is scored where it is read, so no text is shuffled.
    """
    _, model = learn_quality(documents, labels)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return documents.where(score(F.col("text").cast("string")) >= PASS_MARK)
