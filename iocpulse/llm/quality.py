"""Text quality from a linear-chain conditional random field over lines.

Every line is described by the shares of capitals, symbols, digits and
repeated words, by its length and by its word length, cut into bins, and by
the same bins of the lines before and after it.  The field labels each line
good or bad; neighbouring lines tend to agree by a learned strength.  Lines
learn from their document's label.  A document's quality is the mean marginal
probability of its lines, weighted by length, calibrated on the training
documents.

Null and empty texts are one empty line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iocpulse.llm import textbytes
from iocpulse.llm.training import labelled_sample, logistic_fit, sigmoid

SAMPLE = 4_000
BINS = 8
_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_SYMBOL = np.isin(_CODES, np.frombuffer(b"!#$%&*+/<=>@[]\\^_`{|}~", np.uint8))


def line_measures(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line, its length in bytes, and the first line of each text."""
    breaks = np.flatnonzero(data == 10) + 1
    order = np.argsort(np.concatenate([bounds[:-1], breaks]), kind="stable")
    start = np.concatenate([bounds[:-1], breaks])[order]
    text = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks - 1, side="right") - 1])[order]
    # Breaks at a text's end sort behind empty texts that begin there; put lines of one text together again.
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    end = np.append(start[1:], len(data))
    first = np.searchsorted(text, np.arange(len(bounds) - 1))

    def count(mask):
        total = np.concatenate([[0], np.cumsum(mask[data], dtype=np.int64)])
        return (total[end] - total[start]).astype(float)

    letters, upper, digits, symbols = count(_LETTER), count(_UPPER), count(_DIGIT), count(_SYMBOL)
    found = textbytes.words(data, bounds, textbytes.VISIBLE)
    line = np.searchsorted(start, found.start, side="right") - 1
    n_words = np.bincount(line, minlength=len(start)).astype(float)
    size = np.bincount(line, found.end - found.start, minlength=len(start))
    order = np.lexsort((found.hash, line))
    l, h = line[order], found.hash[order]
    fresh = np.ones(len(l), bool)
    fresh[1:] = (l[1:] != l[:-1]) | (h[1:] != h[:-1])
    distinct = np.bincount(l[fresh], minlength=len(start))
    some = np.maximum(n_words, 1)
    measures = np.stack([upper / np.maximum(letters, 1), symbols / np.maximum(size, 1), digits / np.maximum(size, 1),
                         distinct / some, np.log1p(n_words), size / some], 1)
    return measures, (end - start).astype(float), first


def _agree(message: np.ndarray, stay: float) -> np.ndarray:
    """Passes log-odds to a neighbouring line, whose label is the same with log-odds `stay`."""
    return np.logaddexp(message + stay, 0) - np.logaddexp(message, stay)


def _passes(own: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward (own evidence included) and backward log-odds of every line, all texts in step."""
    n = np.diff(np.append(first, len(own)))
    order = np.argsort(-n, kind="stable")
    n, first = n[order], first[order]
    alive = len(n) - np.searchsorted(n[::-1], np.arange(1, (n[0] if len(n) else 0) + 1))
    forward, backward = own.copy(), np.zeros(len(own))
    for t in range(1, len(alive)):
        at = first[: alive[t]] + t
        forward[at] += _agree(forward[at - 1], stay)
    for t in range(len(alive) - 1, 0, -1):
        at = first[: alive[t]] + t
        backward[at - 1] = _agree(own[at] + backward[at], stay)
    return forward, backward


@dataclass
class QualityModel:
    edges: np.ndarray
    weight: np.ndarray
    stay: float
    slope: float = 1.0
    intercept: float = 0.0

    def bins(self, measures: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Weight indexes of each line: its own bins and those of its neighbours, bin 0 where there is none."""
        k, width = measures.shape[1], BINS + 1
        own = np.stack([np.searchsorted(self.edges[:, j], measures[:, j], side="right") + 1 for j in range(k)], 1)
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        before[first], after[first[1:] - 1] = 0, 0
        return np.hstack([own, before, after]) + np.arange(3 * k) * width

    def goodness(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted mean of the lines' marginal log-odds probabilities."""
        measures, length, first = line_measures(*textbytes.text_bytes(texts))
        forward, backward = _passes(self.weight[self.bins(measures, first)].sum(1), first, self.stay)
        length += 1
        return np.add.reduceat(sigmoid(forward + backward) * length, first) / np.add.reduceat(length, first)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * self.goodness(texts) + self.intercept) if len(texts) else np.zeros(0)


def fit_quality(sample: pd.DataFrame, steps: int = 120, ridge: float = 1e-3) -> QualityModel:
    """Trains on (text, label 0 or 1) by gradient ascent on the labels' likelihood."""
    label = sample.label.to_numpy(float)
    if not len(label) or label.min() == label.max():
        share = float(np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99))
        return QualityModel(np.zeros((BINS - 1, 6)), np.zeros(18 * (BINS + 1)), 0.0, 0.0, float(np.log(share / (1 - share))))
    texts = pa.array(sample.text, pa.string())
    measures, length, first = line_measures(*textbytes.text_bytes(texts))
    model = QualityModel(np.quantile(measures, np.arange(1, BINS) / BINS, axis=0), np.zeros(18 * (BINS + 1)), 0.5)
    bins = model.bins(measures, first)
    n = np.diff(np.append(first, len(measures)))
    y, cost = np.repeat(label, n), np.repeat(1 / n, n) / len(n)
    inner = np.setdiff1d(np.arange(len(y)), first)
    moment, scale, pace = np.zeros(len(model.weight) + 1), np.zeros(len(model.weight) + 1), 0.1
    for step in range(1, steps + 1):
        own = model.weight[bins].sum(1)
        forward, backward = _passes(own, first, model.stay)
        error = (y - sigmoid(forward + backward)) * cost
        slope = np.bincount(bins.ravel(), np.repeat(error, bins.shape[1]), len(model.weight)) - ridge * model.weight
        # Probability that a line agrees with the one before it.
        a, b = forward[inner - 1], own[inner] + backward[inner]
        same, differ = np.logaddexp(0, a + b) + model.stay, np.logaddexp(a, b)
        pull = ((1 - sigmoid(same - differ)) * cost[inner]).sum() - 0.05 * model.stay
        slope = np.append(slope, pull)
        moment = 0.9 * moment + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope ** 2
        move = pace * (moment / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
        model.weight = model.weight + move[:-1]
        model.stay = float(model.stay + move[-1])
    model.slope, model.intercept = logistic_fit(model.goodness(texts), label)
    return model


def score_quality(documents: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """One row per document: id and score. `training` (id, label) says which documents teach what."""
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    model = fit_quality(labelled_sample(rows, training.select(F.col(doc_id).alias("id"), F.col(label).alias("label")), sample))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in textbytes.slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(shared.value.scores(part.column("text")))],
                                                 ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", doc_id)
