"""Language identification with averaged hashed subword embeddings.

Every three and four bytes in a row of a text's letters (words bounded by a
blank) are hashed to an embedding; a text is the mean of its embeddings, and
a linear softmax turns it into language probabilities.  Embeddings and
softmax are trained by stochastic gradient descent in numpy on a bounded
sample of labelled texts.  A fitted model is one table, language x bucket,
since the mean and the softmax layer are both linear; it is broadcast, and
texts are scored where they are read.

Probabilities are calibrated on texts kept out of training; there a cut-off
is chosen as well, below which a guess is not trusted (`accepted`).  Null
texts and texts without a letter get the language `und`, score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iocpulse.llm import textbytes
from iocpulse.llm.training import labelled_sample

SAMPLE = 2_000
BITS, WIDTH = 17, 16
UNKNOWN = "und"
_LETTERS = np.where(textbytes.byte_table(lambda c: "a" <= c <= "z") == 0, 32, textbytes.byte_table(lambda c: "a" <= c <= "z")).astype(np.uint8)


def subwords(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords and the number of them before each text bound."""
    low = np.full(len(data) + 8, 32, np.uint8)
    np.take(_LETTERS, data, out=low[: len(data)])
    four = np.ndarray((len(data) + 1,), "<u4", low.data, strides=(1,))[: len(data)]
    # A subword starts at a letter or at the blank before one, and stays in its text.
    use = (low[: len(data)] != 32) | (low[1: len(data) + 1] != 32)
    room = np.ones(len(data) + 1, bool)
    for back in (1, 2, 3):
        room[np.maximum(bounds - back, 0)] = False
    at = np.flatnonzero(use & room[: len(data)])
    code = four[at]
    hashed = np.empty((len(at), 2), np.uint32)
    hashed[:, 0] = (code & np.uint32(0xFFFFFF)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    hashed[:, 1] = (code ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)
    return hashed, np.searchsorted(at, bounds)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    cut: float = 0.0

    def logits(self, data, bounds) -> np.ndarray:
        hashed, before = subwords(data, bounds)
        n = np.diff(before)
        filled = np.flatnonzero(n)
        mean = np.zeros((len(n), len(self.languages)))
        three, four = np.ascontiguousarray(hashed.T)
        for k, column in enumerate(self.table if len(filled) else []):
            mean[filled, k] = np.add.reduceat(column[three] + column[four], before[filled]) / n[filled]
        return mean + self.bias

    def probabilities(self, data, bounds) -> np.ndarray:
        return softmax(self.logits(data, bounds) * self.sharpness)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _snippets(texts, size: int = 240) -> tuple[list[str], np.ndarray]:
    """Up to four pieces of each text, so that short texts are learned as well as long ones."""
    pieces, owner = [], []
    for i, text in enumerate(texts):
        step = max(size, len(text) // 4)
        for a in range(0, len(text), step):
            pieces.append(text[a: a + size])
            owner.append(i)
    return pieces, np.array(owner, np.int64)


def fit_languages(sample: pd.DataFrame, epochs: int = 4, batch: int = 64, rate: float = 1.0, seed: int = 1,
                  trust: float = 0.99) -> LanguageModel:
    """Trains on (text, label); every tenth text is kept out for the calibration."""
    languages = sorted(sample.label.unique())
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1, 1 << BITS), np.float32), np.zeros(1))
    pieces, owner = _snippets(sample.text)
    label = np.searchsorted(languages, sample.label.to_numpy())[owner]
    hashed, before = subwords(*textbytes.text_bytes(pa.array(pieces, pa.string())))
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (1 << BITS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, len(languages))), np.zeros(len(languages))
    layer += rng.normal(0, 0.1, layer.shape)
    held, full = owner % 10 == 9, np.diff(before) > 0
    train = np.flatnonzero(~held & full)
    for epoch in range(epochs):
        order, pace = rng.permutation(train), rate * (1 - epoch / epochs)
        for at in range(0, len(order), batch):
            chosen = order[at: at + batch]
            n = before[chosen + 1] - before[chosen]
            ids = np.concatenate([hashed[before[i]: before[i + 1]].ravel() for i in chosen])
            start = np.cumsum(2 * n) - 2 * n
            mean = np.add.reduceat(embed[ids], start, axis=0) / n[:, None]
            error = softmax(mean @ layer + bias)
            error[np.arange(len(chosen)), label[chosen]] -= 1
            back = (error @ layer.T) / n[:, None]
            layer -= pace * mean.T @ error / len(chosen)
            bias -= pace * error.mean(0)
            np.subtract.at(embed, ids, (pace * np.repeat(back, 2 * n, axis=0)).astype(np.float32))
    model = LanguageModel(languages, np.ascontiguousarray((embed @ layer).T, np.float32), bias)
    check = np.flatnonzero(held & full)
    if len(check):
        texts = pa.array([pieces[i] for i in check], pa.string())
        logits, truth = model.logits(*textbytes.text_bytes(texts)), label[check]
        loss = {s: -np.log(softmax(logits * s)[np.arange(len(check)), truth] + 1e-12).mean() for s in 2.0 ** np.arange(-3, 4, 0.5)}
        model.sharpness = min(loss, key=loss.get)
        p = softmax(logits * model.sharpness)
        order = np.argsort(-p.max(1))
        right = np.cumsum((p.argmax(1) == truth)[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= trust)
        model.cut = float(p.max(1)[order[good[-1]]]) if len(good) else 1.0
    return model


def _has_letter(texts: pa.Array, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    ascii_letters = np.concatenate([[0], np.cumsum((data | 32) - 97 < 26)])
    found = np.diff(ascii_letters[bounds]) > 0
    for i in np.flatnonzero(~found & (np.diff(bounds) > 0)):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return found


def identify_languages(documents: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       language: str = "lang", sample: int = SAMPLE) -> DataFrame:
    """One row per document: id, lang_pred, score and accepted. `training` has the rows to learn from."""
    known = training.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(language).alias("label"))
    model = fit_languages(labelled_sample(known.select("id", "text"), known.select("id", "label"), sample))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        fitted = shared.value
        names = np.array(fitted.languages, object)
        for batch in batches:
            for part in textbytes.slices(batch):
                data, bounds = textbytes.text_bytes(part.column("text"))
                p, letter = fitted.probabilities(data, bounds), _has_letter(part.column("text"), data, bounds)
                score = np.where(letter, p.max(1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.where(letter, names[p.argmax(1)], UNKNOWN), pa.string()),
                     pa.array(score), pa.array(letter & (score >= fitted.cut))],
                    ["id", "lang_pred", "score", "accepted"])

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", doc_id)
