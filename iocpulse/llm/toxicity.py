"""Toxicity by a string-kernel support vector machine over sentences.

Two words are alike as far as they share subsequences of three letters, gaps
discounted, so `idjiot` stays close to the plain insult.  Only letters count
in a gap, and a run of single letters is one word, so `i--d--i--o--t` and
`i d i o t` equal it.  The
kernel of two sentences sums a power of that likeness over their words.
A few landmark words stand for the kernel's feature space (Nyström): a
sentence is described by its likeness to them, and a linear support vector
machine is trained on labelled sentences.  Labels are given per document, so
the sentences of a toxic document are relabelled between fits: only those
that the last fit put highest stay toxic.

A document scores by its most toxic sentence, turned into a probability on
the training documents.  Since the machine is linear, each distinct word of a
slice of texts is weighed once and sentences only add up weights.  Null and
empty texts score as a text without any landmark-like word.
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
LANDMARKS = 96
DECAY = 0.6
BITS = 16
REMEMBERED_BITS = 20
# Bytes of text that a fit looks at together, which bounds its memory.
FIT_BYTES = 1 << 18
# Positions of the second and third letter after the first, and the weight of such a subsequence.
_GAPS = [(b, c, DECAY ** (c - 2)) for c in range(2, 5) for b in range(1, c)]
_LETTER = textbytes.byte_table(lambda c: "a" <= c <= "z")
_STOPS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def _subsequences(low: np.ndarray, start: np.ndarray, end: np.ndarray):
    """For each gap pattern: word index, bucket and weight of its three-letter subsequences.

    The place before a word counts as a letter of its own, which ties
    subsequences to the start of words.
    """
    length = end - start + 1
    total = int(length.sum())
    word = np.repeat(np.arange(len(start)), length)
    offset = np.arange(total) - np.repeat(np.cumsum(length) - length, length)
    code = np.where(offset == 0, 1, _LETTER[low[np.maximum(np.repeat(start, length) + offset - 1, 0)]])
    letters = np.flatnonzero(code)
    code, word = code[letters].astype(np.uint32), word[letters]
    left = np.cumsum(np.bincount(word, minlength=len(start)))[word] - np.arange(len(word))
    for b, c, weight in _GAPS:
        at = np.flatnonzero(left > c)
        key = (code[at] << np.uint32(16)) | (code[at + b] << np.uint32(8)) | code[at + c]
        yield word[at], (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS), weight


def visible_words(data: np.ndarray, bounds: np.ndarray) -> textbytes.Words:
    """Words between white space; neighbours of at most one letter each are one word if they have three letters or more."""
    found = textbytes.words(data, bounds, textbytes.VISIBLE)
    if not len(found.start):
        return found
    # Of a character beyond ASCII only the first byte counts.
    count = np.concatenate([[0], np.cumsum((_LETTER[data] > 0) & ((data & 0xC0) != 0x80), dtype=np.int64)])
    letters = count[found.end] - count[found.start]
    single = letters <= 1
    new = np.ones(len(single), bool)
    new[1:] = ~(single[1:] & single[:-1] & (found.doc[1:] == found.doc[:-1]))
    run = np.cumsum(new) - 1
    joined = single & (np.bincount(run, letters) >= 3)[run]
    if not joined.any():
        return found
    first = np.flatnonzero(new | ~joined)
    last = np.append(first[1:], len(single)) - 1
    place = np.arange(len(single)) - np.repeat(first, last - first + 1)
    spelled = np.add.reduceat(textbytes.mix(found.hash + textbytes.mix(place.astype(np.uint64) + np.uint64(1))), first)
    return textbytes.Words(found.start[first], found.end[last], found.doc[first], np.where(first == last, found.hash[first], spelled))


class WordKernel:
    """Likeness of words to landmark words."""

    def __init__(self, landmarks: list[bytes]):
        low = np.frombuffer(b"".join(landmarks), np.uint8)
        end = np.cumsum([len(w) for w in landmarks])
        size = np.zeros(len(landmarks))
        table = np.zeros((1 << BITS, len(landmarks)), np.float32)
        for word, bucket, weight in _subsequences(low, end - [len(w) for w in landmarks], end):
            np.add.at(table, (bucket, word), weight)
            size += np.bincount(word, minlength=len(landmarks)) * weight ** 2
        table /= np.sqrt(np.maximum(size, 1e-9)).astype(np.float32)
        # Few landmarks share a subsequence, so the table is kept as lists: bucket -> (landmark, value).
        bucket, self.landmark = np.nonzero(table)
        self.value = table[bucket, self.landmark]
        self.first = np.searchsorted(bucket, np.arange((1 << BITS) + 1)).astype(np.int32)
        self.size = len(landmarks)

    def likeness(self, low: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Words x landmarks, between 0 and about 1."""
        size = np.zeros(len(start))
        cells, values = [], []
        for word, bucket, weight in _subsequences(low, start, end):
            size += np.bincount(word, minlength=len(start)) * weight ** 2
            first, n = self.first[bucket], self.first[bucket + np.uint32(1)] - self.first[bucket]
            hit = np.flatnonzero(n)
            n = n[hit]
            entry = np.repeat(first[hit] - np.cumsum(n) + n, n) + np.arange(n.sum())
            cells.append(np.repeat(word[hit] * self.size, n) + self.landmark[entry])
            values.append(self.value[entry] * weight)
        found = np.bincount(np.concatenate(cells), np.concatenate(values), len(start) * self.size)
        found = found.reshape(len(start), self.size).astype(np.float32)
        found /= np.sqrt(np.maximum(size, 1e-9)).astype(np.float32)[:, None]
        # The fourth power leaves words that merely share common letters near 0.
        found *= found
        found *= found
        return found


def sentences(data: np.ndarray, found: textbytes.Words) -> np.ndarray:
    """Sentence number of every word: a new one starts after a stop, a line end and in a new text."""
    if not len(found.start):
        return np.zeros(0, np.int64)
    stops = np.concatenate([[0], np.cumsum(_STOPS[data])])
    last_is_stop = _STOPS[data[found.end[:-1] - 1]]
    between = stops[found.start[1:]] > stops[found.end[:-1]]
    return np.concatenate([[0], np.cumsum(last_is_stop | between | (found.doc[1:] != found.doc[:-1]))])


def _distinct(found: textbytes.Words):
    _, first, inverse = np.unique(found.hash, return_index=True, return_inverse=True)
    return found.start[first], found.end[first], inverse


@dataclass
class ToxicityModel:
    kernel: WordKernel
    weight: np.ndarray
    slope: float
    intercept: float
    cap: float = np.inf

    def values(self, low: np.ndarray, found: textbytes.Words) -> np.ndarray:
        """Weight of every word.  A fixed table remembers the last word of each hash slot, so most are weighed once."""
        if not hasattr(self, "_seen"):
            self._seen, self._value = np.zeros(1 << REMEMBERED_BITS, np.uint64), np.zeros(1 << REMEMBERED_BITS, np.float32)
        slot = (found.hash & np.uint64((1 << REMEMBERED_BITS) - 1)).astype(np.int64)
        value = self._value[slot]
        new = np.flatnonzero(self._seen[slot] != found.hash)
        if len(new):
            hashes, first, which = np.unique(found.hash[new], return_index=True, return_inverse=True)
            at = new[first]
            weighed = (self.kernel.likeness(low, found.start[at], found.end[at]) @ self.weight).astype(np.float32)
            value[new] = weighed[which]
            # Of several new words in one slot the last one stays, in both tables.
            _, last = np.unique(slot[at][::-1], return_index=True)
            last = len(at) - 1 - last
            self._seen[slot[at[last]]], self._value[slot[at[last]]] = hashes[last], weighed[last]
        return value

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Highest sentence value of each text; 0 for a text without words."""
        data, bounds = textbytes.text_bytes(texts)
        found = visible_words(data, bounds)
        best = np.zeros(len(texts))
        if len(found.start):
            value = self.values(textbytes.VISIBLE[data], found)
            first = np.flatnonzero(np.diff(sentences(data, found), prepend=-1))
            best[:] = -np.inf
            np.maximum.at(best, found.doc[first], np.add.reduceat(value, first))
            best[np.isinf(best)] = 0
        return best

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * np.minimum(self.margins(texts), self.cap) + self.intercept)


def _in_slices(texts: pa.Array):
    """Number of texts before each slice, its lower-cased bytes and its words."""
    before = 0
    for part in textbytes.slices(pa.RecordBatch.from_arrays([texts], ["text"]), max_bytes=FIT_BYTES):
        data, bounds = textbytes.text_bytes(part.column("text"))
        found = visible_words(data, bounds)
        if len(found.start):
            yield before, data, found
        before += part.num_rows


def _landmarks(texts: pa.Array, label: np.ndarray, size: int) -> list[bytes]:
    """Words that occur in far more toxic than clean documents, strongest first."""
    parts = []
    for before, _, found in _in_slices(texts):
        pair = np.unique(np.stack([found.hash.view(np.int64), found.doc]), axis=1)
        hashes, of = np.unique(pair[0], return_inverse=True)
        parts.append((hashes, np.bincount(of, weights=label[pair[1] + before]), np.bincount(of)))
    if not parts:
        return []
    hashes, of = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    toxic, total = (np.bincount(of, weights=np.concatenate([p[k] for p in parts])) for k in (1, 2))
    rate = np.log((toxic + 0.5) / (label.sum() + 1)) - np.log((total - toxic + 0.5) / ((1 - label).sum() + 1))
    order = np.argsort(-np.where(toxic >= max(3, 0.02 * label.sum()), rate * np.sqrt(toxic), rate - 99), kind="stable")[:size]
    chosen, words = hashes[order], {}
    for _, data, found in _in_slices(texts):
        hashed = found.hash.view(np.int64)
        for i in np.flatnonzero(np.isin(hashed, chosen)):
            if hashed[i] not in words:
                words[hashed[i]] = textbytes.VISIBLE[data[found.start[i]: found.end[i]]].tobytes()
    return [words[h] for h in chosen]


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 3e-3, steps: int = 150) -> np.ndarray:
    """Linear support vector machine with squared hinge loss and a bias in the last column, by accelerated descent."""
    x = np.hstack([x, np.ones((len(x), 1))])
    cost = cost / cost.sum()
    pace = 1 / (2 * np.linalg.norm((x * cost[:, None]).T @ x, 2) + ridge)
    w, ahead, t = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 1.0
    for _ in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + pace * (2 * x.T @ (cost * y * slack) - ridge * ahead)
        t, old = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, w = new + (old - 1) / t * (new - w), new
    return w


def _telling_sentences(texts: pa.Array, kernel: WordKernel, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Landmark likeness and text index of the `most` sentences of each text that are most like any landmarks."""
    rows, owners = [], []
    for before, data, found in _in_slices(texts):
        start, end, which = _distinct(found)
        like = kernel.likeness(textbytes.VISIBLE[data], start, end)
        first = np.flatnonzero(np.diff(sentences(data, found), prepend=-1))
        total, doc = np.add.reduceat(like.sum(1)[which], first), found.doc[first]
        order = np.lexsort((-total, doc))
        place = np.arange(len(order)) - np.searchsorted(doc[order], doc[order])
        chosen = order[place < most]
        last = np.append(first[1:], len(which))
        rows += [like[which[first[i]: last[i]]].sum(0) for i in chosen]
        owners.append(doc[chosen] + before)
    return np.array(rows, float).reshape(-1, kernel.size), np.concatenate(owners or [np.zeros(0, np.int64)])


def fit_toxicity(sample: pd.DataFrame, landmarks: int = LANDMARKS, rounds: int = 3, per_text: int = 4) -> ToxicityModel:
    """Trains on (text, label 0 or 1), with the `per_text` most telling sentences of each text."""
    label = sample.label.to_numpy(float)
    texts = pa.array(sample.text.to_numpy(object), pa.string())
    words = _landmarks(texts, label, landmarks)
    if not words or label.min() == label.max():
        share = float(np.clip(label.mean() if len(label) else 0.0, 0.01, 0.99))
        return ToxicityModel(WordKernel([b"-"]), np.zeros(1), 0.0, float(np.log(share / (1 - share))))
    kernel = WordKernel(words)
    x, doc = _telling_sentences(texts, kernel, per_text)
    # Nyström: whiten by the kernel among the landmarks, so that inner products approximate the kernel.
    ends = np.cumsum([len(w) for w in words])
    among = kernel.likeness(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends).astype(float)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-2))
    y = np.where(label[doc] == 1, 1.0, -1.0)
    for _ in range(rounds):
        cost = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
        w = _svm(x @ whiten, y, cost)
        value = x @ (whiten @ w[:-1])
        top = np.full(len(label), -np.inf)
        np.maximum.at(top, doc, value)
        y = np.where((label[doc] == 1) & (value >= np.maximum(0.5 * top[doc], 1e-6)), 1.0, -1.0)
    top[np.isinf(top)] = 0
    # One clear insult is enough: beyond some cap, found by likelihood, higher values say no more.
    fits = []
    for cap in np.quantile(top[label == 1], [0.1, 0.2, 0.3, 0.5, 0.7]):
        slope, intercept = logistic_fit(np.minimum(top, cap), label)
        p = np.clip(sigmoid(slope * np.minimum(top, cap) + intercept), 1e-9, 1 - 1e-9)
        fits.append((-(label * np.log(p) + (1 - label) * np.log(1 - p)).mean(), float(cap), slope, intercept))
    _, cap, slope, intercept = min(fits)
    return ToxicityModel(kernel, whiten @ w[:-1], slope, intercept, cap)


def score_toxicity(documents: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", sample: int = SAMPLE, carry: bool = False) -> DataFrame:
    """One row per document: id and score. `training` (id, label) says which documents teach what.

    With `carry`, the struct `document` brings along all columns of the input.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    model = fit_toxicity(labelled_sample(rows, training.select(F.col(doc_id).alias("id"), F.col(label).alias("label")), sample))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double"
    if carry:
        rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.struct("*").alias("document"))
        schema += f", document {rows.schema['document'].dataType.simpleString()}"

    def run(batches):
        for batch in batches:
            for part in textbytes.slices(batch):
                rest = [part.column("document")] if "document" in part.schema.names else []
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(shared.value.scores(part.column("text"))), *rest],
                    ["id", "score", *["document"] * len(rest)])

    return rows.mapInArrow(run, schema).withColumnRenamed("id", doc_id)
