"""Bounded samples of labelled texts for the classifiers, and what their fits share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST, RARE = 20_000, 200


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text falls into one of `folds` equal parts; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int, longest: int = LONGEST) -> pd.DataFrame:
    """About `size` rows (text, label) of `documents` (id, text) with a label in `labels` (id, label).

    Rows are chosen by a hash of their id, so reruns learn from the same
    ones.  Labels are drawn in proportion, but a rare one gives up to `RARE`
    rows as long as all labels' shares of `size` allow it; the sample stays
    below 2 x `size` rows.  A text of more than `longest` characters teaches
    by a piece of that length from anywhere in it, which bounds what the
    driver holds; scoring reads every text whole.
    """
    labels = labels.where("id is not null and label is not null")
    counts = labels.groupBy(F.col("label").alias("of")).agg(F.count("*").alias("n"))
    kinds, total = counts.agg(F.count("*"), F.sum("n")).first()
    if not total:
        return pd.DataFrame({"text": [], "label": []})
    rate = F.greatest(F.lit(size / total), F.lit(min(RARE, size / kinds)) / F.col("n"))
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 52)) / float(1 << 52)
    chosen = labels.join(counts.select("of", rate.alias("rate")), F.col("label") == F.col("of")).where(draw < F.col("rate")).select("id", "label")
    room = F.greatest(F.length("text") - longest, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod(F.xxhash64("id", F.lit("piece")), room) + 1).cast("int"), F.lit(longest))
    rows = documents.where(F.length("text") > 0).join(F.broadcast(chosen), "id").select("id", piece.alias("text"), "label").toPandas()
    return rows.sort_values(["id", "text", "label"]).reset_index(drop=True)[["text", "label"]]


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of P(y = 1) = sigmoid(slope * x + intercept), by Newton steps."""
    design, beta = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(steps):
        p = sigmoid(design @ beta)
        slope = design.T @ (y - p) - ridge * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])
