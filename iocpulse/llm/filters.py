"""Interaction audit of document filters: what each filter removes in every order of applying them.

A document fails some of the filters; its failures form a mask.  Documents
are counted by mask, part and label once, and everything else follows from
those few cells.  The subsets of the filters are walked in Gray-code order,
so that each step switches one filter on or off: every cell keeps a counter
of its active failures, and the survivors change by the cells whose counter
leaves or reaches zero.  What a filter removes after others is the difference
of two stored subsets.

The five filters, by letter:

A  fewer than 100 words (runs of characters other than white space);
B  distinct words are fewer than 80% of the words;
C  more than 10% of the characters are capitals A-Z;
D  the text holds one of # $ % & * |;
E  the text repeats that of a document with a smaller id.

A null text counts as empty and a null part as ''.  Of the rows that share a
text, one with the smallest id is the original and all others fail E, also
rows that repeat its id; missing ids come last.  A document with several
labels has a label when any of its rows sets it; without an id it has none.
Other columns are ignored.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iocpulse.session import scratch_folder

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails the filters A to D, those that need no other document."""
    words = F.array_remove(F.split(text, SPACE), "")
    n = F.size(words)
    return [n < 100, 100 * F.size(F.array_distinct(words)) < 80 * n,
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text), text.rlike("[#$%&*|]")]


def failure_cells(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Documents, good and toxic ones by part and mask of failed filters (filter k is bit k).

    Only ids, masks and digests of the texts are written and shuffled.  All
    rows of a text are counted as repeats first; then its original is moved,
    so no group of copies is ever gathered.
    """
    spark, folder = documents.sparkSession, scratch_folder(documents.sparkSession, "filters")
    body = F.coalesce(F.col(text), F.lit(""))
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures(body))), F.lit(0))
    rows = documents.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                            mask.alias("mask"), F.unhex(F.sha2(body, 256)).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        *[F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(mark) for name, mark in (("quality", "good"), ("toxic", "toxic"))])
    (rows.join(marks, rows.id == marks.labelled, "left").fillna(0, ["good", "toxic"]).drop("labelled")
     .write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")

    cell = ["part", "mask", "good", "toxic"]
    repeat = 1 << FILTERS.index("E")
    every = rows.groupBy(*cell).agg(F.count("*").alias("n"))
    original = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", *cell)).alias("first"))
    original = original.select("first.*").groupBy(*cell).agg(F.count("*").alias("n"))
    as_repeat = F.col("mask").bitwiseOR(F.lit(repeat)).alias("mask")
    moved = (every.select("part", as_repeat, "good", "toxic", "n")
             .union(original.select("part", as_repeat, "good", "toxic", -F.col("n")))
             .union(original.select(*cell, "n")))
    return moved.groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What is left of `counts` (one row per cell) under every subset of the filters, by a walk in Gray-code order."""
    left = np.zeros((1 << filters, counts.shape[1]), np.int64)
    failures, running, active = np.zeros(len(masks), np.int64), counts.sum(0), 0
    left[0] = running
    for step in range(1, 1 << filters):
        toggled = step & -step
        active ^= toggled
        hit = masks & toggled > 0
        if active & toggled:
            running = running - counts[hit & (failures == 0)].sum(0)
            failures[hit] += 1
        else:
            failures[hit] -= 1
            running = running + counts[hit & (failures == 0)].sum(0)
        left[active] = running
    return left


def order_report(left: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """One row per order of the filters and step, from the survivors of every subset."""
    everything, rows = len(left) - 1, []
    for order in permutations(range(len(filters))):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            lost = left[before] - left[after]
            rows.append(("".join(filters[i] for i in order), step, k, left[after][0], lost[0],
                         left[0][0] - left[1 << k][0] - lost[0], left[everything ^ 1 << k][0] - left[everything][0], lost[1], lost[2]))
            before = after
    report = pd.DataFrame(rows, columns=["filter_order", "step", "k", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    return report.assign(shapley=report.groupby("k").removed.transform("sum")).drop(columns="k")


def audit_filters(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """One row per part, order of the five filters and step; see the module for the filters.

    kept: documents left after the step; removed: those it removes;
    redundant: those failing its filter that earlier steps removed;
    unique_fails: those that fail no other filter; good_lost and toxic_lost:
    removed documents labelled good or toxic; shapley: what the filter removes,
    summed over all orders.  An empty table has no parts and gives no rows.
    """
    def report(cells: pd.DataFrame) -> pd.DataFrame:
        left = survivors(cells["mask"].to_numpy(), cells[["documents", "good", "toxic"]].to_numpy(np.int64), len(FILTERS))
        return order_report(left).assign(part=cells.part.iat[0])[[c.split()[0] for c in RESULT.split(", ")]]

    return failure_cells(documents, labels, doc_id, text, part).groupBy("part").applyInPandas(report, RESULT)
