"""Benchmark decontamination: training documents that repeat passages of test items.

The test items' word windows are few, so they travel to every task as one
broadcast hash set; documents are scanned where they are read, without a
shuffle.  A hash hit counts only after its words were compared as text.  A
benchmark larger than `block_bytes` is handled in several blocks, one
broadcast and one pass over the texts each, so neither the driver nor a task
ever holds more than one block.

Documents with a null or wordless text have no hits.  Items without words
are ignored, and items with a null id mark words but are not listed.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iocpulse.llm import textbytes

WINDOW = 10
BLOCK_BYTES = 32 << 20
_FILTER_BITS = 20


class WindowSet:
    """Windows of a block of test items: window text -> item ids, with sorted hashes by window length."""

    def __init__(self, items, window: int):
        self.owners: dict[bytes, set] = defaultdict(set)
        by_length: dict[int, list] = defaultdict(list)
        texts = pa.array([text for _, text in items], pa.string())
        data, bounds = textbytes.text_bytes(texts)
        found = textbytes.words(data, bounds)
        counts = found.per_doc(len(items))
        first = np.cumsum(counts) - counts
        whole = {length: found.grams(length) for length in {min(window, int(n)) for n in counts if n}}
        low = textbytes.ALNUM[data]
        for length, (at, hashes) in whole.items():
            n = counts[found.doc[at]]
            # A short item is one window, so only its own length counts for it.
            use = (n >= window) if length == window else (n == length) & (at == first[found.doc[at]])
            for i, h in zip(at[use], hashes[use]):
                self.owners[_window_text(low, found, i, length)].add(items[found.doc[i]][0])
                by_length[length].append(h)
        self.hashes = {length: np.unique(np.array(h, np.uint64)) for length, h in by_length.items()}

    def __reduce__(self):
        return _restore, (dict(self.owners), self.hashes)

    def occurrences(self, low: np.ndarray, found: textbytes.Words):
        """(first word, length, item ids) of every place where a window occurs."""
        for length, known in self.hashes.items():
            at, hashes = found.grams(length)
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            mask = np.uint64(len(maybe) - 1)
            maybe[known & mask] = True
            hit = np.flatnonzero(maybe[hashes & mask])
            place = np.minimum(np.searchsorted(known, hashes[hit]), len(known) - 1)
            for i in at[hit[known[place] == hashes[hit]]]:
                owners = self.owners.get(_window_text(low, found, i, length))
                if owners:
                    yield int(i), length, owners


def _restore(owners, hashes):
    made = WindowSet.__new__(WindowSet)
    made.owners, made.hashes = owners, hashes
    return made


def _window_text(low: np.ndarray, found: textbytes.Words, i: int, length: int) -> bytes:
    return b" ".join(low[a:b].tobytes() for a, b in zip(found.start[i: i + length], found.end[i: i + length]))


def _scan(windows):
    """Adds what one block of windows finds to the ranges and items found before."""

    def run(batches):
        block = windows.value
        for batch in batches:
            for part in textbytes.slices(batch):
                data, bounds = textbytes.text_bytes(part.column("text"))
                found = textbytes.words(data, bounds)
                low = textbytes.ALNUM[data]
                counts = found.per_doc(part.num_rows)
                first = np.cumsum(counts) - counts
                ranges, items = part.column("ranges").to_pylist(), [set(x) for x in part.column("items").to_pylist()]
                for i, length, owners in block.occurrences(low, found):
                    doc = found.doc[i]
                    a, known = i - first[doc], ranges[doc]
                    if known and known[-1]["first"] <= a <= known[-1]["last"]:
                        known[-1]["last"] = max(known[-1]["last"], a + length)
                    else:
                        known.append({"first": a, "last": a + length})
                    items[doc] |= owners
                made = {"n_words": counts, "ranges": ranges, "items": [sorted(x - {None}) for x in items]}
                columns = [pa.array(made[f.name], f.type) if f.name in made else part.column(f.name) for f in part.schema]
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema)

    return run


def find_test_passages(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES, carry: bool = False) -> DataFrame:
    """One row per document: id, text, n_words, n_hit, items (sorted ids) and ranges of hit words.

    `ranges` hold word indexes, last exclusive; they may overlap.  With
    `carry`, the struct `document` brings along all columns of the input.
    """
    spark = documents.sparkSession
    bench = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    total = bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    out = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                           F.array().cast("array<struct<first:int,last:int>>").alias("ranges"),
                           F.array().cast("array<string>").alias("items"),
                           *[F.struct("*").alias("document")] * carry)
    for block in range(blocks):
        rows = bench.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in rows], window))
        out = out.mapInArrow(_scan(windows), out.schema)
    # Words covered by at least one range, counted in one walk over the sorted ranges.
    covered = F.aggregate(
        F.array_sort("ranges"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda acc, r: F.struct((acc["n"] + F.greatest(r["last"] - F.greatest(r["first"], acc["upto"]), F.lit(0))).alias("n"),
                                F.greatest(acc["upto"], r["last"]).alias("upto")),
        lambda acc: acc["n"])
    return out.select(F.col("id").alias(doc_id), F.col("text").alias(text), "n_words",
                      covered.cast("long").alias("n_hit"), "items", "ranges",
                      *["document"] * carry)


def cut_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `find_test_passages` with the hit words cut out of their texts."""
    at = found.columns.index(text)

    def run(batches):
        for batch in batches:
            for part in textbytes.slices(batch, text):
                data, bounds = textbytes.text_bytes(part.column(text))
                found_words = textbytes.words(data, bounds)
                counts = found_words.per_doc(part.num_rows)
                first = np.cumsum(counts) - counts
                keep = np.ones(len(data), bool)
                for doc, ranges in enumerate(part.column("ranges").to_pylist()):
                    for r in ranges:
                        a, b = first[doc] + r["first"], first[doc] + r["last"] - 1
                        keep[found_words.start[a]: found_words.end[b]] = False
                cut = [data[a:b][keep[a:b]].tobytes().decode() for a, b in zip(bounds, bounds[1:])]
                cut = pa.array(cut, part.column(text).type, mask=part.column(text).is_null().to_numpy(zero_copy_only=False))
                yield part.set_column(at, part.schema.field(at), cut)

    return found.mapInArrow(run, found.schema)
