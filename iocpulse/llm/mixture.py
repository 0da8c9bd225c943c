"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  Each of its documents is
expected to be copied target / size times; walking through the source's
documents, these expectations are summed up from one random offset, and a
document is emitted once per integer boundary that its share crosses.  The
walk goes from short to long documents, so neighbours are alike and the words
taken stay within about one document of the target.

The running sum is not one window per source: documents are dealt into
ranges of (source, size), each range counts its own, and the small table of
range counts gives each its start.  A source that holds most rows is spread
over many ranges.

A null source is a source of its own.  Documents without words have size 0
and are never taken.  With a fixed seed, runs over the same rows agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iocpulse.session import scratch_folder

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST = 2.0


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[tuple], weights=WEIGHTS, budget: float = BUDGET, most: float = MOST) -> list[float]:
    """Targets of sources given as (name, size) in their order.

    The sources share `budget` times all words by weight; a target stops at
    `most` times its source's size, and what it leaves is shared again among
    the others until none is above.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    target = [0.0] * len(sizes)
    left, open_ = budget * sum(n for _, n in sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] >= most * sizes[i][1]}
        for i in full or open_:
            target[i] = most * sizes[i][1] if full else unit * weight[i]
        if not full:
            break
        left -= sum(target[i] for i in full)
        open_ -= full
    return target


def mix_sources(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights=WEIGHTS, budget: float = BUDGET, most: float = MOST, seed: int = 0,
                order: str | None = None) -> DataFrame:
    """One row per document: id, source, size, source_size, target (its source's) and copies to take.

    Documents of one size are walked through by a hash of the column `order`, the id by default.
    Sources are ordered by code point, null last, and take `weights` in turn.
    The list of sources is collected; it is one row per source.
    """
    spark = documents.sparkSession
    folder = scratch_folder(spark, "mixture")
    ident = F.xxhash64(F.col(order or doc_id), F.lit(seed))
    (documents.select(F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source"),
                      word_count(F.col(text)).alias("size"), ident.alias("tie"))
     .write.parquet(f"{folder}/sizes"))
    sized = spark.read.parquet(f"{folder}/sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    totals = sorted(((r.source, r.n) for r in totals), key=lambda r: (r[0] is None, (r[0] or "").encode("utf-32-be")))
    targets = source_targets(totals, weights, budget, most)
    plan = spark.createDataFrame(
        [(name, n, t, min(most, t / n) if n else 0.0) for (name, n), t in zip(totals, targets)],
        "of string, source_size long, target double, rate double")

    # Ranges of (source, size): written once, so that a range's number stays what it was when it was counted.
    (sized.where("size > 0").repartitionByRange("source", "size", "tie", "id")
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/ranges"))
    dealt = spark.read.parquet(f"{folder}/ranges")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("source", "part").agg(F.count("*").alias("n"))
              .select(F.col("source").alias("of"), F.col("part").alias("at"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    in_range = Window.partitionBy("source", "part").orderBy("size", "tie", "id")
    ranked = (dealt.withColumn("rank", F.row_number().over(in_range))
              .join(F.broadcast(starts), F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
              .drop("of", "at"))
    placed = ranked.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = lambda n: F.floor(n * F.col("rate") + offset)
    rank = F.col("start") + F.col("rank")
    taken = placed.select("id", "source", "size", "source_size", "target", (crossed(rank) - crossed(rank - 1)).alias("copies"))
    empty = (sized.where("size = 0").join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
             .select("id", "source", "size", "source_size", "target", F.lit(0).cast("long").alias("copies")))
    return taken.unionByName(empty).withColumnsRenamed({"id": doc_id, "source": source})
