"""Connected components of an edge table, by alternating star steps.

Each round first hangs every edge's higher end on the smallest neighbour of
its lower end, then hangs all lower neighbours of a node on the smallest of
them.  Paths halve, so a chain of n links settles in about log n rounds, and
a node's edges are never gathered in one task: a round is two minima with
partial aggregation and two joins whose skewed sides Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iocpulse.session import scratch_folder


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge; a component is named by its smallest node.

    Edges with a null end are ignored.  Every round is written to the shared
    checkpoint folder and read back, which cuts the lineage.
    """
    spark = edges.sparkSession
    folder = scratch_folder(spark, "components")

    def settled(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
        state = df.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))).first()
        return df, tuple(state)

    pair = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    stars, state = settled(pair, "round-0")
    before, rounds = None, 0
    while state != before:
        rounds += 1
        least = stars.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        lifted = stars.join(least, stars.low == least.node, "left").select(
            "high", F.coalesce("least", "low").alias("low"))
        root = lifted.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        hung = lifted.join(root, lifted.high == root.node)
        before = state
        stars, state = settled(
            hung.where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
            .union(root.select("node", "root")), f"round-{rounds}")
    return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(stars.select("low", "low").distinct()))
