"""Nearest neighbours by inner product, found through a robust-pruned directed graph per shard.

Equal vectors are one node that knows its smallest ids, as many as an answer
can hold.  The nodes are dealt into shards of bounded size.  A task takes the
nodes of a shard first, builds their graph, and then lets the queries stream
past it, so it holds one graph and one batch of queries at a time.  Every
query visits every shard of vectors of its length, and the best answers over
all shards are its neighbours.

In each shard the first queries are also compared with every node.  The beam
is widened until it finds the wanted share of the true neighbours; a shard
where even a wide beam misses too many is compared in full.

Vectors that are null, zero or empty, or hold a null, a NaN or an infinity,
take no part, nor do rows without an id.  A query leaves out the rows that
share its id.  Rows that repeat an id and vector count once.  Ties go to the
smaller id.  A query that meets fewer than `k` vectors returns them all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iocpulse.llm.prunedgraph import PrunedGraph
from iocpulse.session import scratch_folder

NEIGHBOURS = 20
SHARDS, SHARD_NODES, SHARD_BYTES = 6, 65_536, 32 << 20
BEAM, WIDEST, AUDITS, RECALL = 64, 512, 64, 0.98
BLOCK = 256


class Shard:
    """The graph of one shard and the ids behind its nodes."""

    def __init__(self, nodes: pd.DataFrame, k: int, recall: float):
        self.k, self.recall, self.beam = k, recall, 0
        self.exact = np.stack(nodes.vector).astype(np.float64)
        # Inner products keep their order when all vectors are scaled alike.
        self.scale = 1 / np.sqrt((self.exact ** 2).sum(1).max())
        self.graph = PrunedGraph(self.exact * self.scale)
        self.count = nodes.ids.map(len).to_numpy()
        self.first = np.cumsum(self.count) - self.count
        self.ids = np.concatenate(nodes.ids.to_numpy())

    def _audit(self, queries: np.ndarray, most: int) -> None:
        """Chooses a beam that finds the wanted share of the nodes that an answer needs."""
        truth = self.graph.scan(queries, most)[0]
        self.beam = BEAM
        while self.beam <= WIDEST:
            found = self.graph.search(queries, self.beam)[0]
            if np.mean([np.isin(t, f).mean() for t, f in zip(truth, found)]) >= self.recall:
                return
            self.beam *= 2

    def answer(self, queries: pd.DataFrame) -> pd.DataFrame:
        """Up to k rows (query, id, score) for each query."""
        exact, own = np.stack(queries.vector).astype(np.float64), queries.id.to_numpy()
        length = np.sqrt((exact ** 2).sum(1, keepdims=True))
        flat = np.hstack([exact / length, np.zeros((len(exact), 1))]).astype(np.float32)
        most, found = min(self.k + 1, len(self.exact)), []
        if not self.beam:
            self._audit(flat[:AUDITS], most)
        for a in range(0, len(flat), BLOCK):
            look = self.graph.search if self.beam <= WIDEST else self.graph.scan
            nodes = look(flat[a: a + BLOCK], self.beam)[0]
            row, column = np.nonzero(nodes >= 0)
            node, row = nodes[row, column], row + a
            score = np.einsum("ij,ij->i", exact[row], self.exact[node])
            times = self.count[node]
            row, score = np.repeat(row, times), np.repeat(score, times)
            at = np.repeat(self.first[node], times) + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            answers = pd.DataFrame({"row": row, "id": self.ids[at], "score": score})
            answers = answers[answers.id.to_numpy() != own[row]].sort_values(["row", "score", "id"], ascending=[True, False, True])
            found.append(answers.drop_duplicates(["row", "id"]).groupby("row").head(self.k))
        out = pd.concat(found)
        return pd.DataFrame({"query": own[out.row.to_numpy()], "id": out.id.to_numpy(), "score": out.score.to_numpy()})


def _search(k: int, recall: float):
    """Rows sorted by shard, nodes before queries, to the answers of the queries."""

    def run(batches):
        current, nodes, shard = None, [], None
        for batch in batches:
            for key, part in batch.groupby(["shard", "asks"], sort=True):
                if key[0] != current:
                    current, nodes, shard = key[0], [], None
                if not key[1]:
                    nodes.append(part)
                elif nodes or shard:
                    if shard is None:
                        shard, nodes = Shard(pd.concat(nodes), k, recall), []
                    yield shard.answer(part)

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                       k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The `k` rows of `vectors` with the largest inner product with each row of `queries`.

    Both tables have the columns `vec_id` and `vector`; others are ignored.
    Returns query_id, rank (from 1), the neighbour's id and score, the inner
    product in double precision.
    """
    spark, folder = vectors.sparkSession, scratch_folder(vectors.sparkSession, "neighbours")
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
        return rows.where(F.col("id").isNotNull() & whole & F.exists("vector", lambda x: x != 0))

    # The window keeps each task's first ids of a vector before rows move, so a frequent vector stays small.
    smallest = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    (usable(vectors).withColumn("place", smallest).where(F.col("place") <= k + 1)
     .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")).withColumn("size", F.size("vector"))
     .write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    n, size = F.count("*"), F.col("size")
    sizes = nodes.groupBy("size").agg(F.greatest(
        F.lit(SHARDS), F.ceil(n / SHARD_NODES), F.ceil(n * size * 4 / SHARD_BYTES)).cast("int").alias("shards"))
    first = Window.orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("start", F.coalesce(F.sum("shards").over(first), F.lit(0)).cast("int")).toDF("length", "shards", "start")
    total = sizes.agg(F.sum("shards")).first()[0]
    kind = nodes.schema["ids"].dataType.elementType.simpleString()
    if not total:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {vec_id} {kind}, score double")

    dealt = nodes.join(F.broadcast(sizes), F.col("size") == F.col("length")).select(
        (F.col("start") + F.pmod(F.xxhash64("vector"), F.col("shards"))).cast("int").alias("shard"), F.lit(False).alias("asks"),
        F.lit(None).cast(kind).alias("id"), "ids", "vector", F.xxhash64("vector", F.lit("order")).alias("order"))
    asked = usable(queries).join(F.broadcast(sizes), F.size("vector") == F.col("length")).select(
        F.explode(F.sequence("start", F.col("start") + F.col("shards") - 1)).alias("shard"), F.lit(True).alias("asks"),
        "id", F.lit(None).cast(f"array<{kind}>").alias("ids"), "vector", F.xxhash64("id").alias("order"))
    (dealt.union(asked).repartitionById(int(total), F.col("shard")).sortWithinPartitions("shard", "asks", "order")
     .mapInPandas(_search(k, recall), f"query {kind}, id {kind}, score double").write.parquet(f"{folder}/answers"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    answers = spark.read.parquet(f"{folder}/answers").distinct()
    return answers.withColumn("rank", best).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), F.col("rank").cast("int"), F.col("id").alias(vec_id), "score")
