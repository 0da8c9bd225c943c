"""Near-duplicate embeddings: all pairs of vectors with a cosine of at least 0.9, and the groups they form.

Equal vectors are one vector with several ids.  The vectors are dealt into
shards, each with its own small-world graph, and every shard is searched for
every vector.  In each search the answers to a few audit queries are compared
with an exact scan of the shard, and the beam is widened until the recall is
reached; a shard where even a wide beam misses too much is scanned exactly.
Cosines are then verified in double precision.

A task returns link counts and a spanning forest of the links it found, not
the links themselves, so a large group of near copies costs rows in
proportion to its size.  Vectors that are null or zero, or hold a null, a NaN
or an infinity, are linked with nothing.  Only vectors of one length are
compared.  Ids should be unique; rows that share an id count as one node.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iocpulse.llm.smallworld import DEGREE, SmallWorld
from iocpulse.operators.graph import connected_components
from iocpulse.session import scratch_folder

THRESHOLD = 0.9
SHARDS, SHARD_SIZE, BLOCK_SIZE = 8, 65_536, 16_384
BEAM, WIDEST, AUDITS, RECALL = 32, 256, 48, 0.995


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(f: pd.DataFrame) -> pd.DataFrame:
    f = f.sort_values("order")
    graph = SmallWorld(_unit(np.stack(f.vector)))
    return pd.DataFrame({
        "size": [f["size"].iloc[0]], "shard": [f.shard.iloc[0]], "ids": [f.id.tolist()], "copies": [f.copies.tolist()],
        "vectors": [np.stack(f.vector).astype(np.float64).tobytes()], "links": [[x.tobytes() for x in graph.links]]})


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node of the component of each of n nodes, given edges a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(threshold: float, recall: float):
    def run(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(shard):
            return pd.DataFrame({"a": [], "b": [], "n_links": []})
        s = shard.iloc[0]
        ids, copies = np.asarray(s.ids), np.asarray(s.copies)
        there = _unit(np.frombuffer(s.vectors, np.float64).reshape(len(ids), -1))
        graph = SmallWorld(there, [np.frombuffer(x, np.int32).reshape(-1, DEGREE) for x in s.links])
        mine, own = _unit(np.stack(queries.vector)), queries.id.to_numpy()
        least, beam = np.float32(threshold - 1e-5), BEAM
        audit = mine[np.arange(0, len(mine), max(1, len(mine) // AUDITS))].astype(np.float32)
        truth = sum(len(q) for q, _ in graph.scan(audit, least))
        while beam <= WIDEST and sum(len(q) for q, _ in graph.search(audit, least, beam)) < recall * truth:
            beam *= 2
        # Each part of the pairs only adds to the degrees and to the forest, so many links take no more memory than few.
        nodes, at = np.unique(np.concatenate([own, ids]), return_inverse=True)
        mine_at, there_at = at[: len(own)], at[len(own):]
        every, root, degree = np.arange(len(nodes)), np.arange(len(nodes)), np.zeros(len(own), np.int64)
        for found in (graph.search if beam <= WIDEST else graph.scan)(mine.astype(np.float32), least, beam):
            for i in range(0, len(found[0]), 65536):
                q, v = (x[i: i + 65536] for x in found)
                sure = (np.einsum("ij,ij->i", mine[q], there[v]) >= threshold) & (own[q] != ids[v])
                q, v = q[sure], v[sure]
                np.add.at(degree, q, copies[v])
                a, b = root[mine_at[q]], root[there_at[v]]
                apart = a != b
                if apart.any():
                    root = forest(a[apart], b[apart], len(nodes))[root]
        linked, hung = np.flatnonzero(degree), np.flatnonzero(root != every)
        return pd.concat([pd.DataFrame({"a": nodes[hung], "b": nodes[root[hung]], "n_links": 0}),
                          pd.DataFrame({"a": own[linked], "b": own[linked], "n_links": degree[linked]})])

    return run


def near_embeddings(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                    threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per vector: id, n_links (other vectors linked directly) and component_id (smallest id reachable)."""
    spark = embeddings.sparkSession
    folder = scratch_folder(spark, "embeddings")
    rows = embeddings.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & whole & F.exists("vector", lambda x: x != 0))
    (usable.groupBy("vector").agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies"))
     .withColumn("size", F.size("vector")).write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    total = distinct.count()
    shards, blocks = max(SHARDS, -(-total // SHARD_SIZE)), max(1, -(-total // BLOCK_SIZE))
    kind = rows.schema["id"].dataType.simpleString()
    (distinct.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("order", F.xxhash64("id", F.lit("order")))
     .groupBy("size", "shard").applyInPandas(
        _build, f"size int, shard int, ids array<{kind}>, copies array<long>, vectors binary, links array<binary>")
     .write.parquet(f"{folder}/graphs"))
    graphs = (spark.read.parquet(f"{folder}/graphs")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    queries = (distinct.withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int"))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    (queries.groupBy("size", "shard", "block").cogroup(graphs.groupBy("size", "shard", "block"))
     .applyInPandas(_links(threshold, recall), f"a {kind}, b {kind}, n_links long").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    classes = connected_components(links, "a", "b").toDF("node", "component")
    degree = links.groupBy(F.col("a").alias("linked")).agg(F.sum("n_links").alias("n"))
    named = (distinct.select("vector", "id", "copies").join(classes, F.col("id") == F.col("node"), "left")
             .join(degree, F.col("id") == F.col("linked"), "left")
             .select(F.col("vector").alias("same"), F.coalesce("component", "id").alias("component_id"),
                     (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.join(named, F.col("vector") == F.col("same"), "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
