"""N-gram Jaccard join: documents whose sets of five-word shingles are at least 0.8 alike.

1. Each text becomes a set of shingle hashes, a MinHash signature and band
   keys.  Texts with equal sets are one text with several copies from here on.
2. Texts that share a band key are candidates.  Instead of all pairs of a
   bucket, every text is paired with the bucket's smallest member; in a
   bucket of n texts that is n - 1 pairs.
3. A pair's signatures are compared a few values at a time.  The pair is
   dropped as soon as the posterior probability that its similarity reaches
   the threshold falls below a tolerance.
4. What is left is verified exactly on the shingle sets.
5. Buckets that still hold texts of different classes after that are compared
   member by member, so a text that is unlike the smallest member but like
   another one is linked as well.
6. Links are counted within the classes that result, where all similar texts
   are together: blocks of sets are compared all with all, by exact matrix
   products.  A large class whose texts mostly share no band is counted bucket
   by bucket instead, each pair in the first band that it shares.

Texts of fewer than five words have one shingle of all their words.  Null
texts and texts without words are like no other.  Documents that share an id
count as one document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iocpulse.llm import textbytes
from iocpulse.operators.graph import connected_components
from iocpulse.session import scratch_folder

SHINGLE = 5
THRESHOLD = 0.8
# 25 bands of 5 values find a pair at the threshold with a chance of 0.99995.
BANDS, ROWS = 25, 5
VALUES = BANDS * ROWS
# Values compared in one step, and the posterior below which a pair is dropped.
STEP, TOLERANCE = 25, 1e-4
BLOCK = 512
# Texts, and bytes of their sets, in one side of a block whose links are counted.
COUNTED, COUNTED_BYTES = 1024, 16 << 20
COLUMNS = 4096


def shingles(part: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of the distinct shingles of each text, sorted by both."""
    found = textbytes.words(*textbytes.text_bytes(part.column("text")))
    at, hashes = found.grams(n)
    docs = [found.doc[at]]
    hashes = [hashes]
    counts = found.per_doc(part.num_rows)
    for short in range(1, n):
        if (counts == short).any():
            at, h = found.grams(short)
            use = counts[found.doc[at]] == short
            docs.append(found.doc[at][use])
            hashes.append(h[use])
    doc, hashed = np.concatenate(docs), np.concatenate(hashes)
    order = np.lexsort((hashed, doc))
    doc, hashed = doc[order], hashed[order]
    first = np.ones(len(doc), bool)
    first[1:] = (doc[1:] != doc[:-1]) | (hashed[1:] != hashed[:-1])
    return doc[first], hashed[first]


def _multipliers() -> np.ndarray:
    rng = np.random.default_rng(7)
    return rng.integers(1 << 31, 1 << 32, VALUES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def _minima(hashed: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of the shingle sets that start at `first`, one row a set."""
    short = (hashed ^ (hashed >> np.uint64(32))).astype(np.uint32)
    values = np.empty((len(first), VALUES), np.uint32)
    for k, m in enumerate(_multipliers()):
        x = short * m
        x ^= x >> np.uint32(15)
        values[:, k] = np.minimum.reduceat(x * np.uint32(0x2C1B3C6D), first)
    return values


def _bands(values: np.ndarray) -> np.ndarray:
    """Band keys of MinHash signatures, one column a band."""
    keys = textbytes.combine([values[:, j::ROWS].astype(np.uint64) for j in range(ROWS)])
    return (keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _band_keys(n: int):
    """Texts to a digest of their shingle set (sum, xor) and its band keys."""

    def run(batches):
        for batch in batches:
            for part in textbytes.slices(batch):
                doc, hashed = shingles(part, n)
                filled, first = np.unique(doc, return_index=True)
                if not len(filled):
                    continue
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(filled)),
                    pa.array(np.add.reduceat(textbytes.mix(hashed), first).view(np.int64)),
                    pa.array(np.bitwise_xor.reduceat(hashed, first).view(np.int64)),
                    pa.array(list(_bands(_minima(hashed, first))), pa.list_(pa.int64())),
                ], ["id", "sum", "xor", "keys"])

    return run


def _sets(n: int):
    """Texts to their MinHash signature and shingle set."""

    def run(batches):
        for batch in batches:
            for part in textbytes.slices(batch):
                doc, hashed = shingles(part, n)
                filled, first = np.unique(doc, return_index=True)
                if len(filled):
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(filled)),
                         pa.array([x.tobytes() for x in _minima(hashed, first)], pa.binary()),
                         pa.array([x.tobytes() for x in np.split(hashed, first[1:])], pa.binary())],
                        ["id", "signature", "shingles"])

    return run


def fewest_matches(threshold: float, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """(values compared, matches needed) after each step.

    With a uniform prior, the similarity after m matches in n values follows a
    Beta(m + 1, n - m + 1) distribution; a pair goes on while the mass at or
    above the threshold is at least the tolerance.
    """
    steps = []
    for n in range(STEP, VALUES + 1, STEP):
        # P(Beta(m+1, n-m+1) >= t) = P(Binomial(n+1, t) <= m)
        below, need = 0.0, 0
        for m in range(n + 1):
            below += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if below >= tolerance:
                need = m
                break
        steps.append((n, need))
    return steps


def promising(left: np.ndarray, right: np.ndarray, steps: list[tuple[int, int]]) -> np.ndarray:
    """Indexes of the signature pairs that no step of the comparison drops."""
    alive, matches, done = np.arange(len(left)), np.zeros(len(left), np.int32), 0
    for n, need in steps:
        matches = matches + (left[alive, done:n] == right[alive, done:n]).sum(1)
        keep = matches >= need
        alive, matches, done = alive[keep], matches[keep], n
    return alive


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, VALUES)


def _compare(steps, threshold):
    """Marks the pairs that are alike: those that the stepwise comparison leaves and the exact one confirms."""

    def run(frames):
        for f in frames:
            alike = np.zeros(len(f), bool)
            for i in promising(_matrix(f.sig_a), _matrix(f.sig_b), steps):
                x, y = np.frombuffer(f.set_a.iat[i], np.uint64), np.frombuffer(f.set_b.iat[i], np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                alike[i] = both >= threshold * (len(x) + len(y) - both) - 1e-9
            yield f[["a", "b"]].assign(alike=alike)

    return run


def _block_links(steps, threshold):
    """Links between different classes within one block of a bucket.

    Classes that a link joins are one class from then on, so a block yields
    fewer links than it has texts, however many of them are alike.
    """

    def run(f: pd.DataFrame) -> pd.DataFrame:
        values, classes, side = _matrix(f.signature), pd.factorize(f["class"])[0], f.side.to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in f.shingles]
        size = np.array([len(x) for x in sets])
        columns, found = np.flatnonzero(side != 0), []
        for i in np.flatnonzero(side != 1):
            others = columns[classes[columns] != classes[i]]
            others = others[promising(np.broadcast_to(values[i], (len(others), VALUES)), values[others], steps)]
            if not len(others):
                continue
            shared = np.isin(np.concatenate([sets[j] for j in others]), sets[i])
            both = np.add.reduceat(shared.astype(np.int64), np.cumsum(size[others]) - size[others])
            alike = others[both >= threshold * (size[i] + size[others] - both) - 1e-9]
            joined, first = np.unique(classes[alike], return_index=True)
            found.append(np.stack([np.full(len(first), i), alike[first]]))
            classes[np.isin(classes, joined)] = classes[i]
        i, j = np.concatenate(found, 1) if found else np.zeros((2, 0), int)
        ids = f.id.to_numpy()
        return pd.DataFrame({"a": ids[i], "b": ids[j]})

    return run


def common_shingles(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many shingles each set of `rows` shares with each set of `columns` (both masks over `sets`)."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, first, code, n = np.unique(np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True)
    # Numbered by the first set that has them, shingles of like sets lie together, and few sets take part in a product.
    shared = np.flatnonzero(n > 1)
    number = np.full(len(n), -1)
    number[shared[np.argsort(first[shared])]] = np.arange(len(shared))
    at = number[code]
    order = np.argsort(at, kind="stable")[(at < 0).sum():]
    owner, at = owner[order], at[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for a in range(0, len(shared), COLUMNS):
        part = slice(*np.searchsorted(at, [a, a + COLUMNS]))
        who, which = np.unique(owner[part], return_inverse=True)
        has = np.zeros((len(who), min(COLUMNS, len(shared) - a)), np.float32)
        has[which, at[part] - a] = 1
        r, c = rows[who], columns[who]
        common[np.ix_(who[r], who[c])] += has[r] @ has[c].T
    return common[np.ix_(rows, columns)]


def _count_links(threshold: float):
    """Links of each text within one block."""

    def run(f: pd.DataFrame) -> pd.DataFrame:
        f = f.drop_duplicates(["id", "shingles"])
        ids, side = f.id.to_numpy(), f.side.to_numpy()
        rows, columns = side != 1, side != 0
        sets = [np.frombuffer(x, np.uint64) for x in f.shingles]
        size = np.array([len(x) for x in sets])
        both = common_shingles(sets, rows, columns).astype(np.float64)
        alike = both >= threshold * (size[rows, None] + size[columns] - both) - 1e-9
        alike &= ids[rows, None] != ids[columns]
        if f.banded.iat[0]:
            keys = _bands(_matrix(f.signature))
            for band in range(np.flatnonzero((keys == f.key.iat[0]).all(0))[0]):
                alike &= keys[rows, band, None] != keys[columns, band]
        links = np.zeros(len(f), np.int64)
        links[rows] = alike.sum(1)
        if side[0] != 2:
            links[columns] = alike.sum(0)
        return pd.DataFrame({"id": ids, "n_links": links})

    return run


def _in_blocks(df: DataFrame) -> DataFrame:
    """Deals the members of a group into `parts` and repeats each for every block (i, j) of two parts that it belongs to.

    `side` is 0 or 1 for the members of part i or j, and 2 in a block of one part with itself.
    """
    return (df.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other"))
            .withColumn("side", F.when(F.col("part") == F.col("other"), 2).when(F.col("part") < F.col("other"), 0).otherwise(1))
            .drop("part", "other", "parts"))


def similar_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                      threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: id, class_id, n_copies and n_links.

    `class_id` is the smallest id that links lead to.  `n_copies` counts other
    documents with the same shingles, `n_links` the other distinct texts that
    the document's text is like.
    """
    spark = documents.sparkSession
    folder = scratch_folder(spark, "similar")
    steps = fewest_matches(threshold)

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    signed = kept(source.where(F.col("id").isNotNull()).mapInArrow(
        _band_keys(shingle), f"id {kind}, sum long, xor long, keys array<long>"), "signed")
    groups = kept(signed.groupBy("sum", "xor").agg(F.min("id").alias("text_id"), F.count("*").alias("n")), "groups")
    texts = signed.join(groups.withColumnRenamed("text_id", "id"), ["sum", "xor", "id"]).dropDuplicates(["id", "sum", "xor"])

    banded = texts.select("id", F.explode("keys").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    members = kept(banded.join(buckets.select("key", "first"), "key"), "members")
    sets = kept(source.join(members.select("id").distinct(), "id", "left_semi").mapInArrow(
        _sets(shingle), f"id {kind}, signature binary, shingles binary"), "sets")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) with `alike`."""
        return kept(pairs.join(sets.toDF("a", "sig_a", "set_a"), "a").join(sets.toDF("b", "sig_b", "set_b"), "b")
                    .mapInPandas(_compare(steps, threshold), f"a {kind}, b {kind}, alike boolean"), name)

    def with_class(df: DataFrame, classes: DataFrame, column: str, name: str) -> DataFrame:
        """Adds the class of a column's id; an id without links is its own class."""
        c = classes.toDF("_node", "_class")
        return (df.join(c, F.col(column) == F.col("_node"), "left")
                .withColumn(name, F.coalesce("_class", column)).drop("_node", "_class"))

    # Every text against the smallest first member of its buckets; then against the other first members,
    # unless both are known to be like the same text.
    candidates = members.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    nearest = compared(candidates.groupBy("a").agg(F.min("b").alias("b")), "links-1")
    heads = nearest.where("alike").select("a", "b")
    other = (candidates.distinct().join(nearest.toDF("a", "tried", "alike"), "a").where("b != tried")
             .withColumn("ca", F.when(F.col("alike"), F.col("tried")).otherwise(F.col("a"))))
    other = with_class(other, heads, "b", "cb").where("ca != cb")
    links = heads.union(compared(other.select("a", "b"), "links-2").where("alike").select("a", "b"))
    classes = connected_components(links, "a", "b")

    # Buckets that still hold several classes: all members against all, in blocks.
    weight = sets.select("id", F.length("shingles").alias("bytes"))
    placed = kept(with_class(members, classes, "id", "class").join(weight, "id"), "placed")
    parts = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("bytes") / COUNTED_BYTES)).cast("int")
    mixed = placed.groupBy("key").agg(F.min("class").alias("c1"), F.max("class").alias("c2"), F.count("*").alias("n"),
                                      parts.alias("parts")).where("c1 != c2 and n > 2")
    rest = placed.select("id", "class", "key").join(mixed.select("key", "parts"), "key")
    found = kept(_in_blocks(rest).join(sets, "id").groupBy("key", "i", "j").applyInPandas(
        _block_links(steps, threshold), f"a {kind}, b {kind}"), "links-3")
    if found.head(1):
        classes = connected_components(links.union(found), "a", "b")

    # Two texts in a class are linked with each other; in larger classes links are counted.
    placed = kept(classes.toDF("id", "class").join(sets.select("id", F.length("shingles").alias("bytes")), "id"), "classed")
    banded = members.select("id", "key").join(placed, "id")
    met = banded.groupBy("class", "key").agg(F.count("*").alias("n")).groupBy("class").agg(F.sum(F.col("n") * F.col("n")).alias("met"))
    sizes = kept(placed.groupBy("class").agg(F.count_distinct("id").alias("n")).join(met, "class").select(
        "class", "n", ((F.col("n") > COUNTED) & (F.col("met") < F.col("n") * F.col("n"))).alias("banded")), "sizes")

    def counted(df: DataFrame, name: str) -> DataFrame:
        parts = F.greatest(F.ceil(F.count("*") / COUNTED), F.ceil(F.sum("bytes") / COUNTED_BYTES)).cast("int")
        parts = kept(df.groupBy("class", "key").agg(parts.alias("parts")), f"{name}-parts")
        blocks = _in_blocks(df.join(parts, ["class", "key"]).drop("bytes").join(sets, "id"))
        return blocks.groupBy("class", "key", "i", "j").applyInPandas(_count_links(threshold), f"id {kind}, n_links long")

    larger = sizes.where("n > 2").select("class", "banded")
    counts = kept(
        placed.join(sizes.where("n = 2"), "class").select("id", F.lit(1).cast("long").alias("n_links")).distinct()
        .union(counted(placed.withColumn("key", F.lit(0).cast("long")).join(larger.where("not banded"), "class"), "whole"))
        .union(counted(banded.join(larger.where("banded"), "class"), "banded")), "counts")
    degree = counts.groupBy(F.col("id").alias("_id")).agg(F.sum("n_links").alias("n_links"))
    named = with_class(groups, classes, "text_id", "class_id")
    named = named.join(degree, named.text_id == degree._id, "left").select("sum", "xor", "class_id", "n", "n_links")
    classed = signed.select("id", "sum", "xor").join(named, ["sum", "xor"]).groupBy("id").agg(
        F.min("class_id").alias("class_id"), F.max(F.col("n") - 1).alias("n_copies"), F.max("n_links").alias("n_links"))
    ids = source.select("id")
    none = F.lit(0).cast("long")
    return ids.join(classed, "id", "left").select(
        F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_copies", none).alias("n_copies"), F.coalesce("n_links", none).alias("n_links"))
