"""Language-model scores by masked pseudo-likelihood.

Each token of a text is predicted from the two tokens on either side of it; a
document's score is the sum of its tokens' log-probabilities.  A small window
network, trained in numpy, turns the four neighbours into a hidden vector.
From it one softmax chooses a group of tokens and a second one the token
within the group.  Tokens that are too rare to have a vector share groups by
their ending, where each has the share that its count in the corpus gives it.
The probabilities of all tokens of the corpus add up to 1 at every place.

All of this comes from all documents: token counts are one distributed
aggregation, and the network learns in every task from a fixed share of the
windows of every text.  The tasks' weights are then averaged, each row of
weights by how often a task moved it.  Only the starting point is fitted on a
bounded sample, so that the tasks' weights can be averaged at all.

The network has a fixed size and is broadcast; rare tokens are looked up by a
join.  Null texts and texts without tokens score 0 with 0 tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iocpulse.llm import textbytes
from iocpulse.session import scratch_folder

KNOWN = 30_000  # tokens with a vector of their own, at most
GROUPS, RARE_GROUPS = 160, 32
CONTEXT_BITS, HIDDEN = 13, 24
SIDES = (-2, -1, 1, 2)
EDGE = (1 << CONTEXT_BITS) - 1  # neighbour bucket that stands for the end of the text
TEACHING = 8  # one window in so many is learned from
SAMPLE, PIECE = 300, 4_000  # texts, and characters of each, behind the starting point
PART_ROWS = 1_024
TASK_TOKENS = 10_000_000  # a task learns from about so many, since each one returns a whole set of weights
ABSENT = np.float32(-1e9)


def _tokens(texts: pa.Array) -> tuple[textbytes.Words, np.ndarray]:
    """Tokens and their last two bytes as a number."""
    data, bounds = textbytes.text_bytes(texts)
    found = textbytes.words(data, bounds, textbytes.VISIBLE)
    if not len(found.end):
        return found, np.zeros(0, np.int64)
    last = textbytes.VISIBLE[data[found.end - 1]].astype(np.int64)
    return found, last * 256 + textbytes.VISIBLE[data[np.maximum(found.end - 2, found.start)]]


def token_counts(texts: DataFrame) -> DataFrame:
    """(token hash, ending, n) over all texts."""

    def run(batches):
        for batch in batches:
            for part in textbytes.slices(batch, max_bytes=4 << 20):
                found, ending = _tokens(part.column("text"))
                token, first, n = np.unique(found.hash, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(ending[first].astype(np.int32)),
                                                  pa.array(n)], ["token", "ending", "n"])

    return (texts.mapInArrow(run, "token long, ending int, n long")
            .groupBy("token").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def least_count(counts: DataFrame, known: int) -> int:
    """Smallest count that at most `known` tokens reach, to about three digits.

    Counts are rounded down to their ten leading bits first, which leaves a short list whatever the corpus.
    """
    spare = F.greatest(F.floor(F.log2("n")) - 10, F.lit(0)).cast("int")
    rounded = counts.select(spare.alias("spare"), "n").selectExpr("shiftleft(shiftright(n, spare), spare) AS least", "n")
    total = 0
    for row in sorted(rounded.groupBy("least").agg(F.count("*").alias("tokens"), F.max("n").alias("most")).collect(), reverse=True):
        total += row.tokens
        if total > known:
            return row.most + 1
    return 1


def _rare_group(ending: np.ndarray) -> np.ndarray:
    return GROUPS + ((ending.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64) % RARE_GROUPS


@dataclass
class WindowModel:
    """The vocabulary and the network, whose weights are the rows of one matrix.

    Rows are neighbour buckets by side, then groups, then known tokens in the
    order of their groups; the last column is the bias of a group or token.
    """

    token: np.ndarray  # sorted hashes of the known tokens
    place: np.ndarray  # their numbers, consecutive within a group
    first: np.ndarray  # number of the first token of each group, and the end
    rare_mass: np.ndarray  # log of the corpus count of each rare group
    weights: np.ndarray
    squares: np.ndarray | None  # sums of squared slopes so far, while learning

    @classmethod
    def start(cls, frequent: pd.DataFrame, rare: dict[int, int], seed: int = 3) -> WindowModel:
        """Untrained model of the known tokens (token, ending, n) and the counts of rare endings."""
        frequent = frequent.assign(token=frequent.token.to_numpy(np.int64).view(np.uint64)).sort_values(["ending", "token"])
        n, k = frequent.n.to_numpy(float), len(frequent)
        first = np.arange(GROUPS + 1) * k // GROUPS
        mass = np.zeros(GROUPS + RARE_GROUPS)
        mass[:GROUPS] = np.diff(np.concatenate([[0], np.cumsum(n)])[first])
        for ending, count in rare.items():
            mass[_rare_group(np.array([ending]))[0]] += count
        near = len(SIDES) << CONTEXT_BITS
        weights = np.random.default_rng(seed).normal(0, 0.1, (near + len(mass) + k, HIDDEN + 1)).astype(np.float32)
        weights[:near, HIDDEN] = 0
        with np.errstate(divide="ignore"):
            log_mass = np.log(mass)
        weights[near: near + len(mass), HIDDEN] = np.where(mass > 0, log_mass - np.log(max(mass.sum(), 1)), ABSENT)
        weights[near + len(mass):, HIDDEN] = np.log(n) - np.repeat(log_mass[:GROUPS], np.diff(first))
        order = np.argsort(frequent.token.to_numpy())
        return cls(frequent.token.to_numpy()[order], order, first, log_mass[GROUPS:], weights, np.full_like(weights, 1e-4))

    @property
    def groups(self) -> slice:
        near = len(SIDES) << CONTEXT_BITS
        return slice(near, near + GROUPS + RARE_GROUPS)

    def members(self, group: int) -> slice:
        return slice(self.groups.stop + self.first[group], self.groups.stop + self.first[group + 1])

    def targets(self, found: textbytes.Words, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group of each token and its number within the group; -1 for rare tokens."""
        group, member = _rare_group(ending), np.full(len(ending), -1)
        if len(self.token) and len(ending):
            at = np.minimum(np.searchsorted(self.token, found.hash), len(self.token) - 1)
            known = self.token[at] == found.hash
            place = self.place[at[known]]
            group[known] = np.searchsorted(self.first, place, side="right") - 1
            member[known] = place - self.first[group[known]]
        return group, member

    def hidden(self, near: np.ndarray) -> np.ndarray:
        """Hidden vectors, with a 1 for the bias, of windows given as rows of weights by side."""
        h = np.tanh(sum(self.weights[rows] for rows in near))
        h[:, HIDDEN] = 1
        return h

    def log_probabilities(self, found: textbytes.Words, ending: np.ndarray, block: int = 65_536) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each token, and whether it is rare; a rare one still lacks the log of its count."""
        group, member = self.targets(found, ending)
        near, out = neighbours(found), np.zeros(len(group))
        for a in range(0, len(group), block):
            g, m, part = group[a: a + block], member[a: a + block], out[a: a + block]
            h = self.hidden(near[:, a: a + block])
            part += _chosen(h, self.weights[self.groups], g)
            for k, at in _by_group(g):
                part[at] += _chosen(h[at], self.weights[self.members(k)], m[at]) if k < GROUPS else -self.rare_mass[k - GROUPS]
        return out, member < 0

    def learn(self, texts: pa.Array, rng: np.random.Generator, moved: np.ndarray, share: float = 1.0, batch: int = 1_024,
              rate: float = 0.05) -> None:
        """Stochastic gradient descent over a share of the windows; `moved` counts how often each row was."""
        found, ending = _tokens(texts)
        order = rng.permutation(np.flatnonzero(rng.random(len(ending)) < share))
        group, member = self.targets(found, ending)
        near = neighbours(found)

        def move(rows, slope, n):
            self.squares[rows] += slope ** 2
            self.weights[rows] -= rate * slope / np.sqrt(self.squares[rows])
            moved[rows] += n

        for a in range(0, len(order), batch):
            i = order[a: a + batch]
            h, g = self.hidden(near[:, i]), group[i]
            slope, back = _slopes(h, self.weights[self.groups], g)
            move(self.groups, slope / len(i), len(i))
            for k, at in _by_group(g):
                if k < GROUPS:
                    slope, more = _slopes(h[at], self.weights[self.members(k)], member[i[at]])
                    back[at] += more
                    move(self.members(k), slope / len(i), len(at))
            back *= 1 - h ** 2  # 0 for the bias
            rows = near[:, i].ravel()
            by_row = np.argsort(rows, kind="stable")
            row, start, n = np.unique(rows[by_row], return_index=True, return_counts=True)
            move(row, np.add.reduceat(back[by_row % len(i)], start) / len(i), n)


def neighbours(found: textbytes.Words) -> np.ndarray:
    """Row of weights for the token on each side."""
    n = len(found.hash)
    bucket = np.minimum((found.hash >> np.uint64(64 - CONTEXT_BITS)).astype(np.int64), EDGE - 1)
    out = np.full((len(SIDES), n), EDGE)
    for k, d in enumerate(SIDES):
        a, b = max(0, -d), min(n, n - d)
        if a < b:
            out[k, a:b] = np.where(found.doc[a:b] == found.doc[a + d: b + d], bucket[a + d: b + d], EDGE)
    return out + (np.arange(len(SIDES)) << CONTEXT_BITS)[:, None]


def _by_group(group: np.ndarray):
    """(group, indexes) of each group that occurs."""
    order = np.argsort(group, kind="stable")
    kinds, start = np.unique(group[order], return_index=True)
    yield from zip(kinds, np.split(order, start[1:]))


def _chosen(h: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the softmax of h @ rows at the chosen row."""
    logits = h @ rows.T
    found = logits[np.arange(len(h)), chosen]
    return found - np.log(np.exp(logits, out=logits).sum(1))


def _slopes(h: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the summed log loss of a softmax: for its rows and for each hidden vector."""
    p = np.exp(h @ rows.T)
    p /= p.sum(1, keepdims=True)
    p[np.arange(len(h)), chosen] -= 1
    return p.T @ h, p @ rows


def _averaged(texts: DataFrame, shared, teaching: int, batch_size: int = 8_192) -> DataFrame:
    """(part, moved, weights): rows of weights after every task has learned from its texts, averaged."""
    schema = "part int, task int, moved binary, weights binary"

    def learn(batches):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        start, rng = shared.value, np.random.default_rng(task)
        model = WindowModel(start.token, start.place, start.first, start.rare_mass, start.weights.copy(), start.squares.copy())
        moved = np.zeros(len(model.weights))
        for batch in batches:
            for piece in textbytes.slices(batch):
                model.learn(piece.column("text"), rng, moved, 1 / teaching, batch_size)
        for part in range(0, len(moved) if moved.any() else 0, PART_ROWS):
            n, weights = moved[part: part + PART_ROWS], model.weights[part: part + PART_ROWS]
            yield pa.RecordBatch.from_pylist([{"part": part, "task": task, "moved": n.tobytes(), "weights": weights.tobytes()}],
                                             pa.schema([("part", pa.int32()), ("task", pa.int32()), ("moved", pa.binary()), ("weights", pa.binary())]))

    def average(f: pd.DataFrame) -> pd.DataFrame:
        total, mean = 0.0, 0.0
        for r in f.sort_values("task").itertuples():
            n = np.frombuffer(r.moved)
            total, mean = total + n, mean + n[:, None] * np.frombuffer(r.weights, np.float32).reshape(len(n), -1)
        mean = (mean / np.maximum(total, 1)[:, None]).astype(np.float32)
        return pd.DataFrame({"part": [f.part.iloc[0]], "task": [f.task.min()], "moved": [total.tobytes()], "weights": [mean.tobytes()]})

    # In two steps, so that no task holds what all tasks learned.
    return (texts.mapInArrow(learn, schema).groupBy("part", F.pmod("task", F.lit(256))).applyInPandas(average, schema)
            .groupBy("part").applyInPandas(average, schema))


def fit_model(rows: DataFrame, counts: DataFrame, least: int, sample: int = SAMPLE, teaching: int = TEACHING) -> WindowModel:
    """The window network after a start on `sample` pieces of text and one pass over all texts of `rows` (id, text)."""
    spark = rows.sparkSession
    frequent = counts.where(F.col("n") >= least).toPandas()
    rare = counts.where(F.col("n") < least).groupBy("ending").agg(F.sum("n").alias("n")).collect()
    model = WindowModel.start(frequent, {r.ending: r.n for r in rare})
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 52)) / float(1 << 52)
    room = F.greatest(F.length("text") - PIECE, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod(F.xxhash64("text"), room) + 1).cast("int"), F.lit(PIECE))
    learned = rows.where(draw < sample / max(rows.count(), 1)).select(piece.alias("text")).toPandas().text.sort_values()
    rng = np.random.default_rng(0)
    for _ in range(2):
        model.learn(pa.array(learned.tolist(), pa.string()), rng, np.zeros(len(model.weights)))
    shared = spark.sparkContext.broadcast(model)
    tasks = max(spark.sparkContext.defaultParallelism, (counts.agg(F.sum("n")).first()[0] or 0) // TASK_TOKENS)
    for r in _averaged(rows.select("text").coalesce(tasks), shared, teaching).collect():
        moved = np.frombuffer(r.moved) > 0
        model.weights[r.part: r.part + len(moved)][moved] = np.frombuffer(r.weights, np.float32).reshape(len(moved), -1)[moved]
    shared.destroy()
    model.squares = None
    return model


def score_likelihood(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", known: int = KNOWN,
                     sample: int = SAMPLE) -> DataFrame:
    """One row per document: id, n_tokens, log_prob (natural logarithm) and perplexity per token (null without tokens)."""
    spark = documents.sparkSession
    folder = scratch_folder(spark, "likelihood")
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    token_counts(rows.select("text")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    least = least_count(counts, known)
    shared = spark.sparkContext.broadcast(fit_model(rows, counts, least, sample))

    def run(batches):
        for batch in batches:
            for piece in textbytes.slices(batch):
                found, ending = _tokens(piece.column("text"))
                log_p, rare = shared.value.log_probabilities(found, ending)
                upto = np.concatenate([[0], np.cumsum(np.bincount(found.doc[rare], minlength=piece.num_rows))])
                lists = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(found.hash[rare].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array(found.per_doc(piece.num_rows).astype(np.int64)),
                     pa.array(np.bincount(found.doc, log_p, piece.num_rows)), lists], ["id", "n_tokens", "log_prob", "rare"])

    kind = rows.schema["id"].dataType.simpleString()
    (rows.mapInArrow(run, f"id {kind}, n_tokens long, log_prob double, rare array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored"))
    scored = spark.read.parquet(f"{folder}/scored")
    # No rare token is frequent enough to make a hot key.
    shares = (scored.select("row", F.explode("rare").alias("token")).join(counts.where(F.col("n") < least), "token")
              .groupBy("row").agg(F.sum(F.log("n")).alias("shares")))
    log_prob = F.col("log_prob") + F.coalesce("shares", F.lit(0.0))
    return (scored.drop("rare").join(shares, "row", "left")
            .select(F.col("id").alias(doc_id), "n_tokens", log_prob.alias("log_prob"),
                    F.when(F.col("n_tokens") > 0, F.exp(-log_prob / F.col("n_tokens"))).alias("perplexity")))
