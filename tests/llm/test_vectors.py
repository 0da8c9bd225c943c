"""Filter audit, centroid clustering and nearest neighbours against brute-force versions."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from iocpulse.llm import centroids, filters, neighbours, queries

VECTORS = "vec_id bigint, embedding array<float>, id bigint, vector string"  # the last two only share names with inner columns
NONE, INF, NAN = None, math.inf, math.nan


def vector_table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v], 7, "x") for i, v in rows], VECTORS)


# ---------------------------------------------------------------- filters

def failed(text, repeats):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words),
             100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)), repeats]
    return {f for f, t in zip("ABCDE", tests) if t}


def audit_by_hand(documents, labels):
    """(part, order, step) -> counts, applying the filters one after the other to lists of documents."""
    seen, rows = set(), []
    for i, text, lang in sorted(documents, key=lambda r: (r[0] is None, r[0] or 0)):
        text = text or ""
        rows.append((lang or "", failed(text, text in seen), i))
        seen.add(text)
    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))
    want = {}
    for part in {p for p, _, _ in rows}:
        mine, shapley = [r for r in rows if r[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shapley[f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[1] for r in mine) - len(gone), sum(r[1] == {f} for r in mine),
                    sum(r[2] in good for r in gone), sum(r[2] in toxic for r in gone)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return want


def test_filter_audit(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    def text():
        body = " ".join(word() for _ in range(rng.choice([5, 99, 100, 130])))
        if rng.random() < 0.4:
            body = "\t".join([body, *["same"] * 40])
        return rng.choice(["", "#", "50% "]) + (body.upper() if rng.random() < 0.3 else body)
    texts = [text() for _ in range(40)] + [None, "", " \n", "\v\f word", "é" * 50_000, "Ab " * 60_000]
    documents = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(150)] + [(None, texts[0], "en")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(0, 1, 0), (None, 1, 1), (9999, 1, 1)]
    df = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id bigint, text string, lang string, mask int, digest string").repartition(5)
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    rows = filters.audit_filters(df, marks).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in rows} == audit_by_hand(documents, labels)
    assert len(rows) == 3 * 600
    assert filters.audit_filters(df.limit(0), marks).count() == 0
    # Of rows that repeat an id and text one is the original.
    twice = filters.audit_filters(df.where("doc_id = 3").union(df.where("doc_id = 3")), marks.limit(0))
    assert twice.where("filter_order = 'EABCD' and step = 1 and removed = 1 and kept = 1").count() == 1


# ---------------------------------------------------------------- clusters

def clusters_by_hand(rows, k, rounds):
    """(id, cluster, squared distance) and the final centroids, in Python's whole numbers."""
    kept = [(i, [math.floor(float(np.float32(x)) * 64) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centre = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centre))
    for _ in range(rounds):
        group = {}
        for _, v in kept:
            group.setdefault(nearest(v)[1], []).append(v)
        for c, vs in group.items():
            centre[c] = [sum(x) // len(vs) for x in zip(*vs)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centre


@pytest.mark.parametrize("spread", [0.02, 1.0, 300.0])
def test_clusters(spark, spread):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(9, 64))
    rows = [(i, (centre[i % 9] + spread * rng.normal(size=64)).tolist()) for i in range(220)]
    rows += [(500 + i, [0.5] * 64) for i in range(90)] + [(3, rows[3][1]), (3, rows[4][1])]
    rows += [(900, None), (901, []), (902, [1.0] * 63), (903, [NAN] * 64), (904, [1.0] * 63 + [NONE]), (905, [INF] * 64), (906, [0.0] * 64)]
    found = centroids.cluster_vectors(vector_table(spark, rows).repartition(4)).collect()
    want, centre = clusters_by_hand(rows, 16, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == want
    inertia = Counter()
    for _, c, d in want:
        inertia[c] += d
    for r in found:
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centre[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_vectors(spark):
    rows = [(1, [1.0] * 64), (2, [2.0] * 64), (3, [3e7] * 64)]
    found = centroids.cluster_vectors(vector_table(spark, rows)).collect()
    assert sorted((r.vec_id, r.distance) for r in found) == [(1, 0), (2, 0)]
    none = centroids.cluster_vectors(vector_table(spark, rows).limit(0))
    assert none.count() == 0 and none.columns == list(found[0].asDict())


def test_pivots_rule_out_most_centroids():
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(12, 64))[rng.integers(0, 12, 2000)] * 60 + rng.normal(size=(2000, 64)) * 20).astype(np.int64)
    pivots = vectors[:16]
    moved = pivots + rng.integers(-9, 9, pivots.shape)
    bounds = centroids.PivotBounds(pivots, moved)
    true = centroids.squared(vectors, moved)
    lower = bounds.lower(centroids.squared(vectors, pivots))
    assert (lower <= true).all()
    assert (lower > true.min(1)[:, None]).mean() > 0.6


# ---------------------------------------------------------------- neighbours

def neighbours_by_hand(rows, asked, k):
    usable = {(i, tuple(np.float32(v).tolist())) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    want = {}
    for i, v in usable:
        if asked(i):
            best = {}
            for j, w in usable:
                if j != i and len(v) == len(w):
                    best[j] = max(best.get(j, -math.inf), float(np.dot(np.float64(v), np.float64(w))))
            want[i] = sorted(best.items(), key=lambda r: (-round(r[1], 9), r[0]))[:k]
    return want


def test_neighbours(spark):
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=8) * rng.choice([0.1, 1, 20])).tolist()) for i in range(400)]
    rows += [(1000 + i, [1.0] * 8) for i in range(120)] + [(2000 + i, [float(i), 1.0]) for i in range(5)] + [(2000, [0.0, 1.0])]
    rows += [(3000, None), (3020, []), (3040, [0.0] * 8), (3060, [NAN] * 8), (3080, [1.0, NONE]), (3100, [INF] * 8), (None, [1.0] * 8), (3120, [1.0] * 3)]
    df = vector_table(spark, rows).repartition(6)
    found = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0")).collect()
    want = neighbours_by_hand(rows, lambda i: i % 20 == 0, 20)
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(got[r.query_id]) == r["rank"]
    assert set(got) == {i for i, best in want.items() if best}
    assert [i for i, _ in got[1000]] == [i for i, _ in want[1000]] and len(got[2000]) == 4
    right = sum(len({j for j, _ in got[i]} & {j for j, _ in want[i]}) for i in got)
    assert right >= 0.98 * sum(map(len, want.values()))
    exact = {(i, j): s for i, best in want.items() for j, s in best}
    assert all(math.isclose(s, exact[i, j], rel_tol=1e-12, abs_tol=1e-12) for i, best in got.items() for j, s in best if (i, j) in exact)
    assert neighbours.nearest_neighbours(df.limit(0), df).count() == 0
    assert neighbours.nearest_neighbours(df, df.limit(0)).count() == 0


def test_neighbours_of_the_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    found = queries.embedding_neighbours(spark, folder).collect()
    true, asked = 0, np.flatnonzero(ids % 20 == 0)
    for q in asked:
        like = vectors @ vectors[q]
        like[q] = -np.inf
        true += len(set(ids[np.lexsort((ids, -like))[:20]]) & {r.vec_id for r in found if r.query_id == ids[q]})
    assert len(found) == 20 * len(asked) and true >= 0.97 * len(found)
