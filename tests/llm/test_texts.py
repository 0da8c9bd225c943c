"""Word scanning, benchmark passages, similar documents and source mixing against brute-force versions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from iocpulse.llm import decontaminate, mixture, similar, textbytes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB9 é中.\n-", max_size=30), st.just("x" * 700)), max_size=12))
def test_words_equal_a_regular_expression(texts):
    data, bounds = textbytes.text_bytes(pa.array(texts, pa.string()))
    found = textbytes.words(data, bounds)
    want = [(i, w) for i, t in enumerate(texts) for w in words(t)]
    assert found.doc.tolist() == [i for i, _ in want]
    hashes = defaultdict(set)
    for h, (_, w) in zip(found.hash.tolist(), want):
        hashes[w].add(h)
    assert all(len(h) == 1 for h in hashes.values()) and len(set().union(*hashes.values())) == len(hashes)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_passages(spark, docs, block_bytes):
    rng = random.Random(1)
    items = [(i, prose(rng, 30)) for i in range(8)] + [(90, "Short, ITEM"), (91, None), (92, "..."), (None, prose(rng, 12)), (1, prose(rng, 15))]
    cut = lambda i, a, b: " ".join(items[i][1].split()[a:b])
    texts = [prose(rng, 50) + " " + cut(0, 3, 18) + "! " + prose(rng, 5), cut(1, 0, 9), cut(1, 0, 10).upper(), None, "", "?",
             "a short item here", items[2][1] + " " + items[3][1], cut(4, 0, 10) + " x " + cut(4, 0, 12), prose(rng, 3000), items[11][1]]
    known = defaultdict(set)
    for item, text in items:
        w = words(text)
        for a in range(len(w) - min(10, len(w)) + 1 if w else 0):
            known[tuple(w[a: a + 10])].add(item)
    want = {}
    for i, text in enumerate(texts):
        w, hit, owners = words(text), set(), set()
        for n in {len(k) for k in known}:
            for a in range(len(w) - n + 1):
                if tuple(w[a: a + n]) in known:
                    hit |= set(range(a, a + n))
                    owners |= known[tuple(w[a: a + n])]
        want[i] = (len(w), len(hit), sorted(str(o) for o in owners if o is not None))
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    table = docs(texts)
    found = decontaminate.find_test_passages(table, bench, block_bytes=block_bytes, carry=True)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == want
    cleaned = {r.doc_id: r.text for r in decontaminate.cut_passages(found.drop("document")).collect()}
    assert all(len(words(cleaned[i])) == n - hit for i, (n, hit, _) in want.items())
    assert decontaminate.find_test_passages(table.limit(0), bench).count() == 0
    assert decontaminate.find_test_passages(table, bench.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("counted", [similar.COUNTED, 4])
def test_similar_documents(docs, monkeypatch, counted):
    monkeypatch.setattr(similar, "COUNTED", counted)
    rng = random.Random(2)
    base = prose(rng, 120).split()
    texts = [" ".join(base)]
    for i in range(25):  # a family in which each text differs from the others by a few words
        changed = list(base)
        for _ in range(rng.randint(0, 3)):
            changed[rng.randrange(len(base))] = prose(rng, 1)
        texts.append(" ".join(changed))
    chain = prose(rng, 200).split()  # neighbours are alike, the ends are not
    texts += [" ".join(chain[a: a + 100]) for a in range(0, 100, 8)]
    texts += [prose(rng, 60) for _ in range(20)] + [texts[3]] * 6 + [None, "", "!!", "One two", "one, TWO", "one", prose(rng, 5000)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    table = docs([(10 * k, texts[i], None, None) for k, i in enumerate(order)])
    sets = {10 * k: {tuple(w[a: a + 5]) for a in range(max(1, len(w) - 4))} if (w := words(texts[i])) else set() for k, i in enumerate(order)}
    label = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = similar.similar_documents(table).collect()
    assert {r.doc_id: r.class_id for r in got} == label
    same = Counter(frozenset(s) for s in sets.values() if s)
    assert all(r.n_copies == max(same[frozenset(sets[r.doc_id])] - 1, 0) for r in got)
    distinct = {frozenset(s) for s in sets.values() if s}
    links = {s: sum(s != t and len(s & t) >= 0.8 * len(s | t) for t in distinct) for s in distinct}
    assert {r.doc_id: r.n_links for r in got} == {d: links.get(frozenset(s), 0) for d, s in sets.items()}
    assert similar.similar_documents(table.limit(0)).count() == 0


def test_links_counted_by_bucket_equal_those_of_whole_classes():
    rng = random.Random(8)
    chain = prose(rng, 400).split()
    texts = [" ".join(chain[a: a + 100]) for a in range(0, 300, 5)]
    part = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    whole = next(similar._sets(5)([part])).to_pandas().assign(side=2, key=0, banded=False)
    keys = similar._bands(similar._matrix(whole.signature))
    count = similar._count_links(0.8)
    found = Counter()
    for key in np.unique(keys):
        for r in count(whole[(keys == key).any(1)].assign(key=key, banded=True)).itertuples():
            found[r.id] += r.n_links
    assert [found[i] for i in range(len(texts))] == count(whole).n_links.tolist() and found[30] == 4


def test_stepwise_comparison_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(0)
    left = rng.integers(0, 1 << 32, (4000, similar.VALUES), dtype=np.uint32)
    for likeness, least, most in ((0.8, 0.99, 1), (0.3, 0, 0.01)):
        right = np.where(rng.random(left.shape) < likeness, left, left + np.uint32(1))
        assert least <= len(similar.promising(left, right, similar.fewest_matches(0.8))) / len(left) <= most


def test_targets_share_the_budget_and_stop_at_the_cap():
    target = mixture.source_targets([("a", 10), ("b", 1000), ("c", 1000), ("d", 0), (None, 100)])
    assert target[0] == 20 and target[3] == 0 and all(t <= 2 * n + 1e-9 for t, n in zip(target, (10, 1000, 1000, 0, 100)))
    assert sum(target) == pytest.approx(1.5 * 2110)


def test_source_mix(docs):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(1, 80)), "en", rng.choice(["hot"] * 6 + ["b", "c", "d", None])) for i in range(900)]
    rows += [(900, None, None, "b"), (901, " \n", "en", "b"), (902, prose(rng, 4000), None, "hot"), (None, "no id", "en", "d"), (5, "twice", "en", "c")]
    table = docs(rows)
    taken, size, target = Counter(), Counter(), {}
    first = mixture.mix_sources(table).collect()
    assert len(first) == len(rows)
    for r in first:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        size[r.source] += r.size
        target[r.source] = (r.target, r.source_size)
    for source, (want, whole) in target.items():
        assert size[source] == whole and abs(taken[source] - want) <= (4000 if source == "hot" else 200)
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.size)
    again = mixture.mix_sources(docs(rows[::-1])).collect()
    assert [r.copies for r in sorted(again, key=key)] == [r.copies for r in sorted(first, key=key)]
    assert mixture.mix_sources(table.limit(0)).count() == 0
