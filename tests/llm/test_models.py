"""Classifiers, likelihoods, token counts, personal data, embeddings and the pipeline."""

import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from iocpulse.llm import embeddings, language, likelihood, mixture, personal, quality, queries, tokens, toxicity
from iocpulse.llm.training import in_fold

ODD = [None, "", " \n\n ", "42!", "a" * 30_000, "wörter " * 9_000]


@pytest.fixture(scope="session")
def labelled(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def auc(rows):
    """Chance that a row with label 1 scores above one with label 0."""
    good, bad = (np.array([r.score for r in rows if r.label == k]) for k in (1, 0))
    return (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2


@pytest.mark.parametrize("score,label,least", [(toxicity.score_toxicity, "toxic", 0.9), (quality.score_quality, "quality", 0.97)])
def test_scores_rank_held_out_labels(labelled, docs, score, label, least):
    documents, labels = labelled
    held = in_fold(F.col("doc_id"), 4, 2)
    rows = score(documents, labels.where(~held)).where(held).join(labels, "doc_id").select("score", F.col(label).alias("label")).collect()
    assert auc(rows) >= least
    odd = docs(ODD)
    assert all(0 <= r.score <= 1 for r in score(odd, labels).collect())
    assert score(odd.limit(0), labels.limit(0)).count() == 0


def test_gapped_insults_stay_close_to_the_plain_word():
    kernel = toxicity.WordKernel([b"numpty"])  # a mild insult stands in for what a model would learn
    like = {w: float(kernel.likeness(np.frombuffer(w, np.uint8), np.array([0]), np.array([len(w)]))[0, 0])
            for w in (b"numpty", b"nu-mpty", b"n.u.m.p.t.y", b"number", b"table")}
    assert like[b"numpty"] > 0.99 and like[b"nu-mpty"] > 5 * like[b"number"] and like[b"n.u.m.p.t.y"] > like[b"table"]


def test_spaced_out_insults_are_toxic():
    # Made-up texts; a mild insult stands in for what a model would learn.
    rng = random.Random(9)
    clean = [" ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 7))) for _ in range(20)) for _ in range(400)]
    toxic = [t + " you numpty. " + t[::-1] for t in clean[:200]]
    model = toxicity.fit_toxicity(pd.DataFrame({"text": toxic + clean[200:], "label": [1] * 200 + [0] * 200}))
    forms = ["numpty", "n u m p t y", "N U M P T Y", "n.u.m.p.t.y", "n--u--m--p--t--y", "n - u - m - p - t - y", "n\nu\nm\np\nt\ny", "n... u... m... p... t... y"]
    assert (model.scores(pa.array([f"{clean[0]} such {f} {clean[1]}" for f in forms])) >= 0.7).all()
    assert (model.scores(pa.array([clean[0], "plan a b c and 1 2 3", "x - y - z", ""])) < 0.7).all()


def test_languages(labelled, docs):
    documents, _ = labelled
    held = in_fold(F.col("doc_id"), 5, 0)
    found = language.identify_languages(documents, documents.where(~held), sample=1000).where(held).join(documents, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98
    odd = {r.doc_id: r for r in language.identify_languages(docs(ODD), documents, sample=200).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und"] * 4 and odd[5].lang_pred != "und"
    assert language.identify_languages(documents, documents.limit(0)).where("lang_pred != 'und'").count() == 0


def test_likelihood_prefers_texts_in_order(labelled, spark, docs):
    documents, _ = labelled
    rng = random.Random(4)
    part = documents.where("doc_id % 10 = 3").select("doc_id", "text")
    texts = [(r.doc_id, r.text) for r in part.where("length(text) between 500 and 5000").limit(80).collect()]
    noise = [(100_000 + i, "".join(rng.sample(t, len(t)))) for i, t in texts]
    scored = likelihood.score_likelihood(part.union(spark.createDataFrame(noise, part.schema)), known=5_000, sample=300)
    by_id = {r.doc_id: r for r in scored.collect()}
    assert np.mean([by_id[i].perplexity < by_id[100_000 + i].perplexity for i, _ in texts]) > 0.95
    odd = {r.doc_id: r for r in likelihood.score_likelihood(docs(ODD)).collect()}
    assert [(odd[i].n_tokens, odd[i].log_prob, odd[i].perplexity) for i in range(3)] == [(0, 0.0, None)] * 3
    assert odd[5].n_tokens == 9_000
    assert likelihood.score_likelihood(docs(ODD).limit(0)).count() == 0


@pytest.mark.parametrize("known", [100_000, 300])
def test_probabilities_of_all_tokens_add_up_to_one(labelled, docs, known):
    texts = [r.text for r in labelled[0].where("doc_id % 100 = 3 and length(text) < 5000").select("text").collect()]
    words = sorted({w for t in texts for w in re.findall("[!-~\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))})
    # Every word stands alone in a text of its own, so all are predicted from the same, empty surroundings.
    scored = likelihood.score_likelihood(docs(words + texts), known=known, sample=50).where(F.col("doc_id") < len(words))
    alone = scored.collect()
    assert all(r.n_tokens == 1 for r in alone) and abs(sum(np.exp(r.log_prob) for r in alone) - 1) < 1e-3


def test_neighbours_choose_the_token_within_its_group(docs):
    # Both words end alike and are equally frequent; only what stands around them tells which one comes.
    texts = ["warm sunny bating day ahead", "cold rainy mating night behind"] * 400
    odd = ["warm sunny mating day ahead", "cold rainy bating night behind"]
    found = {r.doc_id: r.log_prob for r in likelihood.score_likelihood(docs(texts + odd), sample=100).collect()}
    assert min(found[0], found[1]) > max(found[800], found[801]) + 2


def test_most_frequent_tokens_are_found_without_sorting_all(spark):
    counts = spark.range(1, 5001).select((F.col("id") * F.col("id")).alias("n"))
    for known in (0, 1, 10, 777, 5000, 9000):
        reached = counts.where(F.col("n") >= likelihood.least_count(counts, known)).count()
        assert 0.97 * min(known, 5000) - 2 <= reached <= known


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    pieces = ["ab'", "s", "re ll", " ", "  \n", "\t", "12", "é", "<|endoftext|>", "½", "中", "\x1c", "\x85", ".!?", "-", "_", "Ünder"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(3000)] + ODD
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        got = tokens.count_tokens(docs(texts), f.read()).collect()
    for r in got:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False))), repr(text[:80])


FORMS = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]"}


@pytest.mark.parametrize("alphabet", ["ab.@-1", "12.", "0123456789 -+().", "a@.b +1-2"])
def test_forms_equal_plain_patterns(alphabet):
    rng = random.Random(6)
    for _ in range(5000):
        text, want = "".join(rng.choices(alphabet, k=rng.randint(0, 45))), []
        for kind, form in FORMS.items():
            for m in re.finditer(form, text):
                digits = re.sub(r"\D", "", m[0])
                if (kind == 1 and max(map(int, m[0].split("."))) > 255 or kind == 3 and not 10 <= len(digits) <= 15
                        or kind == 2 and not (14 <= len(digits) <= 19 and personal._luhn(digits))):
                    continue
                want.append((*m.span(), kind))
        assert personal.form_spans(text) == sorted(want), text


def test_contexts_reveal_identifiers_of_unknown_form(docs):
    # Contacts and codes are made up for the test.
    texts = [f"please write to +1 (555) 010-{i:04d} today about lot number A{i:05d}x soon" for i in range(30)]
    texts += ["please write to 55-0199-7 today", "count of 123456 today", None, "", "mail a.b@c.example now"]
    table = docs(texts)
    found = {r.doc_id: r for r in personal.find_personal_data(table).collect()}
    assert [texts[30][s.start: s.end] for s in found[30].learned] == ["55-0199-7"]
    assert all(not found[i].learned for i in found if i != 30)
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(table).collect()}
    assert masked[30] == "please write to <phone> today" and masked[34] == "mail <email> now"
    assert masked[31] == texts[31] and masked[32] is None
    assert personal.find_personal_data(table.limit(0)).count() == 0


def test_personal_data_is_counted_by_kind(docs, scratch, spark):
    # Addresses and numbers made up for the test.
    texts = ["a@b.example c@d.example e@f.example 10.0.0.1", "card 4111 1111 1111 1111 at 10.0.0.1, 10.0.0.2", "call +1 (555) 010-9999", "nothing", None]
    docs(texts).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in queries.personal_data(spark, scratch).collect()}
    assert found == {0: (3, 1, 0, 0), 1: (0, 2, 1, 0), 2: (0, 0, 0, 1), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0)}


def test_contexts_reveal_grouped_numbers_and_identifiers_without_digits(docs):
    # Contacts are made up for the test.
    hidden = ["555 123 4567", "(555) 123-4567", "555 - 123 - 4567", "jane.doe[at]site", "jane_doe", "@janedoe"]
    texts = [f"please write to {h} today" for h in hidden] + ["please write to friends today", "rows 12 34 56 78 follow", "plain words"]
    texts += [f"please write to +1 (555) 010-{i:04d} today" for i in range(50)]
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(docs(texts)).collect()}
    assert [masked[i] for i in range(len(hidden))] == ["please write to <phone> today"] * len(hidden)
    assert [masked[i] for i in range(6, 9)] == texts[6:9]
    row = " ".join(str(n) for n in range(10_000, 10_010))
    assert [s["value"] for s in personal.slots(row, [])] == row.split()


def test_learned_identifiers_reveal_further_contexts(docs):
    # Contacts are made up for the test.
    texts = [f"please write to +1 (555) 010-{i:04d} today" for i in range(100)]
    texts += [f"please write to 55-0199-{i} today" for i in range(20)] + [f"you may ring 55-0199-{i} tonight" for i in range(20)]
    texts += ["you may ring 77-0142-3 tonight", "rooms beyond 77-0142-9 remain"]
    found = {r.doc_id: r for r in personal.find_personal_data(docs(texts)).collect()}
    assert [texts[140][s.start: s.end] for s in found[140].learned] == ["77-0142-3"] and found[140].learned[0].kind == 3
    assert len(found[125].learned) == 1 and not found[141].learned


def test_near_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([c + rng.normal(size=(n, 16)) * 0.13 for c, n in zip(centres, rng.integers(1, 60, 60))]).astype(np.float32)
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000 + i, vectors[3].tolist()) for i in range(40)] + [(6000, (vectors[4] * 1e-30).tolist())]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    x = np.array([v for _, v in rows], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    ids = np.array([i for i, _ in rows])
    label = ids.copy()
    for _ in ids:
        new = np.where(near, label, ids.max() + 1).min(1)
        if (new == label).all():
            break
        label = new
    table = spark.createDataFrame(rows + [(7000 + i, v) for i, v in enumerate(odd)], "vec_id bigint, embedding array<float>")
    got = {r.vec_id: r for r in embeddings.near_embeddings(table).collect()}
    assert all(got[7000 + i].n_links == 0 and got[7000 + i].component_id == 7000 + i for i in range(len(odd)))
    links = np.array([got[i].n_links for i in ids])
    assert (np.array([got[i].component_id for i in ids]) == label).all()
    assert links.sum() >= 0.99 * (near.sum() - len(ids)) and (links <= near.sum(1) - 1).all()
    assert embeddings.near_embeddings(table.limit(0)).count() == 0


def test_a_large_group_of_near_embeddings_takes_bounded_memory():
    rng = np.random.default_rng(3)
    vectors = (1 + rng.normal(size=(8_000, 16)) * 0.05).astype(np.float32)
    table = pd.DataFrame({"id": np.arange(8_000), "vector": list(vectors), "copies": 1, "size": 16, "shard": 0, "order": rng.permutation(8_000)})
    shard = embeddings._build(table)
    tracemalloc.start()
    found = embeddings._links(0.9, 0.995)(table[:3_000], shard)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400e6
    assert (found[found.n_links > 0].n_links == 7_999).all() and (found.n_links > 0).sum() == 3_000
    assert set(found[found.n_links == 0].b) == {0} and len(set(found.a)) == 8_000


def test_one_of_several_copies_stays_whatever_their_ids(spark, docs):
    import corpus_pipeline

    one, two, three = ("".join(random.Random(k).choices("abcdef ", k=400)) for k in range(3))
    rows = [(7, one), (7, one), (None, one), (None, two), (None, two), (7, three), (9, three), (3, three), (None, None), (4, "")]
    kept = corpus_pipeline.drop_near_copies(spark, docs([(i, t, "en", "web") for i, t in rows]), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(7, one), (None, two), (3, three), (None, None), (4, "")])


def test_stages_take_any_column_names_shared_ids_and_empty_tables(spark, docs):
    import corpus_pipeline

    # Made-up address; the extra columns bear names that a careless stage would use itself.
    words = " ".join("".join(random.Random(k).choices("abcdefgh", k=6)) for k in range(60))
    rows = [(5, f"{words} {k} mail a.b@c.example", "en", "web") for k in range(3)] + [(None, words[::-1], None, None), (5, None, "en", "web")]
    names = ["row", "_row", "_spans", "spans", "copy", "copies", "id", "_id", "document", "class_id", "size", "kind", "label"]
    table = docs(rows).select("*", *[F.lit(f"kept {n}").alias(n) for n in names])
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.mask_personal, corpus_pipeline.mix):
        kept = stage(spark, table, "").collect()
        assert kept and all(r[n] == f"kept {n}" for r in kept for n in names if n != "copy" or stage != corpus_pipeline.mix)
        assert stage(spark, table.limit(0), "").count() == 0
    taken = Counter(r.text for r in corpus_pipeline.mix(spark, table, "").collect())
    planned = mixture.mix_sources(table.withColumn("n", F.monotonically_increasing_id()), "n").agg(F.sum("copies")).first()[0]
    assert sum(taken.values()) == planned and max(taken.values()) <= 2


def test_texts_of_very_many_spans_are_masked_in_linear_time(docs):
    # Made-up addresses.
    text = "é " + " ".join(f"a{i}@b.example" for i in range(100_000))
    started = time.monotonic()
    assert {r.text for r in personal.mask_personal_data(docs([text, None])).collect()} == {None, "é " + " ".join(["<email>"] * 100_000)}
    assert time.monotonic() - started < 60


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0.8 * docs.count() <= kept.count() <= docs.count(), name
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.count() > 0 and set(docs.columns) < set(mixed.columns)
