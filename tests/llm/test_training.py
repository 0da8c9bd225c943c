"""The bounded sample that classifiers learn from."""

from collections import Counter

from iocpulse.llm.language import identify_languages
from iocpulse.llm.training import labelled_sample


def test_rare_labels_and_long_texts_teach(spark):
    rows = [(i, "ab " * 20_000 if i % 50 == 0 else "short", "rare" if i % 400 == 0 else "common") for i in range(4000)]
    documents = spark.createDataFrame(rows, "id bigint, text string, label string")
    found = labelled_sample(documents.select("id", "text"), documents.select("id", "label"), 400)
    counts = Counter(found.label)
    assert counts["rare"] == 10 and 300 < counts["common"] < 500
    assert found.text.str.len().max() == 20_000
    # A share below one in a million still chooses rows by it, and no row at all is no error.
    assert 0 <= len(labelled_sample(documents.select("id", "text"), documents.where("label = 'common'").select("id", "label"), 1)) < 10
    assert labelled_sample(documents.select("id", "text"), documents.limit(0).select("id", "label"), 400).empty


def test_languages_are_learned_from_long_texts_only(spark):
    # Made-up words of two alphabets stand in for two languages.
    texts = [("weiter ungern schön über " if i % 2 else "every other thing shall ") * 1500 + str(i) for i in range(60)]
    documents = spark.createDataFrame([(i, t, ("de", "en")[i % 2 == 0]) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    found = identify_languages(documents, documents).join(documents.withColumnRenamed("lang", "true"), "doc_id").collect()
    assert sum(r.lang_pred == r.true for r in found) >= 57
