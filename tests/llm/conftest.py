import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a documents table from texts (ids count up from 0) or from (id, text, lang, source) tuples."""
    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "en", "web") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1]) if r[1] is not None else None) for r in rows], SCHEMA).repartition(3)
    return build
