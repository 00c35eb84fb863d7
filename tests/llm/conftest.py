import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Build a documents table from (doc_id, text[, lang, source]) rows, with columns whose names operators use inside."""

    def build(rows):
        full = [(i, text, *(more or ("en", "src")), len(text or ""), 1, "x") for i, text, *more in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, id int, label string")

    return build
