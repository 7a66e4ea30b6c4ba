import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, mark string, row int"


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a documents table of (doc_id, text) or (doc_id, text, source)
    rows, with two more columns whose names the operators also use inside."""
    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), "x", 1) for r in rows]
        return spark.createDataFrame(full, SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: nulls, empty and blank texts, repeats, a very long text."""
    return [(1, None), (2, ""), (3, " \n\t"), (None, "a b"), (None, None), (4, "a  b"), (4, "a  b"), (5, "a b"),
            (6, "é 中文 x"), (7, "word " * 30_000), (8, "z" * 50_000)]
