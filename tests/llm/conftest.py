import pytest

# Rows made up for the tests: odd texts that every operator has to survive.
ODD_TEXTS = [None, "", " \t\n", "x", "word " * 3000, "Ünïcödé ☃ 🎈 text", "a\x00b\x1fc", "1" * 30_000, "@" * 500,
             "same text here again", "same text here again"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with NULLs in every column, a repeated row and columns whose names clash
    with those that operators add."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 == 0 else "web", i, -1, "x", "y")
            for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[-1], (None, "no id at all", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "size long, spans string, component_id string")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; ids count from 0."""
    def build(texts, source=None):
        rows = [(i, t, "en", source[i] if source else "web", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
