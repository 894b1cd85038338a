import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# All texts here are made up for the tests.
LINE = "the quick brown fox jumps over the lazy dog while seven small birds sing above the old stone bridge"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, ties and a repeated row."""
    rows = [
        (1, LINE, "en", "a", 10), (2, LINE, "en", "a", 10), (2, LINE, "en", "a", 10), (3, None, "en", "a", None),
        (4, "", None, None, 0), (5, " \n\t ", "en", None, 4), (None, "a short text", None, "b", 3),
        (6, " ".join(f"w{i}" for i in range(30_000)), "xx", "b", 1), (7, "Ünï", "de", "b", 3), (8, "... 123", "de", "b", 1),
    ]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
