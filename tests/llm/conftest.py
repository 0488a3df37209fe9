import pytest

# Odd rows made up for these tests: nulls, blanks, repeats, a text without spaces.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "two words", "x" * 5000, "naïve café \U0001F600 ok", "a b c d e f g " * 300]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, null and repeated ids, and columns whose names the operators use themselves."""
    rows = [(None if i == 3 else i // 2, t, "en", "made up", 1, "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, band int, set_id string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
