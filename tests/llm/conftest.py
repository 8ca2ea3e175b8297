import pytest

# Made-up rows with every oddity: nulls, empty and blank texts, repeated rows, a long text, clashing column names.
LONG = "one two three four five six seven " * 20_000
ROWS = [
    (1, "The cat sat on the mat with the other cat.\nA second line of text stands here too.", "en", "x", 1),
    (2, None, None, None, None), (3, "", "en", "y", 0), (4, "  \n\t ", "en", None, 5), (5, LONG, "en", "y", 7),
    (6, "the CAT sat on the mat with the other cat.\nA second line of text stands here too.", "de", "z", 9),
    (8, "Ünïcode ÀÉ \U0001F600 日本語 text", None, "z", 9), (7, "a", "en", "z", 9), (7, "a", "en", "z", 9),
]
SCHEMA = "doc_id bigint, text string, lang string, score string, n_chars int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)
