import pytest

ODD_TEXTS = [
    None, "", "   \n\t ", "one", "One  two\tTHREE four", "Ünïcode — naïve façade 🙂 ne't 'll",
    "x" * 50_000, "it's we're 123 4567  \n\n  end ", "<|endoftext|> in <|endoftext|>",
    "the same words again and again " * 300,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: nulls, blanks, long texts, repeated rows and ids, clashing columns."""
    rows = [(i, t, "kept", 1.5) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no id at all", None, None), (3, "a second row with id three", "", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank string, score double")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.where("false")
