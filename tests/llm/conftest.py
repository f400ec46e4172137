import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls, empty and very long texts, repeated rows and repeated ids."""
    long_text = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [
        (1, "The first text of all, with some words.", "en", "a", 40),
        (1, "The first text of all, with some words.", "en", "a", 40),
        (1, "Another text under the same number.", None, "a", 40),
        (2, None, "en", None, None),
        (3, "", None, "a", 0),
        (4, " \n\t  ", "fr", "b", 5),
        (5, long_text, "en", "b", len(long_text)),
        (None, "A text without a number.", "en", "b", 24),
        (None, None, None, None, None),
        (7, "!!! ... 12 <|endoftext|>  two  blanks", "en", "b", 37),
    ]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)
