import os

import pytest

TEXTS = "doc_id bigint, text string, lang string, Measured string"


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls in any column, empty, blank and repeated texts, repeated ids, rare characters."""
    rows = [
        (1, "the quick brown fox jumps over the lazy dog", "en", "x"),
        (2, "the quick brown fox jumps over the lazy dog", "en", "x"),
        (2, "the quick brown fox jumps over the lazy dog", "en", "x"),
        (3, "The quick brown fox jumps over the lazy cat", None, None),
        (None, "der schnelle braune fuchs springt über den faulen hund", "de", "x"),
        (None, None, None, None),
        (4, None, "en", "x"),
        (5, "", "de", "x"),
        (6, " \t\n ", "de", "x"),
        (7, "<|endoftext|> a\u0085b 　 日本語 é  ΟΔΟΣ\nİ 'S", "en", "x"),
        (8, "word " * 3000, "en", "x"),
        (9, "a" * 9000, "en", "x"),
        (10, "der schnelle braune fuchs springt über den faulen hund und die katze", "de", "x"),
    ]
    return spark.createDataFrame(rows, TEXTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], TEXTS)
