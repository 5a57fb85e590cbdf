"""Small invented documents with every odd case the operators define a result for."""

import pytest

WORDS = "river stone lamp cloud garden window letter bridge forest candle market silver".split()


def prose(seed: int, n: int = 60) -> str:
    """Invented text whose word order depends on the seed."""
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] + str((seed * i) % 89) for i in range(n))


@pytest.fixture()
def odd_docs(spark):
    rows = [
        (1, prose(1), "en"),
        (1, prose(1), "en"),  # a repeated row
        (2, prose(1) + " extra", None),  # a near copy
        (3, None, "en"),
        (4, "", None),
        (5, " \n\t ", "en"),
        (6, "two words", "en"),
        (None, prose(2), "en"),
        (7, prose(3, 40_000), "en"),  # a very long text
        (8, "12 34 !!", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    # Columns named like results must not disturb.
    return docs.selectExpr("*", "'old' as score", "'old' as hits", "1 as n_shingles", "'x' as bands")
