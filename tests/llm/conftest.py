"""Documents that tests build themselves, odd rows among them."""

import pytest

WORDS = "the of and river mountain signal harbour quiet window paper orange delta engine copper meadow lantern".split()


def prose(seed: int, n: int) -> str:
    """Invented text of n words, the same for the same seed."""
    return " ".join(WORDS[(seed * 7919 + i * i * 31 + i * seed) % len(WORDS)] + str((seed + i * 13) % 50) for i in range(n))


@pytest.fixture(scope="session")
def texts() -> list:
    copy = prose(3, 120)
    return [
        None, "", "   ", "1234 !!", "One word", "É à ñ <|endoftext|> it's  done\n\n", copy, copy, copy[:-4] + "x", prose(4, 90) + " " + copy,
        "a" * 1500, prose(5, 4000), prose(6, 40), prose(7, 40), "x", "Tab\tand\x0bmore\x1fwords",
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts by id from 0, with a source, a language and a column that clashes with results."""
    rows = [(i, t, None if i == 3 else f"s{i % 3}", "en" if i % 4 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score string").repartition(3)
