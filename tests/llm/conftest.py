import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copy int, row string, size string"


def invented_prose(seed: int, words: int) -> str:
    """Invented words, made up for the tests."""
    rng = random.Random(seed)
    syllables = ["ka", "ro", "mi", "ten", "sol", "ur", "pe", "lin", "da", "vo", "é", "ß"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(words))


@pytest.fixture(scope="session")
def prose():
    return invented_prose


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Documents with NULLs, empty and very long texts, copies, repeated rows and repeated ids."""
    texts = [invented_prose(k, 30 + 7 * k) for k in range(40)] + [None, "", " \n ", "word", invented_prose(99, 30_000), "a" * 50_000, invented_prose(1, 37), invented_prose(1, 37)]
    rows = [(k, t, "xx" if k % 5 else None, f"src{k % 4}" if k % 7 else None, len(t or "")) for k, t in enumerate(texts)]
    rows += [(3, "the same id with another text", "xx", "src1", 29), (2**62 + 1, "an id beyond exact floats", "xx", "src1", 25), (None, invented_prose(5, 50), "xx", "src1", 0), (None, None, None, None, None), rows[6], rows[6]]
    # the last three columns clash with names that operators use
    return [(*r, 9, "r", "s") for r in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
