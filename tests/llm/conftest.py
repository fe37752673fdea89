import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score string"
WORDS = "river stone light under garden winter letter music silver morning window travel paper forest".split()


def prose(seed: int, words: int) -> str:
    """Invented text for the tests, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="session")
def frame(spark):
    """A table of documents with an extra column named like some operators' results."""

    def build(rows):
        return spark.createDataFrame([(i, text, "en", "x") for i, text in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null ids and texts, empty and blank texts, a long text and repeated rows."""
    long = prose(1, 30_000)
    return [(None, "no id here"), (1, None), (2, ""), (3, " \n\t"), (4, long), (5, "ünï \U0001f600 'll"), (6, "twin"), (6, "twin")]
