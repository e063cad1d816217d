import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string"
LETTERS = {"aa": "abcdefghij", "bb": "klmnopqrst"}


@pytest.fixture()
def documents(spark):
    """Make a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def make(rows, schema=SCHEMA):
        return spark.createDataFrame([(*row, *[None] * (4 - len(row))) for row in rows], schema)
    return make


@pytest.fixture()
def prose():
    """Seeded nonsense prose, made up for the tests: prose(seed, words) uses the letters of a made-up language."""
    def make(seed, words, language="aa"):
        draw = random.Random(f"{seed}-{language}")
        return " ".join("".join(draw.choices(LETTERS[language], k=draw.randint(2, 8))) for _ in range(words))
    return make
