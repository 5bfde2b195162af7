"""Small made-up documents for the tests of the corpus operators."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, fp string"


def made_up_texts(count=60, seed=3):
    """Texts of invented words, made up for the tests."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeorst", k=rng.randint(1, 7))) for _ in range(150)]
    return [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(count)]


def frame(spark, texts, source="s"):
    """Documents with extra columns whose names clash with inner ones."""
    return spark.createDataFrame([(i, t, "en", source, "x", "y") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " ", "a", "é  ü\n\n b ", "<|endoftext|> it's", "x" * 5000, "one two three", "one two three"]
