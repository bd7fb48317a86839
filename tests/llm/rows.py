"""Small document tables with odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone light under open field seven paper cold bright wind house a of the to in and small tree road".split()
# Nulls, blanks, other scripts, one long word and very repetitive text.
ODD = [None, "", "  \n\t ", "one", "two words", "é́ 漢字 😀 \x01 \x85x", "x" * 5000, "ab " * 900, "same line here\n" * 40]


def prose(seed: int, words: int = 120) -> str:
    """Random words that are made up for the tests; equal for equal seeds."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", ".", str(rng.randrange(900))]) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """``texts`` numbered from 0, with columns whose names an operator might use itself."""
    rows = [(i, text, None if i % 3 else "en", f"src{i % 2}", 0, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string, n long")
