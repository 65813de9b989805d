"""Small corpora made up for the tests: invented words, copies, odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# The corpus columns and some with names that the jobs use themselves.
CLASHING = SCHEMA + ", row long, file string, score double, slot long, place long, page string, id long, dropped_id long"


def words(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 7))) for _ in range(count)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, tiny, repeated and very long texts, and one long word."""
    long = " ".join(words(60_000, 5))
    return [None, "", " \t\n", "one", "ONE", "a b c", "A b\tc", "\n\n", "x" * 1_500_000, long, long, long + " end", "wörd " * 400, "a b c"]


def odd_documents(spark, schema: str = CLASHING):
    """One document for each odd text, with two repeated rows and nulls in every other column."""
    width = len(schema.split(",")) - 2
    rows = [(i, text, *[None] * width) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[5], rows[5]], schema)
