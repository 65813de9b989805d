"""Rule-based quality filter, run as a short-circuit cascade.

A document is kept if it passes the base rules (enough words, not mostly repeated phrases) and
every further rule. Further rules see only documents that all earlier ones passed, so their
order decides the cost but never the verdict. It is estimated first: each rule runs on a sample
of the documents, and rules that reject most per second of work go first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.frames import table
from eventmart.llm.text import SAME, SYMBOLS, Texts, basic_counts, code_points, line_spans, span_hashes, strip_spans, texts_of, totals, word_spans

SAMPLE_ROWS = 2000
MIN_WORDS = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

UPPER = (SAME >= 65) & (SAME <= 90)
LETTERS = UPPER | ((SAME >= 97) & (SAME <= 122)) | (SAME >= 128)

# A rule says which documents it rejects, given their texts and word counts.
Rule = Callable[[Texts, np.ndarray], np.ndarray]


def many_symbols(texts: Texts, words: np.ndarray) -> np.ndarray:
    """More than one symbol of ``#*$%&|<>`` for ten words."""
    return 10 * totals(SYMBOLS[texts.data], texts.bounds) > words


def many_exclamations(texts: Texts, words: np.ndarray) -> np.ndarray:
    """More than one exclamation mark for five words."""
    return 5 * totals(texts.data == ord("!"), texts.bounds) > words


def mostly_capitals(texts: Texts, words: np.ndarray) -> np.ndarray:
    """More capitals A-Z than half of all letters."""
    return 2 * totals(UPPER[texts.data], texts.bounds) > totals(LETTERS[texts.data], texts.bounds)


def odd_word_length(texts: Texts, words: np.ndarray) -> np.ndarray:
    """Words of fewer than 2 or more than 15 characters on average."""
    starts, ends, first = word_spans(texts)
    chars = code_points(texts.data)
    letters = totals(chars[ends] - chars[starts], first)
    return (letters < 2 * words) | (letters > 15 * words)


def few_words_with_letters(texts: Texts, words: np.ndarray) -> np.ndarray:
    """Fewer than seven in ten words hold a letter."""
    starts, ends, first = word_spans(texts)
    before = np.concatenate([[0], np.cumsum(LETTERS[texts.data])])
    return 10 * totals(before[ends] > before[starts], first) < 7 * words


def mostly_repeated_lines(texts: Texts, words: np.ndarray) -> np.ndarray:
    """Fewer than four in ten lines are different ones; lines without a word don't count."""
    starts, ends, first = line_spans(texts)
    low, high = strip_spans(texts, starts, ends)
    solid = high > low
    hashes, first = span_hashes(texts, starts, ends)[solid], np.concatenate([[0], np.cumsum(solid)])[first]
    different = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])], np.int64)
    return 10 * different < 4 * np.diff(first)


RULES: dict[str, Rule] = {rule.__name__: rule for rule in (
    many_symbols, many_exclamations, mostly_capitals, odd_word_length, few_words_with_letters, mostly_repeated_lines)}


def cascade(texts: Texts, words: np.ndarray, alive: np.ndarray, rules: list[Rule]) -> np.ndarray:
    """Which documents of ``alive`` (a mask) pass all rules, tried in the given order."""
    left = np.flatnonzero(alive)
    for rule in rules:
        if not len(left):
            break
        left = left[~rule(texts.take(left), words[left])]
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    return kept


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def rule_order(docs: DataFrame, text_column: str = "text", rules: dict[str, Rule] = RULES, rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by documents rejected per second of work on a random sample of about ``rows``
    documents that pass the base rules; the sample only steers the cost."""
    names = list(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(0))
            counts = basic_counts(texts)
            alive = np.flatnonzero(~base_failed(counts))
            texts, words = texts.take(alive), counts["n_words"][alive]
            for name in names if len(alive) else []:
                start = time.thread_time()
                rejected = int(rules[name](texts, words).sum())
                yield pa.RecordBatch.from_pydict({"rule": [name], "rejected": [rejected], "seconds": [time.thread_time() - start]})

    share = min(1.0, rows / max(docs.count(), 1))
    measured = (docs.select(F.col(text_column).cast("string")).sample(share, seed=5)
                .mapInArrow(run, "rule string, rejected long, seconds double")
                .groupBy("rule").agg((F.sum("rejected") / (F.sum("seconds") + F.lit(1e-9))).alias("gain")).collect())
    gains = {row.rule: row.gain for row in measured}
    return sorted(names, key=lambda name: -gains.get(name, 0.0))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  rules: dict[str, Rule] = RULES) -> DataFrame:
    """Judge every document by the base rules and then by the cascade.

    Returns one row per row of ``docs``: ``doc_id``, the counts of ``COUNTS``, ``base_failed``
    and ``kept``. A null text counts as empty and fails for want of words. Other columns of
    ``docs`` are ignored.
    """
    ordered = [rules[name] for name in rule_order(docs, text_column, rules)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in texts_of(batch.column(1)).slices():
                counts = basic_counts(texts)
                failed = base_failed(counts)
                kept = cascade(texts, counts["n_words"], ~failed, ordered)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(failed), pa.array(kept)],
                    ["doc_id", *COUNTS, "base_failed", "kept"])

    columns = ", ".join(f"{name} long" for name in ["doc_id", *COUNTS])
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(run, f"{columns}, base_failed boolean, kept boolean"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    return judge_quality(table(spark, root, "documents"))
