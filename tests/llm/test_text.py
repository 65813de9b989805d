"""Hashes of words and lines tell different bytes apart, also in regular patterns."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from corpora import SCHEMA, words
from eventmart.llm.near_duplicates import near_duplicates
from eventmart.llm.quality_rules import judge_quality
from eventmart.llm.repeated_lines import remove_common_lines
from eventmart.llm.text import LOWER, SAME, line_spans, span_hashes, texts_of


def pattern(size: int, swapped: bool = False) -> str:
    """Letters a and b by the parity of the place's bits: a text and its swapped form are alike to many hashes."""
    return "".join("ab"[(i.bit_count() + swapped) % 2] for i in range(size))


@pytest.mark.parametrize("fold", [SAME, LOWER])
def test_spans_hash_alike_only_if_equal(fold):
    draw = random.Random(1)
    lines = ["", "\0", "\0\0", "a", "A", "ab", "ba", *("x" * n for n in range(1, 40)), *("".join(draw.choice("aA\0é") for _ in range(n)) for n in range(60) for _ in range(5))]
    lines += [pattern(n, s) for n in (8, 64, 512, 1024, 1 << 16) for s in (False, True)]
    lines += lines
    texts = texts_of(pa.array(["\n".join(lines)]))
    hashes = span_hashes(texts, *line_spans(texts)[:2], fold)
    keys = [line.encode() if fold is SAME else line.encode().lower() for line in lines]
    assert len(set(hashes.tolist())) == len(set(keys)) == len(set(zip(keys, hashes.tolist())))
    assert span_hashes(texts, np.zeros(0, np.int64), np.zeros(0, np.int64)).size == 0


def test_lines_of_a_regular_pattern_are_told_apart(spark):
    one, other = pattern(1024), pattern(1024, True)
    filler = " ".join(words(60, 1))
    docs = spark.createDataFrame([(0, f"{filler}\n{one}\n{other}", None, None, None), *((i, f"own {i}\n{one}", None, None, None) for i in range(1, 10))], SCHEMA)
    counts = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert counts[0].n_dup_lines == 0
    left = {r.doc_id: r for r in remove_common_lines(docs, documents=10).collect()}
    assert (left[0].text, left[0].n_dropped) == (f"{filler}\n{other}", 1)
    pair = spark.createDataFrame([(0, " ".join([one] * 9), None, None, None), (1, " ".join([other] * 9), None, None, None)], SCHEMA)
    assert [r.component_id for r in near_duplicates(pair).orderBy("doc_id").collect()] == [0, 1]
