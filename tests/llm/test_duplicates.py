"""Exact, near and line duplicates against brute force on small made-up corpora."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corpora import SCHEMA, odd_documents, words
from eventmart.llm import near_duplicates as near
from eventmart.llm import repeated_lines
from eventmart.llm.exact_duplicates import distinct_documents, exact_duplicates
from eventmart.llm.repeated_lines import remove_common_lines
from eventmart.session import new_run_dir


def shingles(text: str | None, size: int) -> frozenset:
    found = (text or "").encode().lower().split()
    return frozenset(zip(*(found[k:] for k in range(size)))) if len(found) >= size else frozenset([tuple(found)] if found else [])


def near_groups(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def edited(text: list[str], edits: int, draw: random.Random) -> str:
    text = list(text)
    for _ in range(edits):
        text[draw.randrange(len(text))] = f"new{draw.randrange(10**6)}"
    return " ".join(text)


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 8)  # so that lists are compared in several blocks
    draw = random.Random(1)
    texts: list[str] = []
    for seed in range(6):
        base = words(draw.choice([30, 120, 300]), seed)
        texts += [edited(base, draw.randint(0, len(base) // 12), draw) for _ in range(25)]
    texts += [" ".join(words(80, 100 + i)) for i in range(20)]
    rows = dict(enumerate(texts))
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows.items()], SCHEMA)
    got = {r.doc_id: r for r in near.near_duplicates(docs, words=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == near_groups(rows, 4, 80)
    assert all(r.n_shingles == len(shingles(rows[i], 4)) and r.kept == (i == r.component_id) for i, r in got.items())


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = near.near_duplicates(docs).orderBy("doc_id").collect()
    assert len(got) == docs.count()
    component = {r.doc_id: r.component_id for r in got}
    assert [component[i] for i in range(14)] == [0, 1, 2, 3, 3, 5, 5, 7, 8, 9, 9, 9, 12, 5]
    kept = near.one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.select("doc_id").collect()} == {0, 1, 2, 3, 5, 7, 8, 9, 12}
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_of_large_ids_beside_a_missing_one(spark):
    ids = [2**62 + 12345 * i + 1 for i in range(40)]
    texts = [" ".join([*words(60, i // 2), "end"][:60 + i % 2]) for i in range(40)]
    docs = spark.createDataFrame([(None, "no id"), *zip(ids, texts)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.component_id for r in near.near_duplicates(docs).collect()}
    assert got == {None: None} | {i: ids[k // 2 * 2] for k, i in enumerate(ids)}


def weak_digest(text):
    """So few values that different texts often share one."""
    return (F.crc32(text) % 3).cast("string")


@pytest.mark.parametrize("settings", [{}, {"digest": weak_digest}])
def test_exact_duplicates_compare_full_texts(spark, settings):
    docs = odd_documents(spark)
    path = new_run_dir(spark, "odd-documents")
    docs.repartition(3).write.parquet(path)
    rows = [(r.doc_id, (r.text or "").encode().lower()) for r in docs.select("doc_id", "text").collect()]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    want = Counter((i, max(groups[text]), len(groups[text])) for i, text in rows)
    got = exact_duplicates(spark, path, **settings).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sorted(r.doc_id for r in got if r.kept) == sorted(max(ids) for ids in groups.values())
    left = distinct_documents(docs, **settings)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_exact_duplicates_remember_earlier_arrivals(spark):
    path, index = new_run_dir(spark, "arrivals"), new_run_dir(spark, "memory")
    for start in (0, 10):
        rows = [(start + i, f"text {i}", None, None, None) for i in range(3)]
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(path)
        got = {(r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(spark, path, index).collect()}
    assert got == {(i, 10 + i % 10, 2) for i in (0, 1, 2, 10, 11, 12)}


def test_exact_duplicates_see_added_files_of_any_age(spark):
    path, index = new_run_dir(spark, "arrivals"), new_run_dir(spark, "memory")
    for start in (0, 10):
        before = set(Path(path.removeprefix("file:")).glob("*.parquet"))
        spark.createDataFrame([(start, "text", None, None, None)], SCHEMA).write.mode("append").parquet(path)
        for file in set(Path(path.removeprefix("file:")).glob("*.parquet")) - before if start else ():
            os.utime(file, (10**9, 10**9))
        got = {(r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(spark, path, index).collect()}
    assert got == {(0, 10, 2), (10, 10, 2)}


def test_exact_duplicates_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert distinct_documents(empty).count() == 0


def test_common_lines_match_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    shared = [" Share this ", "\tCOOKIES\r", "© all", "", "rare"]
    texts = ["\n".join(draw.choice(shared[:4]) if draw.random() < 0.5 else f"line {draw.randrange(10**6)}" for _ in range(draw.randint(1, 9)))
             for _ in range(60)] + [None, "", "rare\nRARE", "x" * 1_200_000 + "\n© all"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    blank = b" \t\n\x0b\x0c\r"
    lines = [(t or "").encode().split(b"\n") for t in texts]
    found = Counter(key for own in lines for key in {line.strip(blank).lower() for line in own})
    for shortest, most in ((1, 1000), (6, 1000), (1, 0)):
        monkeypatch.setattr(repeated_lines, "MOST_COMMON", most)
        got = {r.doc_id: r for r in remove_common_lines(docs, documents=5, shortest=shortest).collect()}
        for i, own in enumerate(lines):
            stay = [line for line in own if len((key := line.strip(blank).lower()).decode()) < shortest or found[key] < 5]
            assert (got[i].text.encode(), got[i].n_lines, got[i].n_dropped) == (b"\n".join(stay), len(own), len(own) - len(stay))


def test_first_occurrence_of_a_common_line_can_stay(spark):
    docs = spark.createDataFrame([(i, f"own {i}\nfooter\nfooter", None, None, None) for i in range(4)], SCHEMA)
    got = {r.doc_id: r.text for r in remove_common_lines(docs, documents=3, keep_first=True).collect()}
    assert got == {0: "own 0\nfooter", 1: "own 1", 2: "own 2", 3: "own 3"}


def test_common_lines_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = remove_common_lines(docs).collect()
    assert len(got) == docs.count() and all(r.n_dropped == 0 for r in got)
    assert hashlib.md5(max(r.text for r in got).encode()).digest() == hashlib.md5(max(r.text or "" for r in docs.select("text").collect()).encode()).digest()
    assert remove_common_lines(docs.limit(0)).count() == 0
