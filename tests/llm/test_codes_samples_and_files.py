"""Vector codes, importance samples and token files against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpora import CLASHING, SCHEMA, odd_documents, words
from eventmart.llm import importance_sample as sample
from eventmart.llm import token_files, vector_codes
from eventmart.session import new_run_dir

VECTORS = "vec_id long, embedding array<float>, label int, code string, error double, components string, salt int"


def plain_codes(rows: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by loops over plain integers."""
    scaled = {i: [math.floor(256 * x) for x in v] for i, v in sorted(rows.items())}
    width = len(next(iter(scaled.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in scaled.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            near = [(best(v[p], books[p])[1], v[p]) for v in cut.values()]
            books[p] = [tuple(sum(x) // len(own) for x in zip(*own)) if (own := [v for at, v in near if at == e]) else entry for e, entry in enumerate(books[p])]
    found = {i: [best(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{at:02x}" for _, at in own), sum(d for d, _ in own)) for i, own in found.items()}, books


@pytest.mark.parametrize("entries", [5, 64])
def test_vector_codes_match_plain_loops(spark, entries):
    draw = random.Random(4)
    # Few different values, so that many distances tie.
    rows = {i: [draw.choice([-0.5, -0.01, 0.0, 0.003, 0.25, draw.random()]) for _ in range(8)] for i in range(60)}
    rows |= {100 + i: rows[3] for i in range(40)}
    rows = {i: np.float32(v).tolist() for i, v in rows.items()}
    broken = [(200, None), (201, [None] + [0.0] * 7), (202, [float("nan")] * 8), (203, [float("inf")] * 8), (1, None)]
    table = spark.createDataFrame([(i, v, i % 3 or None, None, None, None, None) for i, v in [*rows.items(), *broken]], VECTORS).repartition(4)
    codes, books = vector_codes.compress_vectors(table, parts=4, entries=entries)
    got = {r.vec_id: r for r in codes.collect()}
    want, plain = plain_codes(rows, 4, entries, 2)
    assert {i: (r.code, r.error) for i, r in got.items()} == want
    assert books.tolist() == [[list(e) for e in book] for book in plain]
    for i, v in rows.items():
        assert ((vector_codes.decoded(got[i].code, books) - np.floor(256 * np.array(v))) ** 2).sum() == got[i].error
    flat = ",".join(str(x) for book in plain for entry in book for x in entry)
    assert vector_codes.codebooks_digest(books) == hashlib.sha256(flat.encode()).hexdigest()
    none, books = vector_codes.compress_vectors(table.limit(0), parts=4)
    assert none.count() == 0 and books.size == 0


def test_group_sums_of_frequent_rare_and_missing_keys(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "HOT_SHARE", 3)  # only the first key is frequent
    rows = [("a", 1)] * 50 + [(None, 2)] * 7 + [(f"k{i}", i) for i in range(20)]
    got = Counter(tuple(r) for r in vector_codes.with_group_sum(spark.createDataFrame(rows, "k string, v long"), "k", "v", "total").collect())
    assert got == Counter((k, v, {"a": 50, None: 14}.get(k, v)) for k, v in rows)


def test_components_that_can_not_be_exact_stop_the_job(spark):
    table = spark.createDataFrame([(1, [1e30] * 4, None, None, None, None, None)], VECTORS)
    with pytest.raises(Exception, match="can't be coded exactly"):
        vector_codes.compress_vectors(table, parts=4)


def plain_features(text: str | None) -> tuple[list[str], int]:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return found + [f"{a} {b}" for a, b in zip(found, found[1:])], len(found)


def test_importance_sample_matches_plain_scores(spark):
    draw = random.Random(6)
    texts = [" ".join(words(draw.randint(0, 60), draw.randrange(40))) for _ in range(300)]
    texts += [None, "", "É!é_Ab9 x" * 9, "same " * 30, "same " * 30]
    target = [" ".join(words(50, i)) for i in range(3)] + [None, ""]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in sample.sample_like(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}

    def bucket(feature: str) -> int:
        return crc32(feature.encode()) % 10_000

    s, t = (Counter(bucket(f) for text in side for f in plain_features(text)[0]) for side in (texts, target))
    s_all, t_all = sum(s.values()), sum(t.values())
    scores, able = {}, []
    for i, text in enumerate(texts):
        features, count = plain_features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in map(bucket, features)]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (got[i].n_features, got[i].weight, got[i].score) == (len(features), weight, scores[i])
        able += [i] * (count >= 20)
    drawn = sorted(able, key=lambda i: (-scores[i], i))[:25 * len(able) // 100]
    assert {i: r.rank for i, r in got.items() if r.rank} == {i: n for n, i in enumerate(drawn, 1)}


def test_the_key_at_a_place_among_ties_and_missing_ids(spark):
    draw = random.Random(8)
    rows = [(draw.randrange(5), draw.choice([None, *range(12)])) for _ in range(200)]
    table = spark.createDataFrame(rows, "score long, doc_id long")
    ordered = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or 0))
    for place in (1, 2, 77, 199, 200):
        key = table.select(sample.key_at(table, place, pivots=3).alias("key")).first().key
        assert (-key.a, key.c) == ordered[place - 1]


def test_importance_sample_of_odd_rows(spark):
    docs = odd_documents(spark)
    target = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    got = sample.sample_like(docs, target, percent=60).collect()
    assert len(got) == docs.count() and sorted(r.rank for r in got if r.rank) == [1, 2]
    assert sample.sample_like(docs, target.limit(0)).count() == docs.count()
    assert sample.sample_like(docs.limit(0), target).count() == 0
    copies = spark.createDataFrame([(1, "w " * 20)] * 8, "doc_id long, text string")
    assert sorted(r.rank for r in sample.sample_like(copies, target).collect() if r.rank) == [1, 2]


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_packed_ids_unpack(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8) and (token_files.unpack(packed, bits, 1001) == ids).all()


def test_any_run_of_ids_can_be_read(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    ids = np.arange(1000, dtype=np.uint32) * 7 % 32_000
    out = token_files.TokenWriter(str(tmp_path / "new" / "a.ids"), 15)
    for start in range(0, 1000, 37):
        out.add(ids[start:start + 37])
    out.close()
    file = token_files.TokenFile(str(tmp_path / "new" / "a.ids"))
    for start, count in [(0, 1000), (0, 1), (63, 2), (64, 64), (999, 1), (500, 0), (130, 700)]:
        assert (file.read(start, count) == ids[start:start + count]).all()
    assert os.path.getsize(tmp_path / "new" / "a.ids") == -(-1000 * 15 // 8) + 8 * (16 + 3)


def test_token_files_hold_all_documents_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "TASK_IDS", 2000)
    docs = odd_documents(spark, CLASHING).union(spark.createDataFrame([(-5, "<|endoftext|> first", *[None] * 11), (None, "no id", *[None] * 11)], CLASHING))
    folder, vocabulary = new_run_dir(spark, "tokens"), token_files.read_vocabulary()
    token_files.write_token_files(docs.repartition(4), folder, vocabulary)
    plain = Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = True
    want = Counter((r.doc_id, tuple([*plain.encode(r.text or "", add_special_tokens=False).ids, 2])) for r in docs.select("doc_id", "text").collect())
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == want
    ids, start = [r.doc_id for r in got], 0
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    for r in got:
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        start += r.n_tokens
    sums = {(r.start, r.ids) for r in token_files.read_token_files(spark, folder, digest=True).collect()}
    assert sums == {(r.start, crc32(np.array(r.ids, "<u4").tobytes())) for r in got}


def test_words_encoded_alone_give_the_ids_of_the_text(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 5000)  # so that words are forgotten on the way
    encoder, draw = token_files.encoder_of(token_files.read_vocabulary()), random.Random(9)
    signs = [" ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u2028", "\x1c", "\x1f!", "\x85", "\u3000", "a", "Word", "'s", "'ll", "12", "é", "漢字", "!?", "😀", "\u200b", "\u180e"]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 30))) for _ in range(3000)]
    for start in range(0, len(texts), 500):
        part = texts[start:start + 500]
        plain = [[*found.ids, 2] for found in encoder.tokenizer.encode_batch(part, add_special_tokens=False)]
        assert [ids.tolist() for ids in encoder.encode(part, 2)] == plain


def test_new_words_are_encoded_together():
    """Made-up texts with all kinds of white space: the ids are the tokenizer's own, and few words cost a call of their own."""
    encoder, draw, alone = token_files.Encoder(token_files.read_vocabulary()), random.Random(4), []
    parts = ["a", "é", "word", "'s", "12", ",", " ", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\u2009", "\u3000", "\x85", "\x1c", "\x0b", "\U00010000", "<|endoftext|>"]
    texts = ["", *("".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(2000)), ""]
    want = [[*found.ids, 2] for found in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts, 2)] == want
    assert [ids.tolist() for ids in encoder.encode(["", ""], 2)] == [[2], [2]]

    class Counted:
        def encode_batch_fast(self, words, **how):
            alone.extend(words)
            return tokenizer.encode_batch_fast(words, **how)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Counted()
    fresh = " ".join(f"w{i}é" for i in range(1000))
    assert encoder.encode([fresh], 2)[0].tolist() == [*tokenizer.encode(fresh, add_special_tokens=False).ids, 2]
    assert len(alone) < 5


def test_token_files_of_an_empty_table(spark):
    folder = new_run_dir(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), folder, token_files.read_vocabulary())
    assert token_files.read_token_files(spark, folder).count() == 0
