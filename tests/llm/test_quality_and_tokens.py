"""Quality rules, the classifier, source mixing and BPE on small made-up corpora."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from corpora import SCHEMA, odd_documents, odd_texts, words
from eventmart.llm import byte_bpe, quality_model, quality_rules, source_mix
from eventmart.llm.boosted_trees import fit
from eventmart.llm.text import texts_of
from eventmart.sources.lake import stored


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(found, found[1:], found[2:]))
    covered = {i + k for i, window in enumerate(zip(found, found[1:], found[2:])) if windows[window] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        again += line in seen and re.search(r"[^\x20\x09-\x0D]", line) is not None
        seen.add(line)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_rule_counts_match_plain_counts(spark):
    draw = random.Random(2)
    texts = odd_texts() + ["".join(draw.choice(["ab", "cd ", "\n", " & ", "é"]) for _ in range(300)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = quality_rules.judge_quality(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        counts = tuple(r[name] for name in quality_rules.COUNTS)
        assert counts == plain_counts(texts[r.doc_id])
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and not (r.kept and r.base_failed)


def test_the_order_of_rules_does_not_change_the_verdict(spark):
    clean = [" ".join(words(80, i)) for i in range(5)]
    junk = [t.upper() for t in clean] + [t.replace(" ", "!! ") for t in clean] + [t.replace(" ", "*** ") for t in clean]
    junk = [t.replace("É", "Z").replace("SS", "Q") for t in junk]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(clean + junk)], SCHEMA)
    for rules in (quality_rules.RULES, dict(reversed(quality_rules.RULES.items()))):
        assert {r.doc_id for r in quality_rules.judge_quality(docs, rules=rules).collect() if r.kept} == set(range(5))
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_blank_lines_are_no_repeated_lines(spark):
    spaced = "\n\n\n".join(" ".join(words(9, i)) for i in range(20))
    repeated = "\n".join(" ".join(words(3, i % 7)) for i in range(20))
    texts = texts_of(pa.array([spaced, repeated, "", spaced.replace("\n\n", "\n \t\n")]))
    assert quality_rules.mostly_repeated_lines(texts, np.zeros(4)).tolist() == [False, True, False, False]
    docs = spark.createDataFrame([(1, spaced, None, None, None)], SCHEMA)
    assert quality_rules.judge_quality(docs).first().kept


def test_trees_learn_a_rule_and_score_like_a_walk_by_hand():
    draw = np.random.default_rng(1)
    rows = draw.random((3000, 5))
    labels = ((rows[:, 1] > 0.4) ^ (rows[:, 3] > 0.7)).astype(float)
    model = fit(rows[:2000], labels[:2000])
    scores = model.score(rows)
    assert ((scores[2000:] > 0.5) == labels[2000:]).mean() > 0.97
    for row, score in zip(rows[:20], scores):
        total = model.start
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + (row[feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-9


def test_quality_classifier_on_held_out_documents(spark):
    texts = [" ".join(words(60, i)) if i % 3 else " ".join(words(4, i) * 15) for i in range(400)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality_model.fit_quality_model(docs, labels)
    rows = docs.select("doc_id", quality_model.held_out(docs.doc_id).alias("out"), quality_model.quality_score(model, docs.text).alias("score")).collect()
    held = [r for r in rows if r.out]
    assert len(held) > 60 and all((r.score >= quality_model.GOOD_SCORE) == (r.doc_id % 3 > 0) for r in held)
    odd = odd_documents(spark)
    assert quality_model.good_documents(odd, labels).columns == odd.columns
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_model.quality_score(model, odd.text)).collect())
    assert quality_model.good_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_every_source_stays_within_a_block_of_its_share():
    draw = random.Random(6)
    for _ in range(100):
        shares = {f"s{i}": draw.randint(1, 20) for i in range(draw.randint(1, 9))}
        served, length = Counter(), sum(shares.values())
        for source, _, slot, release, deadline in source_mix.planned(shares, shares):
            served[source] += 1
            assert release <= slot < deadline
            assert all(abs(served[s] - share * (slot + 1) / length) < 1 for s, share in shares.items())
        assert served == shares


@pytest.mark.parametrize("weights", [{"a": 2, "b": 1}, {"big": 1000.0} | {f"s{i}": 1000**0.5 for i in range(300)}])
def test_long_runs_stay_within_a_block_of_the_given_weights(weights):
    total, served = sum(weights.values()), Counter()
    plan = source_mix.planned(weights, dict.fromkeys(weights, 4000))
    for source, number, slot, _, _ in islice(plan, 5000):
        assert number == served[source]
        served[source] += 1
        assert all(abs(served[s] - weights[s] * (slot + 1) / total) < 1 for s in (source, *list(weights)[:2]))
    assert all(abs(served[s] - weight * 5000 / total) < 1 for s, weight in weights.items())


def test_scheduled_rows_follow_weights_that_no_short_cycle_holds(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "IF(id < 6000, 'a', 'b') AS source")
    rows, _ = source_mix.scheduled(docs, weights={"a": 2, "b": 1, "unused": 0.5}, block_rows=2)
    slots = {(r.slot, r.block, r.source) for r in rows.collect()}
    assert len(slots) == 4500 and rows.count() == 9000
    served = Counter()
    for slot, block, source in sorted(slots):
        assert block == served[source]
        served[source] += 1
        assert abs(served["a"] - 2 * (slot + 1) / 3) < 1


def test_sources_of_no_weight_come_last():
    plan = list(source_mix.planned({"a": 1, "b": 0, "c": 0}, {"a": 3, "b": 2, "c": 1}))
    assert [p[0] for p in plan[:3]] == ["a"] * 3 and Counter(p[0] for p in plan) == {"a": 3, "b": 2, "c": 1}
    assert [p[2] for p in plan[:5]] == list(range(5)) and all(p[3] <= p[2] < p[4] for p in plan)


def test_the_order_of_the_mix_outlives_files(spark, ranks, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "read_ranks", lambda: ranks)
    # Ranges of the sort hold like numbers of rows; long texts come in its middle and make files unequal.
    docs = spark.range(2000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'a', 'b') AS source", "repeat(concat(id, ' '), IF(id % 7 = 0, 90, 1)) AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = corpus_pipeline.mix_sources(spark, docs, "")
        wanted = [r.doc_id for r in mixed.collect()]
        parts = stored(mixed.where("position % 8 < 4 OR position > 900"), "mixed")
        tokens = stored(corpus_pipeline.encode_texts(spark, parts, ""), "tokens")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    kept = {r.doc_id for r in parts.select("doc_id").collect()}
    assert len(parts.inputFiles()) > 2
    assert [r.doc_id for r in tokens.collect()] != [i for i in wanted if i in kept]
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == [i for i in wanted if i in kept]


def test_mix_keeps_every_row_once_and_follows_the_weights(spark):
    sources = ["big"] * 900 + ["small"] * 200 + [None] * 100
    docs = spark.createDataFrame([(i, f"t{i}", None, s, None) for i, s in enumerate(sources)], SCHEMA)
    mixed = source_mix.mixed_documents(docs, weights={"big": 2, "small": 1, None: 1}, block_rows=4)
    order = [(r.doc_id, r.source) for r in mixed.collect()]
    assert mixed.columns == docs.columns and sorted(i for i, _ in order) == list(range(1200))
    for end in range(4, 400, 4):  # while all sources last
        served = Counter(s for _, s in order[:end])
        assert all(abs(served[s] - end * share) <= 4 for s, share in (("big", 0.5), ("small", 0.25), (None, 0.25)))
    odd = odd_documents(spark)
    assert source_mix.mixed_documents(odd).count() == odd.count() and source_mix.mixed_documents(odd).columns == odd.columns
    assert source_mix.mixed_documents(odd.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.read_ranks()


def test_parts_of_a_text_have_the_ids_of_the_whole(ranks):
    encoder, draw = byte_bpe.encoding(ranks), random.Random(8)
    for _ in range(500):
        text = "".join(draw.choice("a b'\n\ts  é1!\u3000\x1c'll") for _ in range(60))
        parts = [t for part in byte_bpe.parts(text, 5) for t in encoder.encode_ordinary(part)]
        assert parts == encoder.encode_ordinary(text)


def test_tokens_of_odd_rows_round_trip(spark, ranks):
    docs, encoder = odd_documents(spark), byte_bpe.encoding(ranks)
    texts = dict(enumerate(odd_texts()))
    for r in byte_bpe.token_digests(docs, ranks).collect():
        ids = np.array(encoder.encode_ordinary(texts[r.doc_id] or ""), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    tokens = byte_bpe.with_decoded_bytes(byte_bpe.with_token_ids(docs, ranks), ranks)
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in tokens.select("text", "decoded").collect())
    assert byte_bpe.token_digests(docs.limit(0), ranks).count() == 0
