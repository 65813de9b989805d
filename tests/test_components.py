"""Connected ids, identity groups and Markov chains on small made-up rows."""

from __future__ import annotations

import random

from eventmart.operators.components import absorbed, connected_components
from eventmart.operators.identity import identity_groups


def _groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    draw = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 140)]
    pairs = chain + [(draw.randrange(80), draw.randrange(80)) for _ in range(50)] + [(7, 7), (3, 1), (3, 1)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {x: group for x, group in _groups(pairs).items() if x != group}


def test_identity_groups_follow_chains_and_skip_blank_ids(spark):
    rows = [("b", "x"), ("a", "x"), ("a", "y"), ("c", "y"), ("d", "z"), ("d", "z"), (None, "x"), ("e", ""), ("f", None)]
    seen = spark.createDataFrame(rows, "user_id string, client_id string")
    got = {tuple(r) for r in identity_groups(seen.limit(4), seen).collect()}
    assert got == {("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("d", "d", 1, 1)}


def test_a_chain_of_many_states_is_followed_to_its_end(spark):
    # 1,500 states in a row, each losing nothing but the last one half.
    rows = [(f"s{i}", f"s{i + 1}", 1.0) for i in range(1500)] + [("s1500", "end", 0.5)]
    got = {r.from_state: r.chance for r in absorbed(spark.createDataFrame(rows, "from_state string, to_state string, share double"), "end").collect()}
    assert len(got) == 1501 and set(got.values()) == {0.5}
