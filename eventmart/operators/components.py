"""Connected groups of ids and Markov chains, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.sources.lake import stored

# Squarings of a chain: 2**40 steps, for chains that never come to rest.
MOST_SQUARINGS = 40


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id each linked id can reach.

    ``links`` has the columns ``a`` and ``b``, of one type that can be ordered, in any order and with repeats. Returns
    ``id`` and ``component`` for every id that is linked with a smaller one; the smallest id of
    a component has no row.

    Alternates two rewirings of the edges until nothing moves: every larger neighbour of an id
    is tied to the id's smallest neighbour, then every smaller one. The edge set never grows,
    and a busy id is handled by an aggregation and a join, never as one list.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = stored(edges, "components")
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        edges = (larger.join(lowest, "a")
                 .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.col("low").alias("b")).distinct())


def absorbed(chain: DataFrame, end: str, keys: tuple[str, ...] = (), rest: float = 1e-13) -> DataFrame:
    """Chance that a walk from each state ends in the state ``end``.

    ``chain`` has ``from_state``, ``to_state`` and ``share``; shares that lead nowhere are lost
    walks, and ``end`` must have no row of its own. Squares the chain, which doubles the steps
    looked at, until less than ``rest`` is still on its way from any state. With ``keys``,
    several chains are followed at once. Returns ``keys``, ``from_state`` and ``chance``;
    states that can't reach ``end`` may be missing.
    """
    parts = [*keys, "from_state", "to_state", "share"]
    chain = stored(chain.select(*parts), "chain")
    for _ in range(MOST_SQUARINGS):
        moving = chain.where(F.col("to_state") != end)
        left = moving.groupBy(*keys, "from_state").agg(F.sum("share").alias("left")).agg(F.max("left")).first()[0]
        if not left or left < rest:
            break
        onward = chain.select(*keys, F.col("from_state").alias("to_state"), F.col("to_state").alias("_then"), F.col("share").alias("_share"))
        two_steps = moving.join(onward, [*keys, "to_state"]).select(*keys, "from_state", F.col("_then").alias("to_state"), (F.col("share") * F.col("_share")).alias("share"))
        chain = stored(chain.where(F.col("to_state") == end).select(*parts).union(two_steps.select(*parts))
                       .groupBy(*parts[:-1]).agg(F.sum("share").alias("share")), "chain")
    return chain.where(F.col("to_state") == end).select(*keys, "from_state", F.col("share").alias("chance"))
