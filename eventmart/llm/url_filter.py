"""URL filtering by host and path rules with a cascade of Bloom filters.

A rule such as ``example.com/de/`` fits its host, all subdomains, and paths that start with its
path; the longest fitting rule decides. Every URL has a few keys that could be rules: the ends
of its host with the beginnings of its path. Which keys of the corpus are listed is encoded by
alternating filters: the first holds the listed keys, the second those other keys of the corpus
that the first lets through by mistake, the third the listed keys that the second lets through,
and so on until no mistake is left. For every key of the corpus the answer is then exact, from a
few bits a rule and without joining URLs with rules.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import bloom
from eventmart.llm.frames import table
from eventmart.sources.lake import stored

# Filters never exceed this size; smaller ones only make a cascade longer.
MOST_BITS = 1 << 28
FUNCTIONS = 3
MOST_LEVELS = 64

# Rules of the crawl: what they say about hosts and paths.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


@dataclass
class Cascade:
    """Alternating filters; a key is listed if an odd number of them lets it through in a row."""

    levels: list[np.ndarray]

    def lists(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes are listed. Exact for the keys that the cascade was built over."""
        listed = np.zeros(len(hashes), bool)
        left = np.arange(len(hashes))
        for depth, bitmap in enumerate(self.levels):
            left = left[bloom.contains(bitmap, bloom.positions(hashes[left], len(bitmap) * 8, FUNCTIONS, depth))]
            listed[left] = depth % 2 == 0
        return listed


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """Tell the hashes ``listed`` from ``others``: frames of one column ``hash``, without a hash
    in common. Both may be large; only the filters come to the driver."""
    levels: list[np.ndarray] = []
    encoded, rest = listed, others
    while True:
        if len(levels) == MOST_LEVELS:
            raise ValueError("listed keys and other keys cannot be told apart: they share a hash")
        depth, keys = len(levels), encoded.count()
        # The first filter has to hold against all other keys, later ones against few.
        per_key = 4 if depth else 4 + round(1.44 * max(0.0, math.log2(max(rest.count(), 1) / max(keys, 1))))
        bitmap, _ = bloom.seen(encoded, bloom.bits_for(keys, per_key, MOST_BITS), FUNCTIONS, depth)
        levels.append(bitmap)
        shipped = rest.sparkSession.sparkContext.broadcast(bitmap)
        mistaken = stored(rest.where(bloom.may_be_in(shipped, F.col("hash"), FUNCTIONS, depth)), "let-through")
        if mistaken.isEmpty():
            return Cascade(levels)
        encoded, rest = mistaken, encoded


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    rest = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _possible_rules(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule that could fit, longest first; rules' paths have one of the ``lengths``."""
    labels = F.split(host, r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    begins = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)), lambda p: p.isNotNull())
    rules = F.flatten(F.transform(ends, lambda end: F.transform(begins, lambda begin: F.struct(
        (-F.length(end) - F.length(begin)).alias("order"), (-F.length(end)).alias("by_host"), F.concat(end, begin).alias("rule")))))
    return F.when(host != "", F.transform(F.array_sort(rules), lambda r: r["rule"])).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Judge every URL by ``rules``, a frame of ``rule`` (host and path) and ``verdict``
    (``allow`` or ``block``).

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (the longest
    that fits; of equally long ones that with the longer host; null if none fits) and
    ``verdict`` (the rule's, or ``default``). A rule listed twice blocks if either does. Null
    URLs and those without ``://`` have no host and get ``default``. Other columns are ignored.
    """
    rules = rules.where("rule IS NOT NULL").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    hashed = rules.select(F.xxhash64("rule").alias("hash"), "verdict")
    lengths = sorted(row[0] for row in rules.select(F.length("rule") - F.length(F.regexp_extract("rule", "^[^/]*", 0))).distinct().collect())
    host, path = host_and_path(F.col(url_column))
    judged = (pages.select(F.col(id_column).cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
              .withColumn("possible", _possible_rules(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>")))
    keys = stored(judged.select(F.explode("possible").alias("rule")).select(F.xxhash64("rule").alias("hash")).distinct(), "url-keys")
    cascades = {}
    for verdict in ("block", "allow"):
        listed = hashed.where(F.col("verdict") == verdict).select("hash")
        cascades[verdict] = build_cascade(listed, keys.join(listed, "hash", "left_anti"))
    shipped = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.arrow_udf("struct<at:int,blocks:boolean>")
    def first_listed(column: pa.Array) -> pa.Array:
        """Place of the first listed key (0: none), and whether it blocks."""
        hashes = bloom.hashes_of(column.flatten())
        blocks, allows = (shipped.value[verdict].lists(hashes) for verdict in ("block", "allow"))
        bounds = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        listed = np.append(np.flatnonzero(blocks | allows), len(hashes))
        first = listed[np.searchsorted(listed, bounds[:-1])]
        found = first < bounds[1:]
        at = np.where(found, first - bounds[:-1] + 1, 0).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(at), pa.array(found & np.append(blocks, False)[first])], ["at", "blocks"])

    return (judged.withColumn("found", first_listed(F.transform("possible", lambda rule: F.xxhash64(rule))))
            .select("page_id", "host", "path", F.when(F.col("found.at") > 0, F.get("possible", F.col("found.at") - 1)).alias("rule"),
                    F.when(F.col("found.at") == 0, default).when(F.col("found.blocks"), "block").otherwise("allow").alias("verdict")))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(table(spark, root, "pages"), spark.createDataFrame(list(RULES.items()), "rule string, verdict string"))
