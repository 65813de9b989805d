"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of the input tables, and
returns what it keeps. ``run`` writes every stage's result as Parquet to the shared work folder
and hands it to the next one. The rows of the result come in any order; sorted by ``position``,
they are in the order of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.llm.byte_bpe import read_ranks, with_token_ids
from eventmart.llm.exact_duplicates import distinct_documents
from eventmart.llm.frames import table, unused
from eventmart.llm.near_duplicates import one_of_each_group
from eventmart.llm.quality_model import good_documents
from eventmart.llm.source_mix import mixed_documents
from eventmart.sources.lake import stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts, fitted on the labelled ones."""
    return good_documents(docs, table(spark, root, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, in an order that mixes the sources to their weights; ``position`` keeps it."""
    return mixed_documents(docs, position=unused(docs, "position"))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document instead of its text."""
    return with_token_ids(docs, read_ranks()).drop("text")


STAGES = [
    ("keep good documents", keep_good),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
