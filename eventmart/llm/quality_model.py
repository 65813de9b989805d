"""Learned document quality: boosted trees over statistics of the whole text.

The model is fitted on at most ``FIT_ROWS`` labelled documents, whose statistics alone reach
the driver, and then scores every document where it lies. A document's language, source and id
are no inputs, so a score depends on its text only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from eventmart.llm.boosted_trees import Trees, fit
from eventmart.llm.frames import table, unused
from eventmart.llm.quality_rules import LETTERS, UPPER
from eventmart.llm.text import SPACE, SAME, Texts, basic_counts, span_hashes, texts_of, totals, word_spans

FIT_ROWS = 20_000
GOOD_SCORE = 0.7
FOLDS, HELD_OUT = 4, 2

_CLASSES = {
    "capitals": UPPER,
    "letters": LETTERS,
    "digits": (SAME >= 48) & (SAME <= 57),
    "spaces": SPACE,
    "newlines": SAME == 10,
    "stops": np.isin(SAME, np.frombuffer(b".,;:", np.uint8)),
    "marks": np.isin(SAME, np.frombuffer(b"!?", np.uint8)),
    "links": np.isin(SAME, np.frombuffer(b"@/\\_=", np.uint8)),
}


def statistics(texts: Texts) -> np.ndarray:
    """One row of statistics per document: its length, shares of character classes, word
    length and variety, and repetition. Empty texts have zeros."""
    counts = basic_counts(texts)
    size = np.maximum(np.diff(texts.bounds), 1)
    words = np.maximum(counts["n_words"], 1)
    starts, ends, first = word_spans(texts)
    hashes = span_hashes(texts, starts, ends)
    different = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])], np.int64)
    repeats_last = np.zeros(len(hashes), bool)
    repeats_last[1:] = hashes[1:] == hashes[:-1]
    lines = totals(texts.data == 10, texts.bounds) + 1
    columns = [np.log1p(counts["n_words"]), counts["word_chars"] / words, counts["n_symbols"] / words, counts["n_dup_lines"] / lines,
               counts["n_repeat_words"] / words, different / words, totals(repeats_last, first) / words, words / lines,
               *(totals(flags[texts.data], texts.bounds) / size for flags in _CLASSES.values())]
    return np.stack(columns, axis=1).astype(np.float64)


def _labelled_statistics(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most ``rows`` labelled documents, chosen by a hash of the id."""
    chosen = labels.orderBy(F.xxhash64("id"), "id").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in texts_of(batch.column(0)).slices():
                values = statistics(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([lists, batch.column(1).slice(first, len(texts))], ["values", "label"])

    # The chosen labels are bounded by ``rows``.
    found = (docs.join(F.broadcast(chosen), "id").select("text", "label")
             .mapInArrow(run, "values array<double>, label int").toPandas())
    width = len(_CLASSES) + 8
    return np.array(found["values"].tolist(), np.float64).reshape(-1, width), found["label"].to_numpy(np.float64)


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from fitting, for measuring the model."""
    return F.crc32(id_column.cast("string").cast("binary")) % FOLDS == HELD_OUT


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      label_column: str = "quality", rows: int = FIT_ROWS) -> Trees:
    """Learn ``label_column`` of ``labels`` from the texts, on documents that are not held out.

    Labels other than 0 and 1 and labels without an id are ignored; of several labels of a
    document the lowest counts.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    known = (labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("id").isNotNull() & ~held_out(F.col("id"))).groupBy("id").agg(F.min("label").alias("label")))
    return fit(*_labelled_statistics(texts, known, rows))


def quality_score(model: Trees, text: Column) -> Column:
    """The model's probability that a text is a good one; null counts as empty."""

    @F.arrow_udf(DoubleType())
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(statistics(texts)) for _, texts in texts_of(column).slices())]))

    return score(text.cast("string"))


def good_documents(docs: DataFrame, labels: DataFrame, text_column: str = "text", **settings) -> DataFrame:
    """``docs`` without those that score below ``GOOD_SCORE``; all columns stay."""
    model = fit_quality_model(docs, labels, text_column=text_column, **settings)
    score = unused(docs, "score")
    return docs.withColumn(score, quality_score(model, F.col(text_column))).where(F.col(score) >= GOOD_SCORE).select(*docs.columns)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a model fitted on those that are not held out."""
    docs = table(spark, root, "documents")
    model = fit_quality_model(docs, table(spark, root, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))
