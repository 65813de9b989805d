"""Byte-level BPE encoding and decoding of whole texts with the tiktoken library.

The vocabulary is a local file of ``base64-token rank`` lines, which the driver reads and ships
to the executors, so they need no copy of their own. A text is cut into pieces by a pattern and
each piece is encoded by itself. Long texts go to the encoder in parts, cut before a single
space between two visible characters: no piece of the pattern spans that place and none looks
beyond it, so the ids are those of the uncut text and memory stays bounded.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.frames import table

# How texts are cut into pieces: contractions, words, numbers, other signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Characters given to the encoder at a time.
PART = 1 << 16
_SAFE = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder for the contents of a rank file; each Python worker builds it once."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, ranks.splitlines()))}
    return tiktoken.Encoding("byte-bpe", pat_str=PIECES, mergeable_ranks=tokens, special_tokens={})


def parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters whose ids, joined, are the text's ids. A
    stretch without a safe place to cut stays whole."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text as little-endian unsigned 32-bit integers."""
    return np.concatenate([np.array(encoder.encode_ordinary(part), "<u4") for part in parts(text)])


def decode(encoder: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    """The bytes that ``ids`` stand for, whether or not they are valid UTF-8."""
    return b"".join(encoder.decode_bytes(ids[i:i + PART].tolist()) for i in range(0, len(ids), PART))


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file ``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _mapped(df: DataFrame, ranks: bytes, make: Callable, kind: str, name: str, column: str) -> DataFrame:
    """``df`` with the column ``name``, made by ``make(encoder, value)`` from ``column``."""
    shipped = df.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary has a fixed size
    arrow = {"array<int>": pa.list_(pa.int32()), "binary": pa.binary()}[kind]

    @F.arrow_udf(kind)
    def run(values: pa.Array) -> pa.Array:
        encoder = encoding(shipped.value)
        return pa.array([make(encoder, value) for value in values], arrow)

    return df.withColumn(name, run(F.col(column)))


def with_token_ids(docs: DataFrame, ranks: bytes, text_column: str = "text", name: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text; null and empty texts have none."""
    return _mapped(docs, ranks, lambda encoder, text: encode(encoder, text.as_py() or "").view("<i4"), "array<int>", name, text_column)


def with_decoded_bytes(tokens: DataFrame, ranks: bytes, ids_column: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that its ids stand for."""
    return _mapped(tokens, ranks, lambda encoder, ids: decode(encoder, ids.values.to_numpy().view("<u4") if ids.is_valid else np.zeros(0, "<u4")),
                   "binary", name, ids_column)


def token_digests(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every text and return the digests of both.

    One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes, which
    equal the text's UTF-8). Null counts as empty. Neither ids nor bytes leave the Python
    worker. Other columns of ``docs`` are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shipped.value)
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for text in batch.column(1):
                ids = encode(encoder, text.as_py() or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(ids.tobytes()).hexdigest())
                of_bytes.append(hashlib.sha256(decode(encoder, ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents and decode them again, with digests of the ids and of the bytes."""
    return token_digests(table(spark, root, "documents"), read_ranks(tokenizers))
