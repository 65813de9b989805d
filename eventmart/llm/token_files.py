"""Token ids of a corpus in binary files that numpy reads at any place.

Documents are encoded in the order of their ids, each followed by an end id, and all ids of a file
lie end to end. An id takes just as many bits as the vocabulary needs. Every ``BLOCK`` ids are
packed into a block that starts at a whole byte. A file ends with the offsets of its blocks, their
number and the bits of an id, so any run of ids costs one read of the blocks that hold it.

An index, a Parquet table, tells for each document its file, its place there and ``start``, the number of ids
of all documents before it. Files are written by the tasks under names of their own; a task that
is run again leaves a file which the index doesn't name.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventmart.llm.frames import before_each_part, table
from eventmart.session import new_run_dir
from eventmart.sources.lake import stored

VOCABULARY = "byte_bpe_50k.json"
END = 2
# Ids of a block; a multiple of 8, so that blocks fill whole bytes.
BLOCK = 1 << 16
# Ids that a task reads at a time, and about as many as one task reads in all.
READ_IDS, TASK_IDS = 1 << 20, 1 << 23
# Characters that are encoded at a time.
BATCH_CHARS = 1 << 22
# Which bytes are white space, and the last two bytes of white space beyond ASCII. Python takes four control characters for
# white space, the tokenizer doesn't.
SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
WIDE_SPACE = np.array([int.from_bytes(chr(c).encode()[-2:]) for c in range(0x80, 0x3001) if chr(c).isspace()], np.uint16)
# Bytes of words that a worker remembers, about.
REMEMBERED = 1 << 27
INDEX = "doc_id long, part long, file string, place long, n_tokens long"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` with ``bits`` bits each, the lowest bit first."""
    single = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(single[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a block."""
    single = np.zeros((count, 32), np.uint8)
    single[:, :bits] = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(single, axis=1, bitorder="little").view("<u4").ravel()


class TokenWriter:
    """Writes ids to one file."""

    def __init__(self, path: str, bits: int):
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(os.path.dirname(name))
        self.out, self.bits, self.offsets, self.ids, self.waiting = system.open_output_stream(name, compression=None), bits, [], 0, np.zeros(0, np.uint32)

    def add(self, ids: np.ndarray) -> None:
        self.ids += len(ids)
        self.waiting = np.concatenate([self.waiting, ids])
        whole = len(self.waiting) // BLOCK * BLOCK
        self._write(self.waiting[:whole])
        self.waiting = self.waiting[whole:]

    def _write(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), BLOCK):
            self.offsets.append(self.out.tell())
            self.out.write(pack(ids[start:start + BLOCK], self.bits))

    def close(self) -> None:
        self._write(self.waiting)
        self.out.write(np.array([*self.offsets, self.out.tell(), len(self.offsets), self.bits], "<u8").tobytes())
        self.out.close()


class TokenFile:
    """Reads any run of ids of a file."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        blocks, self.bits = np.frombuffer(self.file.read_at(16, size - 16), "<u8").tolist()
        self.offsets = np.frombuffer(self.file.read_at(8 * (blocks + 1), size - 16 - 8 * (blocks + 1)), "<u8").tolist()

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from ``start`` on."""
        if not count:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (start + count - 1) // BLOCK
        packed = self.file.read_at(self.offsets[last + 1] - self.offsets[first], self.offsets[first])
        # All blocks but a file's last one are full, so the blocks read are one run of ids.
        return unpack(packed, self.bits, start + count - first * BLOCK)[start - first * BLOCK:]

    def close(self) -> None:
        self.file.close()


def word_starts(text: np.ndarray) -> np.ndarray:
    """Places in the bytes of a UTF-8 text where white space follows a visible character.

    A few after characters that share their last bytes with wide white space are left out."""
    found = np.flatnonzero(SPACE[text[1:]] & ~SPACE[text[:-1]]) + 1
    last = text[found - 1]
    return found[(last < 0x80) | ~np.isin(text[found - 2] * np.uint16(256) + last, WIDE_SPACE)]


class Encoder:
    """Encodes texts with the tokenizer for the contents of a vocabulary file.

    The tokenizer never joins a visible character with white space after it, so a text may be cut there. Each
    distinct word is encoded once and remembered."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores have tasks of their own
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
        # A token has one character for each byte that it stands for.
        self.bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words. Those from white space to a visible character are encoded as one text, which costs
        less than one by one; the bytes of its tokens tell where each word ends."""
        inner = [word for word in words if word[0] in " \n\t\r" and not word[-1].isspace()]
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(inner)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.cumsum([len(word.encode()) for word in inner])
        after = np.searchsorted(there := np.cumsum(self.bytes[ids]), ends)
        if inner and there[-1] == ends[-1] and (there[after] == ends).all():
            packed, bounds = ids.tobytes(), [0, *(4 * after + 4).tolist()]
            self.known.update(zip(inner, map(packed.__getitem__, map(slice, bounds, bounds[1:]))))
            words = [word for word in words if word not in self.known]
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        """The ids of each text with ``end`` after them."""
        if not texts:
            return []
        whole = pa.array(texts, pa.large_string())
        _, offsets, data = whole.buffers()
        data, offsets = data or pa.py_buffer(b""), np.frombuffer(offsets, np.int64, len(texts) + 1)
        starts = np.zeros(offsets[-1] + 1, bool)
        starts[offsets] = starts[word_starts(np.frombuffer(data, np.uint8, offsets[-1]))] = True
        cuts = np.flatnonzero(starts)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        new = [word for word in distinct if word not in self.known]
        if new:
            self._learn(new)
            self.size += sum(map(len, new)) + 100 * len(new)

        # The end id counts as one more word, after the last one of each text.
        found = [*map(self.known.__getitem__, distinct), np.array([end], "<u4").tobytes()]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        after = np.searchsorted(cuts, offsets[1:])
        order = np.insert(words.indices.to_numpy(), after, len(distinct))
        counts = sizes[order]
        ends = np.cumsum(counts)
        places = np.repeat((np.cumsum(sizes) - sizes)[order] - ends + counts, counts) + np.arange(ends[-1])
        return np.split(np.frombuffer(b"".join(found), "<u4")[places], ends[after + np.arange(len(texts))][:-1])


@lru_cache(maxsize=2)
def encoder_of(vocabulary: str) -> Encoder:
    """The encoder for a vocabulary; each Python worker builds it once."""
    return Encoder(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _grouped(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about ``BATCH_CHARS`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size > BATCH_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end: int = END, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every row of ``docs`` and write the ids in ascending order of document ids, with their index, to ``folder``.

    A null or empty text has the end id only. Rows without an id come first; rows that repeat an id come in any order among
    themselves. Other columns of ``docs`` are ignored.
    """
    bits = max((encoder_of(vocabulary).tokenizer.get_vocab_size() - 1).bit_length(), end.bit_length(), 1)
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a vocabulary has a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name, out = encoder_of(shipped.value), f"{uuid.uuid4().hex}.ids", None
        for batch in batches:
            if len(batch) and out is None:
                out = TokenWriter(f"{folder}/ids/{name}", bits)
            places, sizes = [], []
            for texts in _grouped([text or "" for text in batch.column(1).to_pylist()]):
                ids = encoder.encode(texts, end)
                counts = [len(own) for own in ids]
                places += (out.ids + np.cumsum([0, *counts[:-1]])).tolist()
                sizes += counts
                out.add(np.concatenate(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([TaskContext.get().partitionId()] * len(batch), pa.int64()), pa.array([name] * len(batch), pa.string()),
                                              pa.array(places, pa.int64()), pa.array(sizes, pa.int64())], ["doc_id", "part", "file", "place", "n_tokens"])
        if out is not None:
            out.close()

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    written = stored(texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, INDEX), "written-ids")
    (written.join(F.broadcast(before_each_part(written, "part", "n_tokens")), "part")
     .select("doc_id", "file", "place", (F.col("before") + F.col("place")).alias("start"), "n_tokens").write.parquet(f"{folder}/index"))


def _runs(places: np.ndarray, sizes: np.ndarray, files: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of index rows that lie end to end in one file, of about ``READ_IDS`` ids."""
    first = 0
    for i in range(1, len(files) + 1):
        if i == len(files) or files[i] != files[first] or places[i] != places[i - 1] + sizes[i - 1] or places[i] + sizes[i] - places[first] > READ_IDS:
            yield first, i
            first = i


def _reader(folder: str, digest: bool):
    """Map index rows (doc_id, start, n_tokens, file, place) to the documents' ids or their checksum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, name = None, ""
        for batch in batches:
            files, places, sizes = batch.column(3).to_pylist(), batch.column(4).to_numpy(), batch.column(2).to_numpy()
            for first, last in _runs(places, sizes, files):
                if files[first] != name:
                    if opened is not None:
                        opened.close()
                    opened, name = TokenFile(f"{folder}/ids/{files[first]}"), files[first]
                ids = opened.read(int(places[first]), int(sizes[first:last].sum()))
                bounds = (np.append(places[first:last], places[last - 1] + sizes[last - 1]) - places[first]).astype(np.int32)
                found = (pa.array([crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64()) if digest
                         else pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(first, last - first) for c in range(3)), found], ["doc_id", "start", "n_tokens", "ids"])
        if opened is not None:
            opened.close()

    return run


def read_token_files(spark: SparkSession, folder: str, digest: bool = False) -> DataFrame:
    """All documents of ``folder``: ``doc_id``, ``start``, ``n_tokens`` and their ``ids``; with ``digest``, the CRC-32
    of the ids as little-endian unsigned 32-bit integers instead."""
    index = spark.read.schema("doc_id long, file string, place long, start long, n_tokens long").parquet(f"{folder}/index")
    tasks = (index.agg(F.sum("n_tokens")).first()[0] or 0) // TASK_IDS + 1
    order = ["start", "n_tokens"]
    return (index.select("doc_id", "start", "n_tokens", "file", "place").repartitionByRange(tasks, *order).sortWithinPartitions(*order)
            .mapInArrow(_reader(folder, digest), f"doc_id long, start long, n_tokens long, ids {'long' if digest else 'array<int>'}"))


def document_token_files(spark: SparkSession, root: str, out: str | None = None, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, read them back and return each document's place and checksum."""
    folder = out or new_run_dir(spark, "token-files")
    write_token_files(table(spark, root, "documents"), folder, read_vocabulary(tokenizers))
    return read_token_files(spark, folder, digest=True).withColumnRenamed("ids", "ids_crc32")
