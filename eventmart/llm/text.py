"""Vectorised reading of text columns: words, lines, n-grams and their 64-bit hashes.

The functions take a whole Arrow string column as one byte array with offsets, so the work on
a batch is a handful of numpy passes instead of a Python loop over words. A word is a run of
bytes outside ``\\x20\\x09-\\x0D``; only ``A-Z`` are lower-cased where folding is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32
NEWLINE = 10

_ODD = np.random.default_rng(11).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Texts:
    """Documents of a batch: their UTF-8 bytes end to end, and where each begins and ends."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def slices(self, most: int = 4 << 20) -> Iterator[tuple[int, Texts]]:
        """Runs of documents of at most ``most`` bytes (a longer document comes alone), each
        with the index of its first document."""
        first = 0
        while first < len(self):
            last = int(np.searchsorted(self.bounds, self.bounds[first] + most, "right")) - 1
            last = min(max(last, first + 1), len(self))
            start, end = self.bounds[first], self.bounds[last]
            yield first, Texts(self.data[start:end], self.bounds[first:last + 1] - start)
            first = last

    def take(self, chosen: np.ndarray) -> Texts:
        """The documents at the indices ``chosen``, in order."""
        spans = [self.data[self.bounds[i]:self.bounds[i + 1]] for i in chosen]
        return Texts(np.concatenate([self.data[:0], *spans]), np.concatenate([[0], np.cumsum([len(s) for s in spans])]).astype(np.int64))


def texts_of(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0]:bounds[-1]], bounds - bounds[0])


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each document the index of its first word (with
    the total at the end)."""
    size = len(texts.data)
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts.bounds), np.int64)
    space = SPACE[texts.data]
    before, after = np.empty(size, bool), np.empty(size, bool)
    before[0] = after[-1] = True
    before[1:], after[:-1] = space[:-1], space[1:]
    before[texts.bounds[texts.bounds < size]] = True
    after[texts.bounds[texts.bounds > 0] - 1] = True
    starts = np.flatnonzero(~space & before)
    return starts, np.flatnonzero(~space & after) + 1, np.searchsorted(starts, texts.bounds)


def line_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (without the newline) of every line, and for each document the index of
    its first line. Every document has at least one line, maybe empty."""
    breaks = np.flatnonzero(texts.data == NEWLINE)
    # A line starts at each document's begin and after each newline.
    per_document = np.searchsorted(breaks, texts.bounds[1:]) - np.searchsorted(breaks, texts.bounds[:-1]) + 1
    first = np.concatenate([[0], np.cumsum(per_document)])
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    is_first, is_last = np.zeros(first[-1], bool), np.zeros(first[-1], bool)
    is_first[first[:-1]] = is_last[first[1:] - 1] = True
    starts[is_first], starts[~is_first] = texts.bounds[:-1], breaks + 1
    ends[is_last], ends[~is_last] = texts.bounds[1:], breaks
    return starts, ends, first


def strip_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans without white space at either end; a blank span becomes empty."""
    solid = np.flatnonzero(~SPACE[texts.data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = high > low
    starts, ends = starts.copy(), starts.copy()
    starts[some], ends[some] = solid[low[some]], solid[high[some] - 1] + 1
    return starts, ends


def span_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
    """A 64-bit hash of the bytes of each span.

    ``fold`` maps bytes before hashing (``LOWER`` ignores the case of A-Z). Spans are read eight
    bytes at a time; each eight are scrambled together with their place in the span, and summed.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([texts.data if fold is SAME else fold[texts.data], np.zeros(8, np.uint8)])
    eights = np.ndarray(len(texts.data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    counts = np.maximum((lengths + 7) // 8, 1)
    first = np.cumsum(counts) - counts
    place = np.arange(counts.sum()) - np.repeat(first, counts)
    values = eights[np.repeat(starts, counts) + 8 * place]
    # The last eight bytes of a span may reach beyond it.
    over = (8 * counts - lengths).astype(np.uint64)
    last = first + counts - 1
    values[last] = np.where(over < 8, values[last] << (np.uint64(8) * (over & np.uint64(7))), 0)
    sums = np.add.reduceat(mix(values + place.astype(np.uint64) * _ODD[13]), first)
    return mix(sums + lengths.astype(np.uint64) * _ODD[15])


def ngram_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each document's runs of ``size`` words, the index of the word at which each
    run starts, and for each document the index of its first run."""
    counts = np.diff(first)
    at = np.arange(len(words))
    at = at[at + size <= np.repeat(first[1:], counts)]
    grams = np.zeros(len(at), np.uint64)
    for step in range(size):
        grams += words[at + step] * _ODD[step]
    return mix(grams), at, np.concatenate([[0], np.cumsum(np.maximum(counts - size + 1, 0))])


def code_points(data: np.ndarray) -> np.ndarray:
    """Running count of code points before each byte (one entry more than bytes)."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _within(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes that differ between documents even for equal items."""
    return mix(hashes + np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first)) * _ODD[14])


SYMBOLS = np.isin(SAME, np.frombuffer(b"#*$%&|<>", np.uint8))


def basic_counts(texts: Texts) -> dict[str, np.ndarray]:
    """For each document: ``n_words``; ``word_chars``, the code points in them; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    and ``n_repeat_words``, words in three-word windows found twice or more in the text."""
    starts, ends, first = word_spans(texts)
    chars = code_points(texts.data)
    grams, at, gram_first = ngram_hashes(span_hashes(texts, starts, ends), first, 3)
    repeated = np.zeros(len(starts), bool)
    if len(grams):
        _, inverse, counts = np.unique(_within(grams, gram_first), return_inverse=True, return_counts=True)
        twice = at[counts[inverse] > 1]
        for step in range(3):
            repeated[twice + step] = True
    line_starts, line_ends, line_first = line_spans(texts)
    low, high = strip_spans(texts, line_starts, line_ends)
    again = np.ones(len(line_starts), bool)
    again[np.unique(_within(span_hashes(texts, line_starts, line_ends), line_first), return_index=True)[1]] = False
    return {"n_words": np.diff(first), "word_chars": totals(chars[ends] - chars[starts], first),
            "n_symbols": totals(SYMBOLS[texts.data], texts.bounds), "n_dup_lines": totals(again & (high > low), line_first),
            "n_repeat_words": totals(repeated, first)}
