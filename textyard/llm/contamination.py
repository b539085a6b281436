"""Benchmark passages in documents, found with spaced seeds and verified word by word."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.llm.keys import join_documents, row_columns, text_key, whole_row
from textyard.sources.tables import read_table

#: Word offsets that a seed compares. Whichever 3 of 15 words are replaced, one of the two fits somewhere.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
MIN_WORDS = 13
SIMILARITY = 0.8
LEAST_DROPPED = 5
BLOCK_WORDS = 1 << 20

#: Items of fewer words have masks of their own, see :func:`masks_of`.
_SHORT = 12
_FILTER_BITS = 22
#: Seed hits, or words of items, that are compared at once.
_AT_ONCE = 1 << 20
_SHIFT_BITS = 40
_FOUND = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "text_key", "item_id", "first_word", "last_word", "n_equal")]
)
_FOUND_DDL = ", ".join(f"{name} long" for name in _FOUND.names)

# Bytes of words, A-Z as a-z; every other ASCII character separates words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters: written without spaces between words.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of each word: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.

    In scripts without spaces between words, every character is a word.
    """
    text = text or ""
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    words = text.encode("utf-8").translate(_WORD_BYTES).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the words under ``mask`` at every position where it fits."""
    n = max(0, len(words) - mask[-1])
    mixed = np.full(n, len(mask) + mask[-1], np.uint64)
    for offset in mask:
        mixed = (mixed ^ words[offset : offset + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


@lru_cache
def masks_of(n_words: int, similarity: float) -> tuple[tuple[int, ...], ...]:
    """Masks of which one fits an item of ``n_words`` words whichever words are replaced, as far as allowed.

    A short item must be there as a whole. It is cut into two parts more than
    words may be replaced, so at least two parts stay as they are.
    """
    if n_words >= _SHORT:
        return MASKS
    replaced = int(n_words * (1 - similarity) + 1e-9)
    parts = [part.tolist() for part in np.array_split(np.arange(n_words), replaced + 2) if len(part)]
    kept = combinations(parts, max(1, len(parts) - replaced))
    return tuple(tuple(offset for part in some for offset in part) for some in kept)


def similar_stretch(equal: np.ndarray, similarity: float) -> tuple[int, int]:
    """Longest range that starts and ends on an equal word and has at least this share of equal words."""
    balance = np.concatenate([[0.0], np.cumsum(np.where(equal, 1 - similarity, -similarity))])
    lowest = np.minimum.accumulate(np.where(equal, balance[:-1], np.inf))
    ends = np.flatnonzero(equal) + 1
    if not len(ends):
        return 0, 0
    starts = np.searchsorted(-lowest, -balance[ends] - 1e-9)
    best = int(np.argmax(ends - starts))
    return int(starts[best]), int(ends[best])


def enclosing_stretch(equal: np.ndarray, similarity: float, least: int) -> tuple[int, int]:
    """Like :func:`similar_stretch`, but with replaced words at its ends if it takes them to have ``least`` words."""
    start, end = similar_stretch(equal, similarity)
    if end - start >= least or len(equal) < least:
        return start, end
    balance = np.concatenate([[0.0], np.cumsum(np.where(equal, 1 - similarity, -similarity))])
    starts = np.searchsorted(-np.minimum.accumulate(balance), -balance - 1e-9)
    end = int(np.argmax(np.arange(len(balance)) - starts))
    start = int(starts[end])
    while end - start > least and not equal[end - 1]:
        end -= 1
    while end - start > least and not equal[start]:
        start += 1
    return start, end


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _portions(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of ``sizes`` that sum up to ``most`` or hold a single size."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class SeedIndex:
    """Seeds of one bounded block of benchmark items, sorted by hash."""

    item_ids: list[int]
    items: list[np.ndarray]
    words: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    position: np.ndarray
    present: np.ndarray
    masks: list[tuple[int, ...]]

    @classmethod
    def build(cls, item_ids: list[int], items: list[np.ndarray], similarity: float = SIMILARITY) -> SeedIndex:
        masks = [masks_of(len(words), similarity) for words in items]
        found = [
            (seeds(words, mask)[: None if len(words) >= _SHORT else 1], i)
            for i, words in enumerate(items)
            for mask in masks[i]
        ]
        hashes = np.concatenate([h for h, _ in found])
        order = np.argsort(hashes, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(
            item_ids,
            items,
            np.concatenate(items),
            np.cumsum([0, *map(len, items)]),
            hashes[order],
            np.concatenate([np.full(len(h), i, np.int32) for h, i in found])[order],
            np.concatenate([np.arange(len(h), dtype=np.int32) for h, _ in found])[order],
            present,
            sorted({mask for some in masks for mask in some}),
        )

    def alignments(self, words: np.ndarray, min_words: int, similarity: float) -> set[tuple[int, int]]:
        """``(item, shift)`` of the seeds that ``words`` share with an item, if enough words are equal there.

        Many items may begin with the same phrase. So all that share a seed are
        compared together, and only those with enough equal words are returned.
        """
        found: set[tuple[int, int]] = set()
        for mask in self.masks:
            own = seeds(words, mask)
            at = np.flatnonzero(self.present[own >> np.uint64(64 - _FILTER_BITS)])
            lo, hi = (np.searchsorted(self.hashes, own[at], side=side) for side in ("left", "right"))
            hits = hi > lo
            at, lo, sizes = at[hits], lo[hits], (hi - lo)[hits]
            for some in _portions(sizes, _AT_ONCE):
                entries = _ranges(lo[some], sizes[some])
                shifts = np.repeat(at[some], sizes[some]) - self.position[entries]
                pairs = np.unique((self.item[entries].astype(np.int64) << _SHIFT_BITS) + shifts + (1 << _SHIFT_BITS - 1))
                found.update(self._close(words, pairs, min_words, similarity))
        return found

    def _close(self, words: np.ndarray, pairs: np.ndarray, min_words: int, similarity: float) -> Iterator[tuple[int, int]]:
        item = pairs >> _SHIFT_BITS
        shift = (pairs & (1 << _SHIFT_BITS) - 1) - (1 << _SHIFT_BITS - 1)
        length = self.starts[item + 1] - self.starts[item]
        lo = np.maximum(0, -shift)
        sizes = np.minimum(length, len(words) - shift) - lo
        needed = similarity * np.minimum(min_words, length) - 1e-6
        for some in _portions(sizes, _AT_ONCE):
            equal = self.words[_ranges((self.starts[item] + lo)[some], sizes[some])] == words[
                _ranges((lo + shift)[some], sizes[some])
            ]
            n_equal = np.add.reduceat(equal, np.cumsum(sizes[some]) - sizes[some], dtype=np.int64)
            close = n_equal >= needed[some]
            yield from zip(item[some][close].tolist(), shift[some][close].tolist())

    def passages(self, words: np.ndarray, min_words: int, similarity: float) -> Iterator[tuple[int, int, int, int]]:
        """``(item_id, first_word, last_word, n_equal)``: each item's longest verified passage in ``words``."""
        best: dict[int, tuple[int, int, int]] = {}
        for i, shift in self.alignments(words, min_words, similarity):
            item = self.items[i]
            lo, hi = max(0, -shift), min(len(item), len(words) - shift)
            equal = item[lo:hi] == words[lo + shift : hi + shift]
            least = min(min_words, len(item))
            start, end = enclosing_stretch(equal, similarity, least)
            if end - start >= least:
                first = lo + shift + start
                passage = (end - start, -first, int(equal[start:end].sum()))
                best[i] = max(best.get(i, passage), passage)
        for i, (length, first, n_equal) in sorted(best.items()):
            yield self.item_ids[i], -first, length - first - 1, n_equal


def _blocks(rows: Iterable, block_words: int, similarity: float) -> Iterator[SeedIndex]:
    ids, items, size = [], [], 0
    for item_id, text in rows:
        words = word_hashes(text)
        if item_id is None or not len(words):
            continue
        if items and size + len(words) > block_words:
            yield SeedIndex.build(ids, items, similarity)
            ids, items, size = [], [], 0
        ids.append(item_id)
        items.append(words)
        size += len(words)
    if items:
        yield SeedIndex.build(ids, items, similarity)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: float = SIMILARITY,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``(doc_id, text_key, item_id, first_word, last_word, n_equal)`` per document and benchmark item it holds.

    A document holds an item if a stretch of at least ``min_words`` aligned
    words (the whole item, if shorter) has a share of ``similarity`` or more
    equal words; replaced words are allowed, and the longest stretch is given.
    Items of fewer than five words must be there unchanged. Items without words,
    and NULL texts or item ids, match nothing.

    The benchmark's seeds are joined to the documents' where the documents are
    read, so no document is shuffled and passages that many documents share
    cost nothing extra. The benchmark goes to the tasks in blocks of at most
    ``block_words`` words (or one item), each with a pass over the documents.
    """
    keyed = docs.select("doc_id", text_key().alias("text_key"), "text")
    context = docs.sparkSession.sparkContext

    def scan(index: SeedIndex) -> DataFrame:
        shared = context.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    (doc_id, key, *passage)
                    for doc_id, key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"])
                    for passage in shared.value.passages(word_hashes(text.as_py()), min_words, similarity)
                ]
                columns = zip(*found) if found else [()] * len(_FOUND)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_FOUND)

        return keyed.mapInArrow(run, _FOUND_DDL)

    rows = benchmark.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator()
    found = [scan(index) for index in _blocks(rows, block_words, similarity)]
    if not found:
        return docs.sparkSession.createDataFrame([], _FOUND_DDL)
    return reduce(DataFrame.unionAll, found)


def without_passages(docs: DataFrame, passages: DataFrame, least_words: int = LEAST_DROPPED) -> DataFrame:
    """``docs`` without the documents in which :func:`find_passages` found ``least_words`` words in a row or more.

    Shorter benchmark items, such as the name of a city, stand in many documents that have nothing to do with them.
    """
    passages = passages.where(F.col("last_word") - F.col("first_word") + 1 >= least_words)
    keyed = docs.select(whole_row(), "doc_id", text_key().alias("text_key"))
    return join_documents(keyed, passages, "left_anti").select(*row_columns(docs))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the place of the passage."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return find_passages(docs, read_table(spark, data_dir, "benchmark")).drop("text_key")
