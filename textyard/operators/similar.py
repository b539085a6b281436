"""The files that are most alike by the words they hold."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Distinct words of files, and files, that a task compares with as many others.
BLOCK_WORDS = 2_000_000
BLOCK_FILES = 2_048
_COLUMNS = 1_024
#: Products of two weights that are added up at once.
_PRODUCTS = 1 << 22
#: A product by itself costs as much as so many within a product of matrices.
_PRODUCT_COST = 150

_LINKS = pa.schema([("file_id", pa.int64()), ("related_file_id", pa.int64()), ("similarity", pa.float64())])


class _Block(NamedTuple):
    """Files with their words: word i is in ``sizes[i]`` files, which stand one word after the other in ``file``."""

    ids: np.ndarray
    words: np.ndarray
    sizes: np.ndarray
    file: np.ndarray
    weight: np.ndarray


_TYPES = _Block(np.int64, np.int64, np.int64, np.int32, np.float64)


def _pack(rows: pa.Table) -> pa.Table:
    """The files of a block as one row, their weights scaled to length 1."""
    ids, file = np.unique(rows["file_id"].to_numpy(), return_inverse=True)
    weight = rows["weight"].to_numpy()
    weight = weight / np.sqrt(np.bincount(file, weight**2))[file]
    order = np.argsort(rows["word"].to_numpy(), kind="stable")
    words, sizes = np.unique(rows["word"].to_numpy(), return_counts=True)
    block = _Block(ids, words, sizes, file[order], weight[order])
    packed = {name: [a.astype(kind).tobytes()] for name, a, kind in zip(_Block._fields, block, _TYPES)}
    return pa.table({"block": pa.array([rows["block"][0].as_py()], pa.int32()), **packed})


def _best(ids: np.ndarray, others: np.ndarray, scores: np.ndarray, top: int) -> pa.Table:
    """The ``top`` highest scores of each row above 0; ``others`` ascend, so ties go to the smaller id."""
    best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
    found = np.take_along_axis(scores, best, axis=1)
    row, place = np.nonzero(found > 0)
    return pa.table([ids[row], others[best[row, place]], found[row, place]], schema=_LINKS)


def _places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``start`` on, ``size`` of them."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _cosines(low: _Block, high: _Block) -> np.ndarray:
    """Cosines between all files of two blocks.

    Words that many files have are multiplied as dense matrices, the others file by file.
    """
    scores = np.zeros((len(low.ids), len(high.ids)))
    _, i, j = np.intersect1d(low.words, high.words, assume_unique=True, return_indices=True)
    starts = (np.cumsum(low.sizes) - low.sizes)[i], (np.cumsum(high.sizes) - high.sizes)[j]
    sizes = low.sizes[i], high.sizes[j]
    products = sizes[0] * sizes[1]
    common = products * _PRODUCT_COST > scores.size

    dense = np.flatnonzero(common)
    for at in range(0, len(dense), _COLUMNS):
        of = dense[at : at + _COLUMNS]
        parts = []
        for block, start, size in zip((low, high), starts, sizes):
            place = _places(start[of], size[of])
            parts.append(np.zeros((len(block.ids), len(of))))
            parts[-1][block.file[place], np.repeat(np.arange(len(of)), size[of])] = block.weight[place]
        scores += parts[0] @ parts[1].T

    rare = np.flatnonzero(~common)
    for of in np.split(rare, np.flatnonzero(np.diff(np.cumsum(products[rare]) // _PRODUCTS)) + 1):
        times = np.repeat(sizes[1][of], sizes[0][of])
        a = np.repeat(_places(starts[0][of], sizes[0][of]), times)
        b = _places(np.repeat(starts[1][of], sizes[0][of]), times)
        cell = low.file[a].astype(np.int64) * len(high.ids) + high.file[b]
        scores += np.bincount(cell, low.weight[a] * high.weight[b], scores.size).reshape(scores.shape)
    return np.round(scores, 6)


def _compare_blocks(top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best links between the files of two blocks, or within one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                low, high = (
                    _Block(*(np.frombuffer(batch[f"{side}_{c}"][row].as_buffer(), k) for c, k in zip(_Block._fields, _TYPES)))
                    for side in ("low", "high")
                )
                scores = _cosines(low, high)
                if batch["low_block"][row] == batch["high_block"][row]:
                    np.fill_diagonal(scores, 0)
                else:
                    yield from _best(high.ids, low.ids, scores.T, top).to_batches()
                yield from _best(low.ids, high.ids, scores, top).to_batches()

    return run


def most_similar(
    weights: DataFrame, top: int = 5, block_words: int = BLOCK_WORDS, block_files: int = BLOCK_FILES
) -> DataFrame:
    """``(file_id, rank, related_file_id, similarity)``: for each file, the ``top`` others with the greatest cosine.

    ``weights(file_id, word, weight)`` holds each word of a file once, with a
    weight above 0. Similarities are rounded to 6 decimals; ties go to the
    smaller id, and files without a common word are not related.

    Files are dealt into blocks of bounded size, and every two blocks are
    compared by themselves, which gives out only the best of each file. So no
    word brings all of its files together, however common it is. The blocks are
    stored once, with words as 64-bit hashes, and read again for every
    comparison: what is written grows with the files, only the comparisons with
    their square. A single file may exceed the bound: the distinct words of any
    one file must fit into a task.
    """
    size = weights.agg(F.count("*"), F.count_distinct("file_id")).first()
    blocks = max(1, math.ceil(size[0] / block_words), math.ceil(size[1] / block_files))
    dealt = weights.select(
        F.pmod(F.xxhash64("file_id"), F.lit(blocks)).cast("int").alias("block"),
        "file_id",
        F.xxhash64("word").alias("word"),
        F.col("weight").cast("double").alias("weight"),
    )
    packed = ", ".join(f"{c} binary" for c in _Block._fields)
    stored = dealt.groupBy("block").applyInArrow(_pack, f"block int, {packed}").checkpoint()
    low, high = (stored.select(*(F.col(c).alias(f"{side}_{c}") for c in stored.columns)) for side in ("low", "high"))
    # This kind of join reads the blocks where they are stored, instead of sending them around.
    pairs = low.hint("shuffle_replicate_nl").join(high, F.col("low_block") <= F.col("high_block"))
    links = pairs.mapInArrow(_compare_blocks(top), "file_id long, related_file_id long, similarity double")
    order = Window.partitionBy("file_id").orderBy(F.desc("similarity"), "related_file_id")
    ranked = links.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("file_id", "rank", "related_file_id", "similarity")
