"""Exact nearest vectors by inner product, scored tile by tile."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textyard.sources.tables import read_table

TOP = 5
SHARD_ROWS = 16_384
BLOCK_ROWS = 32_768
MERGE_WIDTH = 64
#: So many best scores are found one after the other.
FEW = 16
_CHUNK = 256
_EXACT = 2**53

_HITS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest scores; of ties, the leftmost."""
    n = scores.shape[1]
    if k >= n:
        return np.divmod(np.arange(scores.size), n)
    if k <= FEW:
        # Reading a row for its maximum is quick, while a partition takes long over many equal scores.
        rest, rows = scores.copy(), np.arange(len(scores))
        columns = np.empty((len(scores), k), int)
        for i in range(k):
            columns[:, i] = rest.argmax(axis=1)
            rest[rows, columns[:, i]] = -(2**63)
        return np.repeat(rows, k), columns.ravel()
    least = np.partition(scores, n - k, axis=1)[:, n - k : n - k + 1]
    above, level = scores > least, scores == least
    room = k - above.sum(1, keepdims=True)
    return np.nonzero(above | level & (np.cumsum(level, axis=1) <= room))


def _once(query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best of all hits between the same two ids."""
    order = np.lexsort((-score, vec, query))
    query, vec, score = query[order], vec[order], score[order]
    first = np.ones(len(query), bool)
    first[1:] = (query[1:] != query[:-1]) | (vec[1:] != vec[:-1])
    return query[first], vec[first], score[first]


def _score_tile(top: int):
    """Top ``top`` ids of one shard for each query of one block."""

    def run(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _HITS.empty_table()
        shard = shard.sort_by("vec_id")
        ids, queries = shard["vec_id"].to_numpy(), block["query_id"].to_numpy()
        rows, asked = _matrix(shard["vector"]), _matrix(block["asked"])
        ids, starts = np.unique(ids, return_index=True)
        own = np.minimum(np.searchsorted(ids, queries), len(ids) - 1)
        if rows.shape[1] and np.abs(rows).max() * np.abs(asked).max() * rows.shape[1] >= _EXACT:
            whole = np.frompyfunc(int, 1, 1)
            rows, asked = whole(rows), whole(asked)
        found = []
        for lo in range(0, len(asked), _CHUNK):
            scores = asked[lo : lo + _CHUNK] @ rows.T
            if scores.dtype == object:
                scores = np.clip(scores, -(2**63) + 1, 2**63 - 1).astype(np.int64)
            if len(ids) < len(rows):
                scores = np.maximum.reduceat(scores, starts, axis=1)
            mine = np.flatnonzero(ids[own[lo : lo + _CHUNK]] == queries[lo : lo + _CHUNK])
            scores[mine, own[lo + mine]] = -(2**63)
            r, c = _best(scores, top)
            found.append((queries[lo + r], ids[c], scores[r, c].astype(np.int64)))
        query, vec, score = map(np.concatenate, zip(*found))
        other = query != vec
        hits = query[other], vec[other], score[other]
        return pa.table(_once(*hits) if len(np.unique(queries)) < len(queries) else hits, schema=_HITS)

    return run


def nearest(vectors: DataFrame, is_query: Column, top: int = TOP, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` highest inner products of every query.

    ``vectors(vec_id, vector)`` holds integral components; rows where
    ``is_query`` is true are scored against all rows but those of their own id.
    Ties go to the smaller id. An id stored in several rows is asked and listed
    once, with the best score of its rows. Vectors only meet others of their length; rows
    that are NULL or hold a NULL or non-finite component take no part. Scores
    beyond 64 bits stop at the limit.

    Rows are dealt into shards and queries into blocks of bounded size. Every
    pair of shard and block is one task-sized matrix product that gives out only
    its best rows, and those lists are merged in steps of ``MERGE_WIDTH``.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite).select(
        "vec_id", "vector", F.size("vector").alias("width"), F.xxhash64("vec_id").alias("deal")
    )
    count = usable.agg(F.count("*"), F.count(F.when(is_query, 1)), F.min("width") < F.max("width")).first()
    shards, blocks = max(1, math.ceil(count[0] / shard_rows)), max(1, math.ceil(count[1] / BLOCK_ROWS))
    cell = ["width", "shard", "block"]
    rows = usable.withColumn("shard", F.pmod("deal", F.lit(shards)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    asked = usable.where(is_query).distinct().select(
        F.col("vec_id").alias("query_id"),
        F.col("vector").alias("asked"),
        "width",
        F.pmod("deal", F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
    )

    def score(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = _score_tile(top)(shard, block)
        return hits.append_column("part", pa.array([key[1].as_py()] * len(hits), pa.int32()))

    best = rows.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(
        score, "query_id long, vec_id long, score long, part int"
    )
    if count[2]:
        # Rows of one id may differ in length, and so come from different tiles.
        best = best.groupBy("query_id", "vec_id", "part").agg(F.max("score").alias("score"))
    order = [F.desc("score"), F.asc("vec_id")]
    while shards > 1:
        shards = math.ceil(shards / MERGE_WIDTH)
        best = best.withColumn("part", (F.col("part") / MERGE_WIDTH).cast("int"))
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "part").orderBy(*order)))
        best = best.where(F.col("rank") <= top)
    if "rank" not in best.columns:
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return best.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest embeddings of every fiftieth one, components scaled to whole numbers."""
    table = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    # Kept as doubles: floor() would turn NaN and infinite components into numbers.
    scaled = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < F.lit(float("inf")), F.floor(x.cast("double") * 256).cast("double")),
    )
    return nearest(table.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0)
