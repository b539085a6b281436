"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.llm.topk import _best, _matrix
from textyard.sources.tables import read_table

POSITIVES = 5
NEGATIVES = 3
#: A negative's score lies between these percentages of the positive's.
WINDOW = (50, 95)
SHARD_ROWS = 16_384
BLOCK_ANCHORS = 8_192

_CHUNK = 256
_EXACT = 2**53
_NONE = -(2**63)
_SCORED = pa.schema([("anchor_id", pa.int64()), ("score", pa.int64()), ("vec_id", pa.int64())])
_SCORED_DDL = "anchor_id long, score long, vec_id long"
_MINED = pa.schema(
    [
        ("anchor_id", pa.int64()),
        ("positive_id", pa.int64()),
        ("rank", pa.int32()),
        ("negative_id", pa.int64()),
        ("positive_score", pa.int64()),
        ("negative_score", pa.int64()),
    ]
)
_MINED_DDL = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _scores(asked: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products as 64-bit integers; those beyond stop at the limit."""
    if rows.shape[1] and np.abs(rows).max() * np.abs(asked).max() * rows.shape[1] >= _EXACT:
        whole = np.frompyfunc(int, 1, 1)
        return np.clip(whole(asked) @ whole(rows).T, _NONE + 1, 2**63 - 1).astype(np.int64)
    return (asked @ rows.T).astype(np.int64)


def _leading_positives(top: int) -> Callable:
    """The best ``top`` rows of each anchor's label in one tile."""

    def select(scores: np.ndarray, same_label: np.ndarray, anchors: pa.Table) -> Iterator[tuple]:
        masked = np.where(same_label, scores, _NONE)
        row, column = _best(masked, top)
        there = masked[row, column] > _NONE
        yield row[there], column[there]

    return select


def _leading_negatives(top: int, window: tuple[int, int]) -> Callable:
    """The best ``top`` rows of other labels in one tile, for the window of each positive."""

    def select(scores: np.ndarray, same_label: np.ndarray, anchors: pa.Table) -> Iterator[tuple]:
        others = np.where(same_label, _NONE, scores)
        positives = anchors["positives"].to_pylist()
        for i in range(max(map(len, positives))):
            low, high = np.array(
                # Python's integers, as a percentage of a 64-bit score may need more bits on the way.
                [(-(-window[0] * p[i] // 100), window[1] * p[i] // 100) if i < len(p) else (1, 0) for p in positives]
            ).T[:, :, None]
            row, column = _best(np.where(others <= high, others, _NONE), top)
            there = (others[row, column] >= low[row, 0]) & (others[row, column] <= high[row, 0])
            yield row[there], column[there]

    return select


def _by_tile(vectors: DataFrame, anchors: DataFrame, select: Callable, shards: int, blocks: int) -> DataFrame:
    """``(anchor_id, score, vec_id)`` of the rows that ``select`` picks in each tile of anchors and vectors."""

    def run(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _SCORED.empty_table()
        shard = shard.sort_by("vec_id")
        ids, labels, rows = shard["vec_id"].to_numpy(), shard["label"].to_numpy(), _matrix(shard["vector"])
        found = []
        for lo in range(0, len(block), _CHUNK):
            some = block.slice(lo, _CHUNK)
            own, scores = some["anchor_id"].to_numpy(), _scores(_matrix(some["asked"]), rows)
            scores[own[:, None] == ids] = _NONE
            same_label = some["anchor_label"].to_numpy()[:, None] == labels
            hits = {(r, c) for row, column in select(scores, same_label, some) for r, c in zip(row.tolist(), column.tolist())}
            found += [(int(own[r]), int(scores[r, c]), int(ids[c])) for r, c in hits]
        return pa.table([pa.array(x, pa.int64()) for x in zip(*found)] if found else [[]] * 3, schema=_SCORED)

    cell = ["width", "shard", "block"]
    dealt = vectors.select(
        "vec_id",
        "label",
        "vector",
        F.size("vector").alias("width"),
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    asked = anchors.select(
        "*",
        F.size("asked").alias("width"),
        F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
    )
    return dealt.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(run, _SCORED_DDL)


def _open_windows(top: int, window: tuple[int, int]) -> Callable:
    """Read the rows of each anchor from the highest score down; a positive opens a window for what follows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            mined = []
            for anchor_id, score, is_negative, vec_id in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not is_negative:
                    windows.append([vec_id, score, 0])
                    continue
                for held in windows:
                    positive_id, positive_score, rank = held
                    inside = window[0] * positive_score <= 100 * score <= window[1] * positive_score
                    if inside and rank < top:
                        held[2] += 1
                        mined.append((anchor_id, positive_id, rank + 1, vec_id, positive_score, score))
            columns = zip(*mined) if mined else [()] * len(_MINED)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _MINED)], schema=_MINED)

    return run


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Hard negatives of every anchor and positive, best first.

    ``vectors(vec_id, label, vector)`` holds integral components. An anchor's
    positives are the ``positives`` rows of its label with the highest inner
    products; for each, the result has the first ``negatives`` rows of other
    labels whose score lies in ``window``, in percent of the positive's. Ties go
    to the smaller id. Rows with a NULL id or label, and vectors that are NULL or
    hold a NULL or non-finite component, take no part. An id stored more than
    once counts once, with its smallest label and vector. Vectors only meet
    others of their length, and scores beyond 64 bits stop at the limit.

    Scores are computed in tiles of bounded size, once for the positives and once
    for the negatives; a tile gives out only rows that can still be among the
    first. These are shuffled by anchor and sorted by falling score and id within
    the partitions, so that one pass opens the positives' windows and gives out
    negatives, whatever the number of rows of an anchor.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector")).alias("kept"))
        .select("vec_id", "kept.label", "kept.vector")
        .checkpoint()
    )
    anchors = usable.where(is_anchor).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("asked")
    )
    shards = max(1, math.ceil(usable.count() / shard_rows))
    blocks = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))

    near = _by_tile(usable, anchors, _leading_positives(positives), shards, blocks)
    order = F.struct((-F.col("score")).alias("down"), "vec_id")
    kept = (
        near.groupBy("anchor_id")
        .agg(F.slice(F.array_sort(F.collect_list(order)), 1, positives).alias("kept"))
        .checkpoint()
    )
    scores = F.transform("kept", lambda x: -x["down"]).alias("positives")
    asked = anchors.join(kept.select("anchor_id", scores), "anchor_id")
    others = _by_tile(usable, asked, _leading_negatives(negatives, window), shards, blocks)

    opening = kept.select("anchor_id", F.inline("kept")).select("anchor_id", (-F.col("down")).alias("score"), "vec_id")
    scored = opening.withColumn("is_negative", F.lit(False)).unionByName(others.withColumn("is_negative", F.lit(True)))
    return (
        scored.select("anchor_id", "score", "is_negative", "vec_id")
        .repartition("anchor_id")
        .sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "vec_id")
        .mapInArrow(_open_windows(negatives, window), _MINED_DDL)
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, some labels shifted to stand for wrong ones."""
    table = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])
    # Kept as doubles: floor() would turn NaN and infinite components into numbers.
    scaled = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < F.lit(float("inf")), F.floor(x.cast("double") * 256).cast("double")),
    )
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(table.select("vec_id", label.alias("label"), scaled.alias("vector")), F.col("vec_id") % 50 == 0)
