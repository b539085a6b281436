"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.llm.components import connected_components
from textyard.llm.keys import row_columns, text_key, whole_row
from textyard.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
_SLICE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the shingle hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a text
    with fewer words than a shingle is one shingle, a text without words gives 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    starts = [0, *ends]
    set_bits = np.zeros(64, np.int64)
    for lo in range(0, n, _SLICE):
        hi = min(n, lo + _SLICE)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[starts[i] : ends[i + width - 1] - 1], SEED) for i in range(lo, hi)),
            "<u8",
            hi - lo,
        )
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of :func:`simhash` values as signed 64-bit integers."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return prints(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _segment(part: int, lo: int, hi: int) -> tuple[Column, Column]:
    """Key of bits ``lo`` to ``hi`` of ``fp``, and an array of the keys with one set bit cleared."""
    segment = F.col("fp").bitwiseAND(F.lit(_signed((1 << hi) - (1 << lo))))

    def key(value: Column, near: bool) -> Column:
        return F.struct(F.lit(part).alias("part"), value.alias("key"), F.lit(near).alias("near"))

    bits = F.array(*[F.lit(_signed(1 << b)) for b in range(lo, hi)])
    present = F.filter(bits, lambda bit: segment.bitwiseAND(bit) != 0)
    return key(segment, False), F.transform(present, lambda bit: key(segment.bitwiseXOR(bit), True))


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints in ``prints(fp)`` that differ in 1 to ``max_distance`` bits.

    The 64 bits are cut into ``max_distance // 2 + 1`` segments, so two close
    fingerprints agree in one segment up to a single bit. Of two segments that
    differ in one bit, clearing that bit in the one that has it gives the other;
    so each fingerprint looks up its segments as they are and with each set bit
    cleared, and every match is verified over all 64 bits.
    """
    parts = max_distance // 2 + 1
    bounds = [64 * i // parts for i in range(parts + 1)]
    segments = [_segment(part, lo, hi) for part, (lo, hi) in enumerate(zip(bounds, bounds[1:]))]
    exact = F.array(*[own for own, _ in segments])
    table = prints.select(F.col("fp").alias("b"), F.inline(exact)).drop("near")
    probes = prints.select(F.col("fp").alias("a"), F.inline(F.concat(exact, *[near for _, near in segments])))
    return (
        probes.join(table, ["part", "key"])
        .where(F.col("near") | (F.col("a") < F.col("b")))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .select("a", "b")
    )


def _with_components(prints: DataFrame, max_distance: int) -> DataFrame:
    """``prints(doc_id, fp, ...)`` with ``component``, a fingerprint that stands for the group, and ``component_id``."""
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(close_pairs(distinct.select("fp"), max_distance))
    placed = distinct.join(parts.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    ).checkpoint()
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(smallest, "component").select("fp", "component", "component_id"), "fp")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``(doc_id, fp, component_id)`` per row of ``docs(doc_id, text)``.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Copies share a fingerprint and are folded before the search, so a group of
    copies of any size costs one fingerprint. NULL and empty texts have
    fingerprint 0; NULL ids are ignored as component ids unless a group has no
    other. Other columns of ``docs`` are not read.
    """
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")).checkpoint()
    return _with_components(prints, max_distance).select("doc_id", "fp", "component_id")


def one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one row of each group of :func:`near_duplicates`: that with the smallest id.

    A NULL id only stands for a group without any other, and of several texts
    under one id, one stays. Rows are matched by id and text, and travel once.
    """
    place = F.struct("doc_id", text_key().alias("text_key"))
    prints = docs.select(
        "doc_id", place.alias("place"), fingerprint(F.col("text"), shingle_words).alias("fp")
    ).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "place"))["place"]
    kept = _with_components(prints, max_distance).groupBy("component").agg(first.alias("kept")).select("kept")
    found = docs.select(whole_row(), place.alias("place")).join(kept, F.col("place") == F.col("kept"), "left_semi")
    return found.dropDuplicates(["place"]).select(*row_columns(docs))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
