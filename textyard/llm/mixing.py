"""Mixing document sources to target weights by repeating or thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textyard.llm.keys import row_columns, whole_row
from textyard.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_RATE = 2.0
SEED = 17
SEEDS_TRIED = 64
BROADCAST_SOURCES = 100_000

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_rate: float = MAX_RATE
) -> DataFrame:
    """``(source, source_size, target)`` from one row per document in ``sizes(source, size)``.

    The sources, ordered by code point with NULL last, take ``weights`` in turn
    and share ``share`` times all words by them. No target passes ``max_rate``
    times its source; what that cuts off goes to the others by weight. Each
    target is therefore the smaller of its ceiling and ``level * weight``, and
    the level follows from running sums over the sources, ordered by the level
    at which each reaches its ceiling. These steps see one row per source.
    """
    if share > max_rate:
        raise ValueError("share must not exceed max_rate, or the targets cannot reach it")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limits = totals.select("source", "source_size", weight.alias("weight")).withColumn(
        "ceiling", F.col("source_size") * F.lit(float(max_rate))
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("ceiling") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(
        F.sum("ceiling").over(before), F.lit(0.0)
    )
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # The level if just the sources before this one are full. Counting one as full raises the level only
    # if the source does reach its ceiling, so the highest is the level at which all are settled.
    leveled = limits.withColumn("level", left / open_weight)
    level = F.max("level").over(everything)
    return leveled.select("source", "source_size", F.least("ceiling", level * F.col("weight")).alias("target"))


def _draw(seed: Column | int) -> Column:
    """A number in [0, 1) from ``seed`` and the hash ``key`` of a document."""
    return F.pmod(F.xxhash64(F.lit(seed) if isinstance(seed, int) else seed, "key"), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _nearest_seeds(sizes: DataFrame, targets: DataFrame, seeds: range) -> DataFrame:
    """``targets`` with the ``seed`` that brings the words of each source nearest to its target."""
    fraction = F.col("rate") - F.floor("rate")
    words = [F.sum(F.when(_draw(seed) < fraction, F.col("size")).otherwise(0)).alias(f"words_{seed}") for seed in seeds]
    drawn = _with_targets(sizes, targets).groupBy("of_source").agg(*words).withColumnRenamed("of_source", "drawn_source")
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = [F.struct(F.abs(F.col(f"words_{seed}") - wanted).alias("miss"), F.lit(seed).alias("seed")) for seed in seeds]
    return targets.join(drawn, F.col("of_source").eqNullSafe(F.col("drawn_source"))).select(
        *targets.columns, F.array_min(F.array(*misses))["seed"].alias("seed")
    )


def _with_targets(docs: DataFrame, targets: DataFrame) -> DataFrame:
    if targets.count() <= BROADCAST_SOURCES:
        # One short row per source; the texts then stay where they are read.
        targets = F.broadcast(targets)
    return docs.join(targets, F.col("source").eqNullSafe(F.col("of_source")))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    max_rate: float = MAX_RATE,
    seed: int = SEED,
) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` with ``size``, ``source_size``, ``target`` and ``copies``.

    A source's rate is its target over its size. Each document gets
    ``floor(rate)`` copies and one more with a probability of the rate's
    fraction, drawn from a hash of its id, text and a seed. Few or uneven
    documents can miss the target by far, so every source takes that of
    ``SEEDS_TRIED`` seeds from ``seed`` on whose words come nearest; reruns agree.
    Sizes are words between ASCII white space; NULL and empty texts have size 0.
    A source without words has target 0 and rate 0. Rows that repeat an id and
    text are drawn alike. NULL is a source of its own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")
    key = F.xxhash64("doc_id", "text").alias("key")
    sizes = docs.select("source", size, key).checkpoint()
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    targets = source_targets(sizes, weights, share, max_rate).withColumn("rate", rate)
    targets = targets.withColumnRenamed("source", "of_source").checkpoint()
    targets = _nearest_seeds(sizes, targets, range(seed, seed + SEEDS_TRIED)).checkpoint()
    more = _draw(F.col("seed")) < F.col("rate") - F.floor("rate")
    added = ("size", "source_size", "target", "copies")
    mixed = _with_targets(docs.select(whole_row(), "source", size, key), targets)
    return mixed.withColumn("copies", (F.floor("rate") + more.cast("int")).cast("int")).select(
        *row_columns(docs, *added), *added
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Each row of ``mixed`` as often as its ``copies`` say, numbered from 0 in ``copy``."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mixture takes of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
