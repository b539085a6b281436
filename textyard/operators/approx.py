"""Approximate statistics in bounded memory, for corpora too large for exact answers.

All three use mergeable sketches that Spark evaluates inside its aggregation
framework: each task builds a fixed-size sketch, the sketches are shuffled
(not the data) and merged.

* distinct counts: a HyperLogLog sketch (``hll_sketch_agg``), which stays a
  short list while a group has few distinct values, so many small groups
  (files) cost little memory; its binary sketches can also be stored and
  merged later;
* frequent items: a frequent-items sketch (``approx_top_k``);
* quantiles: the Greenwald-Khanna summary behind ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of the distinct-count sketch size: 2^14 buckets give a relative
# standard error near 0.8%, so 5% is about six standard errors.
DISTINCT_LG_K = 14

# Items tracked by the frequent-items sketch. Its count error is at most
# about 3.5 / (0.75 * map size) of all items, below 0.05% at this size.
TOP_ITEMS_TRACKED = 10000

# Accuracy of percentile_approx: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(
    df: DataFrame, col: str, by: Sequence[str] = (), out: str = "n_distinct", lg_k: int = DISTINCT_LG_K
) -> DataFrame:
    """``(by..., out)``: estimated number of distinct values of ``col``; 0 for none.

    The sketch ignores empty strings, so an empty value is counted exactly
    alongside it.
    """
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0))
    has_empty = F.coalesce(F.max((F.col(col) == "").cast("int")), F.lit(0))
    return df.groupBy(*by).agg((estimate + has_empty).cast("long").alias(out))


def approx_top(df: DataFrame, col: str, k: int, items_tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """``(col, n)``: up to ``k`` most frequent values with estimated counts."""
    sketch = F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(items_tracked)})").alias("top")
    return (
        df.agg(sketch)
        .select(F.explode("top").alias("t"))
        .select(F.col("t.item").alias(col), F.col("t.count").cast("long").alias("n"))
    )


def approx_quantiles(
    df: DataFrame, col: str, qs: Sequence[float], out: str, accuracy: int = QUANTILE_ACCURACY, cast: str | None = None
) -> DataFrame:
    """``(q, out)``: one row per quantile ``q`` of ``col``; no rows when there are no values."""
    probs = F.array(*[F.lit(float(q)) for q in qs])
    est = df.agg(F.percentile_approx(col, probs, accuracy).alias("v"))
    rows = est.where(F.col("v").isNotNull()).select(
        F.arrays_zip(probs.alias("q"), F.col("v").alias("x")).alias("z")
    )
    value = F.col("p.x").cast(cast) if cast else F.col("p.x")
    return rows.select(F.explode("z").alias("p")).select(F.col("p.q").alias("q"), value.alias(out))
