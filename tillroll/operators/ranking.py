"""Exact value-based quantile scores without a single-partition window.

``percent_rank() OVER (ORDER BY x)`` needs every row in one partition.  The
same score only needs, for each row, the number of rows with a strictly
smaller value (``below``) and the row count ``n``:

    score = clamp(ceil(buckets * below / (n - 1)), 1, buckets), 1 when n = 1

``below`` is computed exactly and in parallel: rows are reduced to distinct
values with their multiplicity, the values are cut into ordered ranges at
approximate quantile boundaries (which only affect balance, never the
answer), a running count is taken inside each range, and the totals of
earlier ranges are added from a table with one row per range.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_count(spark) -> int:
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


def value_ranks(values: DataFrame, key: str, ranges: int | None = None) -> DataFrame:
    """Per distinct non-NULL ``key``: rows strictly below it and the total count.

    ``values`` holds one row per ranked item.  The result has columns
    ``key``, ``below`` and ``n`` (LONG), one row per distinct value; its size
    is the number of distinct values, never the number of rows.
    """
    counts = values.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_cnt"))
    ranges = ranges or _range_count(values.sparkSession)
    bounds = []
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        raw = counts.select(F.col(key).cast("double").alias("_v")).approxQuantile("_v", probs, 1.0 / (4 * ranges))
        bounds = sorted(set(b for b in raw if b is not None))
    if bounds:
        splits = [float("-inf"), *bounds, float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_range", handleInvalid="keep").transform(
            counts.withColumn("_v", F.col(key).cast("double"))
        )
    else:
        bucketed = counts.withColumn("_range", F.lit(0.0))
    # One row per range: its total and the total of all earlier ranges.
    per_range = bucketed.groupBy("_range").agg(F.sum("_cnt").alias("_range_total"))
    offsets = per_range.select(
        "_range",
        F.coalesce(
            F.sum("_range_total").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_range_total").over(Window.partitionBy(F.lit(1))).alias("n"),
    )
    within = bucketed.select(
        key,
        "_range",
        F.coalesce(
            F.sum("_cnt").over(
                Window.partitionBy("_range").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_inside"),
    )
    # ``offsets`` has one row per range (bounded by ``ranges``), so it is broadcast.
    return within.join(F.broadcast(offsets), "_range").select(
        key,
        (F.col("_offset") + F.col("_inside")).cast("long").alias("below"),
        F.col("n").cast("long").alias("n"),
    )


def score_from_rank(below: Column, n: Column, buckets: int = 5) -> Column:
    """``ceil(buckets * below / (n - 1))`` clamped to 1..buckets, in integer arithmetic."""
    raw = F.floor((F.lit(buckets) * below + n - F.lit(2)) / (n - F.lit(1)))
    clamped = F.least(F.greatest(raw, F.lit(1)), F.lit(buckets))
    return F.when(n <= 1, F.lit(1)).otherwise(clamped).cast("int")


def quantile_scores(
    df: DataFrame,
    column: str,
    score_col: str,
    descending: bool = False,
    buckets: int = 5,
) -> DataFrame:
    """Add ``score_col``: the value-based quantile score of ``column``.

    Ties always share a score, so score groups can be uneven or empty; this
    is not an equal-count split.  With ``descending`` the largest value ranks
    first (``below`` counts strictly larger values).  NULL values get a NULL
    score.  The per-value score table is joined back on the value; AQE
    broadcasts it when it is small (few distinct values) and splits a hot
    value's partition otherwise.
    """
    key = "_rank_key"
    keyed = df.withColumn(key, -F.col(column) if descending else F.col(column))
    ranks = value_ranks(keyed.select(key), key)
    scores = ranks.select(key, score_from_rank(F.col("below"), F.col("n"), buckets).alias(score_col))
    return keyed.join(scores, key, "left").drop(key)


def quantile_scores_within(
    df: DataFrame, by: str, column: str, score_col: str, descending: bool = False, buckets: int = 5
) -> DataFrame:
    """``quantile_scores`` of ``column`` inside each group of ``by``.

    For few groups with many rows each, such as one snapshot per quarter: all
    groups are ranked in the same stages.  Each group's values are cut into
    ranges at its own approximate quantiles, which only affect balance.
    """
    key, ranges = "_rank_key", _range_count(df.sparkSession)
    keyed = df.withColumn(key, -F.col(column) if descending else F.col(column))
    counts = keyed.where(F.col(key).isNotNull()).groupBy(by, key).agg(F.count(F.lit(1)).alias("_cnt"))
    probs = [i / ranges for i in range(1, ranges)] or [0.5]
    bounds = counts.groupBy(by).agg(F.percentile_approx(key, probs, 4 * ranges).alias("_bounds"))
    ranged = counts.join(bounds, by).withColumn("_range", F.size(F.filter("_bounds", lambda b: b < F.col(key))))
    earlier = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(by, "_range").agg(F.sum("_cnt").alias("_total")).select(
        by,
        "_range",
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_total").over(Window.partitionBy(by)).alias("_n"),
    )
    smaller = Window.partitionBy(by, "_range").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.select(by, "_range", key, F.coalesce(F.sum("_cnt").over(smaller), F.lit(0)).alias("_inside"))
    below = F.col("_offset") + F.col("_inside")
    scores = inside.join(offsets, [by, "_range"]).select(by, key, score_from_rank(below, F.col("_n"), buckets).alias(score_col))
    return keyed.join(scores, [by, key], "left").drop(key)
