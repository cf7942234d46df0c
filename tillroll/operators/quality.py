"""Data checks on the fact table and marts.

Each check returns the offending rows or values; an empty result passes.
``quality_report`` runs all thirteen checks of a build as one table, each
check a single aggregate over its dataset (no rows reach the Spark driver
beyond the thirteen counts).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .customers import SEGMENTS

SCORE_VALUES = (1, 2, 3, 4, 5)
MAX_RECOMMENDATIONS = 5


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Values of ``column`` outside ``values`` (NULL passes), as text with their counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def check_rfm_accepted_values(rfm: DataFrame) -> DataFrame:
    """r_score and f_score outside 1..5 and unknown segment names."""
    return (
        check_accepted_values(rfm, "r_score", SCORE_VALUES)
        .unionByName(check_accepted_values(rfm, "f_score", SCORE_VALUES))
        .unionByName(check_accepted_values(rfm, "segment", SEGMENTS))
    )


def check_positive_lift(affinity: DataFrame) -> DataFrame:
    """Affinity pairs whose lift is not above 1 (NULL is not reported)."""
    return affinity.where(F.col("lift") <= 1)


def check_cohort_month0(retention: DataFrame) -> DataFrame:
    """Month-0 cohort rows whose retention is not exactly 100 (NULL counts as different)."""
    return retention.where((F.col("months_since") == 0) & ~F.coalesce(F.col("retention_rate_pct") == 100, F.lit(False)))


def check_range(df: DataFrame, column: str, low: float = 0, high: float = 100) -> DataFrame:
    """Rows outside the inclusive range; NULL is not reported."""
    return df.where((F.col(column) < low) | (F.col(column) > high))


def check_max_group_size(df: DataFrame, key: str, limit: int = MAX_RECOMMENDATIONS, count_name: str = "recommendations") -> DataFrame:
    """Keys with more than ``limit`` rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias(count_name)).where(F.col(count_name) > limit)


# The thirteen checks of a build: (dataset, check name, check).  Each check
# maps the dataset's DataFrame to a single failure-count column.
def _failures(df: DataFrame, expr) -> DataFrame:
    return df.agg(expr.cast("long").alias("failures"))


def quality_checks(marts: dict[str, DataFrame]) -> list[tuple[str, str, DataFrame]]:
    """The thirteen checks as (dataset, check_name, one-row failures DataFrame)."""
    lines = marts["clean_order_lines"]
    rfm = marts["rfm_segments"]
    recs = marts["recommendations"]
    affinity = marts["product_affinity"]
    retention = marts["cohort_retention"]

    def not_null(name, df, column):
        return (name, f"not_null_{column}", _failures(df, F.count_if(F.col(column).isNull())))

    def accepted(column, values):
        bad = F.col(column).isNotNull() & ~F.col(column).isin(list(values))
        return ("rfm_segments", f"accepted_values_{column}", _failures(rfm, F.count_if(bad)))

    unique_failures = check_unique(rfm, "customer_id").agg(F.count(F.lit(1)).cast("long").alias("failures"))
    max_recs = check_max_group_size(recs, "product").agg(F.count(F.lit(1)).cast("long").alias("failures"))
    return [
        not_null("clean_order_lines", lines, "customer_id"),
        not_null("clean_order_lines", lines, "line_revenue"),
        not_null("rfm_segments", rfm, "customer_id"),
        ("rfm_segments", "unique_customer_id", unique_failures),
        accepted("r_score", SCORE_VALUES),
        accepted("f_score", SCORE_VALUES),
        accepted("segment", SEGMENTS),
        not_null("recommendations", recs, "product"),
        not_null("product_affinity", affinity, "lift"),
        ("product_affinity", "lift_gt_1", _failures(affinity, F.count_if(F.col("lift") <= 1))),
        ("cohort_retention", "month0_full", check_cohort_month0(retention).agg(F.count(F.lit(1)).cast("long").alias("failures"))),
        (
            "cohort_retention",
            "retention_in_range",
            _failures(retention, F.count_if((F.col("retention_rate_pct") < 0) | (F.col("retention_rate_pct") > 100))),
        ),
        ("recommendations", "max_5_recommendations", max_recs),
    ]


def quality_report(marts: dict[str, DataFrame]) -> DataFrame:
    """All thirteen checks as (dataset, check_name, failures, passed)."""
    parts = [
        df.select(F.lit(dataset).alias("dataset"), F.lit(name).alias("check_name"), "failures")
        for dataset, name, df in quality_checks(marts)
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select("dataset", "check_name", "failures", (F.col("failures") == 0).alias("passed"))
