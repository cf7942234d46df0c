"""Approximate variants of the marts for very large histories.

Distinct counts use mergeable HyperLogLog sketches (Apache DataSketches,
``hll_sketch_agg``): partial sketches are built map-side and merged, so no
shuffle carries distinct keys.  With ``lg_k = 14`` the relative standard
error is about 0.8%, and small sets (a few hundred values) are counted
exactly, because the sketch keeps exact coupons until it fills.  Ranks use
approximate quantiles, so no window over all customers is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import money_units, round_half_away, safe_div, sum_units
from .customers import segment_of
from .revenue import customer_cohorts, with_cohort_month

HLL_LG_K = 14
QUANTILE_ERROR = 0.001


def approx_distinct(c: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``c`` (LONG)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("long")


def _customer_months(lines: DataFrame) -> DataFrame:
    """One row per known customer and month with a sale, with the customer's cohort month."""
    known = lines.where(F.col("customer_id").isNotNull())
    return with_cohort_month(known.select("customer_id", "invoice_month").distinct())


def approx_revenue_kpis(lines: DataFrame) -> DataFrame:
    """Monthly KPIs with exact revenue and sketched distinct counts.

    Lines are aggregated per month directly (no per-order shuffle): revenue
    is an exact fixed-point sum, orders and active customers are sketches.
    New and returning customers come from the far smaller customer-months.
    """
    monthly = lines.where(F.col("customer_id").isNotNull()).groupBy("invoice_month").agg(
        sum_units(money_units(F.col("line_revenue"))).alias("revenue_exact"),
        approx_distinct(F.col("invoice_no")).alias("orders"),
        approx_distinct(F.col("customer_id")).alias("active_customers"),
    )
    is_new = F.col("invoice_month") == F.col("cohort_month")
    customers = _customer_months(lines).groupBy("invoice_month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
    )
    return monthly.join(customers, "invoice_month").select(
        "invoice_month",
        round_half_away(F.col("revenue_exact"), 2).alias("revenue"),
        "orders",
        "active_customers",
        round_half_away(safe_div(F.col("revenue_exact"), F.col("orders")), 2).alias("avg_order_value"),
        "new_customers",
        "returning_customers",
    )


def approx_item_support(lines: DataFrame) -> DataFrame:
    """Sketched baskets per product and total baskets; every product of the lines has a row."""
    per_item = lines.groupBy("stock_code").agg(approx_distinct(F.col("invoice_no")).alias("n_baskets"))
    total = lines.agg(approx_distinct(F.col("invoice_no")).alias("total_baskets"))
    return per_item.crossJoin(F.broadcast(total)).select("stock_code", "n_baskets", "total_baskets")


def approx_cohort_retention(lines: DataFrame) -> DataFrame:
    """Cohort retention with exact cohort sizes and sketched active customers.

    Month 0 is the whole cohort by definition, so it is exact; other months
    are sketched and the rate is capped at 100.
    """
    tagged = _customer_months(lines)
    sizes = customer_cohorts(lines.where(F.col("customer_id").isNotNull())).groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("long").alias("cohort_customers")
    )
    active = tagged.groupBy(
        "cohort_month",
        F.months_between("invoice_month", "cohort_month").cast("long").alias("months_since"),
    ).agg(approx_distinct(F.col("customer_id")).alias("estimate"))
    joined = active.join(sizes, "cohort_month")
    est = F.when(F.col("months_since") == 0, F.col("cohort_customers")).otherwise(
        F.least(F.col("estimate"), F.col("cohort_customers"))
    )
    return joined.select(
        "cohort_month",
        "cohort_customers",
        "months_since",
        est.alias("active_customers"),
    ).select(
        "cohort_month",
        "cohort_customers",
        "months_since",
        "active_customers",
        F.least(
            round_half_away(safe_div(F.lit(100.0) * F.col("active_customers"), F.col("cohort_customers")), 1),
            F.lit(100.0),
        ).alias("retention_rate_pct"),
    )


def approx_score_cutpoints(rfm: DataFrame, columns: dict[str, bool], buckets: int = 5, error: float = QUANTILE_ERROR) -> dict[str, list[float]]:
    """Approximate threshold values per column (descending columns negated).

    A score is ``1 + #{k : below > k (n - 1) / buckets}``, and
    ``below(v) > t`` holds exactly when ``v`` exceeds the order statistic at
    0-based position ``floor(t)``.  So ``buckets - 1`` order statistics per
    column decide every score; they are estimated in one pass over the table.
    """
    n = rfm.count()
    if n == 0:
        return {c: [] for c in columns}
    keyed = rfm.select(*[(-F.col(c) if desc else F.col(c)).cast("double").alias(c) for c, desc in columns.items()])
    probs = [min(1.0, (((k * (n - 1)) // buckets) + 0.5) / n) for k in range(1, buckets)]
    cuts = keyed.approxQuantile(list(columns), probs, error)
    return dict(zip(columns, cuts))


def score_by_cutpoints(value: Column, cuts: list[float]) -> Column:
    """1 + the number of threshold values strictly below ``value`` (1..len(cuts)+1)."""
    score = F.lit(1)
    for cut in cuts:
        score = score + F.when(value > F.lit(cut), 1).otherwise(0)
    return score.cast("int")


def approx_rfm_segments(rfm: DataFrame) -> DataFrame:
    """RFM segments with scores from approximate quintile thresholds.

    Equal values share a score and a larger value never gets a smaller
    score; each score equals the exact formula with a rank within the
    quantile error of the true one.
    """
    columns = {"recency_days": True, "frequency": False, "monetary": False}
    cuts = approx_score_cutpoints(rfm, columns)
    r = score_by_cutpoints(-F.col("recency_days").cast("double"), cuts["recency_days"])
    f = score_by_cutpoints(F.col("frequency").cast("double"), cuts["frequency"])
    m = score_by_cutpoints(F.col("monetary").cast("double"), cuts["monetary"])
    scored = rfm.select("customer_id", "recency_days", "frequency", "monetary", r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    rr, ff, mm = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select("*", (rr + ff + mm).cast("int").alias("rfm_total"), segment_of(rr, ff, mm).alias("segment"))


def approx_attach_baseline(affinity: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact pair count and an approximate median confidence (rank error at most 1/accuracy)."""
    return affinity.agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.percentile_approx("confidence", 0.5, accuracy).alias("attach_rate"),
    )
