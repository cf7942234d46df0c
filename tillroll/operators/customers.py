"""Customer marts: RFM scores and segments, segment summary, cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import MONEY_SCALE, money_units, round_half_away, safe_div, sum_units
from .ranking import quantile_scores, quantile_scores_within

# RFM segment names, in the order their rules are tried (see ``segment_of``).
SEGMENTS = (
    "Champions",
    "Loyal Customers",
    "New / Promising",
    "At Risk (high value)",
    "Cannot Lose Them",
    "Hibernating / Lost",
    "Needs Attention",
)


def segment_of(r: F.Column, f: F.Column, m: F.Column) -> F.Column:
    """Name the RFM segment of three 1..5 scores; the first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal Customers")
        .when((r >= 4) & (f <= 2), "New / Promising")
        .when((r <= 2) & (f >= 4), "At Risk (high value)")
        .when((r <= 2) & (f <= 2) & (m >= 4), "Cannot Lose Them")
        .when((r <= 2) & (f <= 2), "Hibernating / Lost")
        .otherwise("Needs Attention")
    )


def monetary_quintile_scores(rfm: DataFrame) -> DataFrame:
    """Value-based quintile of each customer's monetary value (ties share)."""
    return quantile_scores(rfm.select("customer_id", "monetary"), "monetary", "m_score")


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Score recency (descending), frequency and monetary; add total and segment.

    ``rfm`` is the output of ``rfm_metrics``.  It is scanned once per score,
    so callers should pass a stored (checkpointed) table.
    ``At Risk (high value)`` ignores the monetary score by design.
    """
    scored = quantile_scores(rfm, "recency_days", "r_score", descending=True)
    scored = quantile_scores(scored, "frequency", "f_score")
    scored = quantile_scores(scored, "monetary", "m_score")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        (r + f + m).cast("int").alias("rfm_total"),
        segment_of(r, f, m).alias("segment"),
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, revenue, share of revenue and mean recency/frequency per segment.

    The grand total is taken over the grouped result, which has at most
    seven rows.
    """
    grouped = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        sum_units(money_units(F.col("monetary"))).alias("revenue"),
        F.avg("recency_days").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
    )
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    return grouped.select(
        "segment",
        F.col("customers").cast("long").alias("customers"),
        round_half_away(F.col("revenue"), 2).alias("total_revenue"),
        round_half_away(safe_div(F.lit(100.0) * F.col("revenue"), total), 1).alias("pct_of_revenue"),
        round_half_away(F.col("avg_recency"), 1).alias("avg_recency_days"),
        round_half_away(F.col("avg_frequency"), 1).alias("avg_frequency"),
    )


def customer_months(lines: DataFrame) -> DataFrame:
    """Distinct (customer, month) activity of known customers.

    A customer has at most one row per month, so per-customer work on this
    table stays small even for a customer holding a large share of lines.
    """
    return lines.where(F.col("customer_id").isNotNull()).select("customer_id", "invoice_month").distinct()


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each monthly acquisition cohort active in each later month.

    Lines are reduced to distinct customer-months first; the cohort month is
    a window minimum per customer over those (at most one row per month per
    customer, so a heavy customer cannot skew it).  Cohort size is the
    month-0 count, since every customer is active in its cohort month.
    Inactive months have no row; a curve may rise again.
    """
    return retention_from_customer_months(customer_months(lines))


def retention_from_customer_months(cm: DataFrame) -> DataFrame:
    """Cohort retention from distinct (customer_id, invoice_month) rows."""
    with_cohort = cm.select(
        "customer_id",
        "invoice_month",
        F.min("invoice_month").over(Window.partitionBy("customer_id")).alias("cohort_month"),
    )
    active = with_cohort.groupBy(
        "cohort_month",
        F.months_between("invoice_month", "cohort_month").cast("long").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.select(
        "cohort_month",
        size.cast("long").alias("cohort_customers"),
        "months_since",
        F.col("active_customers").cast("long").alias("active_customers"),
    ).select(
        "cohort_month",
        "cohort_customers",
        "months_since",
        "active_customers",
        round_half_away(safe_div(F.lit(100.0) * F.col("active_customers"), F.col("cohort_customers")), 1).alias(
            "retention_rate_pct"
        ),
    )


def quarter_snapshots(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of each customer at the end of each quarter.

    A snapshot sees only the lines up to its quarter's end.  Every quarter with
    a sale has one, holding all customers seen so far.  ``quarter_units`` is
    what the customer spent in that quarter alone.

    Lines shrink to one row per customer and active quarter first; running
    values over those few rows give all snapshots at once.
    """
    known = lines.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
    orders = known.groupBy("customer_id", "invoice_no", F.to_date(F.date_trunc("quarter", F.to_date("invoice_ts"))).alias("active")).agg(
        F.max("invoice_ts").alias("last_ts"), F.sum(money_units(F.col("line_revenue"))).alias("units")
    )
    # An invoice counts once, in the first quarter that it has lines in.
    first = F.min("active").over(Window.partitionBy("customer_id", "invoice_no"))
    active = orders.withColumn("is_first", F.col("active") == first).groupBy("customer_id", "active").agg(
        F.max("last_ts").alias("last_ts"), F.sum("units").alias("units"), F.count_if("is_first").alias("orders")
    )
    in_time = Window.partitionBy("customer_id").orderBy("active")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = active.select(
        "customer_id",
        "active",
        F.lead("active").over(in_time).alias("next_active"),
        F.max("last_ts").over(so_far).alias("last_ts"),
        F.sum("orders").over(so_far).alias("frequency"),
        F.sum("units").over(so_far).alias("total_units"),
        F.col("units").alias("quarter_units"),
    )
    # One row with the list of quarters, which grows with the calendar only.
    quarters = known.agg(F.collect_set(F.to_date(F.date_trunc("quarter", F.to_date("invoice_ts")))).alias("quarters"))
    lasts = lambda q: (q >= F.col("active")) & (F.col("next_active").isNull() | (q < F.col("next_active")))
    snapshots = running.crossJoin(F.broadcast(quarters)).withColumn("quarter", F.explode(F.filter("quarters", lasts)))
    return snapshots.select(
        "quarter",
        "customer_id",
        F.datediff(F.add_months("quarter", 3), F.to_date("last_ts")).cast("long").alias("recency_days"),
        "frequency",
        round_half_away(F.col("total_units") / F.lit(float(MONEY_SCALE)), 2).alias("monetary"),
        F.when(F.col("quarter") == F.col("active"), F.col("quarter_units")).otherwise(F.lit(0)).alias("quarter_units"),
    )


def segment_migration(snapshots: DataFrame) -> DataFrame:
    """Customers by the segment they left and the one they reached, per quarter.

    ``snapshots`` is the output of ``quarter_snapshots``, read once per score, so
    callers pass a stored table.  Those who stay in a segment are counted too; a
    customer's first snapshot comes from ``First purchase``.
    """
    scored = quantile_scores_within(snapshots, "quarter", "recency_days", "r_score", descending=True)
    scored = quantile_scores_within(scored, "quarter", "frequency", "f_score")
    scored = quantile_scores_within(scored, "quarter", "monetary", "m_score")
    named = scored.withColumn("to_segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))
    before = F.lag("to_segment").over(Window.partitionBy("customer_id").orderBy("quarter"))
    moves = named.withColumn("from_segment", F.coalesce(before, F.lit("First purchase")))
    return moves.groupBy("quarter", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"), round_half_away(sum_units(F.col("quarter_units")), 2).alias("quarter_revenue")
    )
