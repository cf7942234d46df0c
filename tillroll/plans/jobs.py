"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads the Parquet tables it needs from ``base_dir`` and returns the
result as a lazy DataFrame; the caller decides whether to show, count or
write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, baskets, customers, experiments, families, pricing, quality, revenue, sequences, staging, uplift, visits
from ..sources.tables import raw_lines, read_table, stored


def staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_transactions(raw_lines(spark, base_dir))


def clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.clean_order_lines(staged(spark, base_dir))


def run_staged_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged(spark, base_dir)


def run_exclusion_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.exclusion_audit(staged(spark, base_dir))


def run_customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.customer_cohorts(clean_lines(spark, base_dir))


def run_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.order_totals(clean_lines(spark, base_dir))


def run_revenue_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_kpis(clean_lines(spark, base_dir))


def run_net_revenue_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.net_revenue_kpis(staged(spark, base_dir))


def run_headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.headline_kpis(clean_lines(spark, base_dir))


def run_headline_kpis_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.headline_kpis(clean_lines(spark, base_dir), by=["country"])


def run_rfm_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.rfm_metrics(clean_lines(spark, base_dir))


def rfm_segment_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM segments over stored RFM metrics (each score scans the metrics)."""
    return customers.rfm_segments(stored(revenue.rfm_metrics(clean_lines(spark, base_dir))))


def run_monetary_quintile_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.monetary_quintile_scores(stored(revenue.rfm_metrics(clean_lines(spark, base_dir))))


def run_rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm_segment_table(spark, base_dir)


def run_segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.segment_summary(rfm_segment_table(spark, base_dir))


def run_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.cohort_retention(clean_lines(spark, base_dir))


# Pairs must share at least this many baskets to form an affinity rule.
MIN_PAIR_BASKETS = 25


def run_item_support(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.item_support(clean_lines(spark, base_dir))


def run_product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.product_catalog(clean_lines(spark, base_dir))


def basket_item_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored per-(invoice, product) table; the product marts read it several times."""
    return stored(baskets.basket_items(clean_lines(spark, base_dir)))


def run_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.pairs_from_items(basket_item_table(spark, base_dir), MIN_PAIR_BASKETS)


def affinity_table(spark: SparkSession, base_dir: str, items: DataFrame | None = None) -> DataFrame:
    items = items if items is not None else basket_item_table(spark, base_dir)
    return baskets.affinity_from_items(items, MIN_PAIR_BASKETS)


def run_product_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return affinity_table(spark, base_dir)


def run_product_group_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    catalog = read_table(spark, base_dir, "stock_catalog").select("stock_code", "product_group")
    return baskets.product_group_affinity(clean_lines(spark, base_dir), catalog, MIN_PAIR_BASKETS)


def run_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.recommendations(affinity_table(spark, base_dir))


def run_missed_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    items = basket_item_table(spark, base_dir)
    return baskets.missed_baskets(items, stored(affinity_table(spark, base_dir, items)))


def opportunity_table(spark: SparkSession, base_dir: str) -> DataFrame:
    items = basket_item_table(spark, base_dir)
    stats = stored(baskets.product_stats(items))
    affinity = stored(baskets.affinity_from_items(items, MIN_PAIR_BASKETS, stats=stats))
    return baskets.crosssell_opportunity(None, affinity, stats=stats)


def run_crosssell_opportunity(spark: SparkSession, base_dir: str) -> DataFrame:
    return opportunity_table(spark, base_dir)


def run_top_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.top_affinity(affinity_table(spark, base_dir))


def run_top_crosssell(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.top_crosssell(opportunity_table(spark, base_dir))


def run_crosssell_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    rates = read_table(spark, base_dir, "capture_rates")
    return baskets.crosssell_capture(opportunity_table(spark, base_dir), rates)


# Re-splits of real units used to calibrate the attach-rate test.
CALIBRATION_SPLITS = 2000


def units(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ab_units")


def run_proportion_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.proportion_test(units(spark, base_dir), "attached")


def run_guardrail_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.guardrail_test(units(spark, base_dir), "returned")


def run_welch_log_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.welch_log_test(units(spark, base_dir), "order_value")


def run_experiment_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.experiment_readout(units(spark, base_dir))


def run_experiment_decision_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.experiment_decision_by_segment(units(spark, base_dir))


def run_cuped_adjust(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.cuped_adjust(units(spark, base_dir))


def run_aa_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.aa_calibration(units(spark, base_dir), splits=CALIBRATION_SPLITS)


def run_power_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.power_calibration(units(spark, base_dir), splits=CALIBRATION_SPLITS, rel_lift=0.20)


def run_sample_size_proportion(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.sample_size_proportion(units(spark, base_dir))


def run_sample_size_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.sample_size_mean(units(spark, base_dir))


def run_assign_arms(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.assign_arms(units(spark, base_dir))


def run_aov_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.aov_baseline(clean_lines(spark, base_dir))


def run_aov_baseline_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.aov_baseline(clean_lines(spark, base_dir), by=["country"])


def run_attach_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.attach_baseline(affinity_table(spark, base_dir))


def run_return_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.return_rate(staged(spark, base_dir))


def run_return_rate_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.return_rate(staged(spark, base_dir), by=["country"])


def plan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.experiment_plan(clean_lines(spark, base_dir), staged(spark, base_dir), affinity_table(spark, base_dir))


def run_experiment_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_table(spark, base_dir)


def run_experiment_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.experiment_duration(clean_lines(spark, base_dir), stored(plan_table(spark, base_dir)))


def sold_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored columns of the clean lines that the attach rates need, so the raw text is parsed once."""
    columns = ["invoice_no", "stock_code", "description", "unit_price", "customer_id", "invoice_ts", "invoice_month"]
    return stored(clean_lines(spark, base_dir).select(*columns))


def run_attach_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = sold_products(spark, base_dir)
    items = stored(baskets.basket_items(lines))
    recs = stored(baskets.recommendations(baskets.affinity_from_items(items, MIN_PAIR_BASKETS)))
    return experiments.attach_outcomes(lines, recs)


# Recommendations are fitted on sales before this date and tested on sales from it.
BACKTEST_SPLIT = "2024-01-01"


def _backtest_split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recommendations fitted on lines before the split date; the lines from it on."""
    from pyspark.sql import functions as F

    split = F.lit(BACKTEST_SPLIT).cast("timestamp_ntz")
    fit = lines.where(F.col("invoice_ts") < split)
    test = lines.where(F.col("invoice_ts") >= split)
    items = stored(baskets.basket_items(fit))
    recs = stored(baskets.recommendations(baskets.affinity_from_items(items, MIN_PAIR_BASKETS)))
    return recs, test


def run_attach_rate_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    recs, test = _backtest_split(sold_products(spark, base_dir))
    return experiments.attach_rate_by_month(test, recs)


def run_attach_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = sold_products(spark, base_dir)
    recs, test = _backtest_split(lines)
    return experiments.attach_rate_by_segment(lines, test, recs)


def run_check_line_customer_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_not_null(clean_lines(spark, base_dir), "customer_id")


def run_check_rfm_customer_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_unique(rfm_segment_table(spark, base_dir), "customer_id")


def run_check_rfm_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_rfm_accepted_values(rfm_segment_table(spark, base_dir))


def run_check_affinity_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_positive_lift(affinity_table(spark, base_dir))


def run_check_cohort_month0(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_cohort_month0(customers.cohort_retention(clean_lines(spark, base_dir)))


def run_check_retention_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_range(customers.cohort_retention(clean_lines(spark, base_dir)), "retention_rate_pct", 0, 100)


def run_check_max_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_max_group_size(baskets.recommendations(affinity_table(spark, base_dir)), "product", 5)


def run_approx_revenue_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_revenue_kpis(clean_lines(spark, base_dir))


def run_approx_item_support(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_item_support(clean_lines(spark, base_dir))


def run_approx_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_cohort_retention(clean_lines(spark, base_dir))


def run_approx_rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_rfm_segments(stored(revenue.rfm_metrics(clean_lines(spark, base_dir))))


def run_approx_attach_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_attach_baseline(affinity_table(spark, base_dir))


def run_sequential_experiment_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.sequential_monitor(units(spark, base_dir))


def run_segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.segment_migration(stored(customers.quarter_snapshots(clean_lines(spark, base_dir))))


def run_net_order_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    links = read_table(spark, base_dir, "credit_links")
    return revenue.net_order_revenue(clean_lines(spark, base_dir), staged(spark, base_dir), links)


def run_experiment_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.experiment_validity(units(spark, base_dir))


def run_customer_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = stored(baskets.recommendations(affinity_table(spark, base_dir)))
    return baskets.customer_recommendations(clean_lines(spark, base_dir), recs)


def run_product_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.product_bundles(basket_item_table(spark, base_dir))


def run_price_in_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.price_in_effect(clean_lines(spark, base_dir))


def run_price_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.price_elasticity(clean_lines(spark, base_dir))


def run_next_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.next_purchases(clean_lines(spark, base_dir))


def run_repurchase_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.repurchase_timing(clean_lines(spark, base_dir))


def run_revenue_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_bridge(clean_lines(spark, base_dir))


def run_product_families(spark: SparkSession, base_dir: str) -> DataFrame:
    return families.product_families(stored(affinity_table(spark, base_dir)))


def run_experiment_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    return uplift.customers_to_treat(uplift.exposed_customers(units(spark, base_dir), clean_lines(spark, base_dir)))
