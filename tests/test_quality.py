"""Each data check passes on built marts and fails on damaged input."""

from __future__ import annotations

import datetime as dt

from tillroll.operators import quality


def test_checks_fail_on_damaged_rows(spark):
    # Made-up damaged rows for the checks.
    rfm = spark.createDataFrame(
        [(1, 6, 1, "Champions"), (1, 2, 0, "Nobody"), (None, None, 3, "Loyal Customers")],
        "customer_id bigint, r_score int, f_score int, segment string",
    )
    assert quality.check_unique(rfm, "customer_id").collect()[0]["occurrences"] == 2
    bad = {(r["column_name"], r["value"]): r["rows"] for r in quality.check_rfm_accepted_values(rfm).collect()}
    assert bad == {("r_score", "6"): 1, ("f_score", "0"): 1, ("segment", "Nobody"): 1}
    retention = spark.createDataFrame(
        [(dt.date(2023, 1, 1), 10, 0, 9, 90.0), (dt.date(2023, 1, 1), 10, 1, 11, 110.0), (dt.date(2023, 2, 1), 5, 0, 5, None)],
        "cohort_month date, cohort_customers bigint, months_since bigint, active_customers bigint, retention_rate_pct double",
    )
    assert quality.check_cohort_month0(retention).count() == 2
    assert quality.check_range(retention, "retention_rate_pct").count() == 1
    recs = spark.createDataFrame([("a", i) for i in range(6)] + [("b", 1)], "product string, rec_rank int")
    assert [r["product"] for r in quality.check_max_group_size(recs, "product").collect()] == ["a"]


def test_each_check_of_the_report_can_fail(spark):
    # Made-up marts: one row without fault each, then the same with a damaged row for every check.
    month = dt.date(2023, 1, 1)
    schemas = {
        "clean_order_lines": "customer_id bigint, line_revenue double",
        "rfm_segments": "customer_id bigint, r_score int, f_score int, segment string",
        "recommendations": "product string, rec_rank int",
        "product_affinity": "lift double",
        "cohort_retention": "cohort_month date, cohort_customers bigint, months_since bigint, active_customers bigint, retention_rate_pct double",
    }
    good = {
        "clean_order_lines": [(1, 1.0)],
        "rfm_segments": [(1, 5, 5, "Champions")],
        "recommendations": [("a", 1)],
        "product_affinity": [(1.5,)],
        "cohort_retention": [(month, 2, 0, 2, 100.0)],
    }
    damage = {
        "clean_order_lines": [(None, None)],
        "rfm_segments": [(1, 9, 0, "Nobody"), (None, 1, 1, "Champions")],
        "recommendations": [("b", i) for i in range(6)] + [(None, 1)],
        "product_affinity": [(1.0,), (None,)],
        "cohort_retention": [(dt.date(2023, 2, 1), 2, 0, 1, 50.0), (month, 2, 1, 3, 150.0)],
    }
    tables = lambda rows: {name: spark.createDataFrame(rows[name], schema) for name, schema in schemas.items()}
    passed = quality.quality_report(tables(good)).collect()
    assert len(passed) == 13 and all(r["passed"] for r in passed)
    failed = quality.quality_report(tables({name: good[name] + damage[name] for name in good})).collect()
    assert [(r["dataset"], r["check_name"]) for r in failed if r["passed"]] == []
