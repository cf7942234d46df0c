"""Approximate marts stay within their stated error of the exact ones."""

from __future__ import annotations

import math

from tillroll.operators import approx, customers, revenue
from tillroll.plans import jobs
from tillroll.sources.tables import stored


def exact_below(values, v, descending=False):
    return sum(1 for w in values if (w > v if descending else w < v))


def score(b, n):
    return 1 if n == 1 else min(5, max(1, math.ceil(5 * b / (n - 1))))


def test_approx_rfm_scores_within_rank_error(spark, sf_mid):
    rfm = stored(revenue.rfm_metrics(jobs.clean_lines(spark, sf_mid)))
    rows = approx.approx_rfm_segments(rfm).collect()
    n = len(rows)
    tol = 0.01 * n
    for col, sc, desc in (("recency_days", "r_score", True), ("frequency", "f_score", False), ("monetary", "m_score", False)):
        values = [r[col] for r in rows]
        for r in rows:
            b = exact_below(values, r[col], desc)
            lo, hi = score(max(0, b - tol), n), score(min(n - 1, b + tol), n)
            assert lo <= r[sc] <= hi, (col, r[col], r[sc], lo, hi)
    # Rules follow exactly from the scores.
    by_id = {r["customer_id"]: r for r in rows}
    assert all(r["rfm_total"] == r["r_score"] + r["f_score"] + r["m_score"] for r in by_id.values())


def test_approx_counts_within_five_percent(spark, sf_mid):
    lines = jobs.clean_lines(spark, sf_mid)
    exact = {r["invoice_month"]: r for r in revenue.revenue_kpis(lines).collect()}
    for r in approx.approx_revenue_kpis(lines).collect():
        e = exact[r["invoice_month"]]
        assert r["revenue"] == e["revenue"]
        for c in ("orders", "active_customers", "new_customers", "returning_customers"):
            if e[c] < 100:
                assert r[c] == e[c]
            else:
                assert abs(r[c] - e[c]) <= 0.05 * e[c]
    exact_ret = {(r["cohort_month"], r["months_since"]): r for r in customers.cohort_retention(lines).collect()}
    got = approx.approx_cohort_retention(lines).collect()
    assert {(r["cohort_month"], r["months_since"]) for r in got} == set(exact_ret)
