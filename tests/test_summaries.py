"""Headline figures, segments, baselines, catalogue and top lists, worked out from the raw lines in plain Python."""

from __future__ import annotations

import math
import os
import re
import statistics
from collections import defaultdict
from datetime import datetime

import pytest

from tillroll.operators import baskets, customers, experiments, quality, revenue, staging
from tillroll.plans import jobs
from tillroll.sources.tables import raw_lines


def rounded(value: float, places: int) -> float:
    return math.floor(abs(value) * 10**places + 0.5) / 10**places * (1 if value >= 0 else -1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sales(spark, data_root, request):
    """The folder, clean lines as a table and as rows, and the raw rows."""
    folder = os.path.join(data_root, request.param)
    lines = jobs.clean_lines(spark, folder).cache()
    return folder, lines, lines.collect(), raw_lines(spark, folder).collect()


def test_clean_rows_follow_from_the_raw_ones(sales):
    _, _, rows, raw = sales
    fees = {"POST", "DOT", "M", "C2", "D", "S", "BANK CHARGES", "AMAZONFEE", "CRUK", "PADS", "B"}
    kept = [
        r for r in raw
        if r.InvoiceNo and r.InvoiceNo[0] not in "cC" and r.CustomerID and r.StockCode.upper() not in fees and not r.StockCode.upper().startswith("GIFT")
        and int(r.Quantity) > 0 and float(r.UnitPrice) > 0
    ]
    key = lambda r: (r.InvoiceNo, r.StockCode, int(r.Quantity), float(r.UnitPrice), datetime.strptime(r.InvoiceDate, "%m/%d/%Y %H:%M"))
    assert sorted(map(key, kept)) == sorted((r.invoice_no, r.stock_code, r.quantity, r.unit_price, r.invoice_ts) for r in rows)


def test_headline_figures_cohorts_and_order_values(sales):
    _, lines, rows, _ = sales
    orders, first = defaultdict(float), {}
    for r in rows:
        orders[r.invoice_no] += r.line_revenue
        month = r.invoice_ts.date().replace(day=1)
        first[r.customer_id] = min(month, first.get(r.customer_id, month))
    total = math.fsum(orders.values())
    expected = (total, len(orders), len({r.customer_id for r in rows} - {None}), total / len(orders))
    assert tuple(revenue.headline_kpis(lines).first()) == pytest.approx(expected, abs=0.0051)
    assert {tuple(r) for r in revenue.customer_cohorts(lines).collect()} == set(first.items())
    baseline = (len(orders), total / len(orders), statistics.stdev(orders.values()))
    assert tuple(experiments.aov_baseline(lines).first()) == pytest.approx(baseline, rel=1e-6)


def test_segments_and_their_summary(sales):
    folder, _, rows, _ = sales
    last = max(r.invoice_ts for r in rows)
    seen, orders, spent = defaultdict(lambda: datetime.min), defaultdict(set), defaultdict(float)
    for r in rows:
        seen[r.customer_id] = max(seen[r.customer_id], r.invoice_ts)
        orders[r.customer_id].add(r.invoice_no)
        spent[r.customer_id] += r.line_revenue
    segments = {r.customer_id: r for r in jobs.run_rfm_segments(lines_session(sales), folder).collect()}
    assert set(segments) == set(seen)
    measures = {c: (-segments[c].recency_days, len(orders[c]), round(spent[c], 2)) for c in seen}
    assert all(segments[c].recency_days == (last.date() - seen[c].date()).days + 1 for c in seen)
    assert all(segments[c].frequency == measures[c][1] and abs(segments[c].monetary - spent[c]) < 0.01 for c in seen)
    measures = {c: (*m[:2], segments[c].monetary) for c, m in measures.items()}
    columns = [sorted(m[i] for m in measures.values()) for i in range(3)]
    groups = defaultdict(list)
    for c, values in measures.items():
        below = [sum(v < value for v in column) for value, column in zip(values, columns)]
        r, f, m = (min(5, max(1, math.ceil(5 * b / (len(columns[0]) - 1)))) for b in below)
        names = [
            (r > 3 and f > 3 and m > 3, "Champions"), (r > 2 and f > 2, "Loyal Customers"), (r > 3 and f < 3, "New / Promising"),
            (r < 3 and f > 3, "At Risk (high value)"), (r < 3 and f < 3 and m > 3, "Cannot Lose Them"), (r < 3 and f < 3, "Hibernating / Lost"),
            (True, "Needs Attention"),
        ]
        name = next(n for fits, n in names if fits)
        assert (segments[c].r_score, segments[c].f_score, segments[c].m_score, segments[c].segment) == (r, f, m, name)
        groups[name].append(c)
    total = sum(segments[c].monetary for c in segments)
    for row in jobs.run_segment_summary(lines_session(sales), folder).collect():
        own = [segments[c] for c in groups.pop(row.segment)]
        money = sum(r.monetary for r in own)
        means = [statistics.fmean(r.recency_days for r in own), statistics.fmean(r.frequency for r in own)]
        assert row.customers == len(own)
        assert tuple(row)[2:] == pytest.approx((money, 100 * money / total, *means), abs=0.051)
    assert not groups


def lines_session(sales):
    return sales[1].sparkSession


def test_catalogue_and_top_lists(sales):
    _, lines, rows, _ = sales
    labels, prices = defaultdict(list), defaultdict(list)
    for r in rows:
        prices[r.stock_code].append(r.unit_price)
        if r.description is not None:
            labels[r.stock_code].append(r.description.encode())
    catalogue = {r.stock_code: r for r in baskets.product_catalog(lines).collect()}
    assert set(catalogue) == set(prices)
    for code, own in prices.items():
        assert catalogue[code].description == (min(labels[code]).decode() if labels[code] else None)
        assert catalogue[code].avg_unit_price == pytest.approx(statistics.fmean(own), abs=1e-4)
    affinity = baskets.product_affinity(lines, min_pair_baskets=3).cache()
    pairs = sorted(affinity.collect(), key=lambda r: (-r.lift, r.antecedent, r.consequent))
    assert len(pairs) > 5
    for n in (5, 200):
        top = sorted(baskets.top_affinity(affinity, n).collect())
        assert [(r.position, r.antecedent_desc, r.consequent_desc, r.pair_baskets, r.lift) for r in top] == [
            (i + 1, r.antecedent_desc, r.consequent_desc, r.pair_baskets, r.lift) for i, r in enumerate(pairs[:n])
        ]
    rate = experiments.attach_baseline(affinity).first()
    assert tuple(rate) == (len(pairs), pytest.approx(statistics.median(r.confidence for r in pairs)))


def test_top_crosssell_breaks_ties_by_code(spark):
    rows = [(f"c{i}", f"label {i}", 3, 1.5, float(i // 3)) for i in range(20)]
    table = spark.createDataFrame(rows[::-1], "recommend_code string, recommend_desc string, missed_baskets long, avg_lift double, gross_revenue_ceiling double")
    expected = sorted(rows, key=lambda r: (-r[4], r[0]))[:15]
    assert [tuple(r) for r in sorted(baskets.top_crosssell(table).collect())] == [(i + 1, *r[1:]) for i, r in enumerate(expected)]


def test_profile_and_return_rate(spark, sales):
    folder, _, _, raw = sales
    invoices = {r.InvoiceNo for r in raw} - {None}
    people = [r.CustomerID for r in raw]
    dates = [r.InvoiceDate for r in raw]
    share = rounded(100 * people.count(None) / len(raw), 2)
    assert tuple(staging.profile_source(raw_lines(spark, folder)).first()) == (len(raw), len(invoices), len(set(people) - {None}), share, min(dates), max(dates))
    cancelled = sum(i[:1] in ("c", "C") for i in invoices)
    assert tuple(experiments.return_rate(jobs.staged(spark, folder)).first()) == (len(invoices), cancelled, cancelled / len(invoices))


def test_profile_does_not_sort_lines(spark, sales):
    plan = staging.profile_source(raw_lines(spark, sales[0]))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"SortAggregate\(key=\[\w", plan)


def test_checks_list_the_rows_that_break_them(spark):
    table = spark.createDataFrame([("a", 1.0), ("b", 1.5), ("c", None), (None, 0.5)], "code string, lift double")
    assert [r.lift for r in quality.check_not_null(table, "code").collect()] == [0.5]
    assert sorted(r.lift for r in quality.check_positive_lift(table).collect()) == [0.5, 1.0]
    assert customers.segment_summary(spark.createDataFrame([], "segment string, monetary double, recency_days int, frequency long")).count() == 0
