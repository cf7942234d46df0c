"""Offers, bundles, segment moves, net orders, experiment checks and forecasts against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets, customers, experiments, forecast, revenue
from tillroll.plans import jobs, warehouse

LINE = (
    "invoice_no string, stock_code string, description string, quantity int, unit_price double, line_revenue double, "
    "customer_id bigint, country string, invoice_ts timestamp_ntz, invoice_month date"
)


def line(invoice, code, customer=1, value=1.0, at=datetime(2024, 1, 5, 12)):
    return (invoice, code, code.lower(), 1, value, value, customer, "UK", at, at.date().replace(day=1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_segment_moves_match_one_snapshot_after_another(spark, data_root, folder):
    lines = jobs.clean_lines(spark, os.path.join(data_root, folder)).where("customer_id is not null").cache()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.run_segment_migration(spark, os.path.join(data_root, folder)).collect()}
    starts = sorted({date(r.d.year, (r.d.month - 1) // 3 * 3 + 1, 1) for r in lines.select(F.to_date("invoice_ts").alias("d")).distinct().collect()})
    before = {}
    for start in starts[:3]:
        end = (start + timedelta(95)).replace(day=1)
        seen = lines.where(F.col("invoice_ts") < F.lit(datetime(end.year, end.month, 1)))
        now = {r.customer_id: r.segment for r in customers.rfm_segments(revenue.rfm_metrics(seen, as_of=datetime(end.year, end.month, 1))).collect()}
        spent = seen.where(F.col("invoice_ts") >= F.lit(datetime(start.year, start.month, 1))).groupBy("customer_id").agg(F.sum("line_revenue"))
        spent = dict(map(tuple, spent.collect()))
        moves, money = Counter(), defaultdict(float)
        for customer, segment in now.items():
            move = (start, before.get(customer, "First purchase"), segment)
            moves[move] += 1
            money[move] += spent.get(customer, 0)
        assert {k: v[0] for k, v in got.items() if k[0] == start} == moves
        assert {k: v[1] for k, v in got.items() if k[0] == start} == pytest.approx(money, abs=0.011)
        before = now


def test_latest_link_decides_which_order_a_credit_reverses(spark):
    lines = spark.createDataFrame([line("1", "A", value=10.0), line("1", "B", value=5.0), line("2", "A", value=3.0)], LINE)
    credits = [("C1", "A", -4.0), ("C1", "A", -4.0), ("C2", "A", -1.0), ("C3", "B", -2.0), ("C4", "B", -7.0), ("C5", "B", 1.0)]
    staged = spark.createDataFrame([(*c, True, False) for c in credits], "invoice_no string, stock_code string, line_revenue double, is_cancellation boolean, is_non_product boolean")
    links = [(1, "C1", "A", "1"), (3, "C2", "A", None), (2, "C2", "A", "1"), (4, "C3", "B", "unknown")]
    links = spark.createDataFrame(links, "link_id long, credit_invoice string, stock_code string, sale_invoice string")
    got = {tuple(r) for r in revenue.net_order_revenue(lines, staged, links).collect()}
    assert got == {("1", 15.0, 8.0, 7.0), ("2", 3.0, 0.0, 3.0), (None, 0.0, 10.0, -10.0)}
    none = revenue.net_order_revenue(lines.limit(0), staged.limit(0), links.limit(0)).collect()
    assert [tuple(r) for r in none] == [(None, 0.0, 0.0, 0.0)]


def test_validity_finds_uneven_splits_crossed_customers_and_fading_lifts(spark):
    start = datetime(2024, 1, 1)
    rows = [(i, "x", i % 7 or None, "control" if i < 5000 else "treatment", start + timedelta(seconds=i % 100), i % 100 < 50 and i % 2 == 0) for i in range(10200)]
    rows += rows[:20] + [(20000, "y", None, "control", start, None)]
    units = spark.createDataFrame(rows, "unit_id long, experiment string, customer_id long, arm string, exposed_at timestamp_ntz, attached boolean")
    x, y = experiments.experiment_validity(units).orderBy("experiment").collect()
    assert (x.n_control, x.n_treatment, round(x.split_p_value, 4), x.crossed_customers) == (5000, 5200, 0.0477, 6)
    assert x.early_lift == pytest.approx(0) and x.late_lift is None
    assert (y.n_control, y.n_treatment, y.crossed_customers, y.early_lift, y.late_lift) == (1, 0, 0, None, None)


def test_customers_get_the_strongest_products_they_lack(spark, sf_mid):
    lines = jobs.clean_lines(spark, sf_mid)
    recs = baskets.recommendations(jobs.affinity_table(spark, sf_mid)).collect()
    assert recs
    by_product, owned, want = defaultdict(list), defaultdict(set), {}
    for r in recs:
        by_product[r.product].append(r)
    for customer, code in lines.select("customer_id", "stock_code").distinct().collect():
        owned[customer].add(code)
    for customer, codes in owned.items():
        best = {}
        for r in (r for c in codes for r in by_product[c] if r.recommended not in codes):
            best[r.recommended] = min(best.get(r.recommended, (0, 0, "")), (-r.lift, -r.confidence, r.product))
        for rank, (product, way) in enumerate(sorted(best.items(), key=lambda b: (*b[1][:2], b[0]))[:5], 1):
            want[customer, rank] = (product, way[2], -way[0], -way[1])
    got = jobs.run_customer_recommendations(spark, sf_mid).collect()
    assert {(r.customer_id, r.rec_rank): (r.recommended, r.because_of, r.lift, r.confidence) for r in got} == want


def test_bundles_match_counting_all_sets(spark):
    held = [set("ABCD")] * 3 + [set("ABC")] * 2 + [set("AB"), set("CDE"), set("E"), set("abc"), set("ACD")]
    lines = spark.createDataFrame([line(str(i), c) for i, codes in enumerate(held) for c in sorted(codes) * 2], LINE)
    got = {tuple(r["items"]): r for r in baskets.product_bundles(baskets.basket_items(lines), min_baskets=3).collect()}
    counts = Counter(s for codes in held for n in range(1, 6) for s in combinations(sorted(codes), n))
    assert {k: r.n_baskets for k, r in got.items()} == {s: n for s, n in counts.items() if len(s) > 2 and n >= 3}
    abc = got["A", "B", "C"]
    assert (abc.n_items, abc.support) == (3, 0.5)
    assert abc.lift == round(0.5 / (counts["A",] * counts["B",] * counts["C",] / 1000), 2)
    assert baskets.product_bundles(baskets.basket_items(lines)).count() == 0
    assert baskets.product_bundles(baskets.basket_items(lines.limit(0))).count() == 0


def test_forecast_beats_the_plain_share_and_ignores_later_lines(spark, sf_mid):
    rows = warehouse.run_repurchase_forecast(spark, sf_mid).collect()
    share = sum(r.bought for r in rows) / len(rows)
    error = sum((r.probability - r.bought) ** 2 for r in rows) / len(rows)
    print(len(rows), share, error / (share * (1 - share)))
    assert len({r.customer_id for r in rows}) == len(rows)
    assert error <= 0.8 * share * (1 - share)
    days = forecast.purchase_days(jobs.clean_lines(spark, sf_mid))
    at = days.agg(F.max("day")).first()[0] + timedelta(1 - forecast.HORIZON_DAYS)
    alone = {r.customer_id: r.probability for r in forecast.repurchase_forecast(days.where(F.col("day") < F.lit(at)), at).collect()}
    assert alone == pytest.approx({r.customer_id: r.probability for r in rows}, abs=1e-3)


def test_forecast_without_history(spark):
    days = forecast.purchase_days(spark.createDataFrame([line("1", "A")], LINE))
    assert [tuple(r) for r in forecast.repurchase_forecast(days, date(2024, 2, 1)).collect()] == [(1, 0.5, False)]
