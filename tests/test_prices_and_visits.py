"""Prices, purchase sequences, demand, waits and the revenue bridge against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tillroll.functions.stats import normal_upper_tail
from tillroll.operators import demand, pricing, revenue, sequences, visits
from tillroll.plans import jobs, warehouse

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def sales(spark, data_root, request):
    """Clean lines as a table and as rows."""
    lines = jobs.clean_lines(spark, os.path.join(data_root, request.param)).cache()
    return lines, lines.collect()


def close(a: float | None, b: float | None, tolerance: float = 1e-9) -> bool:
    return a is b if a is None or b is None else math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)


def test_price_in_effect_is_the_latest_earlier_one(sales):
    lines, rows = sales
    prices = defaultdict(dict)
    for r in rows:
        prices[r.stock_code][r.invoice_ts] = max(r.unit_price, prices[r.stock_code].get(r.invoice_ts, 0))
    expected = Counter()
    for r in rows:
        earlier = [t for t in prices[r.stock_code] if t < r.invoice_ts]
        before = prices[r.stock_code][max(earlier)] if earlier else None
        given = None if before is None else (before - r.unit_price) * r.quantity
        expected[r.invoice_no, r.stock_code, r.customer_id, r.invoice_ts, r.quantity, r.unit_price, before, given] += 1
    assert Counter(map(tuple, pricing.price_in_effect(lines).collect())) == expected


def test_elasticity_is_the_least_squares_slope(spark, sales):
    lines, rows = sales
    by_product = defaultdict(list)
    for r in rows:
        by_product[r.stock_code].append((math.log(r.unit_price), math.log(r.quantity)))
    got = {r.stock_code: r for r in pricing.price_elasticity(lines).collect()}
    assert set(got) == set(by_product)
    for code, points in by_product.items():
        n, prices = len(points), len({x for x, _ in points})
        slope = error = None
        if prices > 1:
            mx, my = sum(x for x, _ in points) / n, sum(y for _, y in points) / n
            sxx = sum((x - mx) ** 2 for x, _ in points)
            slope = sum((x - mx) * (y - my) for x, y in points) / sxx
            error = math.sqrt(sum((y - my - slope * (x - mx)) ** 2 for x, y in points) / ((n - 2) * sxx)) if n > 2 else None
        assert (got[code].n_lines, got[code].n_prices) == (n, prices)
        assert close(got[code].elasticity, slope, 1e-4) and close(got[code].std_error, error, 1e-4)
    worked = spark.createDataFrame([("a", 8, 1.0), ("a", 2, 2.0), ("a", 2, 4.0)], "stock_code string, quantity int, unit_price double")
    assert tuple(pricing.price_elasticity(worked).first()) == ("a", 3, 3, -1.0, 0.5774)


def test_sequences_equal_a_count_of_all(sales):
    lines, rows = sales
    bought = defaultdict(set)
    for r in rows:
        if r.customer_id is not None and r.stock_code < "3":
            bought[r.customer_id].add((r.invoice_ts, r.stock_code))

    def follows(events: list, items: tuple) -> bool:
        at = None
        for item in items:
            at = min((t for t, code in events if code == item and (at is None or t > at)), default=None)
            if at is None:
                return False
        return True

    customers = lines.where("stock_code < '3'")
    needed = max(3, math.ceil(len(bought) * 0.05))
    counts = {(c,): sum(any(code == c for _, code in e) for e in bought.values()) for c in {code for e in bought.values() for _, code in e}}
    level = {k: n for k, n in counts.items() if n >= needed}
    expected, codes = {}, sorted(c for c, in level)
    while level:
        longer = {items + (c,): sum(follows(e, items + (c,)) for e in bought.values()) for items, c in product(level, codes)}
        longer = {k: n for k, n in longer.items() if n >= needed}
        expected |= {k: (len(k), n, math.floor(n / level[k[:-1]] * 10_000 + 0.5) / 10_000) for k, n in longer.items()}
        level = longer
    got = {tuple(r["items"]): tuple(r)[1:] for r in sequences.next_purchases(customers, min_customers=3).collect()}
    assert got == expected


def test_waits_give_timing_and_overdue_customers(spark, sales):
    lines, rows = sales
    days = defaultdict(set)
    for r in rows:
        if r.customer_id is not None:
            days[r.customer_id].add(r.invoice_ts.date())
    last = max(d for own in days.values() for d in own)
    ended, waits, overdue = Counter(), defaultdict(list), set()
    for customer, own in days.items():
        own = sorted(own)
        finished = [(b - a).days for a, b in zip(own, own[1:])]
        still = (last - own[-1]).days
        for i, wait in enumerate([*finished, still]):
            buyer = "returning" if i else "new"
            waits[buyer].append(wait)
            ended[buyer, wait] += i < len(finished)
        if finished and still > max(finished):
            overdue.add((customer, own[-1], len(own), max(finished), still))
    got = {(r.buyer, r.days): r for r in visits.repurchase_timing(lines).collect()}
    assert set(got) == {k for k, n in ended.items() if n}
    for buyer in waits:
        left = 1.0
        for day in sorted(d for b, d in got if b == buyer):
            r = got[buyer, day]
            at_risk = sum(w >= day for w in waits[buyer])
            left *= 1 - ended[buyer, day] / at_risk
            assert (r.at_risk, r.bought_again) == (at_risk, ended[buyer, day]) and close(r.share_again, 1 - left)
    assert {tuple(r) for r in visits.overdue_customers(visits.purchase_days(lines)).collect()} == overdue


def test_bridge_explains_each_quarter(sales):
    lines, rows = sales
    spent = defaultdict(Counter)
    for r in rows:
        if r.customer_id is not None:
            spent[date(r.invoice_ts.year, (r.invoice_ts.month - 1) // 3 * 3 + 1, 1)][r.customer_id] += round(r.line_revenue * 10_000)
    got = {r.quarter: r for r in revenue.revenue_bridge(lines).collect()}
    assert sorted(got) == sorted(spent)
    before, seen = Counter(), set()
    for quarter in sorted(spent):
        now = spent[quarter]
        changes = [now[c] - before[c] for c in now if c in before]
        expected = [
            before.total(),
            sum(now[c] for c in now if c not in seen),
            sum(now[c] for c in now if c in seen and c not in before),
            sum(c for c in changes if c > 0),
            sum(c for c in changes if c < 0),
            -sum(before[c] for c in before if c not in now),
            now.total(),
        ]
        assert tuple(got[quarter])[1:] == pytest.approx([e / 10_000 for e in expected], abs=0.0051)
        before, seen = now, seen | set(now)


def test_demand_forecast_beats_last_year_and_ignores_the_future(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = warehouse.run_demand_forecast(spark, folder).collect()
    weekly = demand.weekly_demand(jobs.clean_lines(spark, folder)).cache()
    sold = {(r.stock_code, r.week): r.demand for r in weekly.collect()}
    start = min(r.week for r in rows)
    assert len(rows) == 8 * len({code for code, week in sold if week < start}) == len({(r.stock_code, r.week) for r in rows})
    assert all(r.demand == sold.get((r.stock_code, r.week), 0) and r.forecast >= 0 for r in rows)
    error = sum((r.forecast - r.demand) ** 2 for r in rows)
    assert error <= 0.85 * sum((sold.get((r.stock_code, r.week - timedelta(364)), 0) - r.demand) ** 2 for r in rows)
    again = {(r.stock_code, r.week): r.forecast for r in demand.forecast_demand(weekly.where(F.col("week") < F.lit(start)), start).collect()}
    assert again == pytest.approx({(r.stock_code, r.week): r.forecast for r in rows})
    assert demand.next_week(date(2024, 12, 29)) == date(2024, 12, 30) == demand.next_week(date(2025, 1, 4))


def test_normal_tail_agrees_with_the_error_function(spark):
    z = [i / 16 for i in range(-128, 129)] + [20.0, 37.0]
    table = spark.createDataFrame([(v,) for v in [*z, None, float("nan")]], "z double")
    got = [r.p for r in table.select(normal_upper_tail("z").alias("p")).collect()]
    assert got[-2:] == [None, None]
    assert got[:-2] == pytest.approx([math.erfc(v / math.sqrt(2)) / 2 for v in z], rel=1e-12, abs=0)


def test_no_sales_give_no_rows(spark, sales):
    none = sales[0].limit(0)
    for job in (pricing.price_in_effect, pricing.price_elasticity, sequences.next_purchases, visits.repurchase_timing, revenue.revenue_bridge):
        assert job(none).count() == 0
