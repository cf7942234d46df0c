"""Retail jobs against plain Python over the raw lines, on clean and on odd tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tillroll.plans import jobs, warehouse

FEES = {"POST", "DOT", "M", "C2", "D", "S", "BANK CHARGES", "AMAZONFEE", "CRUK", "PADS", "B"}


def rounded(value: float, places: int) -> float:
    return float(Decimal(value).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


class Shop:
    """Valid sales and counts, line by line."""

    def __init__(self, folder: str):
        self.raw = pq.read_table(os.path.join(folder, "invoice_lines.parquet")).to_pylist()
        self.reasons, self.sales = Counter(), []
        for r in self.raw:
            reason, sale = self.judge(r)
            self.reasons[reason] += 1
            if sale:
                self.sales.append(sale)
        self.baskets, self.first_month = defaultdict(set), {}
        for s in self.sales:
            if s["invoice"] is not None:
                self.baskets[s["invoice"]].add(s["code"])
            self.first_month[s["customer"]] = min(s["month"], self.first_month.get(s["customer"], s["month"]))

    @staticmethod
    def judge(r: dict) -> tuple[str, dict | None]:
        code = r["StockCode"] and r["StockCode"].upper()
        quantity = None if r["Quantity"] is None else int(r["Quantity"])
        price = None if r["UnitPrice"] is None else float(r["UnitPrice"])
        if (r["InvoiceNo"] or "").upper().startswith("C"):
            return "cancellation", None
        if r["CustomerID"] is None:
            return "guest", None
        if code and (code in FEES or code.startswith("GIFT")):
            return "non_product", None
        if quantity is not None and quantity <= 0:
            return "bad_quantity", None
        if price is not None and price <= 0:
            return "bad_price", None
        if None in (r["InvoiceNo"], code, quantity, price):
            return "null_field", None
        at = datetime.strptime(r["InvoiceDate"], "%m/%d/%Y %H:%M") if r["InvoiceDate"] else None
        customer = int(float(r["CustomerID"]))
        return "kept", {
            "invoice": r["InvoiceNo"], "code": r["StockCode"], "customer": customer, "at": at, "month": at and date(at.year, at.month, 1),
            "price": price, "revenue": quantity * price,
        }


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shop(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, Shop(folder)


def test_fact_table_and_audit(spark, shop):
    folder, s = shop
    expected = Counter((x["invoice"], x["code"], x["customer"], x["at"], round(x["revenue"], 6)) for x in s.sales)
    rows = warehouse.run_clean_order_lines(spark, folder)
    assert Counter((r.invoice_no, r.stock_code, r.customer_id, r.invoice_ts, round(r.line_revenue, 6)) for r in rows.collect()) == expected
    assert warehouse.run_clean_order_lines(spark, folder).count() == len(s.sales)
    audit = {r.reason: r.rows for r in jobs.run_exclusion_audit(spark, folder).collect()}
    assert {k: n for k, n in audit.items() if n} == dict(s.reasons)


def test_kpis_orders_and_retention(spark, shop):
    folder, s = shop
    revenue, orders, active = Counter(), defaultdict(set), defaultdict(set)
    for x in s.sales:
        revenue[x["month"]] += x["revenue"]
        orders[x["month"]].add(x["invoice"])
        active[x["month"]].add(x["customer"])
    got = {r.invoice_month: r for r in jobs.run_revenue_kpis(spark, folder).collect()}
    near = {r.invoice_month: r for r in jobs.run_approx_revenue_kpis(spark, folder).collect()}
    assert set(got) == set(near) == set(revenue)
    for month, r in got.items():
        new = sum(s.first_month[c] == month for c in active[month])
        assert (r.orders, r.active_customers, r.new_customers, r.returning_customers) == (len(orders[month]), len(active[month]), new, len(active[month]) - new)
        assert r.revenue == pytest.approx(revenue[month], abs=0.006)
        assert near[month].new_customers == pytest.approx(new, rel=0.05, abs=1)
    totals = Counter()
    for x in s.sales:
        totals[x["month"], x["invoice"], x["customer"], s.first_month[x["customer"]] == x["month"]] += x["revenue"]
    found = {(r.invoice_month, r.invoice_no, r.customer_id, r.is_new_customer): r.order_revenue for r in jobs.run_order_totals(spark, folder).collect()}
    assert found == pytest.approx(dict(totals))
    retained = defaultdict(set)
    for x in s.sales:
        first = s.first_month[x["customer"]]
        retained[first, (x["month"].year - first.year) * 12 + x["month"].month - first.month].add(x["customer"])
    sizes = Counter(s.first_month.values())
    assert {(r.cohort_month, r.months_since): (r.cohort_customers, r.active_customers, r.retention_rate_pct) for r in jobs.run_cohort_retention(spark, folder).collect()} == {
        k: (sizes[k[0]], len(c), rounded(100 * len(c) / sizes[k[0]], 1)) for k, c in retained.items()
    }


def test_customer_metrics(spark, shop):
    folder, s = shop
    as_of = (max(x["at"] for x in s.sales) + timedelta(days=1)).date()
    last, orders, money = {}, defaultdict(set), Counter()
    for x in s.sales:
        c = x["customer"]
        last[c] = max(x["at"], last.get(c, x["at"]))
        orders[c].add(x["invoice"])
        money[c] += x["revenue"]
    got = {r.customer_id: r for r in jobs.run_rfm_metrics(spark, folder).collect()}
    assert {c: (r.recency_days, r.frequency) for c, r in got.items()} == {c: ((as_of - last[c].date()).days, len(orders[c])) for c in last}
    assert all(r.monetary == pytest.approx(money[c], abs=0.006) for c, r in got.items())


def test_affinity_recommendations_and_missed_baskets(spark, shop):
    folder, s = shop
    support = Counter(code for b in s.baskets.values() for code in b)
    pairs = Counter(p for b in s.baskets.values() for p in combinations(sorted(c for c in b if support[c] >= 25), 2))
    n, rules = len(s.baskets), {}
    for (a, c), both in pairs.items():
        lift = rounded((both / support[a]) / (support[c] / n), 2)
        if both >= 25 and lift > 1:
            rules[a, c] = (both, rounded(both / n, 4), rounded(both / support[a], 3), lift)
    found = jobs.run_product_affinity(spark, folder).collect()
    assert {(r.antecedent, r.consequent): (r.pair_baskets, r.support, r.confidence, r.lift) for r in found} == rules
    either = defaultdict(list)
    for (a, c), (_, _, confidence, lift) in rules.items():
        either[a].append((-lift, -confidence, c))
        either[c].append((-lift, -confidence, a))
    best = {(p, i + 1): r[2] for p, all_of in either.items() for i, r in enumerate(sorted(all_of)[:5])}
    assert {(r.product, r.rec_rank): r.recommended for r in jobs.run_recommendations(spark, folder).collect()} == best
    missed = {(a, c, i) for (a, c), rule in rules.items() if rule[3] >= 3 for i, b in s.baskets.items() if a in b and c not in b}
    assert {(r.antecedent, r.consequent, r.invoice_no) for r in jobs.run_missed_baskets(spark, folder).collect()} == missed
    chances = Counter(c for _, c, _ in missed)
    assert {r.recommend_code: r.missed_baskets for r in jobs.run_crosssell_opportunity(spark, folder).collect()} == chances
