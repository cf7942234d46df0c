"""Monthly net revenue against a brute-force sum over small made-up staged lines."""

from __future__ import annotations

import datetime as dt
import math

from tillroll.operators import revenue

STAGED = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_ts timestamp_ntz, "
    "unit_price double, customer_id bigint, country string, line_revenue double, "
    "is_cancellation boolean, is_guest boolean, is_non_product boolean"
)


def row(inv, qty, price, month, cust=1, code="A", guest=False, non_product=False):
    ts = dt.datetime(2024, month, 3, 10, 0)
    revenue_value = None if qty is None else qty * price
    return (inv, code, "x", qty, ts, price, cust, "UK", revenue_value, inv.upper().startswith("C"), guest, non_product)


def half_away(x, places):
    scale = 10**places
    return math.copysign(math.floor(abs(x) * scale + 0.5), x) / scale


def test_net_revenue_matches_brute_force(spark):
    rows = [
        row("1", 2, 1.25, 1),
        row("1", 2, 1.25, 1),  # repeated line counts twice, as in the fact table
        row("2", 1, 10.0, 1),
        row("C3", -1, 10.0, 1),
        row("C4", -2, 5.0, 1, guest=True, cust=None),  # guest cancellation: ignored
        row("C5", -1, 3.0, 1, code="POST", non_product=True),  # fee: ignored
        row("C6", 1, 4.0, 1),  # cancellation with positive quantity: ignored
        row("7", None, 2.0, 1),  # NULL quantity: neither
        row("C8", -3, 0.5, 2),  # a month with cancellations only
    ]
    got = {r["invoice_month"]: tuple(r)[1:] for r in revenue.net_revenue_kpis(spark.createDataFrame(rows, STAGED)).collect()}

    gross, cancelled = {}, {}
    for inv, _, _, qty, ts, price, cust, _, value, is_c, guest, non_product in rows:
        month = dt.date(ts.year, ts.month, 1)
        if qty is None or guest or non_product:
            continue
        if not is_c and qty > 0 and price > 0 and value > 0:
            gross[month] = gross.get(month, 0) + value
            cancelled.setdefault(month, 0)
        elif is_c and qty < 0 and price > 0:
            cancelled[month] = cancelled.get(month, 0) - value
            gross.setdefault(month, 0)
    want = {
        m: (
            half_away(gross[m], 2),
            half_away(cancelled[m], 2),
            half_away(gross[m] - cancelled[m], 2),
            half_away(cancelled[m] / gross[m], 4) if gross[m] else None,
        )
        for m in gross
    }
    assert got == want
    assert got[dt.date(2024, 1, 1)] == (15.0, 10.0, 5.0, 0.6667)
    assert got[dt.date(2024, 2, 1)][3] is None
