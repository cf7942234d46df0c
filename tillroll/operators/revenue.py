"""Revenue marts: cohorts, order totals, monthly and whole-period KPIs, RFM inputs.

Every job reduces lines to orders (or customer-months) before any join, so
shuffles carry aggregates rather than raw lines, and money is summed in
exact fixed-point units so results do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import money_units, round_half_away, safe_div, sum_units, units_to_money


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Each customer's first calendar month with a valid sale.

    A NULL customer id forms one group.  Partial aggregation runs map-side,
    so a customer holding a large share of lines sends one row per partition
    through the shuffle.
    """
    return lines.groupBy("customer_id").agg(F.min("invoice_month").alias("cohort_month"))


def order_units(lines: DataFrame) -> DataFrame:
    """Orders of known customers with revenue in exact money units."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("invoice_month", "invoice_no", "customer_id")
        .agg(F.sum(money_units(F.col("line_revenue"))).alias("order_units"))
    )


def with_cohort_month(customer_months: DataFrame) -> DataFrame:
    """Add each customer's first month to a table with one row per customer and month.

    Even the heaviest customer has only as many rows as there are months, so
    the window stays small however many lines they hold.
    """
    return customer_months.withColumn("cohort_month", F.min("invoice_month").over(Window.partitionBy("customer_id")))


def order_totals(lines: DataFrame) -> DataFrame:
    """Revenue per (month, invoice, customer) and whether it fell in the cohort month.

    ``is_new_customer`` holds for every order in the customer's cohort month,
    not only the first.  Lines without a customer id are left out.  The flag
    is joined by customer and month, which spreads a heavy customer's orders
    over as many keys as there are months.
    """
    orders = order_units(lines)
    months = with_cohort_month(orders.select("customer_id", "invoice_month").distinct())
    return orders.join(months, ["customer_id", "invoice_month"]).select(
        "invoice_month",
        "invoice_no",
        "customer_id",
        units_to_money(F.col("order_units")).alias("order_revenue"),
        (F.col("invoice_month") == F.col("cohort_month")).alias("is_new_customer"),
    )


def revenue_kpis(lines: DataFrame) -> DataFrame:
    """Monthly revenue, orders, active/new/returning customers and AOV."""
    return kpis_from_orders(order_units(lines))


def kpis_from_orders(orders: DataFrame) -> DataFrame:
    """Monthly KPIs from orders with ``order_units``.

    All orders of a customer in a month are alike new or returning, so orders
    are reduced to one row per customer-month, where the cohort month is
    found, and to one row per month-invoice; each is then counted per month
    and the two tiny monthly tables are joined.
    """
    per_customer = with_cohort_month(orders.groupBy("customer_id", "invoice_month").agg(F.sum("order_units").alias("units")))
    is_new = F.col("invoice_month") == F.col("cohort_month")
    by_customer = per_customer.groupBy("invoice_month").agg(
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
    )
    by_order = (
        orders.select("invoice_month", "invoice_no")
        .distinct()
        .groupBy("invoice_month")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    revenue = units_to_money(F.col("units"))
    return by_customer.join(by_order, "invoice_month").select(
        "invoice_month",
        round_half_away(revenue, 2).alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
        F.col("active_customers").cast("long").alias("active_customers"),
        round_half_away(safe_div(revenue, F.col("orders")), 2).alias("avg_order_value"),
        "new_customers",
        "returning_customers",
    )


def net_revenue_kpis(staged: DataFrame) -> DataFrame:
    """Monthly gross sales, value cancelled, net revenue and the cancelled share.

    The fact table keeps gross revenue, which overstates sales.  A
    cancellation's invoice number never matches the invoice it reverses, so
    netting cannot be done per order; instead cancellations are netted in
    the month they land.  A cancellation counts when it is a product line of
    a known customer with a negative quantity and a positive price; its
    value is ``-quantity * unit_price``.  Sales are the valid sales of the
    fact table.  One pass over the staged lines with conditional sums in
    exact money units; the shuffle carries one partial row per month per
    task.
    """
    from .staging import valid_sale_predicate

    sale = F.coalesce(valid_sale_predicate(), F.lit(False))
    cancelled = F.coalesce(
        F.col("is_cancellation")
        & ~F.col("is_guest")
        & ~F.col("is_non_product")
        & (F.col("quantity") < 0)
        & (F.col("unit_price") > 0),
        F.lit(False),
    )
    monthly = (
        staged.where(sale | cancelled)
        .groupBy(F.trunc(F.col("invoice_ts").cast("date"), "month").alias("invoice_month"))
        .agg(
            F.sum(F.when(sale, money_units(F.col("line_revenue"))).otherwise(F.lit(0))).alias("gross_units"),
            F.sum(F.when(cancelled, money_units(-F.col("line_revenue"))).otherwise(F.lit(0))).alias("cancelled_units"),
        )
    )
    return monthly.select(
        "invoice_month",
        round_half_away(units_to_money(F.col("gross_units")), 2).alias("gross_revenue"),
        round_half_away(units_to_money(F.col("cancelled_units")), 2).alias("cancelled_value"),
        round_half_away(units_to_money(F.col("gross_units") - F.col("cancelled_units")), 2).alias("net_revenue"),
        round_half_away(safe_div(F.col("cancelled_units"), F.col("gross_units")), 4).alias("cancelled_share"),
    )


def headline_kpis(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Whole-period revenue, orders, customers and AOV, optionally per group.

    Lines are first reduced to one row per (group, invoice, customer), so the
    two distinct counts run over orders, not lines.  A customer or invoice
    seen under two groups counts in both.
    """
    by = list(by)
    orders = lines.groupBy(*by, "invoice_no", "customer_id").agg(
        F.sum(money_units(F.col("line_revenue"))).alias("units")
    )
    agg = orders.groupBy(*by) if by else orders
    totals = agg.agg(
        sum_units(F.col("units")).alias("revenue"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return totals.select(
        *by,
        round_half_away(F.col("revenue"), 2).alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
        F.col("customers").cast("long").alias("customers"),
        round_half_away(safe_div(F.col("revenue"), F.col("orders")), 2).alias("avg_order_value"),
    )


def rfm_metrics(lines: DataFrame, as_of=None) -> DataFrame:
    """Per customer: recency in days, frequency in orders, monetary value.

    ``as_of`` defaults to the latest invoice time over all lines plus one
    day; recency counts calendar dates from the last purchase to it.  The
    default is a one-row aggregate of the per-customer table, attached by a
    broadcast cross join (its size is one row by construction).
    """
    per_customer = lines.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_ts"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum(money_units(F.col("line_revenue"))).alias("units"),
    )
    if as_of is None:
        snapshot = per_customer.agg((F.max("last_ts") + F.expr("INTERVAL 1 DAY")).alias("as_of"))
    else:
        snapshot = lines.sparkSession.range(1).select(F.lit(as_of).cast("timestamp_ntz").alias("as_of"))
    return per_customer.crossJoin(F.broadcast(snapshot)).select(
        "customer_id",
        F.datediff(F.col("as_of").cast("date"), F.col("last_ts").cast("date")).cast("long").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        round_half_away(units_to_money(F.col("units")), 2).alias("monetary"),
    )


def net_order_revenue(lines: DataFrame, staged: DataFrame, links: DataFrame) -> DataFrame:
    """Revenue per order after the credits that reverse it.

    ``links`` says which sale a credited product reverses; the latest booking
    counts, even if it says that the sale wasn't traced.  A further row without
    an invoice holds the credits that reach no order, so all credits add up.

    Credits shrink to one row per credit note and product before the join, and
    those that reach no order are summed within each task first, so the many
    untraced ones burden no single task.
    """
    is_credit = F.col("is_cancellation") & ~F.col("is_non_product") & (F.col("line_revenue") < 0)
    credits = staged.where(is_credit).groupBy(F.col("invoice_no").alias("credit_invoice"), "stock_code").agg(
        F.sum(money_units(-F.col("line_revenue"))).alias("credited")
    )
    latest = links.groupBy("credit_invoice", "stock_code").agg(F.max(F.struct("link_id", "sale_invoice")).alias("link"))
    traced = credits.join(latest, ["credit_invoice", "stock_code"], "left")
    none = F.lit(0).cast("long")
    sales = lines.select("invoice_no", money_units(F.col("line_revenue")).alias("gross"), none.alias("credited"), F.lit(True).alias("sold"))
    reversed_ = traced.select(F.col("link.sale_invoice").alias("invoice_no"), none.alias("gross"), "credited", F.lit(False).alias("sold"))
    rest = lines.sparkSession.range(1).select(F.lit(None).cast("string").alias("invoice_no"), none.alias("gross"), none.alias("credited"), F.lit(False).alias("sold"))
    totals = lambda rows, key: rows.groupBy(key.alias("invoice_no")).agg(
        F.sum("gross").alias("gross"), F.sum("credited").alias("credited"), F.max("sold").alias("sold")
    )
    per_invoice = totals(sales.unionByName(reversed_).unionByName(rest), F.col("invoice_no"))
    per_order = totals(per_invoice, F.when(F.col("sold"), F.col("invoice_no")))
    money = lambda units: round_half_away(units_to_money(units), 2)
    return per_order.select(
        "invoice_no",
        money(F.col("gross")).alias("gross_revenue"),
        money(F.col("credited")).alias("credited"),
        money(F.col("gross") - F.col("credited")).alias("net_revenue"),
    )


BRIDGE = ("opening", "gained", "regained", "grown", "shrunk", "lost", "closing")


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Each quarter's change in revenue by customers gained, regained, grown, shrunk and lost.

    A quarter is compared with the latest earlier one that has sales to known customers.
    ``opening`` plus the five changes gives ``closing``.
    """
    quarter = F.trunc(F.to_date("invoice_ts"), "quarter").alias("quarter")
    spent = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id", quarter).agg(F.sum(money_units(F.col("line_revenue"))).alias("now"))
    # One row per quarter: numbering them takes a single small task.
    quarters = spent.select("quarter").distinct().withColumn("n", F.row_number().over(Window.orderBy("quarter")))
    own = Window.partitionBy("customer_id").orderBy("n")
    seen = spent.join(F.broadcast(quarters), "quarter").select(
        "n", "now", F.lag("n").over(own).alias("n_before"), F.lag("now").over(own).alias("before"), F.lead("n").over(own).alias("n_after")
    )
    now, before, nothing = F.col("now"), F.col("before"), F.lit(None)
    stayed = F.col("n_before") == F.col("n") - 1
    change = now - before
    part = lambda n, **amounts: F.struct(n.alias("n"), *[amounts.get(c, nothing).cast("long").alias(c) for c in BRIDGE])
    here = part(
        F.col("n"),
        opening=F.when(stayed, before),
        gained=F.when(F.col("n_before").isNull(), now),
        regained=F.when(~stayed, now),
        grown=F.when(stayed & (change > 0), change),
        shrunk=F.when(stayed & (change < 0), change),
        closing=now,
    )
    left = F.when(F.col("n_after").isNull() | (F.col("n_after") > F.col("n") + 1), part(F.col("n") + 1, opening=now, lost=-now))
    parts = seen.select(F.explode(F.array(here, left)).alias("p")).where(F.col("p").isNotNull()).select("p.*")
    sums = parts.groupBy("n").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in BRIDGE])
    return quarters.join(sums, "n").select("quarter", *[round_half_away(units_to_money(F.col(c)), 2).alias(c) for c in BRIDGE])
