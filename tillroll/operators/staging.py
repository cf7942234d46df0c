"""Staging: type the raw text lines, flag them, and keep the valid sales.

``stage_transactions`` keeps every raw row and only adds types and flags;
``clean_order_lines`` applies the business rules and is the fact table that
every mart reads.  ``exclusion_audit`` explains, rule by rule, where every
dropped row went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_half_away

# Stock codes that are fees, postage, samples or adjustments rather than
# products, compared upper-cased; codes starting with GIFT (vouchers) also
# count as non-products.
NON_PRODUCT_CODES = (
    "POST",
    "DOT",
    "M",
    "C2",
    "D",
    "S",
    "BANK CHARGES",
    "AMAZONFEE",
    "CRUK",
    "PADS",
    "B",
    "GIFT",
)
NON_PRODUCT_PREFIXES = ("GIFT",)

# Characters removed from both ends of descriptions: space and no-break space.
TRIM_CHARS = " \u00a0"

# Invoice time text: month/day/year hour:minute, zoneless, no zero padding.
INVOICE_TS_FORMAT = "M/d/yyyy H:mm"

STAGED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "line_revenue",
    "is_cancellation",
    "is_guest",
    "is_non_product",
)

CLEAN_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "line_revenue",
    "customer_id",
    "country",
    "invoice_ts",
    "invoice_month",
)

# Exclusion reasons in the order the rules are applied.
EXCLUSION_REASONS = (
    "cancellation",
    "guest",
    "non_product",
    "bad_quantity",
    "bad_price",
    "null_field",
    "kept",
)


def _whole_number_id(text_col: str) -> F.Column:
    """Whole-number value of an id held as text ('20123.0' -> 20123).

    Text that is not a number, or a number with a fractional part, gives NULL.
    """
    dec = F.col(text_col).try_cast("decimal(38,8)")
    return F.when(dec == F.floor(dec), dec.try_cast("bigint"))


def type_transactions(raw: DataFrame, ts_format: str = INVOICE_TS_FORMAT) -> DataFrame:
    """Rename and cast the raw text columns; add ``line_revenue``.

    Quantity, price and date must parse (a bad value fails the job under
    ANSI mode); a customer id that is not a whole number becomes NULL.
    Descriptions lose spaces and no-break spaces at both ends.
    """
    quantity = F.col("Quantity").cast("int")
    unit_price = F.col("UnitPrice").cast("double")
    return raw.select(
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("StockCode").alias("stock_code"),
        F.trim(F.col("Description"), F.lit(TRIM_CHARS)).alias("description"),
        quantity.alias("quantity"),
        F.to_timestamp_ntz(F.col("InvoiceDate"), F.lit(ts_format)).alias("invoice_ts"),
        unit_price.alias("unit_price"),
        _whole_number_id("CustomerID").alias("customer_id"),
        F.col("Country").alias("country"),
        (quantity * unit_price).alias("line_revenue"),
        F.col("CustomerID").isNull().alias("is_guest"),
    )


def stage_transactions(
    raw: DataFrame,
    non_product_codes=NON_PRODUCT_CODES,
    non_product_prefixes=NON_PRODUCT_PREFIXES,
    ts_format: str = INVOICE_TS_FORMAT,
) -> DataFrame:
    """Typed raw lines with cancellation, guest and non-product flags.

    Drops nothing.  A NULL input gives NULL flags derived from it.
    """
    typed = type_transactions(raw, ts_format)
    code = F.upper(F.col("stock_code"))
    non_product = code.isin(list(non_product_codes))
    for prefix in non_product_prefixes:
        non_product = non_product | code.startswith(prefix)
    return typed.select(
        *[c for c in STAGED_COLUMNS if c not in ("is_cancellation", "is_guest", "is_non_product")],
        F.upper(F.col("invoice_no")).startswith("C").alias("is_cancellation"),
        "is_guest",
        non_product.alias("is_non_product"),
    ).select(*STAGED_COLUMNS)


def valid_sale_predicate() -> F.Column:
    """True for a valid sale; NULL or false otherwise (a filter drops both)."""
    return (
        ~F.col("is_cancellation")
        & ~F.col("is_guest")
        & ~F.col("is_non_product")
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & (F.col("line_revenue") > 0)
    )


def clean_order_lines(staged: DataFrame) -> DataFrame:
    """The fact table: staged lines passing every rule, plus ``invoice_month``.

    Repeated lines are kept; revenue is gross (cancellations are dropped, not
    netted).  Codes are not case-folded.
    """
    return staged.where(valid_sale_predicate()).select(
        *[c for c in CLEAN_COLUMNS if c != "invoice_month"],
        F.trunc(F.col("invoice_ts").cast("date"), "month").alias("invoice_month"),
    )


def exclusion_reason() -> F.Column:
    """The first business rule a staged row fails, or ``kept``."""
    return (
        F.when(F.col("is_cancellation"), "cancellation")
        .when(F.col("is_guest"), "guest")
        .when(F.col("is_non_product"), "non_product")
        .when(F.col("quantity") <= 0, "bad_quantity")
        .when((F.col("unit_price") <= 0) | (F.col("line_revenue") <= 0), "bad_price")
        .when(valid_sale_predicate(), "kept")
        .otherwise("null_field")
    )


def exclusion_audit(staged: DataFrame) -> DataFrame:
    """Row count per first failed rule; all seven reasons appear.

    One global aggregate with a conditional count per reason (partial
    aggregation on every partition, one tiny final merge), unpivoted to
    seven rows.  The counts sum to the input row count.
    """
    reason = exclusion_reason()
    counts = staged.agg(*[F.count_if(reason == F.lit(r)).alias(r) for r in EXCLUSION_REASONS])
    stacked = ", ".join(f"'{r}', `{r}`" for r in EXCLUSION_REASONS)
    return counts.selectExpr(f"stack({len(EXCLUSION_REASONS)}, {stacked}) AS (reason, rows)").select(
        "reason", F.col("rows").cast("long").alias("rows")
    )


def profile_source(raw: DataFrame) -> DataFrame:
    """One-row profile of the landed raw lines.

    Distinct customers compare the id text as given; the date range is the
    smallest and largest InvoiceDate *text* (binary order, not time order).
    """
    totals = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        round_half_away(
            F.try_divide(F.lit(100.0) * F.count_if(F.col("CustomerID").isNull()), F.count(F.lit(1))), 2
        ).alias("pct_null_customer"),
        F.min("InvoiceDate").alias("min_date"),
        F.max("InvoiceDate").alias("max_date"),
    )
    # An invoice's lines are brought together first, so that each task holds its own
    # invoices only and not nearly all of them.
    people = raw.select("InvoiceNo", "CustomerID").repartition("InvoiceNo").distinct()
    distinct = people.agg(F.count_distinct("InvoiceNo").alias("invoices"), F.count_distinct("CustomerID").alias("customers"))
    return totals.crossJoin(F.broadcast(distinct)).select("rows", "invoices", "customers", "pct_null_customer", "min_date", "max_date")


def source_gate(raw: DataFrame) -> None:
    """Reject an empty source before anything is replaced."""
    if raw.isEmpty():
        raise ValueError("the invoice-line source is empty; nothing was replaced")
