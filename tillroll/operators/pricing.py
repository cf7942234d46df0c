"""What products were sold for: the price in effect before each sale, and how quantities answer to price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_away


def price_in_effect(lines: DataFrame) -> DataFrame:
    """Every clean line beside the price at which its product last sold before.

    The highest price counts if the product sold more than once at that moment; lines of the
    same moment never set each other's price.  ``given_away`` is what the line would have
    brought more at the earlier price.

    Lines are first reduced to one price per product and minute, so the search for the
    earlier price never handles more rows of a product than there are minutes, however
    often it sold.
    """
    moments = lines.groupBy("stock_code", "invoice_ts").agg(F.max("unit_price").alias("price"))
    before = F.lag("price").over(Window.partitionBy("stock_code").orderBy("invoice_ts"))
    priced = moments.select("stock_code", "invoice_ts", before.alias("price_in_effect"))
    columns = ["invoice_no", "stock_code", "customer_id", "invoice_ts", "quantity", "unit_price"]
    return (
        lines.select(*columns)
        .join(priced, ["stock_code", "invoice_ts"], "left")
        .select(*columns, "price_in_effect", ((F.col("price_in_effect") - F.col("unit_price")) * F.col("quantity")).alias("given_away"))
    )


def price_elasticity(lines: DataFrame) -> DataFrame:
    """Per product, the slope of ln(quantity) over ln(price) by least squares, and its standard error.

    An elasticity of -2 says that a price lower by 1% goes with quantities higher by 2% per line.
    Both are null with a single price; the error also with only two lines.  All sums are
    partial aggregates, so a product with very many lines needs no task of its own.
    """
    x, y = F.ln("unit_price"), F.ln("quantity")
    sums = lines.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("unit_price").alias("n_prices"),
        F.regr_sxx(y, x).alias("xx"),
        F.regr_sxy(y, x).alias("xy"),
        F.regr_syy(y, x).alias("yy"),
    )
    several = F.col("n_prices") > 1
    residual = F.greatest(F.col("yy") - F.col("xy") * F.col("xy") / F.col("xx"), F.lit(0.0))
    error = F.sqrt(residual / ((F.col("n_lines") - 2) * F.col("xx")))
    return sums.select(
        "stock_code",
        "n_lines",
        "n_prices",
        F.when(several, round_half_away(F.col("xy") / F.col("xx"), 4)).alias("elasticity"),
        F.when(several & (F.col("n_lines") > 2), round_half_away(error, 4)).alias("std_error"),
    )
