"""Weekly demand per product, forecast from its recent level and last year's season.

Demand is the number of invoices that hold a product in a week from Monday to Sunday.
The forecast is the product's mean over the latest weeks, drawn towards its mean over the
year, times what all products together did in the same weeks of last year.  Products
with little history would give a season of their own only noise.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = 8  # forecast at once
RECENT = 12  # weeks that give the level
YEAR = 52
SEASON_STRENGTH = 0.7  # 1 would follow last year's season fully


def weekly_demand(lines: DataFrame) -> DataFrame:
    """Invoices per product and week (its Monday), where there are any."""
    week = F.trunc(F.to_date("invoice_ts"), "week")
    return lines.select("stock_code", week.alias("week"), "invoice_no").distinct().groupBy("stock_code", "week").agg(F.count(F.lit(1)).alias("demand"))


def next_week(last_day: date) -> date:
    """The Monday after the last week that had ended by that day."""
    return last_day + timedelta(1) - timedelta((last_day + timedelta(1)).weekday())


def forecast_demand(demand: DataFrame, start: date) -> DataFrame:
    """Forecast of each product sold before ``start`` for the eight weeks from then on.

    ``demand`` comes from ``weekly_demand``; rows from ``start`` on are not looked at.
    """
    age = F.datediff(F.lit(start), F.col("week")) / 7
    past = demand.where(F.col("week") < F.lit(start)).withColumn("age", age.cast("int"))
    totals = {r.age: r.total for r in past.where(F.col("age") <= YEAR + RECENT).groupBy("age").agg(F.sum("demand").alias("total")).collect()}
    mean = lambda ages: sum(totals.get(a, 0) for a in ages) / len(ages)
    base = mean(range(YEAR + 1, YEAR + RECENT + 1))  # the same weeks a year ago as give the level now
    season = []
    for i in range(WEEKS):
        around = mean([YEAR - i - 1, YEAR - i, YEAR - i + 1])
        season.append((around / base) ** SEASON_STRENGTH if base and around else 1.0)
    recent = F.sum(F.when(F.col("age") <= RECENT, F.col("demand")).otherwise(0))
    year = F.sum(F.when(F.col("age") <= YEAR, F.col("demand")).otherwise(0))
    level = past.groupBy("stock_code").agg(recent.alias("recent"), year.alias("year"), F.least(F.max("age"), F.lit(YEAR)).alias("weeks"))
    usual = F.col("year") / F.greatest("weeks", F.lit(RECENT))
    expected = (F.col("recent") + 4 * usual) / (RECENT + 4)
    weeks = F.array(*[F.struct(F.lit(start + timedelta(7 * i)).alias("week"), F.lit(float(s)).alias("season")) for i, s in enumerate(season)])
    return level.select("stock_code", expected.alias("level"), F.explode(weeks).alias("w")).select(
        "stock_code", "w.week", (F.col("level") * F.col("w.season")).alias("forecast")
    )


def tested_forecast(demand: DataFrame, start: date) -> DataFrame:
    """The forecast from ``start`` on beside the demand that followed."""
    actual = demand.select("stock_code", "week", "demand")
    joined = forecast_demand(demand, start).join(actual, ["stock_code", "week"], "left")
    return joined.select("stock_code", "week", F.coalesce("demand", F.lit(0)).cast("long").alias("demand"), "forecast")
