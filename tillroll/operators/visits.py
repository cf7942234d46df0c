"""How long customers stay away: waits between purchase days, finished and open ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchase_days(lines: DataFrame) -> DataFrame:
    """Each known customer's different days with a clean line."""
    return lines.where(F.col("customer_id").isNotNull()).select("customer_id", F.to_date("invoice_ts").alias("day")).distinct()


def waits(days: DataFrame) -> DataFrame:
    """For each purchase day: its number, and the days until the next one, or until the last day of all if there is none.

    A customer has at most one row per calendar day, so none is too large for a task.
    """
    own = Window.partitionBy("customer_id").orderBy("day")
    until = days.agg(F.max("day").alias("until"))  # one row
    following = F.lead("day").over(own)
    return (
        days.select("customer_id", "day", F.row_number().over(own).alias("visit"), following.alias("following"))
        .crossJoin(F.broadcast(until))
        .select("customer_id", "day", "visit", F.col("following").isNotNull().alias("ended"), F.datediff(F.coalesce("following", "until"), "day").cast("long").alias("days"))
    )


def repurchase_timing(lines: DataFrame) -> DataFrame:
    """Share of customers who have bought again after so many days, by new and returning buyers.

    A survival estimate (Kaplan-Meier): a wait that is still open counts among those at
    risk for as long as it has lasted.
    """
    buyer = F.when(F.col("visit") == 1, "new").otherwise("returning").alias("buyer")
    lengths = waits(purchase_days(lines)).groupBy(buyer, "days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("bought_again"))
    # At most one row for each buyer and number of days from here on.
    longer = Window.partitionBy("buyer").orderBy(F.desc("days"))
    shorter = Window.partitionBy("buyer").orderBy("days")
    counted = lengths.withColumn("at_risk", F.sum("waits").over(longer)).where("bought_again > 0")
    still = F.product(1 - F.col("bought_again") / F.col("at_risk")).over(shorter)
    return counted.select("buyer", "days", "at_risk", "bought_again", (1 - still).alias("share_again"))


def overdue_customers(days: DataFrame) -> DataFrame:
    """Customers who have now stayed away longer than ever before, from their ``purchase_days``."""
    own = waits(days).groupBy("customer_id").agg(
        F.max("day").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchase_days"),
        F.max(F.when(F.col("ended"), F.col("days"))).alias("longest_wait_days"),
        F.max(F.when(~F.col("ended"), F.col("days"))).alias("open_wait_days"),
    )
    return own.where(F.col("open_wait_days") > F.col("longest_wait_days"))
