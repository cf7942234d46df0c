"""Products that customers buy one after another, over several orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_half_away
from ..sources.tables import stored


def next_purchases(lines: DataFrame, min_customers: int = 25, min_share: float = 0.05) -> DataFrame:
    """Sequences of two or more products that enough customers buy in that order.

    Each product is bought strictly later than the one before; other purchases may lie
    between.  A sequence needs ``min_customers`` customers and ``min_share`` of all.
    ``follow_rate`` is the share that goes on to the last product after the ones before it.

    Sequences grow by one product at a time.  A customer is remembered with the earliest
    moment at which they completed a sequence, which is all that a longer one needs.  A sequence
    is only tried if it is frequent without its first and without its last product.
    """
    bought = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "stock_code")
    times = stored(bought.agg(F.sort_array(F.collect_set("invoice_ts")).alias("times")))
    needed = max(min_customers, -(-times.select("customer_id").distinct().count() * round(min_share * 10_000) // 10_000))

    def frequent(reached: DataFrame) -> DataFrame:
        counts = reached.groupBy("items").agg(F.count(F.lit(1)).alias("n_customers"))
        return stored(counts.where(F.col("n_customers") >= needed))

    first = times.select("customer_id", F.array("stock_code").alias("items"), F.col("times")[0].alias("at"))
    known = frequent(first)
    reached = stored(first.join(known.select("items"), "items", "left_semi"))
    times = stored(times.join(known.select(F.col("items")[0].alias("stock_code")), "stock_code", "left_semi"))
    found = []
    while not known.isEmpty():
        before = known.select("items", F.col("n_customers").alias("n_before"), F.slice("items", 2, F.size("items") - 1).alias("shared"))
        after = known.select(F.slice("items", 1, F.size("items") - 1).alias("shared"), F.element_at("items", -1).alias("stock_code"))
        tried = before.join(after, "shared").select("items", "stock_code")
        later = F.filter("times", lambda t: t > F.col("at"))
        reached = stored(
            reached.join(tried, "items")
            .join(times, ["customer_id", "stock_code"])
            .select("customer_id", F.concat("items", F.array("stock_code")).alias("items"), F.get(later, F.lit(0)).alias("at"))
            .where(F.col("at").isNotNull())
        )
        longer = frequent(reached)
        followed = before.select(F.col("items").alias("start"), "n_before")
        found.append(longer.join(followed, F.slice(longer["items"], 1, F.size(longer["items"]) - 1) == F.col("start")))
        known = longer
        reached = reached.join(known.select("items"), "items", "left_semi")
    if not found:
        found = [known.withColumn("n_before", F.lit(None).cast("long"))]
    every = found[0]
    for level in found[1:]:
        every = every.unionByName(level)
    rate = round_half_away(F.col("n_customers") / F.col("n_before"), 4)
    return every.select("items", F.size("items").alias("n_items"), "n_customers", rate.alias("follow_rate"))
