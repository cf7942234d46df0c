"""Which customers an experiment's treatment helps, found by uplift trees.

A tree splits the customers of an experiment where the treatment's effect differs
most between the two sides.  It is grown on one half of the customers; the effects
reported for its groups are measured on the other half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import ALPHA, normal_upper_tail
from ..sources.tables import broadcast_if_small, stored
from .experiments import CONTROL, TREATMENT, dedupe_units

FEATURES = ("returning", "pre_value", "orders_before", "spent_before", "days_since_order")
BINS = 16


def exposed_customers(units: DataFrame, lines: DataFrame) -> DataFrame:
    """Units of known customers with what each had bought before the day of exposure.

    Orders and exposures are reduced to days first, so a customer's history is never
    longer than the number of days.
    """
    known = dedupe_units(units).where("customer_id IS NOT NULL AND attached IS NOT NULL AND exposed_at IS NOT NULL")
    known = known.withColumn("day", F.to_date("exposed_at"))
    orders = lines.where("customer_id IS NOT NULL").groupBy("customer_id", F.to_date("invoice_ts").alias("day"), "invoice_no")
    orders = orders.agg(F.sum("line_revenue").alias("spent")).groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("spent").alias("spent")
    )
    exposures = known.select("customer_id", "day").distinct().withColumn("exposure", F.lit(True))
    # An exposure comes before the orders of its own day.
    past = Window.partitionBy("customer_id").orderBy("day", F.desc_nulls_last("exposure")).rowsBetween(Window.unboundedPreceding, 0)
    last_order = F.max(F.when(F.col("orders").isNotNull(), F.col("day"))).over(past)
    history = orders.unionByName(exposures, allowMissingColumns=True).select(
        "customer_id",
        "day",
        "exposure",
        F.coalesce(F.sum("orders").over(past), F.lit(0)).cast("double").alias("orders_before"),
        F.coalesce(F.sum("spent").over(past), F.lit(0)).cast("double").alias("spent_before"),
        F.datediff("day", last_order).cast("double").alias("days_since_order"),
    )
    return known.join(history.where("exposure").drop("exposure"), ["customer_id", "day"]).select(
        "experiment",
        "customer_id",
        "exposed_at",
        "arm",
        "attached",
        (F.col("segment") == "returning").cast("double").alias("returning"),
        "pre_value",
        "orders_before",
        "spent_before",
        "days_since_order",
    )


def _bin(value: Column, edges: list[float]) -> Column:
    """0 for an unknown value, else 1 plus the number of edges below it."""
    above = sum((F.when(value > edge, 1).otherwise(0) for edge in edges), F.lit(1))
    return F.when(value.isNull(), 0).otherwise(above)


def _effect(prefix: str = "") -> tuple[Column, Column]:
    """Difference in the attach rate between the arms, and its variance."""
    n_c, n_t, x_c, x_t = (F.col(prefix + name) for name in ("n_c", "n_t", "x_c", "x_t"))
    # One success and one failure more keep the variance of small groups above zero.
    variance = lambda x, n: (x + 1) * (n - x + 1) / ((n + 2) * (n + 2) * n)
    return F.try_divide(x_t, n_t) - F.try_divide(x_c, n_c), variance(x_t, n_t) + variance(x_c, n_c)


def _arm_counts() -> list[Column]:
    control, treated, attached = F.col("arm") == CONTROL, F.col("arm") == TREATMENT, F.col("attached")
    counts = {"n_c": control, "n_t": treated, "x_c": control & attached, "x_t": treated & attached}
    return [F.count_if(which).cast("double").alias(name) for name, which in counts.items()]


def _splits(rows: DataFrame, min_units: int, min_z: float) -> DataFrame:
    """For each group the feature and bin at which the effect differs most, if it clearly does."""
    cells = rows.select("experiment", "rule", "arm", "attached", F.explode("bins").alias("feature", "bin"))
    cells = cells.groupBy("experiment", "rule", "feature", "bin").agg(*_arm_counts())
    whole = Window.partitionBy("experiment", "rule", "feature")
    upto = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    names = ("n_c", "n_t", "x_c", "x_t")
    sides = cells.select("*", *[F.sum(c).over(upto).alias(f"low_{c}") for c in names], *[F.sum(c).over(whole).alias(f"all_{c}") for c in names])
    sides = sides.select("*", *[(F.col(f"all_{c}") - F.col(f"low_{c}")).alias(f"high_{c}") for c in names])
    sides = sides.where(F.least("low_n_c", "low_n_t", "high_n_c", "high_n_t") >= min_units)
    (low, low_var), (high, high_var) = _effect("low_"), _effect("high_")
    z = F.abs(low - high) / F.sqrt(low_var + high_var)
    best = F.max(F.struct(z.alias("z"), "feature", F.col("bin").alias("at"))).alias("best")
    return sides.groupBy("experiment", "rule").agg(best).where(F.col("best.z") >= min_z).select("experiment", "rule", "best.feature", "best.at")


def customers_to_treat(exposed: DataFrame, depth: int = 3, min_units: int = 50, min_z: float = 3.0) -> DataFrame:
    """One row per experiment and customer: their group and what the treatment does for it.

    ``exposed`` is a result of ``exposed_customers``.  A group splits, up to ``depth``
    times, where the effects of its two sides are ``min_z`` standard errors apart and each
    arm keeps ``min_units`` units on either side.  Unknown values count as lowest.
    ``lift`` and ``p_value`` (no gain) come from customers whom the tree hasn't seen and
    are null if an arm has none.  ``treat`` is true where the gain is significant.  A
    customer exposed several times belongs to the group of the latest exposure.
    """
    exposed = stored(exposed)
    quantiles = exposed.approxQuantile(list(FEATURES), [i / (BINS - 1) for i in range(1, BINS - 1)], 0.005)
    edges = {name: sorted(set(values)) for name, values in zip(FEATURES, quantiles)}
    bins = F.create_map(*[part for name in FEATURES for part in (F.lit(name), _bin(F.col(name), edges[name]))])
    limits = F.create_map(*[part for name in FEATURES for part in (F.lit(name), F.array(*map(F.lit, edges[name])).cast("array<double>"))])
    rows = exposed.select(
        "experiment", "customer_id", "exposed_at", "arm", "attached", bins.alias("bins"), F.lit("").alias("rule"),
        (F.pmod(F.xxhash64("customer_id"), F.lit(2)) == 0).alias("grows"),
    )
    for _ in range(depth):
        splits = stored(_splits(rows.where("grows"), min_units, min_z))
        if splits.isEmpty():
            break
        low = F.col("bins")[F.col("feature")] <= F.col("at")
        limit = F.try_element_at(limits[F.col("feature")], F.col("at")).cast("string")
        known = F.concat(F.when(low, " <= ").otherwise(" > "), limit)
        side = F.concat("feature", F.when(F.col("at") > 0, known).when(low, " unknown").otherwise(" known"))
        rule = F.when(F.col("feature").isNull(), F.col("rule")).otherwise(F.concat_ws(" and ", F.nullif("rule", F.lit("")), side))
        rows = stored(rows.join(broadcast_if_small(splits), ["experiment", "rule"], "left").withColumn("rule", rule).drop("feature", "at"))
    lift, variance = _effect()
    measured = rows.where("NOT grows").groupBy("experiment", "rule").agg(*_arm_counts()).select(
        "experiment", "rule", lift.alias("lift"), F.when(lift.isNotNull(), normal_upper_tail(lift / F.sqrt(variance))).alias("p_value")
    )
    latest = F.max(F.struct("exposed_at", "rule"))["rule"].alias("rule")
    customers = rows.groupBy("experiment", "customer_id").agg(latest)
    return customers.join(broadcast_if_small(measured), ["experiment", "rule"], "left").select(
        "experiment", "customer_id", "rule", "lift", "p_value", F.coalesce(F.col("p_value") < ALPHA, F.lit(False)).alias("treat")
    )
