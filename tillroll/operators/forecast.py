"""Who buys again within the next 90 days.

A customer's purchase days up to a date give a few features; whether they bought
in the 90 days after it is the outcome.  Earlier dates, 90 days apart, give the
examples from which a logistic regression learns, so nothing after the forecast
date is ever looked at.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import money_units
from ..sources.tables import stored

HORIZON_DAYS = 90
TRAINING_DATES = 4
RECENT_DAYS = (30, 90, 180, 360)


def purchase_days(lines: DataFrame) -> DataFrame:
    """One row per known customer and day with a sale, with what was spent."""
    known = lines.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
    return known.groupBy("customer_id", F.to_date("invoice_ts").alias("day")).agg(F.sum(money_units(F.col("line_revenue"))).alias("units"))


def examples(days: DataFrame, dates: list[date]) -> DataFrame:
    """Features and outcome of every customer seen before each of the dates."""
    at = F.explode(F.array(*[F.lit(d) for d in dates])).alias("at")
    age = F.datediff("at", "day")  # days from the purchase to the date; 0 or less is after it
    past = age > 0
    seen = days.select("*", at).where(age > -HORIZON_DAYS).groupBy("customer_id", "at").agg(
        F.max(~past).alias("bought"),
        F.min(F.when(past, age)).alias("recency"),
        F.max(F.when(past, age)).alias("tenure"),
        F.count_if(past).alias("visits"),
        F.sum(F.when(past, F.col("units"))).alias("units"),
        *[F.count_if(past & (age <= n)).alias(f"visits_{n}") for n in RECENT_DAYS],
    )
    gap = F.col("tenure") / F.col("visits")
    return seen.where("visits > 0").select(
        "customer_id",
        "bought",
        F.log1p("recency").alias("recency"),
        F.log1p("tenure").alias("tenure"),
        F.log1p("visits").alias("visits"),
        F.log1p(gap).alias("gap"),
        F.log1p(F.col("recency") / gap).alias("lateness"),
        F.log1p(F.greatest("units", F.lit(0))).alias("spent"),
        *[F.log1p(f"visits_{n}").alias(f"visits_{n}") for n in RECENT_DAYS],
    )


def fit_logistic(known: DataFrame, names: list[str], ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a constant and the named features, by Newton's method.

    Each step needs only sums of products of features, which Spark adds up in one pass.
    """
    x = [F.lit(1.0), *[F.col(n) for n in names]]
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    weights = np.zeros(len(x))
    for _ in range(steps):
        chance = probability(weights, names)
        with_chance = known.withColumn("_p", chance).withColumn("_v", F.col("_p") * (1 - F.col("_p")))
        slopes = [F.sum(c * (F.col("bought").cast("double") - F.col("_p"))) for c in x]
        sums = list(with_chance.agg(*slopes, *[F.sum(x[i] * x[j] * F.col("_v")) for i, j in pairs]).first())
        curve = ridge * np.eye(len(x))
        for (i, j), value in zip(pairs, sums[len(x) :]):
            curve[i, j] += value
            curve[j, i] = curve[i, j]
        change = np.linalg.solve(curve, np.array(sums[: len(x)]) - ridge * weights)
        weights += change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def probability(weights: np.ndarray, names: list[str]) -> Column:
    score = F.lit(float(weights[0]))
    for weight, name in zip(weights[1:], names):
        score = score + float(weight) * F.col(name)
    return 1 / (1 + F.exp(-score))


def repurchase_forecast(days: DataFrame, at: date) -> DataFrame:
    """Chance that each customer seen before ``at`` buys in the 90 days from then on.

    ``days`` is a stored table of ``purchase_days``.  ``bought`` says what happened,
    as far as ``days`` reaches.  Without examples of both outcomes everyone gets
    the same chance: the share seen so far, drawn towards one half.
    """
    known = stored(examples(days.where(F.col("day") < F.lit(at)), [at - timedelta(HORIZON_DAYS * i) for i in range(1, TRAINING_DATES + 1)]))
    n, bought = known.agg(F.count(F.lit(1)), F.count_if("bought")).first()
    asked = stored(examples(days, [at]))
    if bought in (0, n):
        return asked.select("customer_id", F.lit((bought + 1) / (n + 2)).alias("probability"), "bought")
    names = [c for c in known.columns if c not in ("customer_id", "bought")]
    return asked.select("customer_id", probability(fit_logistic(known, names), names).alias("probability"), "bought")
