"""Exact distributed quantile scores equal a brute-force percent-rank score."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.operators import ranking


def brute_scores(values, descending=False):
    n = len(values)
    out = []
    for v in values:
        below = sum(1 for w in values if (w > v if descending else w < v))
        out.append(1 if n == 1 else min(5, max(1, math.ceil(5 * below / (n - 1)))))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=60), st.booleans(), st.integers(1, 6))
def test_scores_equal_brute_force(spark, values, descending, ranges):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    keyed = df.withColumn("_k", -df["v"] if descending else df["v"])
    ranks = ranking.value_ranks(keyed.select("_k"), "_k", ranges=ranges)
    from pyspark.sql import functions as F

    scores = keyed.join(ranks, "_k").select("id", ranking.score_from_rank(F.col("below"), F.col("n")).alias("s"))
    got = dict(scores.collect())
    expected = brute_scores(values, descending)
    assert [got[i] for i in range(len(values))] == expected


def test_quantile_scores_keeps_rows_and_ties(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(100)], "id long, m double")
    out = ranking.quantile_scores(df, "m", "score").collect()
    assert len(out) == 100
    by_value = {}
    for r in out:
        by_value.setdefault(r["m"], set()).add(r["score"])
    assert all(len(s) == 1 for s in by_value.values())
    ordered = sorted((v, next(iter(s))) for v, s in by_value.items())
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))
