"""Pair counting and cross-sell against brute force on small made-up baskets."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators import baskets
from tillroll.sources.tables import stored


def lines_from(spark, basket_map, repeat_first=True):
    """Made-up clean lines: one row per (invoice, item), the first line repeated."""
    rows = []
    for inv, items in basket_map.items():
        for j, item in enumerate(items):
            rows.append((inv, item, f"desc {item}", 1, 2.5, 2.5, 1, "UK"))
            if repeat_first and j == 0:
                rows.append((inv, item, f"desc {item}", 1, 2.5, 2.5, 1, "UK"))
    return spark.createDataFrame(
        rows,
        "invoice_no string, stock_code string, description string, quantity int, unit_price double, "
        "line_revenue double, customer_id bigint, country string",
    )


def brute_pairs(basket_map, threshold):
    counts = Counter()
    for items in basket_map.values():
        for a, c in itertools.combinations(sorted(set(items)), 2):
            counts[(a, c)] += 1
    return {k: v for k, v in counts.items() if v >= threshold}


BASKETS = {
    "1": ["10", "9", "A", "b"],
    "2": ["10", "9"],
    "3": ["9", "A", "b", "B"],
    "4": ["10"],
    # One basket far larger than the chunk size, to exercise the split.
    "5": [f"P{i:03d}" for i in range(40)] + ["10", "9"],
    "6": [f"P{i:03d}" for i in range(0, 40, 3)],
}


def test_pair_counts_equal_brute_force_with_chunked_baskets(spark):
    lines = lines_from(spark, BASKETS)
    for threshold in (1, 2):
        got = {
            (r["antecedent"], r["consequent"]): r["pair_baskets"]
            for r in baskets.pair_counts(lines, threshold, chunk_items=3).collect()
        }
        assert got == brute_pairs(BASKETS, threshold)


def test_pair_antecedent_is_smaller_as_text(spark):
    rows = baskets.pair_counts(lines_from(spark, {"1": ["10", "9"], "2": ["9", "10"]}), 1).collect()
    assert [(r["antecedent"], r["consequent"], r["pair_baskets"]) for r in rows] == [("10", "9", 2)]


def test_item_support_counts_baskets_not_lines(spark):
    rows = {r["stock_code"]: (r["n_baskets"], r["total_baskets"]) for r in baskets.item_support(lines_from(spark, BASKETS)).collect()}
    assert rows["10"] == (4, 6)
    assert rows["9"] == (4, 6)


def test_crosssell_shortcut_equals_explicit_missed_baskets(spark):
    lines = lines_from(spark, BASKETS)
    affinity = baskets.product_affinity(lines, 1, min_lift=0.0)
    fast = baskets.crosssell_opportunity(lines, affinity, min_lift=0.0).orderBy("recommend_code").collect()
    slow = baskets.crosssell_from_missed(baskets.missed_baskets(lines, affinity, min_lift=0.0), lines).orderBy("recommend_code").collect()
    assert fast == slow and len(fast) > 0


def test_recommendations_rank_and_limit(spark):
    lines = lines_from(spark, BASKETS)
    recs = baskets.recommendations(baskets.product_affinity(lines, 1, min_lift=0.0), k=2)
    per_product = recs.groupBy("product").agg(F.max("rec_rank").alias("m"), F.count("*").alias("c")).collect()
    assert all(r["m"] == r["c"] <= 2 for r in per_product)


def test_product_group_affinity_matches_brute_force(spark):
    group_of = {"A1": "bags", "A2": "bags", "K1": "kitchen", "G1": "garden"}
    catalog = spark.createDataFrame(list(group_of.items()), "stock_code string, product_group string")
    # "a2" is a lower-case form of a catalogued code; "X9" is not in the catalog.
    basket_map = {
        "i1": ["A1", "K1"],
        "i2": ["a2", "K1", "A1"],
        "i3": ["A1", "G1", "X9"],
        "i4": ["K1", "G1"],
        "i5": ["X9"],
        "i6": ["A2", "K1"],
    }
    got = {
        (r["antecedent_group"], r["consequent_group"]): (r["pair_baskets"], r["support"], r["confidence"], r["lift"])
        for r in baskets.product_group_affinity(lines_from(spark, basket_map), catalog, min_pair_baskets=1, min_lift=0.0).collect()
    }

    groups = {inv: {group_of.get(code.upper(), "unlisted") for code in items} for inv, items in basket_map.items()}
    n = len(groups)
    support = Counter(g for gs in groups.values() for g in gs)
    pairs = Counter(p for gs in groups.values() for p in itertools.combinations(sorted(gs), 2))

    def half_away(x, places):
        scale = 10**places
        return math.copysign(math.floor(abs(x) * scale + 0.5), x) / scale

    want = {}
    for (a, c), n_ac in pairs.items():
        conf = n_ac / support[a]
        want[(a, c)] = (n_ac, half_away(n_ac / n, 4), half_away(conf, 3), half_away(conf / (support[c] / n), 2))
    assert got == want
    assert got[("bags", "kitchen")][0] == 3


def steps_after(df, step):
    """The steps that a plan takes on the rows of its last such step."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert step in plan
    return plan.split(step)[0]


def test_pairs_are_counted_where_they_arrive(spark):
    counts = baskets.pair_counts(lines_from(spark, BASKETS), 1)
    assert "Exchange" not in steps_after(counts, "Generate explode")


def test_tasks_that_read_lines_or_items_do_not_sort_them(spark):
    items = baskets.basket_items(lines_from(spark, BASKETS))
    for table in (items, baskets.product_stats(items)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" in plan
        assert "Aggregate" not in plan.split("Exchange")[-1]
    stats = baskets.product_stats(spark.createDataFrame(items.collect(), items.schema))
    before_shuffle = stats._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "HashAggregate" in before_shuffle and "SortAggregate" not in before_shuffle
    labels = [("1", "a", "old name", 100, 1), ("2", "a", "Name", 300, 1), ("3", "a", None, 200, 2)]
    named = spark.createDataFrame(labels, items.schema)
    assert [tuple(r) for r in baskets.product_stats(named).collect()] == [("a", 3, "Name", 0.015)]


def test_rules_and_opportunity_sum_up_products_once(spark):
    lines = lines_from(spark, BASKETS)
    items = stored(baskets.basket_items(lines))
    affinity = baskets.affinity_from_items(items, 1, min_lift=0.0)
    opportunity = baskets.crosssell_opportunity(lines, stored(affinity), min_lift=0.0)
    for result in (affinity, opportunity):
        assert result.count() > 0
        # Labels of single items are read only where products are summed up.
        assert not re.search(r"\b_desc#", result._jdf.queryExecution().executedPlan().toString())


def test_missed_baskets_are_not_shuffled(spark):
    lines = lines_from(spark, BASKETS)
    missed = baskets.missed_baskets(lines, baskets.product_affinity(lines, 1, min_lift=0.0), min_lift=0.0)
    assert "Exchange" not in steps_after(missed, "Generate inline")


def test_candidates_of_customers_are_not_shuffled(spark):
    lines = lines_from(spark, BASKETS)
    recs = baskets.recommendations(baskets.product_affinity(lines, 1, min_lift=0.0))
    assert "Exchange" not in steps_after(baskets.customer_recommendations(lines, recs), "Generate inline")


def test_only_pairs_with_a_new_item_count(spark):
    rows = [("1", "a", True), ("1", "b", False), ("1", "c", False), ("2", "a", False), ("2", "b", True), ("3", "b", False), ("3", "c", False)]
    items = spark.createDataFrame(rows, "invoice_no string, stock_code string, is_new boolean")
    products = baskets.numbered_products(items.groupBy("stock_code").agg(F.count("*").alias("n_baskets")))
    counts = baskets.named_pairs(baskets.shared_baskets(items, products, new="is_new"), products)
    got = {tuple(r) for r in counts.groupBy("antecedent", "consequent").agg(F.sum("pair_baskets")).collect()}
    assert got == {("a", "b", 2), ("a", "c", 1)}
