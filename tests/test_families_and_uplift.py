"""Product families and uplift groups against plain Python and planted effects."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tillroll.operators import families, uplift
from tillroll.plans import jobs
from tillroll.sources.tables import stored

AFFINITY = "antecedent string, antecedent_desc string, consequent string, consequent_desc string, pair_baskets long"


def modularity(pairs: list[tuple[str, str, int]], family: dict[str, str]) -> float:
    total = sum(w for *_, w in pairs)
    inside, degree = Counter(), Counter()
    for a, b, w in pairs:
        degree[family[a]] += w
        degree[family[b]] += w
        inside[family[a]] += w * (family[a] == family[b])
    return sum(inside[f] / total - (degree[f] / 2 / total) ** 2 for f in degree)


def moved_one_by_one(pairs: list[tuple[str, str, int]]) -> dict[str, str]:
    """Families from moving single products for as long as that raises modularity."""
    weights = defaultdict(Counter)
    for a, b, w in pairs:
        weights[a][b] = weights[b][a] = w
    total, family, moved = sum(w for *_, w in pairs), {a: a for a in weights}, True
    degree = {a: sum(weights[a].values()) for a in weights}
    while moved:
        moved = False
        for a in sorted(weights):
            load = Counter()
            for b in weights:
                load[family[b]] += degree[b] * (b != a)
            shared = Counter()
            for b, w in weights[a].items():
                shared[family[b]] += w
            gain = lambda f: shared[f] / total - degree[a] * load[f] / (2 * total * total)
            best = max(sorted(shared), key=gain)
            if gain(best) > gain(family[a]) + 1e-9:
                family[a], moved = best, True
    return family


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_families_are_connected_and_dense(spark, data_root, folder):
    affinity = stored(jobs.affinity_table(spark, os.path.join(data_root, folder)))
    pairs = [tuple(r) for r in affinity.select("antecedent", "consequent", "pair_baskets").collect()]
    rows = families.product_families(affinity).collect()
    family = {r.stock_code: r.family for r in rows}
    members = defaultdict(set)
    for code, first in family.items():
        members[first].add(code)
    assert len(rows) == len(family) and set(family) == {code for a, b, _ in pairs for code in (a, b)}
    assert all(r.n_products == len(members[r.family]) and r.family == min(members[r.family]) for r in rows)
    for first, codes in members.items():
        reached, frontier = {first}, [first]
        while frontier:
            at = frontier.pop()
            near = {b if a == at else a for a, b, _ in pairs if at in (a, b)} & codes - reached
            reached |= near
            frontier += near
        assert reached == codes
    assert modularity(pairs, family) >= modularity(pairs, moved_one_by_one(pairs)) - 0.02
    shuffled = families.product_families(stored(affinity.orderBy(F.rand(3)))).collect()
    assert sorted(shuffled) == sorted(rows)


def test_families_find_groups_and_keep_separate_ones_apart(spark):
    groups = ["abcd", "efgh", "ij"]
    pairs = [(x, x.upper(), y, y.upper(), 50) for g in groups for x in g for y in g if x < y] + [("d", "D", "e", "E", 25)]
    rows = families.product_families(spark.createDataFrame(pairs, AFFINITY)).collect()
    assert sorted(map(tuple, rows)) == [(x, x.upper(), g[0], len(g)) for g in groups for x in g]
    assert families.product_families(spark.createDataFrame([], AFFINITY)).count() == 0


def made_up_units(spark, effect: float):
    """12,000 exposures made up for the test; only those who spent over 100 respond."""
    share = lambda salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1000)) / 1000
    spent = F.pmod("id", F.lit(200)).cast("double")
    treated = share("arm") < 0.5
    chance = F.lit(0.1) + F.when(treated & (spent > 100), effect).otherwise(0.0)
    return spark.range(12_000).select(
        F.lit("e").alias("experiment"),
        F.col("id").alias("customer_id"),
        F.lit(datetime(2024, 5, 1)).alias("exposed_at"),
        F.when(treated, "treatment").otherwise("control").alias("arm"),
        (share("outcome") < chance).alias("attached"),
        F.lit(1.0).alias("returning"),
        spent.alias("pre_value"),
        F.pmod(F.xxhash64("id"), F.lit(9)).cast("double").alias("orders_before"),
        F.lit(0.0).alias("spent_before"),
        F.lit(None).cast("double").alias("days_since_order"),
    )


def test_planted_effect_is_found_among_unseen_customers(spark):
    exposed = made_up_units(spark, 0.3)
    rows = uplift.customers_to_treat(exposed).collect()
    assert len(rows) == 12_000
    right = sum(r.treat == (r.customer_id % 200 > 100) for r in rows)
    assert right >= 0.93 * len(rows)
    assert all(0.2 < r.lift < 0.4 for r in rows if r.treat and r.customer_id % 200 > 115)
    same = uplift.customers_to_treat(made_up_units(spark, 0.0)).select("rule", "treat").distinct().collect()
    assert [tuple(r) for r in same] == [("", False)]
    assert uplift.customers_to_treat(exposed.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_before_exposure_equals_a_plain_lookup(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    lines, units = jobs.clean_lines(spark, folder), jobs.units(spark, folder)
    orders = defaultdict(set)
    for r in lines.where("customer_id IS NOT NULL").collect():
        orders[r.customer_id].add((r.invoice_ts.date(), r.invoice_no))
    expected = Counter()
    for r in set(units.collect()):
        if None not in (r.customer_id, r.attached, r.exposed_at):
            before = [o for o in orders[r.customer_id] if o[0] < r.exposed_at.date()]
            days = (r.exposed_at.date() - max(before)[0]) // timedelta(1) if before else None
            expected[r.experiment, r.customer_id, r.exposed_at, r.arm, len(before), days] += 1
    got = uplift.exposed_customers(units, lines)
    assert expected == Counter(
        map(tuple, got.select("experiment", "customer_id", "exposed_at", "arm", "orders_before", "days_since_order").collect())
    )
