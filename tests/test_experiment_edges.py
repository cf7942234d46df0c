"""Experiment and scenario jobs on data without spread, without failures or without rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime
from statistics import NormalDist

import pyarrow.parquet as pq
import pytest

from tillroll.functions.stats import normal_upper_tail
from tillroll.operators import baskets, experiments
from tillroll.plans import jobs

UNITS = """unit_id long, experiment string, customer_id long, segment string, arm string, exposed_at timestamp,
attached boolean, returned boolean, order_value double, pre_value double"""


def units(spark, rows):
    at = datetime(2024, 1, 1)
    return spark.createDataFrame([(i, "e", i, "new", arm, at, attached, False, value, before) for i, (arm, attached, value, before) in enumerate(rows)], UNITS)


def test_one_arm_without_spread_is_no_win(spark):
    table = units(spark, [("control", True, 10.0, 1.0)] * 9 + [("treatment", True, 20.0 + i, 1.0) for i in range(9)])
    row = experiments.welch_log_test(table).first()
    assert (row.t, row.df, row.p_value, row.significant) == (None, None, None, False)


def test_constant_covariate_leaves_means_alone(spark):
    table = units(spark, [("control", True, 10.0 + i, 0.0) for i in range(4)] + [("treatment", True, 20.0 + i, 0.0) for i in range(4)])
    row = experiments.cuped_adjust(table).first().asDict()
    assert row["theta"] is None and row["rho"] is None
    assert {11.5, 21.5} <= {v for v in row.values() if isinstance(v, float)}


def test_calibration_when_every_unit_attached(spark):
    table = units(spark, [("control", True, 1.0, 1.0), ("treatment", True, 1.0, 1.0)] * 20)
    assert len(experiments.power_calibration(table, splits=5).collect()) == 1
    assert len(experiments.aa_calibration(table, splits=5).collect()) == 1


def test_calibration_finds_few_false_wins_and_more_true_ones(spark):
    table = units(spark, [("control", i % 3 == 0, 1.0, 1.0) for i in range(3000)])
    share = lambda row: next(v for v in row if isinstance(v, float) and 0 <= v <= 1)
    false_wins = share(experiments.aa_calibration(table, splits=300).first())
    power = share(experiments.power_calibration(table, splits=300).first())
    assert false_wins < 0.12 < 0.5 < power


def test_normal_tail_is_exact(spark):
    values = [-3.0, 0.0, 2.49, 4.0, 8.0]
    table = spark.createDataFrame([(v,) for v in values] + [(None,)], "z double")
    got = [r[0] for r in table.select(normal_upper_tail("z")).collect()]
    assert got[:-1] == pytest.approx([math.erfc(v / math.sqrt(2)) / 2 for v in values], rel=1e-12)
    assert got[1] == 1 - NormalDist().cdf(0) and got[-1] is None


def test_capture_pairs_every_product_with_every_scenario(spark):
    chances = spark.createDataFrame([("A", 100.0), ("B", 10.05)], "recommend_code string, gross_revenue_ceiling double")
    rates = spark.createDataFrame([("half", 0.5), ("all", 1.0)], "scenario string, capture_rate double")
    got = {(r.recommend_code, r.scenario): r.captured_revenue for r in baskets.crosssell_capture(chances, rates).collect()}
    assert got == {("A", "half"): 50.0, ("A", "all"): 100.0, ("B", "half"): 5.03, ("B", "all"): 10.05}
    assert baskets.crosssell_capture(chances, rates.where("scenario = ''")).count() == 0


def z_test(units, outcome):
    """Arm sizes, shares and p-value of a pooled one-sided test, by hand."""
    arms = {arm: [u[outcome] for u in units if u["arm"] == arm and u[outcome] is not None] for arm in ("control", "treatment")}
    (n_c, x_c), (n_t, x_t) = ((len(v), sum(v)) for v in arms.values())
    if not n_c or not n_t or (x_c + x_t) in (0, n_c + n_t):
        return None
    share = (x_c + x_t) / (n_c + n_t)
    z = (x_t / n_t - x_c / n_c) / math.sqrt(share * (1 - share) * (1 / n_c + 1 / n_t))
    return math.erfc(z / math.sqrt(2)) / 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decisions_match_hand_made_tests(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    distinct = {u["unit_id"]: u for u in pq.read_table(os.path.join(folder, "ab_units.parquet")).to_pylist()}
    groups = defaultdict(list)
    for u in distinct.values():
        groups[u["experiment"],].append(u)
        groups[u["experiment"], u["segment"]].append(u)
    attach = {r.experiment: r.p_value for r in jobs.run_proportion_test(spark, folder).collect()}
    returns = {r.experiment: (r.p_value, r.guardrail_ok) for r in jobs.run_guardrail_test(spark, folder).collect()}
    by_segment = {(r.experiment, r.segment): r for r in jobs.run_experiment_decision_by_segment(spark, folder).collect()}
    whole = {(r.experiment,): r for r in jobs.run_experiment_readout(spark, folder).collect()}
    for key, members in groups.items():
        win, harm = z_test(members, "attached"), z_test(members, "returned")
        row = (whole | by_segment)[key]
        assert (row.attach_p_value, row.return_p_value) == pytest.approx((win, harm))
        better = win is not None and win < 0.05
        assert row.decision == ("DO NOT SHIP" if not better else "SHIP" if harm is not None and harm > 0.05 else "HOLD")
        if len(key) == 1:
            assert attach[key[0]] == pytest.approx(win)
            assert returns[key[0]] == (pytest.approx(harm), None if harm is None else harm > 0.05)
