"""Experiment statistics against hand-checkable values, on small made-up unit tables."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.functions import stats
from tillroll.functions.hashing import SaltedTexts
from tillroll.operators import experiments

UNIT_SCHEMA = (
    "unit_id bigint, experiment string, customer_id bigint, segment string, arm string, "
    "exposed_at timestamp_ntz, attached boolean, returned boolean, order_value double, pre_value double"
)


def units_with_counts(spark, x_c, n_c, x_t, n_t, column="attached"):
    """Made-up units: x of n true per arm for one outcome column."""
    import datetime as dt

    rows = []
    uid = 0
    for arm, x, n in (("control", x_c, n_c), ("treatment", x_t, n_t)):
        for i in range(n):
            uid += 1
            flag = i < x
            rows.append(
                (uid, "exp", None, "new", arm, dt.datetime(2024, 1, 1), flag if column == "attached" else False,
                 flag if column == "returned" else False, None, None)
            )
    return spark.createDataFrame(rows, UNIT_SCHEMA)


def test_proportion_test_check_value(spark):
    row = experiments.proportion_test(units_with_counts(spark, 309, 3817, 371, 3817)).collect()[0]
    assert round(row["z"], 4) == 2.4911
    assert round(row["p_value"], 4) == 0.0064
    assert row["lift"] == pytest.approx(371 / 309 - 1)


def test_guardrail_check_values(spark):
    bad = experiments.guardrail_test(units_with_counts(spark, 565, 3817, 640, 3817, "returned"), "returned").collect()[0]
    assert round(bad["p_value"], 4) == 0.0093 and bad["guardrail_ok"] is False
    even = experiments.guardrail_test(units_with_counts(spark, 565, 3817, 565, 3817, "returned"), "returned").collect()[0]
    assert even["p_value"] == pytest.approx(0.5, abs=1e-7) and even["guardrail_ok"] is True


def test_empty_arm_gives_null_statistics_and_no_ship(spark):
    u = units_with_counts(spark, 3, 10, 0, 0)
    row = experiments.proportion_test(u).collect()[0]
    assert row["z"] is None and row["p_value"] is None
    assert experiments.experiment_readout(u).collect()[0]["decision"] == "DO NOT SHIP"


def test_repeated_unit_rows_count_once(spark):
    u = units_with_counts(spark, 30, 100, 40, 100)
    doubled = u.unionByName(u.limit(50))
    a = experiments.proportion_test(u).collect()[0]
    b = experiments.proportion_test(doubled).collect()[0]
    assert a == b


def test_welch_check_value(spark):
    import datetime as dt

    values = [("control", v) for v in (10, 20, 40)] + [("treatment", v) for v in (20, 40, 80, 320)]
    rows = [(i, "exp", None, "new", arm, dt.datetime(2024, 1, 1), None, None, float(v), None) for i, (arm, v) in enumerate(values)]
    row = experiments.welch_log_test(spark.createDataFrame(rows, UNIT_SCHEMA)).collect()[0]
    assert round(row["t"], 4) == 1.6977
    assert round(row["df"], 4) == 4.8496
    assert 0 < row["p_value"] < 1 and row["significant"] is False


def test_cuped_check_value(spark):
    import datetime as dt

    pairs = [("control", 1, 2), ("control", 2, 4), ("control", 3, 6), ("treatment", 2, 5), ("treatment", 3, 7), ("treatment", 4, 9)]
    rows = [(i, "exp", None, "new", arm, dt.datetime(2024, 1, 1), None, None, float(y), float(x)) for i, (arm, x, y) in enumerate(pairs)]
    row = experiments.cuped_adjust(spark.createDataFrame(rows, UNIT_SCHEMA)).collect()[0]
    assert round(row["theta"], 4) == 2.2727
    assert round(row["rho"] ** 2, 4) == 0.9630
    assert round(row["adj_diff"], 4) == 0.7273
    assert row["raw_diff"] == pytest.approx(3.0)


def test_sample_size_proportion_check_value(spark):
    df = spark.createDataFrame([(0.081,)], "p0 double")
    p1, n = experiments.proportion_sample_size(F.col("p0"))
    assert df.select(n).collect()[0][0] == 3817


def test_t_test_sample_size_known_values():
    # One-sided two-sample t-test, alpha 0.05, power 0.80: d = 0.8 needs 21 per arm.
    assert stats.t_test_sample_size(0.8) == 21
    n = stats.t_test_sample_size(0.5)
    assert stats.t_test_power(n, 0.5) >= 0.8 > stats.t_test_power(n - 1, 0.5)


def test_student_t_tail_values():
    assert stats.t_sf(2.0, 10) == pytest.approx(0.036694017, abs=1e-8)
    assert stats.t_ppf_upper(0.05, 10) == pytest.approx(1.812461123, abs=1e-8)
    assert stats.t_two_sided_p(0.0, 5) == pytest.approx(1.0)


def test_assign_arms_matches_md5_rule(spark):
    u = spark.createDataFrame([(7000000000003,), (7000000000003,), (42,)], "unit_id bigint")
    got = {r["unit_id"]: (r["bucket"], r["arm"]) for r in experiments.assign_arms(u).collect()}
    assert len(got) == 2
    for unit, (bucket, arm) in got.items():
        digest = hashlib.md5(f"fbt-next{unit}".encode()).hexdigest()
        expected = int(digest[:8], 16) / 2**32
        assert bucket == expected
        assert arm == ("treatment" if expected < 0.5 else "control")


def test_hex_prefix_bucket_test_equals_numeric(spark):
    u = spark.range(5000).select(F.col("id").alias("unit_id"), F.rand(7).alias("share"))
    salt = F.lit("pw9:")
    mismatches = u.where(
        experiments.salted_bucket_below(F.col("unit_id"), salt, F.col("share"))
        != (experiments.salted_bucket(F.col("unit_id"), salt) < F.col("share"))
    ).count()
    assert mismatches == 0


def test_salted_texts_match_md5():
    texts = np.random.default_rng(1).integers(0, 256, (20, 60)).astype(np.uint8)
    for length in (0, 13, 48, 60):
        units = SaltedTexts(texts[:, :length])
        for salts in ([b"aa7:", b"pw8:"], [b"pw1999:"]):
            salt, row = np.repeat(np.arange(len(salts)), 20), np.tile(np.arange(20), len(salts))
            expected = [int(hashlib.md5(salts[s] + texts[r, :length].tobytes()).hexdigest()[:8], 16) for s, r in zip(salt, row)]
            assert units.heads(salts, salt, row).tolist() == expected


def test_split_tests_match_plain_hashing(spark):
    """Ids of several lengths, and one unit without an id, which is never treated."""
    attached = {i: (i or 0) % 3 == 0 for i in [None, *range(5, 120)]}
    rows = [(i, name, y) for i, y in attached.items() for name in ("one", None)]
    units = spark.createDataFrame(rows, "unit_id long, experiment string, attached boolean")
    got = {(r.experiment, r.split): r.p_value for r in experiments._split_tests(units, "attached", 12, 0.0, ["experiment"]).collect()}

    def below(salt, unit, share):
        return unit is not None and int(hashlib.md5(f"{salt}{unit}".encode()).hexdigest()[:8], 16) / 2**32 < share

    def p_value(split, p0):
        arms = {True: [], False: []}
        for unit, y in attached.items():
            treated = below(f"aa{split}:", unit, 0.5)
            arms[treated].append(y or (treated and below(f"pw{split}:", unit, p0 * 0.2 / (1 - p0))))
        (x_t, n_t), (x_c, n_c) = ((sum(arms[t]), len(arms[t])) for t in (True, False))
        pooled = (x_t + x_c) / (n_t + n_c)
        z = (x_t / n_t - x_c / n_c) / math.sqrt(pooled * (1 - pooled) * (1 / n_t + 1 / n_c))
        return math.erfc(z / math.sqrt(2)) / 2

    assert got == {(name, s): pytest.approx(p_value(s, 0.0), abs=1e-6) for name in ("one", None) for s in range(12)}
    lifted = {r.split: r.p_value for r in experiments._split_tests(units.where("experiment = 'one'"), "attached", 12, 0.2, ["experiment"]).collect()}
    share = sum(attached.values()) / len(attached)
    assert lifted == {s: pytest.approx(p_value(s, share), abs=1e-6) for s in range(12)}


def test_sequential_monitor_is_monotone(spark, sf_mid):
    from tillroll.sources.tables import read_table

    rows = experiments.sequential_monitor(read_table(spark, sf_mid, "ab_units")).orderBy("experiment", "day").collect()
    last = {}
    for r in rows:
        p = r["always_valid_p"]
        assert 0 <= p <= 1
        if r["experiment"] in last:
            assert p <= last[r["experiment"]] + 1e-15
        last[r["experiment"]] = p
    assert not math.isnan(p)


def test_attach_rate_by_segment_matches_brute_force(spark):
    import datetime as dt
    from collections import defaultdict

    d = dt.date
    # (invoice, stock_code, customer, month); history covers both periods.
    rows = [
        ("h1", "A", 1, d(2023, 11, 1)),  # customer 1 is returning in 2024
        ("t1", "A", 1, d(2024, 1, 1)),
        ("t1", "B", 1, d(2024, 1, 1)),
        ("t1", "B", 1, d(2024, 1, 1)),  # repeated line counts once
        ("t2", "A", 2, d(2024, 1, 1)),  # customer 2 new in Jan, no hit
        ("t3", "C", 2, d(2024, 2, 1)),  # returning by Feb; C has recs, D absent
        ("t4", "C", 3, d(2024, 2, 1)),
        ("t4", "D", 3, d(2024, 2, 1)),  # new customer with a hit
        ("t5", "Z", 4, d(2024, 2, 1)),  # no recommended product: not eligible
    ]
    recs = {"A": ["B"], "B": ["A"], "C": ["D", "A"]}
    history = spark.createDataFrame(rows, "invoice_no string, stock_code string, customer_id bigint, invoice_month date")
    test = history.where(F.col("invoice_month") >= d(2024, 1, 1))
    rec_df = spark.createDataFrame([(p, r) for p, rs in recs.items() for r in rs], "product string, recommended string")
    got = {
        (r["invoice_month"], r["segment"]): (r["eligible_orders"], r["attached_orders"], r["attach_rate"])
        for r in experiments.attach_rate_by_segment(history, test, rec_df).collect()
    }

    cohort = {}
    for _, _, c, m in rows:
        cohort[c] = min(cohort.get(c, m), m)
    baskets = defaultdict(set)
    meta = {}
    for inv, code, c, m in rows:
        if m >= d(2024, 1, 1):
            baskets[inv].add(code)
            meta[inv] = (m, c)
    want = defaultdict(lambda: [0, 0])
    for inv, items in baskets.items():
        if not items & recs.keys():
            continue
        m, c = meta[inv]
        key = (m, "new" if cohort[c] == m else "returning")
        want[key][0] += 1
        want[key][1] += any(r in items for p in items for r in recs.get(p, []))
    want = {k: (e, a, round(a / e, 4)) for k, (e, a) in want.items()}
    assert got == want
    assert got[(d(2024, 2, 1), "new")] == (1, 1, 1.0)
