"""A/B-test design and analysis on a table of experiment units.

Every test aggregates the unit table once per group (``by``), reducing each
group to per-arm counts or moments; the statistic is then column arithmetic
on those few rows.  Nothing is simulated: calibration re-splits the real
units by salted hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ..functions.hashing import SaltedTexts
from ..functions.numeric import money_units, round_half_away, sum_units
from ..functions.stats import (
    ALPHA,
    Z_ALPHA,
    Z_POWER,
    normal_upper_tail,
    pooled_z,
    t_test_sample_size_udf,
    t_two_sided_p_udf,
)
from ..sources.tables import broadcast_if_small, parallelism

CONTROL = "control"
TREATMENT = "treatment"


def dedupe_units(units: DataFrame) -> DataFrame:
    """Count exact repeated unit rows (at-least-once logging) once."""
    return units.distinct()


def salted_bucket(unit: Column, salt: Column) -> Column:
    """Stable value in [0, 1): first 8 hex digits of md5(salt || unit) / 2^32."""
    digest = F.md5(F.concat(salt, unit.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").cast("double") / F.lit(float(2**32))


def salted_bucket_below(unit: Column, salt: Column, share: Column) -> Column:
    """``salted_bucket(unit, salt) < share`` without parsing the digest as a number.

    The bucket is the first 8 hex digits over 2^32, so it is below ``share``
    exactly when those digits, as fixed-width lower-case hex, sort before the
    hex of ``ceil(share * 2^32)``.
    """
    digest8 = F.substring(F.md5(F.concat(salt, unit.cast("string"))), 1, 8)
    bound = F.ceil(share * F.lit(float(2**32)))
    bound_hex = F.lpad(F.lower(F.hex(bound)), 8, "0")
    return F.when(bound >= F.lit(2**32), F.lit(True)).when(bound <= 0, F.lit(False)).otherwise(digest8 < bound_hex)


def assign_arms(units: DataFrame, unit: str = "unit_id", salt: str = "fbt-next", treatment_share: float = 0.5) -> DataFrame:
    """Stable salted split of distinct units into control and treatment.

    The same unit and salt give the same arm on any machine and in any run.
    """
    bucket = salted_bucket(F.col(unit), F.lit(salt))
    return (
        units.select(unit)
        .where(F.col(unit).isNotNull())
        .distinct()
        .select(unit, bucket.alias("bucket"))
        .select(unit, "bucket", F.when(F.col("bucket") < treatment_share, TREATMENT).otherwise(CONTROL).alias("arm"))
    )


def _arm_count_aggs(outcome: str, prefix: str = "", arm: str = "arm") -> list[Column]:
    """Per arm: units with a non-NULL outcome and units with a true outcome."""
    known = F.col(outcome).isNotNull()
    is_c = F.col(arm) == CONTROL
    is_t = F.col(arm) == TREATMENT
    return [
        F.count_if(is_c & known).alias(f"{prefix}n_control"),
        F.count_if(is_t & known).alias(f"{prefix}n_treatment"),
        F.count_if(is_c & F.col(outcome)).alias(f"{prefix}x_control"),
        F.count_if(is_t & F.col(outcome)).alias(f"{prefix}x_treatment"),
    ]


def _arm_counts(units: DataFrame, outcome: str, by: Sequence[str]) -> DataFrame:
    return units.groupBy(*by).agg(*_arm_count_aggs(outcome))


def _proportion_columns(prefix: str = "") -> list[Column]:
    n_c, n_t, x_c, x_t = (F.col(c) for c in ("n_control", "n_treatment", "x_control", "x_treatment"))
    p_c = F.try_divide(x_c.cast("double"), n_c)
    p_t = F.try_divide(x_t.cast("double"), n_t)
    z = pooled_z(x_c, n_c, x_t, n_t)
    return [
        p_c.alias(f"{prefix}p_control"),
        p_t.alias(f"{prefix}p_treatment"),
        z.alias(f"{prefix}z"),
        normal_upper_tail(z).alias(f"{prefix}p_value"),
        F.when(p_c != 0, p_t / p_c - F.lit(1.0)).alias(f"{prefix}lift"),
    ]


def proportion_test(units: DataFrame, outcome: str = "attached", by: Sequence[str] = ("experiment",)) -> DataFrame:
    """One-sided pooled two-proportion z-test, treatment against control, per group.

    Units with a NULL outcome are left out.  ``z`` and ``p_value`` are NULL
    when an arm is empty or the pooled share is 0 or 1; ``lift`` is NULL
    when the control share is 0.
    """
    by = list(by)
    counts = _arm_counts(dedupe_units(units), outcome, by)
    return counts.select(
        *by,
        *[F.col(c).cast("long").alias(c) for c in ("n_control", "n_treatment", "x_control", "x_treatment")],
        *_proportion_columns(),
    )


def guardrail_test(units: DataFrame, guardrail: str = "returned", by: Sequence[str] = ("experiment",), alpha: float = ALPHA) -> DataFrame:
    """Does treatment significantly raise a harmful outcome?  ``guardrail_ok`` unless it does."""
    tested = proportion_test(units, guardrail, by)
    return tested.select(
        *by,
        "n_control",
        "n_treatment",
        "p_control",
        "p_treatment",
        "z",
        "p_value",
        (F.col("p_value") > alpha).alias("guardrail_ok"),
    )


def welch_log_test(units: DataFrame, value: str = "order_value", by: Sequence[str] = ("experiment",), alpha: float = ALPHA) -> DataFrame:
    """Welch t-test on ln(value); significant only if the raw treatment mean is higher.

    Units with a NULL or non-positive value are left out.  Statistics are
    NULL when an arm has under two units or zero variance.
    """
    by = list(by)
    u = dedupe_units(units).where(F.col(value) > 0)
    log_v = F.log(F.col(value))
    aggs = []
    for name, arm in (("c", CONTROL), ("t", TREATMENT)):
        in_arm = F.col("arm") == arm
        aggs += [
            F.count_if(in_arm).alias(f"n_{name}"),
            F.avg(F.when(in_arm, log_v)).alias(f"m_{name}"),
            F.var_samp(F.when(in_arm, log_v)).alias(f"v_{name}"),
            F.avg(F.when(in_arm, F.col(value))).alias(f"raw_{name}"),
        ]
    moments = u.groupBy(*by).agg(*aggs)
    se_c = F.col("v_c") / F.col("n_c")
    se_t = F.col("v_t") / F.col("n_t")
    valid = (F.col("n_c") >= 2) & (F.col("n_t") >= 2) & (F.col("v_c") > 0) & (F.col("v_t") > 0)
    t = F.when(valid, (F.col("m_t") - F.col("m_c")) / F.sqrt(se_c + se_t))
    df = F.when(
        valid,
        (se_c + se_t) * (se_c + se_t)
        / (se_t * se_t / (F.col("n_t") - F.lit(1)) + se_c * se_c / (F.col("n_c") - F.lit(1))),
    )
    stats = moments.select(*by, "n_c", "n_t", "raw_c", "raw_t", t.alias("t"), df.alias("df"))
    p = t_two_sided_p_udf(F.col("t"), F.col("df"))
    return stats.select(
        *by,
        F.col("n_c").cast("long").alias("n_control"),
        F.col("n_t").cast("long").alias("n_treatment"),
        F.col("raw_c").alias("mean_control"),
        F.col("raw_t").alias("mean_treatment"),
        "t",
        "df",
        p.alias("p_value"),
    ).withColumn(
        "significant",
        F.coalesce((F.col("p_value") / 2 < alpha) & (F.col("mean_treatment") > F.col("mean_control")), F.lit(False)),
    )


def ship_decision(p_primary: Column, lift: Column, p_guardrail: Column, alpha: float = ALPHA) -> Column:
    """SHIP if the primary effect is significant and positive and the guardrail holds,
    HOLD if only the guardrail fails, else DO NOT SHIP (also on any NULL)."""
    primary = F.coalesce((p_primary < alpha) & (lift > 0), F.lit(False))
    guard = F.coalesce(p_guardrail > alpha, F.lit(False))
    return F.when(primary & guard, "SHIP").when(primary, "HOLD").otherwise("DO NOT SHIP")


def experiment_readout(
    units: DataFrame,
    outcome: str = "attached",
    guardrail: str = "returned",
    by: Sequence[str] = ("experiment",),
    alpha: float = ALPHA,
) -> DataFrame:
    """Primary test, guardrail test and decision per group, from one aggregation."""
    by = list(by)
    return readout_from_counts(readout_counts(dedupe_units(units), outcome, guardrail, by), by, alpha)


def readout_counts(units: DataFrame, outcome: str = "attached", guardrail: str = "returned", by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Per group and arm: units with known and true primary and guardrail outcomes."""
    return units.groupBy(*by).agg(*_arm_count_aggs(outcome), *_arm_count_aggs(guardrail, "g_"))


def readout_from_counts(counts: DataFrame, by: Sequence[str] = ("experiment",), alpha: float = ALPHA) -> DataFrame:
    """Tests and decision from the per-arm counts of ``readout_counts``."""
    by = list(by)
    both = counts.select("*", *_proportion_columns("a_"))
    g_cols = [F.col(f"g_{c}") for c in ("n_control", "n_treatment", "x_control", "x_treatment")]
    gz = pooled_z(g_cols[2], g_cols[0], g_cols[3], g_cols[1])
    both = both.select(
        "*",
        F.try_divide(g_cols[2].cast("double"), g_cols[0]).alias("r_control"),
        F.try_divide(g_cols[3].cast("double"), g_cols[1]).alias("r_treatment"),
        normal_upper_tail(gz).alias("r_p_value"),
    )
    return both.select(
        *by,
        F.col("n_control").cast("long").alias("n_control"),
        F.col("n_treatment").cast("long").alias("n_treatment"),
        F.col("a_p_control").alias("attach_control"),
        F.col("a_p_treatment").alias("attach_treatment"),
        F.col("a_lift").alias("attach_lift"),
        F.col("a_p_value").alias("attach_p_value"),
        F.col("r_control").alias("return_control"),
        F.col("r_treatment").alias("return_treatment"),
        F.col("r_p_value").alias("return_p_value"),
        ship_decision(F.col("a_p_value"), F.col("a_lift"), F.col("r_p_value"), alpha).alias("decision"),
    )


def experiment_decision_by_segment(units: DataFrame) -> DataFrame:
    """Ship decision per (experiment, segment): does the effect hold within each segment?"""
    return experiment_readout(units, by=("experiment", "segment")).select(
        "experiment", "segment", "attach_lift", "attach_p_value", "return_p_value", "decision"
    )


def cuped_adjust(units: DataFrame, value: str = "order_value", covariate: str = "pre_value", by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Arm means of ``value`` adjusted by a pre-period covariate (CUPED, Deng et al. 2013).

    theta = cov(y, x) / var(x) over both arms; adjusted arm mean =
    mean(y) - theta (arm mean of x - overall mean of x).  A constant x gives
    a NULL theta and leaves the means unadjusted.  ``rho`` feeds sizing.
    """
    by = list(by)
    u = dedupe_units(units).where(F.col(value).isNotNull() & F.col(covariate).isNotNull())
    y, x = F.col(value), F.col(covariate)
    aggs = [
        F.covar_samp(y, x).alias("_cov"),
        F.var_samp(x).alias("_var"),
        F.try_divide(F.covar_samp(y, x), F.stddev_samp(y) * F.stddev_samp(x)).alias("rho"),
        F.avg(x).alias("_mx"),
    ]
    for name, arm in (("c", CONTROL), ("t", TREATMENT)):
        in_arm = F.col("arm") == arm
        aggs += [F.avg(F.when(in_arm, y)).alias(f"_my_{name}"), F.avg(F.when(in_arm, x)).alias(f"_mx_{name}")]
    m = u.groupBy(*by).agg(*aggs)
    theta = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var"))
    m = m.select("*", theta.alias("theta"))

    def adj(arm: str) -> Column:
        return F.col(f"_my_{arm}") - F.coalesce(F.col("theta"), F.lit(0.0)) * (F.col(f"_mx_{arm}") - F.col("_mx"))

    return m.select(
        *by,
        "theta",
        "rho",
        adj("c").alias("mean_control_adj"),
        adj("t").alias("mean_treatment_adj"),
        (adj("t") - adj("c")).alias("adj_diff"),
        (F.col("_my_t") - F.col("_my_c")).alias("raw_diff"),
    )


def proportion_sample_size(p0: Column, rel_mde: float = 0.20) -> tuple[Column, Column]:
    """(p1, n per arm) for a relative lift on a share, via Cohen's arcsine effect size h."""
    p1 = p0 * F.lit(1.0 + rel_mde)
    ok = (p0 > 0) & (p1 <= 1)
    h = F.lit(2.0) * F.asin(F.sqrt(p1)) - F.lit(2.0) * F.asin(F.sqrt(p0))
    z = F.lit(Z_ALPHA + Z_POWER)
    n = F.ceil(F.lit(2.0) * (z / h) * (z / h)).cast("long")
    return F.when(ok, p1), F.when(ok, n)


def sample_size_proportion(units: DataFrame, outcome: str = "attached", rel_mde: float = 0.20, by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Per group: control units, baseline share p0, target p1 and units per arm.

    A group without control units keeps a row of NULLs.
    """
    by = list(by)
    in_c = (F.col("arm") == CONTROL) & F.col(outcome).isNotNull()
    base = dedupe_units(units).groupBy(*by).agg(
        F.count_if(in_c).cast("long").alias("units"),
        F.avg(F.when(in_c, F.col(outcome).cast("double"))).alias("p0"),
    )
    p1, n = proportion_sample_size(F.col("p0"), rel_mde)
    return base.select(*by, "units", "p0", p1.alias("p1"), n.alias("n_per_arm"))


def mean_effect_size(mean: Column, sd: Column, rel_mde: float, rho: Column) -> Column:
    """Standardized effect d = mde x mean / (sd sqrt(1 - rho^2)); NULL for a NULL or zero sd."""
    return F.when(sd > 0, F.lit(rel_mde) * mean / (sd * F.sqrt(F.lit(1.0) - rho * rho)))


def sample_size_mean(
    units: DataFrame, value: str = "order_value", rel_mde: float = 0.03, rhos: Sequence[float] = (0.0, 0.5), by: Sequence[str] = ("experiment",)
) -> DataFrame:
    """Per group and assumed CUPED correlation: units per arm for a relative lift in a mean.

    The size is the smallest n at which a one-sided two-sample t-test
    (df 2n-2, noncentrality d sqrt(n/2)) reaches the target power; it is
    solved per aggregated row.
    """
    by = list(by)
    in_c = (F.col("arm") == CONTROL) & F.col(value).isNotNull()
    base = dedupe_units(units).groupBy(*by).agg(
        F.avg(F.when(in_c, F.col(value))).alias("mean_value"),
        F.stddev_samp(F.when(in_c, F.col(value))).alias("sd_value"),
    )
    with_rho = base.select("*", F.explode(F.array(*[F.lit(float(r)) for r in rhos])).alias("cuped_rho"))
    d = mean_effect_size(F.col("mean_value"), F.col("sd_value"), rel_mde, F.col("cuped_rho"))
    return with_rho.select(*by, "cuped_rho", "mean_value", "sd_value", t_test_sample_size_udf(d).alias("n_per_arm"))


# Hashes taken together: enough to make a step's own cost small, few enough to stay in the cache.
HASHES_AT_ONCE = 10_000


def _even_parts(splits: int, most: int) -> Iterator[range]:
    """The numbers below ``splits`` in parts of at most ``most``, each with one number of digits."""
    start = 0
    while start < splits:
        end = min(start + most, splits, 10 ** len(str(start)))
        yield range(start, end)
        start = end


def _split_counts(by: list[str], splits: int):
    """For ``mapInArrow``: per batch and group, the arm counts of every split.

    A split hashes each unit once for its arm, and treated units without the outcome once more
    to convert those below ``_bound``.  A unit without an id is never treated.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [*by, "_bound", "_length"]
        for batch in batches:
            rows = pa.Table.from_batches([batch]).append_column("_row", pa.array(np.arange(batch.num_rows)))
            groups = rows.group_by(keys, use_threads=False).aggregate([("_row", "list")])
            counts = []
            for bound, length, members in zip(*(groups[c].to_pylist() for c in ("_bound", "_length", "_row_list"))):
                group = batch.take(pa.array(members))
                attached = group["_y"].to_numpy() == 1
                n, x = len(attached), int(attached.sum())
                n_t, x_t, converted = np.zeros((3, splits), np.int64)
                parts = ()
                if length is not None:
                    texts = np.frombuffer(b"".join(group["_unit"].to_pylist()), np.uint8).reshape(n, length)
                    units = SaltedTexts(np.concatenate([texts[attached], texts[~attached]]))
                    parts = _even_parts(splits, max(1, HASHES_AT_ONCE // n))
                for part in parts:
                    one = np.repeat(np.arange(len(part)), n)
                    treated = units.heads([b"aa%d:" % i for i in part], one, np.tile(np.arange(n), len(part))).reshape(-1, n) < 2**31
                    n_t[part], x_t[part] = treated.sum(1), treated[:, :x].sum(1)
                    if bound:
                        split, failure = np.nonzero(treated[:, x:])
                        below = units.heads([b"pw%d:" % i for i in part], split, x + failure) < bound
                        converted[part] = np.bincount(split[below], minlength=len(part))
                counts.append((np.arange(splits), np.full(splits, n), n_t, x + converted, x_t + converted))
            lists = [pa.array([c[i] for c in counts], pa.list_(pa.int64())) for i in range(5)]
            found = pa.table([groups[c] for c in by] + lists, [*by, "split", "_n", "n_t", "_x", "x_t"])
            yield from found.combine_chunks().to_batches()

    return count


def _split_tests(units: DataFrame, outcome: str, splits: int, rel_lift: float, by: Sequence[str]) -> DataFrame:
    """Per (group, split): re-split units by salted hash and run the proportion test.

    Nearly all the work is hashing each unit once or twice per split, so the
    hashes of a batch of units are taken together (``SaltedTexts``).  They decide as
    ``salted_bucket_below`` does.  Only counts per batch, group and split leave a task.
    """
    by = list(by)
    u = dedupe_units(units).where(F.col(outcome).isNotNull()).select(*by, "unit_id", F.col(outcome).cast("int").alias("_y"))
    if rel_lift:
        p0 = u.groupBy(*by).agg(F.avg("_y").alias("_p0"))
        u = u.join(broadcast_if_small(p0), by) if by else u.crossJoin(F.broadcast(p0))
        share = F.try_divide(F.col("_p0") * F.lit(rel_lift), F.lit(1.0) - F.col("_p0"))
        bound = F.coalesce(F.ceil(F.least(share, F.lit(1.0)) * F.lit(float(2**32))), F.lit(0))
    else:
        bound = F.lit(0)
    # The work is many times the size of the table; an explicit number of partitions
    # keeps a small table from ending up in a single task.
    text = F.col("unit_id").cast("string").cast("binary")
    u = u.repartition(parallelism(units.sparkSession), "unit_id").select(
        *by, "_y", bound.cast("long").alias("_bound"), text.alias("_unit"), F.octet_length(text).alias("_length")
    )
    names = ["split", "_n", "n_t", "_x", "x_t"]
    schema = StructType([*(u.schema[c] for c in by), *(StructField(c, ArrayType(LongType())) for c in names)])
    batches = u.sortWithinPartitions(*by, "_length").mapInArrow(_split_counts(by, splits), schema)
    counts = batches.select(*by, F.inline(F.arrays_zip(*names))).groupBy(*by, "split").agg(*[F.sum(c).alias(c) for c in names[1:]])
    counts = counts.select(*by, "split", (F.col("_n") - F.col("n_t")).alias("n_c"), "n_t", (F.col("_x") - F.col("x_t")).alias("x_c"), "x_t")
    z = pooled_z(F.col("x_c"), F.col("n_c"), F.col("x_t"), F.col("n_t"))
    return counts.select(*by, "split", normal_upper_tail(z).alias("p_value"))


def aa_calibration(units: DataFrame, outcome: str = "attached", splits: int = 2000, by: Sequence[str] = ("experiment",), alpha: float = ALPHA) -> DataFrame:
    """False-positive rate of the proportion test over ``splits`` random re-splits of real units."""
    tests = _split_tests(units, outcome, splits, 0.0, by)
    return tests.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("splits"),
        F.count_if(F.col("p_value") < alpha).cast("long").alias("rejections"),
    ).withColumn("false_positive_rate", F.col("rejections") / F.col("splits"))


def power_calibration(
    units: DataFrame, outcome: str = "attached", splits: int = 2000, rel_lift: float = 0.20, by: Sequence[str] = ("experiment",), alpha: float = ALPHA
) -> DataFrame:
    """Empirical power for a relative lift: re-split units and convert a hashed share of treated failures."""
    tests = _split_tests(units, outcome, splits, rel_lift, by)
    return tests.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("splits"),
        F.count_if(F.col("p_value") < alpha).cast("long").alias("rejections"),
    ).withColumn("power", F.col("rejections") / F.col("splits"))


# ---------------------------------------------------------------------------
# Baselines measured from the sales tables


def order_values(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue per invoice (per group and invoice), in exact money units."""
    return lines.groupBy(*by, "invoice_no").agg(F.sum(money_units(F.col("line_revenue"))).alias("units"))


def aov_baseline(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Orders, mean and sample standard deviation of order value (per invoice, whatever its customer)."""
    by = list(by)
    orders = order_values(lines, by).withColumn("value", F.col("units") / F.lit(10000.0))
    agg = orders.groupBy(*by) if by else orders
    return agg.agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        (sum_units(F.col("units")) / F.count(F.lit(1))).alias("mean_order_value"),
        F.stddev_samp("value").alias("sd_order_value"),
    )


def attach_baseline(affinity: DataFrame) -> DataFrame:
    """Number of affinity pairs and the exact median of their rounded confidences.

    Confidence carries three decimals, so the exact median's buffer holds at
    most 1001 distinct values whatever the number of pairs.
    """
    return affinity.agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.median("confidence").alias("attach_rate"),
    )


def return_rate(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct cancelled invoices over all distinct invoices, on unfiltered lines.

    Lines are first reduced to distinct (group, invoice), so both counts are
    plain counts over that table.
    """
    by = list(by)
    invoices = staged.where(F.col("invoice_no").isNotNull()).select(*by, "invoice_no").distinct()
    agg = invoices.groupBy(*by) if by else invoices
    counted = agg.agg(
        F.count(F.lit(1)).cast("long").alias("invoices"),
        F.count_if(F.upper(F.col("invoice_no")).startswith("C")).cast("long").alias("cancelled_invoices"),
    )
    return counted.select(*by, "invoices", "cancelled_invoices", F.try_divide(F.col("cancelled_invoices").cast("double"), F.col("invoices")).alias("return_rate"))


def experiment_plan(lines: DataFrame, staged: DataFrame, affinity: DataFrame, rel_mde_attach: float = 0.20, rel_mde_aov: float = 0.03, cuped_rho: float = 0.5) -> DataFrame:
    """One row: measured baselines and per-arm sizes for attach rate and order value.

    Each input is a one-row aggregate, so they are combined by broadcast
    cross joins of single rows.
    """
    aov = aov_baseline(lines).select(F.col("mean_order_value").alias("mean_aov"), F.col("sd_order_value").alias("sd_aov"))
    attach = attach_baseline(affinity).select("attach_rate")
    ret = return_rate(staged).select("return_rate")
    row = aov.crossJoin(F.broadcast(attach)).crossJoin(F.broadcast(ret))
    _, n_attach = proportion_sample_size(F.col("attach_rate"), rel_mde_attach)
    d = mean_effect_size(F.col("mean_aov"), F.col("sd_aov"), rel_mde_aov, F.lit(0.0))
    d_cuped = mean_effect_size(F.col("mean_aov"), F.col("sd_aov"), rel_mde_aov, F.lit(float(cuped_rho)))
    return row.select(
        "mean_aov",
        "sd_aov",
        "attach_rate",
        "return_rate",
        n_attach.alias("n_attach"),
        t_test_sample_size_udf(d).alias("n_aov"),
        t_test_sample_size_udf(d_cuped).alias("n_aov_cuped"),
    )


def experiment_duration(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Months of order traffic needed to fill both arms of each planned test."""
    monthly = (
        lines.select("invoice_month", "invoice_no").distinct().groupBy("invoice_month").agg(F.count(F.lit(1)).alias("o"))
    )
    mean_orders = monthly.agg(F.avg("o").alias("mean_monthly_orders"))
    sizes = plan.select(
        F.explode(
            F.array(
                F.struct(F.lit("attach").alias("metric"), F.col("n_attach").alias("n_per_arm")),
                F.struct(F.lit("aov").alias("metric"), F.col("n_aov").alias("n_per_arm")),
                F.struct(F.lit("aov_cuped").alias("metric"), F.col("n_aov_cuped").alias("n_per_arm")),
            )
        ).alias("s")
    ).select("s.metric", "s.n_per_arm")
    return sizes.crossJoin(F.broadcast(mean_orders)).select(
        "metric",
        "n_per_arm",
        "mean_monthly_orders",
        (F.lit(2.0) * F.col("n_per_arm") / F.col("mean_monthly_orders")).alias("months_needed"),
    )


def _order_outcomes(lines: DataFrame, recs: DataFrame) -> DataFrame:
    """Per eligible order: ``invoice_no``, ``eligible_products`` and ``attached``.

    An order is eligible when its basket holds a product that has
    recommendations.  Baskets are joined to the recommendation table
    (bounded: at most k rows per product), and the recommended items are
    checked against the same basket with a semi join on (invoice, product).
    """
    items = lines.select("invoice_no", "stock_code").distinct()
    rec_pairs = recs.select(F.col("product").alias("stock_code"), "recommended").distinct()
    products = rec_pairs.select("stock_code").distinct()
    eligible = items.join(products, "stock_code", "left_semi").groupBy("invoice_no").agg(
        F.count(F.lit(1)).cast("long").alias("eligible_products")
    )
    candidates = items.join(rec_pairs, "stock_code").select("invoice_no", F.col("recommended").alias("stock_code")).distinct()
    hits = candidates.join(items, ["invoice_no", "stock_code"], "left_semi").select("invoice_no").distinct()
    return eligible.join(hits.withColumn("attached", F.lit(True)), "invoice_no", "left").select(
        "invoice_no", "eligible_products", F.coalesce(F.col("attached"), F.lit(False)).alias("attached")
    )


def attach_outcomes(lines: DataFrame, recs: DataFrame) -> DataFrame:
    """Per eligible order: does the basket also hold a product recommended for one it holds?"""
    customers = lines.groupBy("invoice_no").agg(F.min("customer_id").alias("customer_id"))
    return _order_outcomes(lines, recs).join(customers, "invoice_no").select(
        "invoice_no", "customer_id", "eligible_products", "attached"
    )


def _attach_rates(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        outcomes.groupBy(*by)
        .agg(
            F.count(F.lit(1)).cast("long").alias("eligible_orders"),
            F.count_if("attached").cast("long").alias("attached_orders"),
        )
        .withColumn("attach_rate", round_half_away(F.col("attached_orders") / F.col("eligible_orders"), 4))
    )


def attach_rate_by_month(lines: DataFrame, recs: DataFrame) -> DataFrame:
    """Monthly eligible orders, attached orders and attach rate (4 places)."""
    months = lines.groupBy("invoice_no").agg(F.min("invoice_month").alias("invoice_month"))
    return _attach_rates(_order_outcomes(lines, recs).join(months, "invoice_no"), ["invoice_month"])


def attach_rate_by_segment(history: DataFrame, lines: DataFrame, recs: DataFrame) -> DataFrame:
    """Monthly attach rate of the orders in ``lines``, split into new and returning customers.

    An order is ``new`` when it falls in its customer's cohort month, the
    first month with a clean sale anywhere in ``history`` (which must cover
    ``lines``), and ``returning`` otherwise.  A recommendation lift that only
    shows among returning customers says the module works on people who
    already know the range, which changes how it should be rolled out.

    Each order's month and customer come from one aggregate of its lines.
    Joining by customer and month spreads a heavy customer's orders over as
    many keys as there are months.
    """
    first_months = history.groupBy("customer_id").agg(F.min("invoice_month").alias("invoice_month")).withColumn("segment", F.lit("new"))
    orders = lines.groupBy("invoice_no").agg(
        F.min("invoice_month").alias("invoice_month"),
        F.min("customer_id").alias("customer_id"),
    )
    segmented = orders.join(first_months, ["customer_id", "invoice_month"], "left").select(
        "invoice_no", "invoice_month", F.coalesce("segment", F.lit("returning")).alias("segment")
    )
    return _attach_rates(_order_outcomes(lines, recs).join(segmented, "invoice_no"), ["invoice_month", "segment"])


def sequential_monitor(
    units: DataFrame,
    outcome: str = "attached",
    tau: float = 0.02,
    alpha: float = ALPHA,
    by: Sequence[str] = ("experiment",),
    time_col: str = "exposed_at",
) -> DataFrame:
    """Daily always-valid p-values for the difference in a share (mixture SPRT).

    Units are counted by exposure day and accumulated, so each day's row
    reflects everything seen so far.  With the plug-in variance
    V = p_c(1-p_c)/n_c + p_t(1-p_t)/n_t of the observed difference D and a
    normal mixture of effects with standard deviation ``tau``, the mixture
    likelihood ratio is

        sqrt(V / (V + tau^2)) * exp(D^2 tau^2 / (2 V (V + tau^2)))

    and the always-valid p-value is the running minimum of 1 / ratio
    (Johari, Pekelis and Walsh, "Always valid inference", 2017).  Stopping
    the first day it falls below ``alpha`` keeps the false-positive rate at
    ``alpha`` however often the experiment is looked at.  The window per
    group runs over one row per day, so its size is the number of days.
    """
    from pyspark.sql import Window

    by = list(by)
    u = dedupe_units(units).where(F.col(outcome).isNotNull())
    daily = u.groupBy(*by, F.to_date(time_col).alias("day")).agg(*_arm_count_aggs(outcome))
    w = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.select(
        *by,
        "day",
        *[F.sum(c).over(w).alias(c) for c in ("n_control", "n_treatment", "x_control", "x_treatment")],
    )
    p_c = F.try_divide(F.col("x_control").cast("double"), F.col("n_control"))
    p_t = F.try_divide(F.col("x_treatment").cast("double"), F.col("n_treatment"))
    stats = cum.select("*", p_c.alias("attach_control"), p_t.alias("attach_treatment"))
    var = (
        F.col("attach_control") * (F.lit(1.0) - F.col("attach_control")) / F.col("n_control")
        + F.col("attach_treatment") * (F.lit(1.0) - F.col("attach_treatment")) / F.col("n_treatment")
    )
    diff = F.col("attach_treatment") - F.col("attach_control")
    t2 = F.lit(tau * tau)
    ratio = F.when(
        var > 0, F.sqrt(var / (var + t2)) * F.exp(diff * diff * t2 / (F.lit(2.0) * var * (var + t2)))
    )
    stats = stats.select("*", ratio.alias("mixture_ratio"))
    running = F.min(F.least(F.lit(1.0), F.lit(1.0) / F.col("mixture_ratio"))).over(w)
    return stats.select(
        *by,
        "day",
        F.col("n_control").cast("long").alias("n_control"),
        F.col("n_treatment").cast("long").alias("n_treatment"),
        "attach_control",
        "attach_treatment",
        "mixture_ratio",
        F.coalesce(running, F.lit(1.0)).alias("always_valid_p"),
    ).withColumn("significant", F.col("always_valid_p") < alpha)


def experiment_validity(units: DataFrame) -> DataFrame:
    """Signs that an experiment's readout can't be trusted, one row per experiment.

    ``split_p_value`` tests the planned even split, ``crossed_customers`` saw both
    arms, and a lift that is early but not late points to a novelty effect.  The
    halves meet at the midpoint between the first and the last exposure.
    """
    units = dedupe_units(units)
    control, treatment = F.col("arm") == CONTROL, F.col("arm") == TREATMENT
    span = units.groupBy("experiment").agg(F.min("exposed_at").alias("_first"), F.max("exposed_at").alias("_last"))
    early = F.col("exposed_at") - F.col("_first") < F.col("_last") - F.col("exposed_at")

    def lift(half: Column) -> Column:
        share = lambda arm: F.try_divide(
            F.count_if(half & arm & F.col("attached")).cast("double"), F.count_if(half & arm & F.col("attached").isNotNull())
        )
        return F.try_divide(share(treatment), share(control)) - 1

    per_experiment = units.join(span, "experiment").groupBy("experiment").agg(
        F.count_if(control).alias("n_control"),
        F.count_if(treatment).alias("n_treatment"),
        lift(early).alias("early_lift"),
        lift(~early).alias("late_lift"),
    )
    per_customer = units.where(F.col("customer_id").isNotNull()).groupBy("experiment", "customer_id").agg(
        (F.max(control) & F.max(treatment)).alias("_crossed")
    )
    crossed = per_customer.groupBy("experiment").agg(F.count_if("_crossed").alias("crossed_customers"))
    n_c, n_t = F.col("n_control"), F.col("n_treatment")
    z = F.try_divide(F.abs(n_t - n_c).cast("double"), F.sqrt(n_t + n_c))
    return per_experiment.join(crossed, "experiment", "left").select(
        "experiment",
        "n_control",
        "n_treatment",
        (2 * normal_upper_tail(z)).alias("split_p_value"),
        F.coalesce("crossed_customers", F.lit(0)).cast("long").alias("crossed_customers"),
        "early_lift",
        "late_lift",
    )
