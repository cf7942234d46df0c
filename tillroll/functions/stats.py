"""Statistical functions for experiment analysis.

The normal tail is a Column expression and needs no Python worker.  Student's t tail and the power of a t-test need special
functions; they are small numpy helpers applied through pandas UDFs, and
only ever to already-aggregated rows (one per experiment or group).
"""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark import cloudpickle
from pyspark.sql.types import DoubleType, LongType

# The UDFs below call helpers of this module; shipping the module's code with
# the task lets Python workers run them without the package being installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALPHA = 0.05
POWER = 0.80
# One-sided critical values: z(1 - alpha) and z(power).
Z_ALPHA = NormalDist().inv_cdf(1 - ALPHA)
Z_POWER = NormalDist().inv_cdf(POWER)


def normal_upper_tail(z: Column | str) -> Column:
    """1 - Phi(z), exact to about 14 digits however far in the tail; NULL for NULL or NaN.

    The integral behind the complementary error function is summed at midpoints, which
    for this integrand errs by less than a double can hold once its one pole is allowed for.
    """
    step = 0.5
    points = [(n + 0.5) * step for n in range(13)]

    def tail(z: Column) -> Column:
        x = F.abs(z) / math.sqrt(2)
        terms = [math.exp(-p * p) / (x * x + p * p) for p in points]
        area = sum(terms[1:], terms[0]) * x * F.exp(-x * x) * (2 * step / math.pi)
        pole = F.when(x < math.pi / step, 2 / (F.exp(x * (2 * math.pi / step)) + 1)).otherwise(0.0)
        return F.when(~F.isnan(z), F.when(z < 0, 1 - (area + pole) / 2).otherwise((area + pole) / 2))

    # Inside a lambda the statistic is worked out once, not for each term.
    return F.transform(F.array(z), tail)[0]


def pooled_z(x_c: Column, n_c: Column, x_t: Column, n_t: Column) -> Column:
    """Pooled two-proportion z statistic; NULL if an arm is empty or the pooled share is 0 or 1."""
    p_c = F.try_divide(x_c.cast("double"), n_c)
    p_t = F.try_divide(x_t.cast("double"), n_t)
    pooled = F.try_divide((x_c + x_t).cast("double"), n_c + n_t)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n_c + F.lit(1.0) / n_t))
    valid = (n_c > 0) & (n_t > 0) & (pooled > 0) & (pooled < 1)
    return F.when(valid, (p_t - p_c) / se)


# ---------------------------------------------------------------------------
# Student's t (numpy helpers for aggregated rows)


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_sf(t: float, df: float) -> float:
    """P(T > t) for Student's t with ``df`` (real) degrees of freedom."""
    tail = 0.5 * incomplete_beta(df / 2.0, 0.5, df / (df + t * t))
    return tail if t >= 0 else 1.0 - tail


def t_two_sided_p(t: float, df: float) -> float:
    return min(1.0, 2.0 * t_sf(abs(t), df))


def t_ppf_upper(p: float, df: float) -> float:
    """The t value with upper tail probability ``p`` (bisection on ``t_sf``)."""
    lo, hi = 0.0, 1.0
    while t_sf(hi, df) > p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_sf(mid, df) > p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def noncentral_t_sf(c: float, df: float, nc: float, grid: int = 4001) -> float:
    """P(T' > c) for a noncentral t with ``df`` and noncentrality ``nc``.

    T' = (Z + nc) / S with S = sqrt(V / df), V ~ chi-square(df); so
    P(T' > c) = E_S[1 - Phi(c S - nc)], integrated numerically over the
    density of S (computed in logs, so large df are stable).
    """
    sigma = 1.0 / math.sqrt(2.0 * df)
    lo = max(1e-12, 1.0 - 14.0 * sigma) if df > 30 else 1e-12
    hi = 1.0 + 14.0 * sigma if df > 30 else math.sqrt((df + 60.0 * math.sqrt(2.0 * df) + 200.0) / df)
    s = np.linspace(lo, hi, grid)
    k = df / 2.0
    log_density = (
        math.log(2.0 * df)
        + np.log(s)
        + (k - 1.0) * np.log(df * s * s)
        - df * s * s / 2.0
        - k * math.log(2.0)
        - math.lgamma(k)
    )
    density = np.exp(log_density)
    upper = _norm_sf(c * s - nc)
    return float(np.trapezoid(density * upper, s))


def _norm_sf(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.array([math.erfc(v / math.sqrt(2.0)) for v in x])


def t_test_power(n: int, d: float, alpha: float = ALPHA) -> float:
    """Power of a one-sided two-sample t-test with ``n`` units per arm and effect ``d``."""
    df = 2.0 * n - 2.0
    crit = t_ppf_upper(alpha, df)
    return noncentral_t_sf(crit, df, d * math.sqrt(n / 2.0))


def t_test_sample_size(d: float, alpha: float = ALPHA, power: float = POWER) -> int | None:
    """Smallest n per arm at which the one-sided two-sample t-test reaches ``power``."""
    if d is None or not math.isfinite(d) or d <= 0:
        return None
    guess = 2.0 * ((NormalDist().inv_cdf(1 - alpha) + NormalDist().inv_cdf(power)) / d) ** 2
    lo = max(2, int(guess * 0.9) - 2)
    while lo > 2 and t_test_power(lo, d, alpha) >= power:
        lo = max(2, lo // 2)
    hi = max(lo + 1, int(guess * 1.1) + 3)
    while t_test_power(hi, d, alpha) < power:
        hi *= 2
    # Invariant: power(lo) < target (or lo == 2), power(hi) >= target.
    if t_test_power(lo, d, alpha) >= power:
        return lo
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if t_test_power(mid, d, alpha) >= power:
            hi = mid
        else:
            lo = mid
    return hi


@pandas_udf(DoubleType())
def t_two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student's t p-value for aggregated rows."""
    out = [
        None if (pd.isna(a) or pd.isna(b) or b <= 0) else t_two_sided_p(float(a), float(b)) for a, b in zip(t, df)
    ]
    return pd.Series(out, dtype="float64")


@pandas_udf(LongType())
def t_test_sample_size_udf(d: pd.Series) -> pd.Series:
    """Per-arm size of a one-sided two-sample t-test for effect sizes ``d``."""
    out = [None if pd.isna(v) else t_test_sample_size(float(v)) for v in d]
    return pd.Series(out, dtype="Int64")
