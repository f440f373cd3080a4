"""Statistical column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfplan.functions.clean import col_

# Coefficients of Acklam's rational approximation of the standard normal
# quantile (relative error below 1.2e-9 after one refinement-free pass).
_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
      1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
      6.680131188771972e01, -1.328068155288572e01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
      -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
      3.754408661907416e00]
_P_LOW = 0.02425


def _poly(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: str | Column) -> Column:
    """Standard normal quantile of a probability in (0, 1); null outside."""
    p = col_(p).cast("double")
    q_low = F.sqrt(F.lit(-2.0) * F.log(p))
    low = _poly(_C, q_low) / (_poly(_D, q_low) * q_low + F.lit(1.0))
    q_high = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    high = -_poly(_C, q_high) / (_poly(_D, q_high) * q_high + F.lit(1.0))
    q = p - F.lit(0.5)
    r = q * q
    mid = _poly(_A, r) * q / (_poly(_B, r) * r + F.lit(1.0))
    return (
        F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
        .when(p < _P_LOW, low)
        .when(p > 1 - _P_LOW, high)
        .otherwise(mid)
    )


def sample_std_from_sums(sum_x: Column, sum_x2: Column, n: Column) -> Column:
    """Sample standard deviation from sum, sum of squares and count; null when n < 2."""
    s, s2, n = sum_x.cast("double"), sum_x2.cast("double"), n.cast("double")
    var = (s2 - s * s / n) / (n - F.lit(1.0))
    return F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0))))
