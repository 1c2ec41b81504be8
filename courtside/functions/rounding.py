"""Exact ratios, rounded half away from zero.

Reports divide whole-number sums.  Dividing as doubles and rounding would put
some results on the wrong side of a half (201/200 must give 1.01), so the
quotient is taken on ``decimal(20,0)`` operands -- Spark then keeps 18
fractional digits, far more than any half-point needs for denominators below
10^15 -- and rounded once with ``round`` (HALF_UP, i.e. away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXACT = "decimal(20,0)"
_WIDE = "decimal(38,0)"


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded to ``places``; null when the denominator is 0."""
    quotient = F.try_divide(numerator.cast(_EXACT), denominator.cast(_EXACT))
    return F.round(quotient, places).cast("double")


def minutes(seconds: Column, count: Column | int = 1) -> Column:
    """Seconds (summed over ``count`` rows) as decimal minutes at 2 places: 90 s is 1.50."""
    return ratio(seconds, F.lit(60) * count, 2)


def population_variance(total: Column, total_sq: Column, n: Column,
                        scale: int = 1, places: int = 2) -> Column:
    """Exact population variance ``(n*Σx² - (Σx)²) / n²``, divided by ``scale``.

    The numerator outgrows the operands of :func:`ratio` in groups of millions
    of rows, so the quotient is rounded in whole numbers instead.
    """
    spread = n.cast(_WIDE) * total_sq.cast(_WIDE) - total.cast(_WIDE) * total.cast(_WIDE)
    divisor = n.cast(_WIDE) * n.cast(_WIDE) * F.lit(scale)
    unit = 10 ** places
    rounded = F.call_function("div", spread * F.lit(2 * unit) + divisor, divisor * F.lit(2))
    return F.when(n > 0, (rounded.cast(_EXACT) / F.lit(unit)).cast("double"))


def stddev_spread(total: Column, total_sq: Column, n: Column) -> Column:
    """``n*Σx² - (Σx)²``, the integer behind a population standard deviation."""
    return n.cast(_WIDE) * total_sq.cast(_WIDE) - total.cast(_WIDE) * total.cast(_WIDE)


def stddev_estimate(spread: Column, denom: Column, places: int = 2) -> Column:
    """Double estimate of ``10^places * sqrt(spread) / denom``, rounded."""
    unit = 10 ** places
    return F.floor(F.sqrt(spread.cast("double")) * F.lit(unit) / denom.cast("double")
                   + F.lit(0.5)).cast(_WIDE)


def stddev_rounded(estimate: Column, spread: Column, denom: Column, places: int = 2) -> Column:
    """``sqrt(spread) / denom`` rounded half away from zero, exactly.

    The estimate ``k`` is right when ``(2k-1)*d <= 2*u*sqrt(s) < (2k+1)*d``,
    i.e. ``((2k-1)*d)^2 <= 4*u^2*s < ((2k+1)*d)^2``; otherwise it is off by
    one and corrected in integers, so values exactly on a half (1.005) round
    up as they should.  Pass materialised columns: each is used several times.
    """
    unit = 10 ** places
    d = denom.cast(_WIDE)
    target = spread * F.lit(4 * unit * unit)
    low = (F.lit(2) * estimate - F.lit(1)) * d
    high = (F.lit(2) * estimate + F.lit(1)) * d
    k = (F.when((estimate > 0) & (low * low > target), estimate - F.lit(1))
         .when(high * high <= target, estimate + F.lit(1))
         .otherwise(estimate))
    return F.when(d > 0, (k / F.lit(unit)).cast("double"))


def with_population_stddev(df: DataFrame, out: str, total: str, total_sq: str, n: str,
                           scale: int = 1, places: int = 2) -> DataFrame:
    """Add ``out``, the exact population standard deviation divided by ``scale``.

    Built as stacked projections so each intermediate is computed once and the
    generated code stays small when many measures are rounded together.
    """
    return with_population_stddevs(df, [(out, total, total_sq, n, scale)], places)


def with_population_stddevs(df: DataFrame, specs: list[tuple[str, str, str, str, int]],
                            places: int = 2) -> DataFrame:
    """Vectorised form of :func:`with_population_stddev` for several measures at once."""
    df = df.select("*", *[
        c for out, total, total_sq, n, scale in specs for c in (
            stddev_spread(F.col(total), F.col(total_sq), F.col(n)).alias(f"_sp_{out}"),
            (F.col(n).cast(_WIDE) * F.lit(scale)).alias(f"_dn_{out}"))])
    df = df.select("*", *[stddev_estimate(F.col(f"_sp_{out}"), F.col(f"_dn_{out}"), places)
                          .alias(f"_k_{out}") for out, *_ in specs])
    df = df.select("*", *[stddev_rounded(F.col(f"_k_{out}"), F.col(f"_sp_{out}"),
                                         F.col(f"_dn_{out}"), places).alias(out)
                          for out, *_ in specs])
    helpers = [f"{p}{out}" for out, *_ in specs for p in ("_sp_", "_dn_", "_k_")]
    return df.drop(*helpers)


def with_sample_stddevs(df: DataFrame, specs: list[tuple[str, str, str, str, int]],
                        places: int = 2) -> DataFrame:
    """Exact sample standard deviations ``sqrt(spread / (n(n-1))) / scale``; null for n < 2.

    Uses ``sqrt(spread*n*(n-1)) / (n*(n-1)*scale)``, so the same exact
    rounding as the population form applies.
    """
    df = df.select("*", *[
        c for out, total, total_sq, n, scale in specs for c in (
            (stddev_spread(F.col(total), F.col(total_sq), F.col(n))
             * F.col(n).cast(_WIDE) * (F.col(n).cast(_WIDE) - F.lit(1))).alias(f"_sp_{out}"),
            (F.col(n).cast(_WIDE) * (F.col(n).cast(_WIDE) - F.lit(1)) * F.lit(scale))
            .alias(f"_dn_{out}"))])
    df = df.select("*", *[F.when(F.col(f"_dn_{out}") > 0, stddev_estimate(
        F.col(f"_sp_{out}"), F.col(f"_dn_{out}"), places)).alias(f"_k_{out}")
        for out, *_ in specs])
    df = df.select("*", *[stddev_rounded(F.col(f"_k_{out}"), F.col(f"_sp_{out}"),
                                         F.col(f"_dn_{out}"), places).alias(out)
                          for out, *_ in specs])
    helpers = [f"{p}{out}" for out, *_ in specs for p in ("_sp_", "_dn_", "_k_")]
    return df.drop(*helpers)
