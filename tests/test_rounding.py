"""Exact ratios, variances and standard deviations against Python's exact arithmetic."""

from decimal import ROUND_HALF_UP, Decimal, getcontext
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.functions import population_variance, ratio, with_population_stddevs

getcontext().prec = 60


def half_away(value: Fraction, places: int) -> float:
    q = Decimal(value.numerator) / Decimal(value.denominator)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


samples = st.lists(st.lists(st.integers(-50, 3000), min_size=1, max_size=12), min_size=1,
                   max_size=15)


@settings(max_examples=5, deadline=None)
@given(samples)
def test_variance_and_stddev_are_exact(spark, groups):
    rows = [(g, x) for g, values in enumerate(groups) for x in values]
    df = spark.createDataFrame(rows, "g int, x long")
    agg = df.groupBy("g").agg(F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("q"),
                              F.count(F.lit(1)).alias("n"))
    out = with_population_stddevs(agg, [("sd", "s", "q", "n", 60)]).select(
        "g", "sd", population_variance(F.col("s"), F.col("q"), F.col("n"), 60).alias("var"))
    got = {r["g"]: (r["sd"], r["var"]) for r in out.collect()}
    for g, values in enumerate(groups):
        n = len(values)
        spread = Fraction(n * sum(v * v for v in values) - sum(values) ** 2)
        variance = spread / (n * n * 60)
        # sqrt(spread) / (60 n) rounded: compare k/100 against exact bounds.
        sd = got[g][0]
        k = round(sd * 100)
        upper = Fraction(2 * k + 1, 200) * 60 * n
        lower = Fraction(2 * k - 1, 200) * 60 * n
        assert (k == 0 or lower * lower <= spread) and spread < upper * upper
        assert got[g][1] == half_away(variance, 2)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(0, 10**6)), min_size=1,
                max_size=40))
def test_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(ratio(F.col("a"), F.col("b"), 4)).collect()]
    want = [None if b == 0 else half_away(Fraction(a, b), 4) for a, b in pairs]
    assert got == want
