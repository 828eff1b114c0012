import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

from marquee.functions.rounding import exact_mean_rounded, exact_sum_rounded, round_half_up

getcontext().prec = 200


def _half_up(d: Decimal) -> float:
    return float(d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_round_half_up_uses_the_exact_binary_value(spark):
    rng = random.Random(3)
    values = [1.005, 2.675, 0.125, -0.125, 0.005, 0.015, -1.005, 0.0, 4.35, 1e12 + 0.005]
    for _ in range(3000):
        a, b = rng.randint(1, 300000) / 100, rng.randint(1, 30000) / 100
        values += [a / b, a - b, rng.uniform(-1e5, 1e5)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_half_up("x").alias("r")).collect()
    bad = [(x, r) for x, r in got if r != _half_up(Decimal(x))]
    assert not bad


def test_round_half_up_passes_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    rows = df.select(round_half_up("x").alias("r")).collect()
    assert rows[0].r is None and rows[1].r != rows[1].r


def test_exact_sum_and_mean_match_exact_arithmetic_including_ties(spark):
    rng = random.Random(11)
    rows, groups = [], {}
    for g in range(1500):
        scale = rng.choice([100, 1000, 10000])
        xs = [rng.randint(-2000, 30000) / scale for _ in range(rng.randint(1, 4))]
        extra = rng.choice([[], [None], [float("nan")]])
        for x in xs + extra:
            rows.append((g, x))
        groups[g] = xs
    rows += [(-1, None), (-2, float("nan"))]
    groups[-1] = groups[-2] = []
    df = spark.createDataFrame(rows, "g int, x double").groupBy("g").agg(
        exact_mean_rounded("x").alias("m"), exact_sum_rounded("x").alias("s"))
    for g, m, s in df.collect():
        xs = groups[g]
        if not xs:
            assert m is None and s is None
            continue
        total = sum(Decimal(x) for x in xs)
        assert s == _half_up(total), (g, xs)
        assert m == _half_up(total / len(xs)), (g, xs)


def test_two_rows_at_a_half_cent_follow_the_binary_values(spark):
    # 1.00 and 1.01 average to 1.005 in decimal; the doubles' exact mean is just above it.
    df = spark.createDataFrame([(1.00,), (1.01,)], "x double")
    assert df.agg(exact_mean_rounded("x")).first()[0] == _half_up(
        (Decimal(1.00) + Decimal(1.01)) / 2)
