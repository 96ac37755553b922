import random
from decimal import Decimal
from fractions import Fraction

from costloom.functions import money
from tests.rows import make_df, values


def round_half_away_from_zero(value, scale):
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def test_prorate_is_exact_for_ties_near_ties_and_large_values(spark):
    rng = random.Random(1)
    cases = []
    for _ in range(2_000):
        whole = rng.randint(1, 10 ** rng.randint(1, 18))
        cost = Decimal(rng.randint(0, 10 ** rng.randint(1, 27))).scaleb(-16)
        cases.append(
            (
                cost * rng.choice([1, -1]),
                rng.randint(-whole, whole),
                whole * rng.choice([1, -1]),
            )
        )
        part, ratio = rng.randint(1, 10**12), rng.randint(1, 999)
        tie = (rng.randint(0, 10**9) + Decimal("0.5")).scaleb(-4) * ratio
        cases += [
            (tie + offset * Decimal("1e-16"), part, part * ratio)
            for offset in (-1, 0, 1)
        ]
    input_df = make_df(spark, "cost decimal(38,16), part bigint, whole bigint", cases)
    for cost, part, whole, actual in values(
        input_df.selectExpr("*", money.prorate("cost", "part", "whole"))
    ):
        assert actual == round_half_away_from_zero(Fraction(cost) * part / whole, 4)


def test_prorate_returns_null_for_zero_divisor_or_null_input(spark):
    cases = [
        (Decimal(1), 0, 0),
        (None, 1, 1),
        (Decimal(1), None, 1),
        (Decimal(1), 1, None),
    ]
    input_df = make_df(spark, "cost decimal(38,16), part bigint, whole bigint", cases)
    assert (
        values(input_df.selectExpr(money.prorate("cost", "part", "whole")))
        == [(None,)] * 4
    )


def test_share_rounds_half_away_from_zero(spark):
    cases = [
        ("1", "8"),
        ("-1", "8"),
        ("1", "-8"),
        ("0.999999999999", "8"),
        ("1.005", "1"),
        ("1", "0"),
    ]
    input_df = make_df(
        spark,
        "a decimal(38,12), b decimal(38,12)",
        [tuple(map(Decimal, case)) for case in cases],
    )
    actual = [
        str(share) for (share,) in values(input_df.selectExpr(money.share("a", "b", 2)))
    ]
    assert actual == ["0.13", "-0.13", "-0.13", "0.12", "1.01", "None"]


def test_millis_to_minutes_rounds_to_one_decimal_place(spark):
    input_df = make_df(
        spark, "ms bigint", [(2_999,), (3_000,), (-3_000,), (69_000,), (None,)]
    )
    actual = [
        str(minutes)
        for (minutes,) in values(input_df.selectExpr(money.millis_to_minutes("ms")))
    ]
    assert actual == ["0.0", "0.1", "-0.1", "1.2", "None"]
