"""Exact division with rounding half away from zero.

Spark rounds the result of a decimal division, so double rounding can misround a value just below a
tie, while doubles miss exact ties. These expressions use integer division instead, computing
n / d as (2n + d) div 2d. A null operand or a zero divisor returns null.
"""

from costloom.functions.utc import MS_PER_MINUTE

# Tolerance well above the relative error accumulated by a few double-precision operations.
DOUBLE_ERROR = 1e-14


def _round_quotient(twice_dividend: str, divisor: str, is_negative: str) -> str:
    """Round the quotient of two absolute values to the nearest integer, then apply the sign."""
    return f"IF({is_negative}, -1, 1) * (({twice_dividend} + {divisor}) div nullif(2 * {divisor}, 0))"


def _as_decimal(unscaled: str, places: int) -> str:
    return f"CAST(CAST({unscaled} AS DECIMAL(19, 0)) * 1E-{places}BD AS DECIMAL(19, {places}))"


def _prorate_exactly(cost: str, weight: str, total_weight: str) -> str:
    """Prorate the scaled cost's integer and fractional parts separately, as the full product can
    exceed 38 digits. Flooring the fractional part's product can't change the integer quotient.
    """
    scaled = f"(CAST(abs({cost}) AS DECIMAL(30, 16)) * 10000)"
    integer_part = f"CAST({scaled} AS BIGINT)"
    fractional_part = f"CAST({scaled} - {integer_part} AS DECIMAL(12, 12))"
    twice_weight = f"(2 * CAST(abs({weight}) AS DECIMAL(19, 0)))"
    return _round_quotient(
        f"{integer_part} * {twice_weight} + floor({fractional_part} * {twice_weight})",
        f"CAST(abs({total_weight}) AS DECIMAL(19, 0))",
        f"({cost} < 0) != (({weight} < 0) != ({total_weight} < 0))",
    )


def prorate(cost: str, weight: str, total_weight: str) -> str:
    """Compute `cost * weight / total_weight` to 4 decimal places.

    Expects a cost with a scale of at most 16 and BIGINT weights. High-precision decimals are slow,
    so they are used only when the double estimate is too close to a rounding tie.
    """
    estimate = f"(double({cost}) * 10000 * {weight} / nullif({total_weight}, 0))"
    is_safe_to_round = (
        f"0.5 - abs({estimate} - rint({estimate})) > {DOUBLE_ERROR} * abs({estimate})"
    )
    exact = _prorate_exactly(cost, weight, total_weight)
    return _as_decimal(
        f"IF({is_safe_to_round}, bigint(rint({estimate})), {exact})", places=4
    )


def share(amount: str, total: str, places: int) -> str:
    """Compute `amount / total` to `places` decimals (at most 4), for inputs of scale up to 12."""
    dividend, divisor = (
        f"CAST(abs({value}) AS DECIMAL(30, 12))" for value in (amount, total)
    )
    is_negative = f"({amount} < 0) != ({total} < 0)"
    return _as_decimal(
        _round_quotient(f"{2 * 10**places} * {dividend}", divisor, is_negative), places
    )


def millis_to_minutes(millis: str) -> str:
    """Convert milliseconds to minutes, rounded to 1 decimal place."""
    tenths = _round_quotient(
        f"2 * abs({millis})", str(MS_PER_MINUTE // 10), f"{millis} < 0"
    )
    return _as_decimal(tenths, places=1)
