"""Exact decimal arithmetic for money and ratios.

Money stays in decimals end to end. Ratios of exact values are rounded half-even
on integers (unscaled cents and a remainder), so Spark and any SQL engine agree
to the last digit; binary floats appear only for statistics, and only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def money(c: Column | str, precision: int = 28, scale: int = 2) -> Column:
    """Cast an exact numeric expression to a money decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(f"decimal({precision},{scale})")


def _unscaled(c: Column, scale: int) -> Column:
    """The integer holding `c * 10**scale`; exact when `c` has at most `scale` decimals."""
    if scale:
        c = c * F.lit(10**scale).cast(WIDE)
    return c.cast(WIDE)


def int_div_half_even(m: Column, d: Column) -> Column:
    """Round `m / d` to an integer, ties to even, for integral decimals `m` and `d != 0`."""
    am, ad = F.abs(m).cast(WIDE), F.abs(d).cast(WIDE)
    q0 = F.floor(am / ad).cast(WIDE)
    r0 = am - q0 * ad
    # The decimal quotient is rounded at six places, so the floor can be one off.
    q = F.when(r0 < 0, q0 - 1).when(r0 >= ad, q0 + 1).otherwise(q0).cast(WIDE)
    r = (am - q * ad).cast(WIDE)
    twice = (r * 2).cast(WIDE)
    bump = F.when(twice > ad, 1).when(twice == ad, F.pmod(q, F.lit(2))).otherwise(0)
    sign = F.when((m < 0) != (d < 0), -1).otherwise(1)
    return ((q + bump) * sign).cast(WIDE)


def ratio(
    num: Column,
    den: Column,
    *,
    num_scale: int = 2,
    den_scale: int = 0,
    out_scale: int = 2,
    factor: int = 1,
    precision: int = 28,
    when_zero: Column | None = None,
) -> Column:
    """`num / den * factor` rounded half-even to `out_scale` places, as a decimal.

    `num_scale` and `den_scale` are the decimal places the inputs carry. A zero or
    null denominator gives `when_zero` (null when not given).
    """
    shift = den_scale + out_scale - num_scale
    m = _unscaled(num, num_scale) * F.lit(factor).cast(WIDE)
    d = _unscaled(den, den_scale)
    if shift >= 0:
        m = m * F.lit(10**shift).cast(WIDE)
    else:
        d = d * F.lit(10 ** (-shift)).cast(WIDE)
    q = int_div_half_even(m.cast(WIDE), d.cast(WIDE))
    value = (q / F.lit(10**out_scale).cast(WIDE)).cast(f"decimal({precision},{out_scale})")
    fallback = F.lit(None) if when_zero is None else when_zero
    return F.when(d.isNull() | (d == 0), fallback.cast(f"decimal({precision},{out_scale})")).otherwise(value)


def round_money(c: Column, scale: int = 2, precision: int = 38) -> Column:
    """Half-even rounding of an exact decimal."""
    return F.bround(c, scale).cast(f"decimal({precision},{scale})")


def sql_div_half_even(m: str, d: str) -> str:
    """SQL text for `m / d` rounded half-even to an integer (HUGEINT operands, `d != 0`)."""
    am, ad = f"abs(CAST(({m}) AS HUGEINT))", f"abs(CAST(({d}) AS HUGEINT))"
    q = f"({am} // {ad})"
    r = f"({am} % {ad})"
    bump = f"(CASE WHEN 2*{r} > {ad} THEN 1 WHEN 2*{r} = {ad} THEN {q} % 2 ELSE 0 END)"
    sign = f"(CASE WHEN (({m}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END)"
    return f"({sign} * ({q} + {bump}))"


def sql_ratio(num: str, den: str, *, num_scale=2, den_scale=0, out_scale=2, factor=1, precision=28, when_zero="NULL") -> str:
    """SQL twin of :func:`ratio`."""
    shift = den_scale + out_scale - num_scale
    m = f"(CAST(({num}) * {10**num_scale} AS HUGEINT) * {factor})"
    d = f"CAST(({den}) * {10**den_scale} AS HUGEINT)"
    if shift >= 0:
        m = f"({m} * {10**shift})"
    else:
        d = f"({d} * {10 ** (-shift)})"
    q = sql_div_half_even(m, d)
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN CAST({when_zero} AS DECIMAL({precision},{out_scale})) "
        f"ELSE CAST(CAST({q} AS DECIMAL(38,0)) / {10**out_scale} AS DECIMAL({precision},{out_scale})) END)"
    )
