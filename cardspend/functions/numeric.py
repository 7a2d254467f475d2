"""Numeric expressions: ratios, cents rounding and truncated means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, n / d)


def round_cents(num: Column | str, den: Column | str, precision: int = 18) -> Column:
    """Decimal ``num / den`` rounded to cents, halves away from zero (10.005 gives 10.01).

    Decimal division keeps about 12 fractional digits or more here, enough to tell a half from its
    neighbours for any realistic count, and ``round`` on decimals rounds half away from zero.
    """
    q = _col(num) / _col(den)
    return F.when(_col(den) != 0, F.round(q, 2)).cast(f"decimal({precision},2)")


def truncated_mean(total: Column | str, n: Column | str) -> Column:
    """Integer mean truncated toward zero, as an integer ``AVG`` does: ``total div n``."""
    t, c = _col(total).cast("long"), _col(n).cast("long")
    # ``%`` keeps the dividend's sign, so ``t - t % c`` is the multiple of ``c`` toward zero and
    # the division below is exact.
    exact = (t - t % c).cast("decimal(38,0)") / c.cast("decimal(38,0)")
    return F.when(c != 0, exact).cast("long")
