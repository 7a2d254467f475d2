"""Date expressions: age at a date, month starts, period tests, UTC calendar dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardspend.settings import Period


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(d: Column | str | dt.date) -> Column:
    if isinstance(d, dt.date):
        return F.lit(d)
    return _col(d)


def age_at(birth: Column | str, at: Column | str | dt.date) -> Column:
    """Completed years from ``birth`` to ``at``.

    The birthday in year ``y`` is ``birth`` shifted by ``y`` years; ``add_months`` clamps a
    29 February birthday to 28 February in other years, so someone born 2004-02-29 is 18 on
    2022-02-28. Null if either date is null; negative if ``at`` precedes ``birth``.
    """
    b, a = _col(birth), _date(at)
    years = F.year(a) - F.year(b)
    not_yet = (F.add_months(b, years * 12) > a).cast("int")
    return (years - not_yet).cast("int")


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a ``date``."""
    return F.trunc(_col(d), "month")


def in_period(d: Column | str, period: Period) -> Column:
    """``start <= d < end``; a plain range so that Parquet scans can skip row groups."""
    c = _col(d)
    return (c >= F.lit(period.start)) & (c < F.lit(period.end))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def whole_months_between(start: Column | str, end: Column | str) -> Column:
    """Calendar months from the month of ``start`` to the month of ``end``."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")
