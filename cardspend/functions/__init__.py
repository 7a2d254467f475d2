"""Reusable Column expressions, all built from Spark's own functions."""

from cardspend.functions.dates import age_at, in_period, month_start, utc_date, whole_months_between
from cardspend.functions.labels import canonical_label, label_matches, with_canonical
from cardspend.functions.numeric import ratio, round_cents, truncated_mean

__all__ = [
    "age_at",
    "canonical_label",
    "in_period",
    "label_matches",
    "month_start",
    "ratio",
    "round_cents",
    "truncated_mean",
    "utc_date",
    "whole_months_between",
    "with_canonical",
]
