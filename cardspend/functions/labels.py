"""Label expressions.

Labels arrive with case, outer-space and Unicode variants. Two comparisons are offered:

- ``label_matches``: the loose filter the analyses use. Equal ignoring case and trailing spaces;
  leading spaces, missing accents and other Unicode forms do not match.
- ``canonical_label``: the folded form used to merge spelling variants into one group. It strips
  outer white space, normalizes to Unicode NFC and lower-cases; accents stay.

Grouping elsewhere keeps labels exactly as stored.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_matches(c: Column | str, label: str) -> Column:
    """True when the stored label equals ``label`` ignoring case and trailing spaces."""
    return F.lower(F.rtrim(_col(c))) == F.lit(label.lower())


def _canonical(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).lower()


@F.pandas_udf(T.StringType())
def canonical_label(values: pd.Series) -> pd.Series:
    """Canonical form of each label; null stays null. Each batch folds its distinct values once."""
    codes, found = pd.factorize(values)
    folded = np.array([*map(_canonical, found), None], dtype=object)
    return pd.Series(folded[codes])  # nulls have the code -1, the last place


def with_canonical(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Add the canonical form of ``column`` as ``out`` (default: replace ``column``).

    Rows stay where they are: labels have few values, so joining a value list on the label would
    send most of a table to a few tasks.
    """
    return df.withColumn(out or column, canonical_label(F.col(column)))
