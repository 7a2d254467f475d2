"""Lasting shifts in the level of merchants' daily sales."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.functions import in_period
from cardspend.settings import HISTORY_PERIOD, Period
from cardspend.sources import raw_tables

LEAST_DAYS = 28
# A shift must save this many times the day-to-day variance, times the logarithm of the days.
PENALTY = 3.0
# Share of the days, at either end, whose values are pulled in so that single days make no shift.
TRIMMED = 0.05
# So few that the arrays of a step stay in the processor's cache.
MERCHANTS_AT_ONCE = 64


def daily_levels(totals: np.ndarray, trimmed: float = TRIMMED) -> np.ndarray:
    """Logarithms of daily totals, one row per merchant, with outlying days pulled in."""
    y = np.log1p(totals)
    ordered, nth = np.sort(y, axis=1), int(trimmed * y.shape[1])
    return np.clip(y, ordered[:, [nth]], ordered[:, [-1 - nth]])


def cheapest_cuts(y: np.ndarray, penalty: np.ndarray, least: int = LEAST_DAYS) -> list[list[int]]:
    """For each row of ``y`` the places that cut it into stretches of at least ``least`` values.

    The squared distances from the stretches' means and ``penalty`` per cut have the smallest sum; of
    equal sums, one with the fewest cuts is taken. The cheapest way to reach each place is built on the
    cheapest ways to reach those before it.
    """
    rows, n = y.shape
    centred = (y - y.mean(axis=1, keepdims=True)).T
    total = np.pad(np.cumsum(centred, axis=0), ((1, 0), (0, 0)))
    squares = np.pad(np.cumsum(centred**2, axis=0), ((1, 0), (0, 0)))
    # Rounding must not make a needless cut look cheaper.
    per_cut = penalty + 1e-10 * (1 + squares[-1])
    # The cheapest way to each place, less the squares before it.
    cost = np.full((n + 1, rows), np.inf)
    cost[0] = -per_cut
    came_from = np.zeros((n + 1, rows), np.int64)
    # One over the length of a stretch, longest first.
    shares = np.repeat(1 / np.arange(n, 0, -1), rows).reshape(n, rows)
    room, each = np.empty((n + 1, rows)), np.arange(rows)
    for end in range(least, n + 1):
        begins = end - least + 1
        costs = np.subtract(total[:begins], total[end], out=room[:begins])
        costs *= costs
        costs *= shares[n - end : n - end + begins]
        np.subtract(cost[:begins], costs, out=costs)
        came_from[end] = best = costs.argmin(axis=0)
        cost[end] = costs[best, each] + per_cut
    cuts = []
    for row in came_from.T:
        own, place = [], int(row[n])
        while place:
            own.append(place)
            place = int(row[place])
        cuts.append(own[::-1])
    return cuts


def level_shifts(purchases: DataFrame, period: Period = HISTORY_PERIOD) -> DataFrame:
    """``merchant_id, shift_date, level_before, level_after``: the days on which sales moved lastingly.

    Levels are means of ln(1 + the day's total), days without sales included. Purchases without a
    merchant, date or positive amount don't count. Merchants without shifts give no rows.

    Purchases are summed up by merchant and day first, so a merchant is one row of at most as many values
    as the period has days, however much it sells.
    """
    days = (period.end - period.start).days
    series = (
        purchases.where(in_period("purchase_date", period) & (F.col("amount") > 0) & F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", F.datediff("purchase_date", F.lit(period.start)).alias("day"))
        .agg(F.sum("amount").cast("double").alias("total"))
        .groupBy("merchant_id")
        .agg(F.collect_list("day").alias("days"), F.collect_list("total").alias("totals"))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), MERCHANTS_AT_ONCE):
                part = batch.iloc[first : first + MERCHANTS_AT_ONCE]
                totals = np.zeros((len(part), days))
                for row, own, values in zip(totals, part.days, part.totals):
                    row[own] = values
                y = daily_levels(totals)
                variance = (np.diff(y, axis=1) ** 2).mean(axis=1) / 2
                found = []
                for merchant, own, cuts in zip(part.merchant_id, y, cheapest_cuts(y, PENALTY * variance * np.log(days))):
                    levels = [stretch.mean() for stretch in np.split(own, cuts)]
                    dates = [period.start + dt.timedelta(days=cut) for cut in cuts]
                    found += zip([merchant] * len(cuts), dates, levels, levels[1:])
                yield pd.DataFrame(found, columns=["merchant_id", "shift_date", "level_before", "level_after"])

    return series.mapInPandas(search, "merchant_id long, shift_date date, level_before double, level_after double")


def merchant_sales_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_shifts(raw_tables(spark, data_dir).purchases)
