"""Months in which a trend breaks: the best division of a monthly history into straight lines."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.functions.fiscal import month_start
from grossnet.functions.measures import total

MIN_MONTHS = 6
MIN_GAIN = Fraction(5, 100)


class Lines:
    """Least-squares lines through any stretch of a history, in exact fractions, from running sums."""

    def __init__(self, times: list[int], values: list[int]):
        self.sums = [(0,) * 6]
        for t, v in zip(times, values):
            self.sums.append(tuple(a + b for a, b in zip(self.sums[-1], (1, t, t * t, v, v * v, t * v))))

    def fit(self, first: int, last: int) -> tuple[Fraction, Fraction]:
        """Slope and squared residuals of the line through the months [first, last)."""
        n, t, tt, v, vv, tv = (b - a for a, b in zip(self.sums[first], self.sums[last]))
        spread, level = n * tt - t * t, Fraction(n * vv - v * v, n)
        if not spread:
            return Fraction(0), level
        slope = Fraction(n * tv - t * v, spread)
        return slope, level - slope * Fraction(n * tv - t * v, n)


def phases(times: list[int], values: list[int], min_months: int = MIN_MONTHS, min_gain: Fraction = MIN_GAIN) -> list[tuple[int, int, Fraction]]:
    """The phases of a history as first place, place after the last, and slope.

    The cheapest division is found by dynamic programming over where its last phase begins. Each phase after the first
    costs ``min_gain`` of the squared residuals of one line through everything. Fractions are exact, so equal costs are
    equal: then fewer phases win, and then earlier breaks.
    """
    lines, n = Lines(times, values), len(times)
    toll = min_gain * lines.fit(0, n)[1]
    best: list[tuple[Fraction, int, tuple[int, ...]] | None] = [None] * (n + 1)
    for end in range(1, n + 1):
        if end >= min_months or end == n:
            best[end] = (lines.fit(0, end)[1], 1, ())
        for start in range(min_months, end - min_months + 1):
            if best[start]:
                cost, count, breaks = best[start]
                best[end] = min(best[end], (cost + toll + lines.fit(start, end)[1], count + 1, (*breaks, start)))
    edges = [0, *best[n][2], n]
    return [(a, b, lines.fit(a, b)[0]) for a, b in zip(edges, edges[1:])]


def market_trend_breaks(w: DataFrame, min_months: int = MIN_MONTHS, min_gain: Fraction = MIN_GAIN) -> DataFrame:
    """One row per market and phase: market, first_month, last_month, monthly_change (the line's slope).

    ``w`` is the waterfall; rows without net sales don't count, and a null market is a market. Sums are taken per market
    and month first, so a market's group is bounded by the calendar.
    """
    monthly = w.where(F.col("net_sales").isNotNull()).groupBy("market", month_start("date").alias("month")).agg(total(F.col("net_sales")).alias("net_sales"))

    def split(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("month")
        months: list[dt.date] = history["month"].tolist()
        cents = [int(v * 100) for v in history["net_sales"]]
        found = phases([12 * m.year + m.month for m in months], cents, min_months, min_gain)
        rows = [(history["market"].iloc[0], months[a], months[b - 1], float(slope / 100)) for a, b, slope in found]
        return pd.DataFrame(rows, columns=["market", "first_month", "last_month", "monthly_change"])

    return monthly.groupBy("market").applyInPandas(split, "market string, first_month date, last_month date, monthly_change double")
