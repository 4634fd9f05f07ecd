"""Days on which a daily series moved to a lasting new level."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 30
#: Each cut has to reduce the squared error by more than this percentage of the uncut series' error.
CUT_PERCENT = 5


def best_cuts(values: list[int], least: int = LEAST_DAYS, percent: int = CUT_PERCENT) -> list[int]:
    """Where to cut a series into stretches of at least ``least`` values, so that the squared error around the
    stretches' means plus the price of the cuts is smallest. Ties go to fewer cuts, then to earlier ones.

    Works with exact fractions, as equally good ways would otherwise differ by rounding. The best way to cut the rest
    of the series is kept for every place, from the last to the first.
    """
    sums, squares = ([0, *accumulate(found)] for found in (values, [v * v for v in values]))

    def error(begin: int, end: int) -> Fraction:
        return squares[end] - squares[begin] - Fraction((sums[end] - sums[begin]) ** 2, end - begin)

    size = len(values)
    price = error(0, size) * percent / 100
    best: dict[int, tuple[Fraction, int, int]] = {}   # error, cuts and next cut of the rest from a place on
    for begin in [*range(size - least, least - 1, -1), 0]:
        ways = [(error(begin, size), 0, size)]
        ways += [(error(begin, cut) + price + best[cut][0], best[cut][1] + 1, cut)
                 for cut in range(begin + least, size - least + 1)]
        best[begin] = min(ways)
    cuts, place = [], best[0][2]
    while place < size:
        cuts.append(place)
        place = best[place][2]
    return cuts


def _series_levels(days: pd.DataFrame) -> pd.DataFrame:
    """The cuts of one cluster's series, with 0 for days without a row."""
    series = days.set_index(pd.to_datetime(days["day"]))["node_hours"].sort_index().asfreq("D", fill_value=0.0)
    cuts = best_cuts([round(hours * 3600) for hours in series])
    levels = [series.iloc[a:b].mean() for a, b in zip([0, *cuts], [*cuts, len(series)])]
    rows = [(days["cluster"].iloc[0], series.index[cut].date(), before, after)
            for cut, before, after in zip(cuts, levels, levels[1:])]
    return pd.DataFrame(rows, columns=["cluster", "day", "level_before", "level_after"], dtype=object)


def load_change_points(load: DataFrame) -> DataFrame:
    """The days on which a cluster's node hours moved to a new level, with the mean before and after. ``load`` has one
    row per cluster and day, so a group holds as many rows as there are days."""
    return load.select("cluster", "day", F.col("node_hours").cast("double").alias("node_hours")).groupBy(
        "cluster").applyInPandas(_series_levels, "cluster string, day date, level_before double, level_after double")
