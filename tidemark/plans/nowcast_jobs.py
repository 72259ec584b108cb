"""Real-time nowcasts of GDP growth from monthly and quarterly releases."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.factor import expected_factor, fit_factor_many, last_known
from tidemark.functions.periods import utc_day
from tidemark.operators.series_map import gather
from tidemark.sources.panel import usable
from tidemark.sources.tables import read_table

CONCEPTS = ["indprod", "unemployment", "gdp_real"]
NAMES = ["region_code", "vintage", "quarter", "fit_vintage", "lambda_ip", "lambda_ur", "s2_ip", "s2_ur", "s2_gdp", "nowcast", "actual", "error"]


def month_end(month: int) -> date:
    """Last day of a month counted from 1970."""
    return date(1970 + (month + 1) // 12, (month + 1) % 12 + 1, 1) - timedelta(days=1)


class ReleaseHistory:
    """A region's releases, from which the data known at the end of any month are rebuilt."""

    def __init__(self, concept: np.ndarray, month: np.ndarray, value: np.ndarray, known_from: np.ndarray):
        """Rows are in order of release; ``known_from`` is the month at whose end a row is first known. GDP is dated by its quarter's last month."""
        self.first = int(month.min()) - 2
        self.concept, self.month, self.value, self.known_from = concept, month - self.first, value, known_from
        self.size = int(self.month.max()) + 4

    def known(self, month: int | None = None) -> np.ndarray:
        """Growth of production, change of unemployment and growth of GDP by month, as known then (None: at last)."""
        seen = np.full(len(self.value), True) if month is None else self.known_from <= month
        levels = np.full((3, self.size), np.nan)
        levels[self.concept[seen], self.month[seen]] = self.value[seen]
        ip, ur, gdp = np.log(np.where(levels > 0, levels, np.nan))[0], levels[1], np.log(np.where(levels > 0, levels, np.nan))[2]
        lag = lambda x, k: np.append(np.full(k, np.nan), x[:-k])
        return np.array([1200 * (ip - lag(ip, 1)), 100 * (ur - lag(ur, 1)), 400 * (gdp - lag(gdp, 3))])


def _centred(known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(all="ignore"):
        means = np.array([row[~np.isnan(row)].mean() if (~np.isnan(row)).any() else np.nan for row in known])
    return known - means[:, None], means


def nowcast_year(history: ReleaseHistory, year: int, least: int) -> list[tuple]:
    """Nowcasts at the twelve month ends of a year, with parameters from what was known as it began."""
    return nowcast_years([(history, year)], least)[0]


def nowcast_years(wanted: list[tuple[ReleaseHistory, int]], least: int) -> list[list[tuple]]:
    """:func:`nowcast_year` of many histories and years, whose models are fitted side by side."""
    due, before = [], []
    for history, year in wanted:
        final, fit_month = history.known()[2], (year - 1970) * 12 - 1
        ends = [(month, month - month % 3 + 2 - history.first) for month in range(fit_month + 1, fit_month + 13)]
        months = [(month, at, history.known(month)) for month, at in ends if 2 <= at < history.size and not np.isnan(final[at])]
        months = [(month, at, known) for month, at, known in months if (~np.isnan(known[2])).sum() >= least]
        due.append([(month, at, known, float(final[at])) for month, at, known in months])
        if months:
            before.append(_centred(history.known(fit_month))[0])
    fits = iter(fit_factor_many([(known[:2], known[2]) for known in before]))
    return [_nowcasts(year, months, next(fits)) if months else [] for (_, year), months in zip(wanted, due)]


def _nowcasts(year: int, months: list[tuple], fit: tuple[np.ndarray, np.ndarray] | None) -> list[tuple]:
    rows = []
    for month, at, known, actual in months:
        last, values = month - month % 3 + 2, [None] * 6
        if fit:
            # A quarter that is already out needs no estimate.
            nowcast = known[2, at]
            if np.isnan(nowcast):
                centred, means = _centred(known)
                end = max(at, last_known(centred[:2], centred[2])) + 1
                nowcast = expected_factor(centred[:2, :end], centred[2, :end], *fit)[at - 2:at + 1].mean() + means[2]
            values = [*map(float, fit[0]), *map(float, fit[1]), float(nowcast)]
        rows.append((month_end(month), date(1970 + last // 12, last % 12 - 1, 1), month_end((year - 1970) * 12 - 1), *values, actual,
                     None if values[5] is None else actual - values[5]))
    return rows


def realtime_nowcast(spark: SparkSession, root: str, least: int = 40) -> DataFrame:
    """Each region's GDP growth nowcast at every month end from the figures released by then, and its error once GDP is out.

    A region's release history, bounded by the calendar, goes to one task. For every year the factor model is fitted on what was known
    before it, for many regions and years side by side, and nowcasts are made at each of its month ends. Failed fits leave nulls.
    """
    series = read_table(spark, root, "series").where(F.col("concept").isin(CONCEPTS)).select("series_id", "region_code", "concept")
    month = F.expr("(year(ts) - 1970) * 12 + month(ts) - 1")
    # What is released on a month's last day (UTC) counts at its end.
    day = utc_day("released_at")
    known_from = (F.year(day) - 1970) * 12 + F.month(day) - 1
    rows = usable(read_table(spark, root, "observations")).join(series, "series_id").select(
        "region_code", F.struct("released_at", "release", (F.array_position(F.array(*map(F.lit, CONCEPTS)), F.col("concept")) - 1).cast("int").alias("concept"),
                                (month + F.when(F.col("concept") == "gdp_real", 2).otherwise(0)).alias("month"), "value",
                                known_from.alias("known_from")).alias("row"))
    histories = rows.groupBy("region_code").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    columns = ["concept", "month", "value", "known_from"]

    def run(batches):
        for batch in batches:
            for first in range(0, len(batch), 20):  # some regions at a time, because each has decades of monthly panels
                regions, wanted = [], []
                for region, *arrays in batch.iloc[first:first + 20][["region_code", *columns]].itertuples(index=False, name=None):
                    history = ReleaseHistory(*(np.asarray(c) for c in arrays))
                    years = range(1970 + int(arrays[1].min()) // 12, 1971 + int(arrays[1].max()) // 12)
                    regions += [region] * len(years)
                    wanted += [(history, year) for year in years]
                out = [(region, *row) for region, rows in zip(regions, nowcast_years(wanted, least)) for row in rows]
                yield pd.DataFrame(out, columns=NAMES).astype({name: float for name in NAMES[4:]})

    return gather(histories.select("region_code", *[F.col("rows")[c].alias(c) for c in columns]), ["region_code"]).mapInPandas(
        run, "region_code string, vintage date, quarter date, fit_vintage date, lambda_ip double, lambda_ur double, s2_ip double, "
             "s2_ur double, s2_gdp double, nowcast double, actual double, error double")
