"""Calendar periods as integers, so that adjacency is a difference of one.

Monthly periods count months since year 0, quarterly periods count quarters,
and weekly periods count 7-day steps from a Saturday. Converting back gives
the first day of the month or quarter, or the Saturday ending the week.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_ANCHOR = "1970-01-03"  # a Saturday; weekly periods are 7-day steps from it

PERIODS_PER_YEAR = {"Q": 4, "M": 12, "W": 52}


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def period_index(ts, freq) -> Column:
    """Integer index of the period holding ``ts`` for frequency Q, M or W."""
    ts, freq = _c(ts), _c(freq)
    months = F.year(ts) * 12 + F.month(ts) - 1
    return (F.when(freq == "M", months)
            .when(freq == "Q", F.floor(months / 3))
            .when(freq == "W", F.floor(F.datediff(ts, F.lit(WEEK_ANCHOR)) / 7))
            .cast("long"))


def period_start(idx, freq) -> Column:
    """The date of period ``idx``: first day for Q and M, the Saturday for W."""
    idx, freq = _c(idx), _c(freq)
    m = F.when(freq == "Q", idx * 3).otherwise(idx)
    by_month = F.make_date((F.floor(m / 12)).cast("int"), (F.pmod(m, 12) + 1).cast("int"), F.lit(1))
    weekly = F.date_add(F.lit(WEEK_ANCHOR).cast("date"), (idx * 7).cast("int"))
    return F.when(freq == "W", weekly).otherwise(by_month)


def add_periods(ts, n, freq) -> Column:
    """``ts`` moved by ``n`` periods of the frequency."""
    ts, n, freq = _c(ts), _c(n), _c(freq)
    return (F.when(freq == "Q", F.add_months(ts, n * 3))
            .when(freq == "M", F.add_months(ts, n))
            .when(freq == "W", F.date_add(ts, (n * 7).cast("int"))))


def periods_per_year(freq) -> Column:
    freq = _c(freq)
    return F.when(freq == "Q", 4).when(freq == "M", 12).when(freq == "W", 52)


def is_period_start(ts, freq) -> Column:
    """True when ``ts`` is a valid period date for the frequency."""
    ts, freq = _c(ts), _c(freq)
    return (F.when(freq == "M", F.dayofmonth(ts) == 1)
            .when(freq == "Q", (F.dayofmonth(ts) == 1) & F.month(ts).isin(1, 4, 7, 10))
            .otherwise(F.lit(True)))


DAY_MICROS = 86_400_000_000


def utc_day(ts: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / DAY_MICROS).cast("int"))


def utc_minute(ts: str) -> Column:
    """Minutes since midnight UTC of a timestamp."""
    return F.floor(F.pmod(F.unix_micros(F.col(ts)), F.lit(DAY_MICROS)) / 60_000_000).cast("int")
