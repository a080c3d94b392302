"""Billing periods: calendar months in wall-clock time, independent of the session time zone."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from meterbook.schemas import PERIOD_KEYS


class Period(NamedTuple):
    """A caller-supplied year and month, which may not be a valid calendar month."""

    year: int | None
    month: int | None

    @property
    def exists(self) -> bool:
        return self.year in range(1, 10_000) and self.month in range(1, 13)

    @property
    def number(self) -> int:
        """The number of months since January of year 0, matching :func:`month_number`."""
        return self.year * 12 + self.month - 1

    @property
    def start(self) -> str:
        """The start of the month, formatted as ``yyyy-MM-dd HH:mm:ss``."""
        return f"{self.year:04d}-{self.month:02d}-01 00:00:00"

    def shifted(self, months: int) -> "Period":
        year, month = divmod(self.number + months, 12)
        return Period(year, month + 1)

    def through(self, end: "Period") -> list["Period"]:
        return [self.shifted(offset) for offset in range(end.number - self.number + 1)]


def with_period(df: DataFrame, ts_col: str = "u_date") -> DataFrame:
    """Add ``bill_year`` and ``bill_month`` unless present, since filters on the stored columns allow pruning."""
    if set(PERIOD_KEYS) <= set(df.columns):
        return df
    return df.selectExpr(
        "*", f"year({ts_col}) AS bill_year", f"month({ts_col}) AS bill_month"
    )


def collect_periods(df: DataFrame) -> list[Period]:
    """Collect the distinct periods in ``df``. The result is small: at most one entry per calendar month."""
    return [Period(*row) for row in df.select(*PERIOD_KEYS).distinct().collect()]


def period_predicate(periods: Iterable[Period]) -> str:
    """Build a portable SQL predicate that matches rows in any of ``periods``."""
    conditions = [
        f"bill_year = {period.year:d} AND bill_month = {period.month:d}"
        for period in periods
    ]
    return f"({' OR '.join(conditions) or '1 = 0'})"


def month_number(year: str = "bill_year", month: str = "bill_month") -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return expr(f"CAST({year} AS BIGINT) * 12 + {month} - 1")


def year_and_month(month_number_expr: str, prefix: str = "bill") -> list[Column]:
    """Convert a :func:`month_number` back into ``<prefix>_year`` and ``<prefix>_month``."""
    return [
        expr(f"CAST(floor(({month_number_expr}) / 12) AS INT) AS {prefix}_year"),
        expr(f"CAST(pmod({month_number_expr}, 12) + 1 AS INT) AS {prefix}_month"),
    ]


def hour_start(ts_col: str) -> Column:
    """Truncate a wall-clock timestamp to the hour.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in a DST gap.
    """
    return expr(
        f"make_timestamp_ntz(year({ts_col}), month({ts_col}), day({ts_col}), hour({ts_col}), 0, 0)"
    )


def recency(ts_col: str = "u_date", tiebreaker_col: str = "id") -> Column:
    """Return a numeric sort key that orders rows by ``ts_col`` and then by the 64-bit ``tiebreaker_col``.

    A numeric key lets ``max_by`` use hash aggregation, whereas a struct key would force a sort of all rows.
    """
    microseconds = (
        f"({ts_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL 1 MICROSECOND"
    )
    return expr(f"CAST({microseconds} AS DECIMAL(18,0)) * {2**64} + {tiebreaker_col}")
