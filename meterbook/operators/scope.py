"""Filter usage to the scope of a view or billing run."""

import operator
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from meterbook.functions.periods import Period, period_predicate, with_period
from meterbook.operators.keys import KeySet
from meterbook.runtime import checkpoint
from meterbook.schemas import BILL, PERIOD_KEYS


def filter_periods(
    usages: DataFrame, periods: Iterable[Period], keep_undated: bool = False
) -> DataFrame:
    """Filter usage to the given months. Invalid months match nothing.

    Filters on ``u_date`` ranges for data skipping, and on the period columns, if present, for partition
    pruning. Consecutive months share one predicate, because a long condition makes the scan's
    generated code too large for the JVM to compile.
    """
    has_period_columns = set(PERIOD_KEYS) <= set(usages.columns)
    predicates = [
        f"u_date >= TIMESTAMP_NTZ '{month_range[0].start}' AND u_date < TIMESTAMP_NTZ '{month_range[-1].shifted(1).start}'"
        + (f" AND {_months_predicate(month_range)}" if has_period_columns else "")
        for month_range in _group_consecutive_months(periods)
    ]
    if predicates and keep_undated:
        predicates.append(
            "u_date IS NULL"
            + (
                " AND bill_year IS NULL AND bill_month IS NULL"
                if has_period_columns
                else ""
            )
        )
    return usages.filter(" OR ".join(predicates) or "false")


def filter_period(usages: DataFrame, year: int | None, month: int | None) -> DataFrame:
    """Filter usage to one calendar month, including its first instant and last second."""
    return filter_periods(usages, [Period(year, month)])


def filter_before(usages: DataFrame, period: Period) -> DataFrame:
    """Return the usage dated before the start of ``period``."""
    return usages.filter(f"u_date < TIMESTAMP_NTZ '{period.start}'")


def filter_from(usages: DataFrame, period: Period) -> DataFrame:
    """Return the usage dated in ``period`` or later."""
    return usages.filter(f"u_date >= TIMESTAMP_NTZ '{period.start}'")


def filter_client(usages: DataFrame, client: int | None) -> DataFrame:
    return _filter_code(usages, "client_id", client)


def filter_unit(usages: DataFrame, unit: int | None) -> DataFrame:
    return _filter_code(usages, "unit_of_measure", unit)


def filter_optional_scope(
    usages: DataFrame,
    *,
    year: int | None = None,
    month: int | None = None,
    client: int | None = None,
    unit: int | None = None,
) -> DataFrame:
    """Filter by every parameter that is not ``None``. A month without a year matches that month in all years."""
    if year is not None:
        months = range(1, 13) if month is None else [month]
        usages = filter_periods(
            usages, [Period(year, month_number) for month_number in months]
        )
    elif month is not None:
        usages = _filter_code(with_period(usages), "bill_month", month).select(
            *usages.columns
        )
    if client is not None:
        usages = filter_client(usages, client)
    if unit is not None:
        usages = filter_unit(usages, unit)
    return usages


def filter_strict_scope(usages: DataFrame, **filters: int | None) -> DataFrame:
    """Like :func:`filter_optional_scope`, but a parameter passed as ``None`` matches nothing."""
    if None in filters.values():
        return usages.filter("false")
    return filter_optional_scope(usages, **filters)


def _group_consecutive_months(periods: Iterable[Period]) -> list[list[Period]]:
    """Group the valid ``periods`` into ranges of consecutive months within a year."""
    indexed_periods = enumerate(sorted({period for period in periods if period.exists}))
    month_ranges = groupby(
        indexed_periods, key=lambda pair: (pair[1].year, pair[1].month - pair[0])
    )
    return [[period for _, period in month_range] for _, month_range in month_ranges]


def _months_predicate(month_range: Sequence[Period]) -> str:
    return f"bill_year = {month_range[0].year} AND bill_month IN ({', '.join(str(period.month) for period in month_range)})"


def _filter_code(df: DataFrame, column: str, code: int | None) -> DataFrame:
    return df.filter("false" if code is None else f"{column} = {operator.index(code)}")


@dataclass(frozen=True)
class Scope:
    """The bills that a run produces and, in replace mode, overwrites. Defaults to all bills.

    ``listed`` holds distinct, checkpointed keys: either ``client_id`` or the full bill key. Only views narrow a
    scope further, to one ``month`` of any year or to one ``unit``.
    """

    periods: Sequence[Period] | None = None
    client: int | None = None
    listed: KeySet | None = None
    month: int | None = None
    unit: int | None = None

    @classmethod
    def of_month(
        cls, year: int | None, month: int | None, clients: int | DataFrame | None = None
    ) -> "Scope":
        """Create a one-month scope for a client id, a DataFrame with a ``client_id`` column, or all clients."""
        periods = [period for period in [Period(year, month)] if period.exists]
        if isinstance(clients, DataFrame):
            return cls(
                periods,
                listed=KeySet.of(
                    checkpoint(clients.selectExpr("bigint(client_id)").distinct())
                ),
            )
        return cls(periods, client=None if clients is None else operator.index(clients))

    @classmethod
    def of_bills(cls, bills: DataFrame) -> "Scope":
        """Create a scope from the distinct client-months in ``bills``."""
        key_set = KeySet.of(checkpoint(bills.select(*BILL).distinct()))
        return cls(sorted(key_set.periods), listed=key_set)

    @classmethod
    def optional(
        cls,
        year: int | None = None,
        month: int | None = None,
        client: int | None = None,
        unit: int | None = None,
    ) -> "Scope":
        """Create a scope that filters by every parameter that is not ``None``."""
        if year is None:
            return cls(client=client, month=month, unit=unit)
        months = range(1, 13) if month is None else [month]
        return cls(
            tuple(Period(year, month_number) for month_number in months),
            client,
            unit=unit,
        )

    @property
    def has_all_clients(self) -> bool:
        return self.client is None and self.listed is None

    def filter_usages(self, usages: DataFrame) -> DataFrame:
        """Apply every filter except ``listed``, using predicates that can be pushed down to the scan.

        Rows with a null date, client or unit may be in scope, so they are kept for the caller to reject.
        """
        if self.periods is not None:
            usages = filter_periods(usages, self.periods, keep_undated=True)
        filters = {
            "bill_month": self.month,
            "client_id": self.client,
            "unit_of_measure": self.unit,
        }
        predicates = [
            f"({column} = {code:d} OR {column} IS NULL)"
            for column, code in filters.items()
            if code is not None
        ]
        return with_period(usages).filter(" AND ".join(predicates) or "true")

    def filter_listed(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the ``listed`` keys, if set. ``df`` must include the bill key columns.

        Client id ranges are pushed down to the scan. If the key set is too large to broadcast, candidate
        rows are shuffled, so aggregate them first in that case.
        """
        return df if self.listed is None else self.listed.rows_in(df)

    def bill_keys(self, spark: SparkSession, periods: Collection[Period]) -> DataFrame:
        """Return the bill keys in ``periods`` for a scope limited to specific clients. ``periods`` must not be empty."""
        if self.listed and self.listed.periods is not None:
            return self.listed.keys.filter(period_predicate(periods))
        client_ids = (
            self.listed.keys
            if self.listed
            else spark.sql(f"SELECT bigint({self.client:d}) AS client_id")
        )
        period_structs = ", ".join(
            f"struct({period.year:d}, {period.month:d})" for period in periods
        )
        return client_ids.selectExpr(
            f"inline(array({period_structs})) AS (bill_year, bill_month)", "client_id"
        )
