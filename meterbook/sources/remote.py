"""Read usage from a remote database over JDBC."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterbook import schemas
from meterbook.functions.periods import Period
from meterbook.operators.aggregates import with_group_cost, roll_up
from meterbook.operators.price_log import with_provenance
from meterbook.operators.scope import Scope
from meterbook.runtime import checkpoint, run_concurrently
from meterbook.sources.links import Link, validate_identifier
from meterbook.sources.tables import (
    INCOMPLETE_USAGE_PREDICATE,
    SourceError,
    conform_to_schema,
)

MAX_READ_ATTEMPTS = 3
# Some databases limit IN lists to this size. Larger sets of clients are filtered by id range instead.
MAX_IN_LIST_CLIENTS = 1_000

_GROUPS_SCHEMA = schemas.build_schema(
    schemas.ITEM_KEY_SCHEMA,
    schemas.DATE_RANGE_SCHEMA,
    quantity=schemas.QUANTITY_SUM,
    usage_count=schemas.LONG,
)
_MIN_DAYS_IN_MONTH = 28
_PRIME = 2**31 - 1


class SourceChangedError(RuntimeError):
    """Raised when concurrent changes to the source prevent a consistent read."""


class _Checksum(NamedTuple):
    rows: int
    incomplete_rows: int
    digest: int


@dataclass(frozen=True)
class RemoteSource:
    """A usage table accessed through a JDBC link.

    Reads are partitioned by date range, one per connection. This lets the database use an index or
    partition pruning, and splits even the largest client across connections.
    """

    spark: SparkSession
    name: str
    link: Link

    def __post_init__(self):
        validate_identifier(self.name)

    @property
    def usages(self) -> DataFrame:
        """All rows, cast to the usage schema. Every Spark action queries the database again."""
        return self._rows(self._date_ranges(Scope()))

    def read_item_groups(self, scope: Scope) -> DataFrame:
        """Read a consistent snapshot of the item groups in ``scope``, pushing aggregation down to the database."""

        def read_groups(predicates: list[str]) -> DataFrame:
            partial_agg_df = conform_to_schema(
                self.link.read(self.spark, map(self._groups_query, predicates)),
                _GROUPS_SCHEMA,
            )
            return with_group_cost(
                roll_up(
                    partial_agg_df,
                    schemas.ITEM,
                    *schemas.DATE_RANGE_COLUMNS,
                    "quantity",
                    "usage_count",
                )
            )

        groups_df = self._read_one_state(
            scope, read_groups, "coalesce(sum(usage_count), 0)"
        )
        return with_provenance(
            scope.filter_listed(groups_df), self.name, self.link.name
        )

    def read_month(self, year: int | None, month: int | None) -> DataFrame:
        """Read a consistent snapshot of one month's usage rows."""
        return self._read_one_state(Scope.of_month(year, month), self._rows, "count(*)")

    def count(self, scope: Scope) -> int:
        with self.link.transaction(self.spark) as txn:
            return txn.number(
                f"SELECT COUNT(*) FROM {self.name} WHERE {_scope_predicate(scope)}"
            )

    def verify_count(self, read_count: int, scope: Scope) -> None:
        """Raise :class:`SourceChangedError` unless the source currently has ``read_count`` rows in ``scope``."""
        if read_count != (source_count := self.count(scope)):
            raise SourceChangedError(
                f"{self.name}@{self.link.name} holds {source_count} rows, but {read_count} were read"
            )

    def _read_one_state(
        self,
        scope: Scope,
        read_fn: Callable[[list[str]], DataFrame],
        row_count_expr: str,
    ) -> DataFrame:
        """Checkpoint and return the result of ``read_fn``, retrying if the source changed during the read.

        Separate connections do not share a snapshot, so the database checksums each range before and after.
        """
        predicates = self._date_ranges(scope)
        checksum_predicates = [*predicates, "u_date IS NULL"]
        checksums = self._checksums(checksum_predicates)
        for _ in range(MAX_READ_ATTEMPTS):
            if any(checksum.incomplete_rows for checksum in checksums):
                raise SourceError(
                    f"{self.name}@{self.link.name} has usage that lacks a required value"
                )
            prev_checksums, df, checksums = (
                checksums,
                checkpoint(read_fn(predicates)),
                self._checksums(checksum_predicates),
            )
            if prev_checksums == checksums and df.selectExpr(row_count_expr).first()[
                0
            ] == sum(checksum.rows for checksum in checksums):
                return df
        raise SourceChangedError(
            f"{self.name}@{self.link.name} changed during each of {MAX_READ_ATTEMPTS} reads"
        )

    def _checksums(self, predicates: list[str]) -> list[_Checksum]:
        agg_exprs = f"COUNT(*), SUM(CASE WHEN {INCOMPLETE_USAGE_PREDICATE} THEN 1 ELSE 0 END), SUM({_row_hash_expr(self.link)})"

        def query_checksum(predicate: str) -> _Checksum:
            with self.link.transaction(self.spark) as txn:
                return _Checksum(
                    *txn.numbers(
                        f"SELECT {agg_exprs} FROM {self.name} WHERE {predicate}"
                    )
                )

        return run_concurrently(
            self.spark, [partial(query_checksum, predicate) for predicate in predicates]
        )

    def _date_ranges(self, scope: Scope) -> list[str]:
        """Return predicates that split ``scope`` into roughly equal date ranges. The first and last are open-ended."""
        months = sorted(period for period in self._months(scope) if period.exists)
        day_offsets = [
            len(months) * _MIN_DAYS_IN_MONTH * i // self.link.connections
            for i in range(self.link.connections)
        ]
        boundaries = [
            "{{ts '{:04d}-{:02d}-{:02d} 00:00:00'}}".format(
                *months[month_index], day_index + 1
            )
            for month_index, day_index in sorted(
                {divmod(offset, _MIN_DAYS_IN_MONTH) for offset in day_offsets if offset}
            )
        ]
        return [
            " AND ".join(
                filter(
                    None,
                    [
                        _scope_predicate(scope),
                        start and f"u_date >= {start}",
                        end and f"u_date < {end}",
                    ],
                )
            )
            for start, end in pairwise([None, *boundaries, None])
        ]

    def _months(self, scope: Scope) -> list[Period]:
        if scope.periods is not None:
            return list(scope.periods)
        bound_exprs = ", ".join(
            f"{{fn {part}({agg}(u_date))}}"
            for agg in ("MIN", "MAX")
            for part in ("YEAR", "MONTH")
        )
        with self.link.transaction(self.spark) as txn:
            bounds = txn.numbers(f"SELECT {bound_exprs} FROM {self.name}")
        source_periods = Period(*bounds[:2]).through(Period(*bounds[2:]))
        return [
            period for period in source_periods if scope.month in (None, period.month)
        ]

    def _rows(self, predicates: list[str]) -> DataFrame:
        columns = ", ".join(
            f"{self.link.clock_to_text(name)} AS {name}" if name == "u_date" else name
            for name in schemas.USAGE_COLUMNS
        )
        queries = [
            f"SELECT {columns} FROM {self.name} WHERE {predicate}"
            for predicate in predicates
        ]
        return conform_to_schema(self.link.read(self.spark, queries), schemas.USAGES)

    def _groups_query(self, predicate: str) -> str:
        group_keys = ", ".join(schemas.ITEM)
        return f"""
            SELECT {group_keys}, quantity, usage_count,
                   {self.link.clock_to_text("earliest")} AS first_usage_date,
                   {self.link.clock_to_text("latest")} AS last_usage_date
            FROM (
                SELECT {group_keys}, MIN(u_date) AS earliest, MAX(u_date) AS latest, COUNT(*) AS usage_count,
                       SUM(CAST(quantity AS {schemas.QUANTITY_SUM.simpleString()})) AS quantity
                FROM (
                    SELECT {{fn YEAR(u_date)}} AS bill_year, {{fn MONTH(u_date)}} AS bill_month,
                           {", ".join(schemas.USAGE_VALUE_COLUMNS)}
                    FROM {self.name} WHERE {predicate}
                ) dated
                GROUP BY {group_keys}
            ) grouped
        """


def _scope_predicate(scope: Scope) -> str:
    """Convert ``scope`` to a portable SQL predicate."""
    equality_filters = {
        "{fn MONTH(u_date)}": scope.month,
        "client_id": scope.client,
        "unit_of_measure": scope.unit,
    }
    predicates = [
        f"{column} = {value:d}"
        for column, value in equality_filters.items()
        if value is not None
    ]
    if scope.periods is not None:
        ranges = [
            f"u_date >= {{ts '{period.start}'}} AND u_date < {{ts '{period.shifted(1).start}'}}"
            for period in scope.periods
            if period.exists
        ]
        predicates.append(f"({' OR '.join(ranges) or '1 = 0'})")
    if scope.listed is not None:
        ranges = scope.listed.ranges
        if 0 < sum(high - low + 1 for low, high in ranges) <= MAX_IN_LIST_CLIENTS:
            client_ids = [
                str(client_id)
                for low, high in ranges
                for client_id in range(low, high + 1)
            ]
            predicates.append(f"client_id IN ({', '.join(client_ids)})")
        else:
            predicates.append(scope.listed.condition())
    return " AND ".join(predicates) or "1 = 1"


def _row_hash_expr(link: Link) -> str:
    """Return portable SQL that hashes all values of a row, weighted by id to detect values swapped between rows."""
    day_expr = (
        "({fn YEAR(u_date)} * 12 + {fn MONTH(u_date)}) * 31 + "
        + link.day_of_month("u_date")
    )
    second_expr = (
        "({fn HOUR(u_date)} * 60 + {fn MINUTE(u_date)}) * 60 + {fn SECOND(u_date)}"
    )
    amount_exprs = ["quantity * 1000000", "COALESCE(price * 2000000, 1)"]
    hash_inputs = [
        "1",
        "client_id",
        "type_id",
        "unit_of_measure",
        day_expr,
        second_expr,
        *amount_exprs,
    ]

    def mod_prime(expr: str) -> str:
        return f"{{fn MOD(CAST({expr} AS BIGINT), {_PRIME})}}"

    weighted_sum = " + ".join(
        f"{mod_prime(expr)} * {pow(48_271, i, 2**27 - 39)}"
        for i, expr in enumerate(hash_inputs, 1)
    )
    row_weight = f"({mod_prime('id')} + {_PRIME // 2})"
    return f"CAST({mod_prime(f'{mod_prime(weighted_sum)} * {row_weight}')} AS DECIMAL(28,0))"
