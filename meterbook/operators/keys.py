"""Key lookups on large tables that use data skipping to avoid a full scan."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterbook.functions.periods import Period
from meterbook.operators.joins import broadcast_if_small
from meterbook.operators.sieve import Sieve
from meterbook.schemas import PERIOD_KEYS

# Approximate limit on the ranges that summarize a key set, and hard limit on the ranges in a predicate.
MAX_RANGES = 4_096
MAX_PREDICATE_RANGES = 24
WIDE_GAP_FACTOR = 64


@dataclass(frozen=True)
class KeySet:
    """A DataFrame of ``keys``, with the ``periods`` and the sorted ``ranges`` of one ``column`` that cover them.

    These are pushed down as a predicate, so that a scan skips files or index pages that contain no key.
    """

    keys: DataFrame
    size: int
    column: str
    ranges: list[tuple[int, int]]
    periods: set[Period] | None

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        """Build a key set from materialized ``keys``: optional period columns followed by one integer column."""
        keys = keys.dropna()
        key_count, buckets = _collect_key_buckets(keys)
        ranges = []
        for low, high in sorted(bucket[-2:] for bucket in buckets):
            if ranges and low <= ranges[-1][1] + 1:
                low = ranges[-1][0]
                high = max(high, ranges.pop()[1])
            ranges.append((low, high))
        periods = (
            {Period(*bucket[: len(PERIOD_KEYS)]) for bucket in buckets}
            if len(keys.columns) > 1
            else None
        )
        return cls(keys, key_count, keys.columns[-1], ranges, periods)

    def condition(self) -> str:
        """Return a portable SQL predicate that covers all keys and excludes the widest gaps between them."""
        if not self.ranges:
            return "1 = 0"
        gaps = sorted(
            ((end, start) for (_, end), (start, _) in pairwise(self.ranges)),
            key=lambda gap: gap[0] - gap[1],
        )
        if len(gaps) >= MAX_PREDICATE_RANGES:
            # With uniformly distributed keys, excluding a few gaps would skip almost no data.
            median_gap = median(start - end for end, start in gaps)
            gaps = [
                (end, start)
                for end, start in gaps
                if start - end > WIDE_GAP_FACTOR * median_gap
            ]
        bounds = sorted(
            [
                self.ranges[0][0],
                *sum(gaps[: MAX_PREDICATE_RANGES - 1], ()),
                self.ranges[-1][1],
            ]
        )
        predicates = [
            f"{self.column} >= {low} AND {self.column} <= {high}"
            for low, high in zip(bounds[::2], bounds[1::2])
        ]
        return f"({' OR '.join(predicates)})"

    @cached_property
    def sieve(self) -> Sieve | None:
        """Lazily built membership filter, used when there are too many keys to broadcast."""
        return Sieve.of(self.keys, self.size)

    def rows_in(self, df: DataFrame) -> DataFrame:
        candidates = df.filter(self.condition())
        return (
            self.sieve.rows_in(candidates)
            if self.sieve
            else self._join(candidates, "left_semi")
        )

    def rows_outside(self, df: DataFrame) -> DataFrame:
        """Return the rows of the stored table ``df`` that match none of the keys."""
        return (
            self.sieve.stored_rows_outside(df)
            if self.sieve
            else self._join(df, "left_anti")
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast_if_small(self.keys, self.size), self.keys.columns, how
        ).selectExpr(*df.columns)


def filter_by_ids(df: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``id`` is in the materialized DataFrame ``included_ids``."""
    return KeySet.of(included_ids.select("id")).rows_in(df)


def exclude_ids(df: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``id`` is not in the materialized DataFrame ``excluded_ids``."""
    ids = excluded_ids.select("id").dropna()
    id_count = ids.count()
    if membership_filter := Sieve.of(ids, id_count):
        return membership_filter.rows_outside(df)
    return df.join(broadcast_if_small(ids, id_count), "id", "left_anti")


def _collect_key_buckets(keys: DataFrame) -> tuple[int, list[tuple]]:
    """Return the key count and the period, minimum and maximum of each of up to a few thousand key buckets."""
    if len(first_keys := keys.take(MAX_RANGES + 1)) <= MAX_RANGES:
        return len(first_keys), [(*key, key[-1]) for key in first_keys]
    *period_columns, key_column = keys.columns
    groupings = [
        [*period_columns, f"shiftright({key_column}, {bits})"]
        for bits in (*range(8, 64, 8), 63)
    ]
    cardinality_exprs = [
        f"approx_count_distinct(hash({', '.join(exprs)}), 0.15)" for exprs in groupings
    ]
    key_count, *bucket_counts = keys.selectExpr("count(*)", *cardinality_exprs).first()
    bucket_exprs = next(
        (
            exprs
            for exprs, count in zip(groupings, bucket_counts)
            if count <= MAX_RANGES
        ),
        groupings[-1],
    )
    return (
        key_count,
        keys.groupBy(*map(expr, bucket_exprs))
        .agg(F.min(key_column), F.max(key_column))
        .collect(),
    )
