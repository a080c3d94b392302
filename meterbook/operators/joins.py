"""Join and union helpers for tables with skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.runtime import checkpoint

# Half a million rows with a few fixed-width columns produce a hash table of tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(
    df: DataFrame, row_count: int | None = None, otherwise: str | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within ``BROADCAST_ROW_LIMIT``.

    Triggers a count unless ``row_count`` is given. Deciding before the join avoids the shuffle of the
    large side, which adaptive query execution would already have started. Above the limit the join is
    a shuffle join, with ``otherwise`` as an optional strategy hint.
    """
    row_count = df.count() if row_count is None else row_count
    hint = "broadcast" if row_count <= BROADCAST_ROW_LIMIT else otherwise
    return df.hint(hint) if hint else df


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``df`` on all columns of the distinct ``keys``, using a null-safe hash join to avoid a sort."""
    return join_aggregates(
        df,
        broadcast_if_small(checkpoint(keys), otherwise="shuffle_hash"),
        keys.columns,
        "left_semi",
    )


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``aggregates`` grouped by ``key``, using null-safe equality.

    A plain join would reuse the aggregate's partitioning, and Spark applies skew join optimization only
    when both sides come directly from a shuffle. Null-safe keys hash differently from the grouping
    keys, so the aggregate is reshuffled and skewed partitions can be split.
    """
    key_aliases = {name: f"_other_{name}" for name in key}
    join_condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()
    )
    return df.join(
        aggregates.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
