"""Change data capture (CDC) for usage corrections. Each change is a full-row upsert or a delete of one usage id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.functions.periods import with_period
from meterbook.operators.joins import union_all
from meterbook.operators.keys import filter_by_ids, exclude_ids
from meterbook.schemas import (
    BILL,
    REQUIRED_USAGE_VALUE_COLUMNS,
    USAGE_COLUMNS,
    USAGE_VALUE_COLUMNS,
)

_INCOMPLETE_PREDICATE = f"NOT is_delete AND ({' OR '.join(f'{name} IS NULL' for name in REQUIRED_USAGE_VALUE_COLUMNS)})"


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """The changes that lack a required value, once each, with a ``reason`` that names the columns."""
    missing_column_exprs = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in REQUIRED_USAGE_VALUE_COLUMNS
    )
    invalid_changes = changes.filter(_INCOMPLETE_PREDICATE).dropDuplicates(
        ["change_id"]
    )
    return invalid_changes.withColumn(
        "reason", expr(f"'missing ' || concat_ws(', ', {missing_column_exprs})")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the valid change with the highest ``change_id`` for each usage row, keyed by ``id``."""
    valid_changes = changes.filter(f"NOT ({_INCOMPLETE_PREDICATE})").withColumnRenamed(
        "usage_id", "id"
    )
    latest_values = [
        expr(f"max_by({name}, change_id) AS {name}")
        for name in ["changed_at", "is_delete", *USAGE_VALUE_COLUMNS]
    ]
    return valid_changes.groupBy("id").agg(
        expr("max(change_id) AS change_id"), *latest_values
    )


def filter_unapplied_changes(
    latest_changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Drop changes for which ``applied_changes`` has the same or a newer change to that ``id``."""
    applied_ids = applied_changes.selectExpr(
        "id AS applied_id", "change_id AS applied_change_id"
    )
    return latest_changes.join(
        applied_ids,
        expr("id = applied_id AND change_id <= applied_change_id"),
        "left_anti",
    )


def get_upsert_rows(latest_changes: DataFrame) -> DataFrame:
    """Return the usage rows to insert or update."""
    return latest_changes.filter("NOT is_delete").selectExpr(*USAGE_COLUMNS)


def apply_changes(usages: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge checkpointed ``latest_changes`` into ``usages``. Deleting an unknown id is a no-op."""
    unchanged_usages = exclude_ids(with_period(usages), latest_changes)
    return union_all([unchanged_usages, with_period(get_upsert_rows(latest_changes))])


def get_affected_bills(usages: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the client-months whose usage is affected by checkpointed ``latest_changes``."""
    before_and_after = [
        filter_by_ids(usages, latest_changes),
        get_upsert_rows(latest_changes),
    ]
    return union_all(
        with_period(df).select(*BILL) for df in before_and_after
    ).distinct()
