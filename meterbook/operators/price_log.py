"""Build and format records for the missing-price log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string, lit

from meterbook.operators.joins import join_aggregates
from meterbook.operators.policies import Policy, first_unpriced_per_bill, unpriced
from meterbook.schemas import BILL, PRICE_LOG

PROVENANCE_COLUMNS = ["source_name", "source_link"]

_MESSAGE_TEMPLATE = (
    "Client %s, month %s of %s: type %s needs a price."
    " Unpriced records: %s, from %s to %s, quantity %s in unit %s altogether."
)
_MESSAGE_FIELDS = [
    "client_id",
    "bill_month",
    "bill_year",
    "type_id",
    "usage_count",
    "substring(CAST(first_usage_date AS STRING), 1, 19)",
    "substring(CAST(last_usage_date AS STRING), 1, 19)",
    "quantity",
    "unit_of_measure",
]


def with_provenance(groups: DataFrame, source_name: str, source_link: str) -> DataFrame:
    """Add the ``source_name`` and ``source_link`` provenance columns to item groups."""
    return groups.withColumns(
        {"source_name": lit(source_name), "source_link": lit(source_link)}
    )


def build_log_records(groups: DataFrame, policy: Policy) -> DataFrame:
    """Return the records to log under ``policy``. ``groups`` must include the provenance columns."""
    records = (
        unpriced(groups)
        if policy is Policy.ZERO_FILL
        else first_unpriced_per_bill(groups, *PROVENANCE_COLUMNS)
    )
    return records.selectExpr(*PRICE_LOG.fieldNames())


def flag_blocking_records(log: DataFrame) -> DataFrame:
    """Add ``stops_bill``, which flags the first unpriced item per source and bill as the one that blocks billing."""
    key_columns = [*PROVENANCE_COLUMNS, *BILL]
    stop_keys = log.groupBy(*key_columns).agg(
        expr("min(struct(unit_of_measure, type_id)) AS stop")
    )
    flagged = join_aggregates(log, stop_keys, key_columns).withColumn(
        "stops_bill", expr("struct(unit_of_measure, type_id) = stop")
    )
    return flagged.drop("stop")


def with_message(log: DataFrame) -> DataFrame:
    """Add a one-line ``message`` to each log record.

    Values are cast to strings before formatting, so the output is independent of locale and time zone.
    """
    fields = [expr(f"CAST({field} AS STRING)") for field in _MESSAGE_FIELDS]
    return log.withColumn("message", format_string(_MESSAGE_TEMPLATE, *fields))
