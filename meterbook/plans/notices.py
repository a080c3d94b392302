"""Write operator notices that list blocked clients and the prices needed to bill them."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from meterbook.functions.periods import Period, with_period
from meterbook.operators.policies import unpriced
from meterbook.operators.price_log import with_message
from meterbook.operators.scope import filter_periods
from meterbook.schemas import BILL, PERIOD_KEYS
from meterbook.sinks.ledger import PRICE_LOG, Ledger
from meterbook.sources.usage import UsageSource


def write_notices(
    ledger: Ledger,
    source: UsageSource,
    output: str,
    periods: Collection[Period] | None = None,
) -> DataFrame:
    """Write one notice per missing-price log record to a new folder, and return the stored notices.

    ``message`` describes the record. The log may hold only a bill's first unpriced item, so ``to_supply`` lists
    every unit and type still unpriced in ``source`` for that client and month. The ledger is not modified.
    """
    snapshot = ledger.snapshot()
    service_keys = ["unit_of_measure", "type_id"]
    missing_prices = (
        with_period(
            unpriced(
                filter_periods(
                    source.usages, snapshot.periods() if periods is None else periods
                )
            )
        )
        .groupBy(*BILL, *service_keys)
        .agg(expr("count(*) AS usage_count"))
        .groupBy(*BILL)
        .agg(
            sort_array(collect_list(struct(*service_keys, "usage_count"))).alias(
                "to_supply"
            )
        )
    )
    notices = (
        with_message(snapshot.read(PRICE_LOG, periods))
        .join(missing_prices, BILL, "left")
        .selectExpr(
            *BILL, *service_keys, "message", "coalesce(to_supply, array()) AS to_supply"
        )
    )
    notices.write.parquet(output, partitionBy=PERIOD_KEYS)
    return (
        ledger.spark.read.schema(notices.schema)
        .parquet(output)
        .select(*notices.columns)
    )
