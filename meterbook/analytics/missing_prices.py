"""Detection and imputation of missing prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    when,
)

from meterbook.functions.money import line_cost
from meterbook.functions.periods import (
    month_number,
    recency,
    with_period,
    year_and_month,
)
from meterbook.operators.aggregates import usage_date_bounds
from meterbook.operators.joins import join_aggregates, broadcast_if_small, union_all
from meterbook.operators.ordered import last_non_null, with_window_measures
from meterbook.operators.policies import unpriced
from meterbook.runtime import checkpoint
from meterbook.schemas import CLIENT_SERVICE_KEYS, SERVICE_KEYS


def fill_last_known_price(usages: DataFrame) -> DataFrame:
    """Propose a price for each unpriced row using its service's latest price at or before its timestamp.

    ``basis`` is 'client' if the same client had such a price, else 'service' if any client did, else
    'none'. Both as-of lookups forward-fill over the unpriced rows and their candidate donors, which
    avoids a pairwise join.
    """
    recipients = checkpoint(
        unpriced(usages).select("id", *CLIENT_SERVICE_KEYS, "u_date", "quantity")
    )
    client_matches = checkpoint(_with_donor(recipients, usages, CLIENT_SERVICE_KEYS))
    service_matches = _with_donor(
        client_matches.filter("donor IS NULL").drop("donor"), usages, SERVICE_KEYS
    )
    proposals = union_all(
        [
            client_matches.filter("donor IS NOT NULL").withColumn(
                "basis", lit("client")
            ),
            service_matches.withColumn(
                "basis", expr("if(donor IS NULL, 'none', 'service')")
            ),
        ]
    )
    return proposals.select(
        "id",
        "client_id",
        "basis",
        expr("donor.id AS donor_id"),
        expr("donor.price AS proposed_price"),
        when(isnotnull("donor"), line_cost(price="donor.price")).alias(
            "recovered_cost"
        ),
    )


def find_price_outages(usages: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which more than half of a type's rows had no price."""
    dated_usages = usages.selectExpr(
        "type_id", "CAST(u_date AS DATE) AS day", "client_id", "price"
    )
    outage_days = (
        dated_usages.groupBy("type_id", "day")
        .agg(
            expr("count(*) AS usage_count"),
            expr("count_if(price IS NULL) AS unpriced_count"),
        )
        .filter("2 * unpriced_count > usage_count")
    )
    run_days = checkpoint(_with_run_id(outage_days, "type_id", "day"))
    outages = run_days.groupBy("type_id", "run").agg(
        expr("min(day) AS first_day"),
        expr("max(day) AS last_day"),
        expr("sum(usage_count) AS usage_count"),
        expr("sum(unpriced_count) AS unpriced_count"),
    )
    affected = join_aggregates(
        unpriced(dated_usages).distinct(), run_days, ["type_id", "day"]
    )
    client_counts = affected.groupBy("type_id", "run").agg(
        expr("count(DISTINCT client_id) AS client_count")
    )
    return outages.join(client_counts, ["type_id", "run"]).drop("run")


def find_missing_price_streaks(
    usages: DataFrame, log: DataFrame, min_months: int = 2
) -> DataFrame:
    """Find each client's runs of consecutive months with a missing price in either the log or the usage."""
    sources = [with_period(unpriced(usages)), log.filter("bill_month BETWEEN 1 AND 12")]
    unpriced_months = union_all(
        df.select("client_id", month_number().alias("month")) for df in sources
    ).distinct()
    streaks = (
        _with_run_id(unpriced_months, "client_id", "month")
        .groupBy("client_id", "run")
        .agg(
            expr("min(month) AS earliest"),
            expr("max(month) AS latest"),
            expr("count(*) AS month_count"),
        )
    )
    return streaks.filter(col("month_count") >= min_months).select(
        "client_id",
        *year_and_month("earliest", "first"),
        *year_and_month("latest", "last"),
        "month_count"
    )


def find_donor_candidates(
    recipients: DataFrame, usages: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Return the priced rows that could supply the latest price in their group to one of the ``recipients``.

    ``recipients`` should already be materialized. Groups without recipients are skipped. Up to a group's first
    recipient only the latest row is kept; from there to its last recipient, only the highest id per timestamp.
    """
    date_bounds = checkpoint(recipients.groupBy(*group_keys).agg(*usage_date_bounds()))
    return (
        join_aggregates(
            usages.filter("price IS NOT NULL"),
            broadcast_if_small(date_bounds, otherwise="shuffle_hash"),
            group_keys,
        )
        .filter("u_date <= last_usage_date")
        .groupBy(*group_keys, expr("greatest(u_date, first_usage_date) AS known_at"))
        .agg(*[max_by(name, recency()).alias(name) for name in ("id", "price")])
        .withColumnRenamed("known_at", "u_date")
    )


def _with_donor(
    recipients: DataFrame, usages: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Add a ``donor`` struct with the id and price of the group's latest priced row as of each recipient."""
    combined = checkpoint(
        union_all([recipients, find_donor_candidates(recipients, usages, group_keys)])
    )
    donor = last_non_null(expr("if(price IS NULL, NULL, struct(id, price))"))
    # On equal timestamps, donors sort before recipients regardless of id.
    order_by = ["u_date", "is_taker", "id"]
    filled = with_window_measures(
        combined.withColumn("is_taker", isnull("price")),
        group_keys,
        order_by,
        donor=donor,
    )
    return unpriced(filled).select(*recipients.columns, "donor")


def _with_run_id(df: DataFrame, key_col: str, period_col: str) -> DataFrame:
    """Add a ``run`` id shared by consecutive calendar periods with the same key (gaps and islands)."""
    return df.withColumn(
        "run",
        col(period_col)
        - row_number().over(Window.partitionBy(key_col).orderBy(period_col)),
    )
