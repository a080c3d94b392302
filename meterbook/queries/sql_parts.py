"""Reusable DuckDB SQL fragments for building each query's SQL statement."""

BILL_KEYS = "bill_year, bill_month, client_id"
SUBTOTAL_KEYS = f"{BILL_KEYS}, unit_of_measure"
ITEM_KEYS = f"{SUBTOTAL_KEYS}, type_id, price"
USAGE_COLUMNS = "id, client_id, type_id, u_date, quantity, unit_of_measure, price"

DATE_RANGE_AGGS = "min(u_date) AS first_usage_date, max(u_date) AS last_usage_date"
QUANTITY_AGG = "CAST(sum(quantity) AS DECIMAL(28,6)) AS quantity"
COST_AGG = "sum(cost) AS cost"
MONTH_NUMBER = "bill_year * 12 + bill_month - 1"
IN_BILLING_MONTH = "bill_year = 2021 AND bill_month = 3"


def rated(usages: str = "usages") -> str:
    """Build a subquery that adds the billing period and cost to each usage row."""
    return f"""(
        SELECT *, CAST(year(u_date) AS INT) AS bill_year, CAST(month(u_date) AS INT) AS bill_month,
               {exact_cost("quantity", "coalesce(price, 0)")} AS cost
        FROM {usages})"""


def exact_cost(quantity: str, price: str) -> str:
    """Build an exact decimal cost expression.

    The operands are widened because DuckDB would multiply two 18-digit decimals in 64 bits and overflow.
    """
    return f"CAST(CAST({quantity} AS DECIMAL(19,6)) * CAST({price} AS DECIMAL(19,6)) AS DECIMAL(38,12))"


def year_and_month(month_index: str, prefix: str = "bill") -> str:
    return f"CAST(({month_index}) // 12 AS INT) AS {prefix}_year, CAST(({month_index}) % 12 + 1 AS INT) AS {prefix}_month"


RATED = rated()
MONTH_ROWS = f"(SELECT * FROM {RATED} WHERE {IN_BILLING_MONTH})"


def busiest(key: str, having: str = "true") -> str:
    """Build a subquery for the most frequent value of ``key`` in the billing month."""
    return f"(SELECT {key} FROM {MONTH_ROWS} GROUP BY {key} HAVING {having} ORDER BY count(*) DESC, {key} LIMIT 1)"


def totals(relation: str = RATED) -> str:
    return f"(SELECT {BILL_KEYS}, {DATE_RANGE_AGGS}, {COST_AGG} FROM {relation} GROUP BY {BILL_KEYS})"


def subtotals(relation: str = RATED) -> str:
    return f"(SELECT {SUBTOTAL_KEYS}, {QUANTITY_AGG}, {COST_AGG} FROM {relation} GROUP BY {SUBTOTAL_KEYS})"


def item_groups(relation: str = RATED) -> str:
    return f"(SELECT {ITEM_KEYS}, {DATE_RANGE_AGGS}, {QUANTITY_AGG}, {COST_AGG}, count(*) AS usage_count FROM {relation} GROUP BY {ITEM_KEYS})"


def ordered_items(relation: str = RATED) -> str:
    """Build a subquery of item groups with total and running counts of unpriced groups per bill."""
    return f"""(
        SELECT *,
               count(*) FILTER (price IS NULL) OVER (PARTITION BY {BILL_KEYS}) AS unpriced_in_bill,
               count(*) FILTER (price IS NULL) OVER (
                   PARTITION BY {BILL_KEYS} ORDER BY unit_of_measure, type_id, price NULLS LAST) AS unpriced_so_far
        FROM {item_groups(relation)})"""


def summaries(relation: str = RATED) -> str:
    """Build a subquery with one row per bill, including subtotal and item counts and a missing-price flag."""
    return f"""(
        SELECT {BILL_KEYS}, {DATE_RANGE_AGGS}, {COST_AGG},
               count(DISTINCT unit_of_measure) AS subtotal_count,
               count(DISTINCT (unit_of_measure, type_id, price)) AS item_count,
               bool_or(price IS NULL) AS on_hold
        FROM {relation} GROUP BY {BILL_KEYS})"""


def outcomes(relation: str) -> str:
    """Build a subquery with each bill's status under the reject policy; rejected bills have null aggregates."""
    return f"""(
        WITH bills AS {summaries(relation)}
        SELECT {BILL_KEYS}, 'billed' AS status, * EXCLUDE ({BILL_KEYS}, on_hold) FROM bills WHERE NOT on_hold
        UNION ALL BY NAME
        SELECT {BILL_KEYS}, 'rejected' AS status FROM bills WHERE on_hold)"""


def union_bill_tables(relation: str = MONTH_ROWS, policy: str = "zero_fill") -> str:
    """Build a query that unions the totals, subtotals, items and log records written by a monthly billing run."""
    bill_fully_priced = "max(unpriced_in_bill) = 0"
    no_prior_unpriced = "min(unpriced_so_far - (price IS NULL)::INT) = 0"
    total_filter, subtotal_filter, item_filter, log_filter = {
        "zero_fill": ["true", "true", "true", "true"],
        "reject": [
            bill_fully_priced,
            bill_fully_priced,
            "unpriced_in_bill = 0",
            "unpriced_so_far = 1",
        ],
        "partial": [
            "true",
            no_prior_unpriced,
            "unpriced_so_far = 0",
            "unpriced_so_far = 1",
        ],
    }[policy]
    return f"""
        WITH items AS {ordered_items(relation)}
        SELECT 'log' AS level, client_id, unit_of_measure, type_id, price, first_usage_date, last_usage_date,
               quantity, CAST(NULL AS DECIMAL(38,12)) AS cost, usage_count
        FROM items WHERE price IS NULL AND {log_filter}
        UNION ALL BY NAME
        SELECT 'item' AS level, client_id, unit_of_measure, type_id, coalesce(price, 0) AS price,
               first_usage_date, last_usage_date, quantity, cost
        FROM items WHERE {item_filter}
        UNION ALL BY NAME
        SELECT 'subtotal' AS level, client_id, unit_of_measure, {QUANTITY_AGG}, {COST_AGG}
        FROM items GROUP BY client_id, unit_of_measure HAVING {subtotal_filter}
        UNION ALL BY NAME
        SELECT 'total' AS level, client_id, min(first_usage_date) AS first_usage_date,
               max(last_usage_date) AS last_usage_date, {COST_AGG}
        FROM items GROUP BY client_id HAVING {total_filter}"""


def with_provenance(query: str, source_name: str, source_link: str) -> str:
    """Wrap ``query`` to add the source name and link to its log records."""
    return f"""
        SELECT *, if(level = 'log', '{source_name}', NULL) AS source_name,
                  if(level = 'log', '{source_link}', NULL) AS source_link
        FROM ({query})"""


REQUESTS = """(
    SELECT *, coalesce(nullif(lower(trim(source_name, ' ')), ''), 'usages') AS source,
              coalesce(nullif(lower(trim(price_policy, ' ')), ''), 'reject') AS policy,
              source IN ('usages', 'branch_usages') AND policy IN ('zero_fill', 'reject', 'partial') AS accepted
    FROM bill_requests)"""

CORRECTED_USAGES = f"""(
    WITH winners AS (
        SELECT usage_id AS id, * FROM usage_changes
        WHERE is_delete OR client_id IS NOT NULL AND type_id IS NOT NULL AND u_date IS NOT NULL
                           AND quantity IS NOT NULL AND unit_of_measure IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY change_id DESC) = 1)
    SELECT {USAGE_COLUMNS}, 'kept' AS origin FROM usages WHERE id NOT IN (SELECT id FROM winners)
    UNION ALL
    SELECT {USAGE_COLUMNS}, if(id IN (SELECT id FROM usages), 'replaced', 'added') FROM winners WHERE NOT is_delete)"""

VALIDATED_LINES = r"""(
    WITH fields AS (
        SELECT line_id, [trim(field, ' ') FOR field IN string_split(raw_line, ',')] AS f FROM usage_lines),
    checked AS (
        SELECT *, CASE
            WHEN f IS NULL OR len(f) != 7 THEN 'malformed'
            WHEN list_contains(f[1:6], '') THEN 'missing'
            WHEN NOT (regexp_full_match(concat_ws(',', f[1], f[2], f[3], f[6]), '\d{1,18}(,\d{1,18}){3}')
                      AND regexp_full_match(f[4], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                      AND coalesce(year(try_strptime(f[4], '%Y-%m-%d %H:%M:%S')) > 0, false)
                      AND regexp_full_match(f[5], '-?\d{1,12}(\.\d{1,6})?')
                      AND regexp_full_match(f[7], '(-?\d{1,12}(\.\d{1,6})?)?')) THEN 'bad_value'
        END AS fault FROM fields),
    good AS (
        SELECT line_id, try_cast(f[1] AS BIGINT) AS id, try_cast(f[2] AS BIGINT) AS client_id,
               try_cast(f[3] AS BIGINT) AS type_id, try_cast(f[4] AS TIMESTAMP) AS u_date,
               try_cast(f[5] AS DECIMAL(18,6)) AS quantity, try_cast(f[6] AS BIGINT) AS unit_of_measure,
               try_cast(f[7] AS DECIMAL(18,6)) AS price
        FROM checked WHERE fault IS NULL)
    SELECT line_id,
           CASE WHEN id IN (SELECT id FROM usages) THEN 'known_id'
                WHEN line_id > min(line_id) OVER (PARTITION BY id) THEN 'repeat'
                ELSE 'loaded' END AS status,
           * EXCLUDE (line_id)
    FROM good
    UNION ALL BY NAME
    SELECT line_id, fault AS status FROM checked WHERE fault IS NOT NULL)"""

USAGES_AFTER_LOAD = f"(SELECT {USAGE_COLUMNS} FROM usages UNION ALL SELECT {USAGE_COLUMNS} FROM {VALIDATED_LINES} WHERE status = 'loaded')"

ARCHIVE_CTES = """
    totals AS (SELECT DISTINCT * FROM bill_total),
    subtotals AS (SELECT DISTINCT * FROM bill_subtotal),
    items AS (SELECT DISTINCT * FROM bill_item)"""
