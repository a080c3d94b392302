"""Column types, natural keys and table schemas."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
QUANTITY = DecimalType(18, 6)
PRICE = DecimalType(18, 6)
QUANTITY_SUM = DecimalType(28, 6)
MONEY = DecimalType(38, 12)

PERIOD_KEYS = ["bill_year", "bill_month"]
BILL = [*PERIOD_KEYS, "client_id"]
SUBTOTAL_KEYS = [*BILL, "unit_of_measure"]
ITEM = [*SUBTOTAL_KEYS, "type_id", "price"]
SERVICE_KEYS = ["type_id", "unit_of_measure"]
CLIENT_SERVICE_KEYS = ["client_id", *SERVICE_KEYS]
DATE_RANGE_COLUMNS = ["first_usage_date", "last_usage_date"]


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Input tables.

USAGES = build_schema(
    id=LONG,
    client_id=LONG,
    type_id=LONG,
    u_date=TIMESTAMP_NTZ,
    quantity=QUANTITY,
    unit_of_measure=LONG,
    price=PRICE,
)
USAGE_COLUMNS = USAGES.fieldNames()
USAGE_VALUE_COLUMNS = [name for name in USAGE_COLUMNS if name != "id"]
REQUIRED_USAGE_VALUE_COLUMNS = [name for name in USAGE_VALUE_COLUMNS if name != "price"]

USAGE_LINES = build_schema(
    line_id=LONG, file_name=STRING, received_at=TIMESTAMP_NTZ, raw_line=STRING
)
USAGE_CHANGES = build_schema(
    change_id=LONG,
    changed_at=TIMESTAMP_NTZ,
    is_delete=BOOLEAN,
    usage_id=LONG,
    **{name: USAGES[name].dataType for name in USAGE_VALUE_COLUMNS},
)
BILL_REQUESTS = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP_NTZ,
    bill_year=INT,
    bill_month=INT,
    client_id=LONG,
    source_name=STRING,
    price_policy=STRING,
)
USAGE_LOOKUPS = build_schema(
    lookup_id=LONG, bill_year=INT, bill_month=INT, client_id=LONG, unit_of_measure=LONG
)

# Archive tables: normalized file copies of historical bills, with no key constraints enforced.

ARCHIVED_TOTALS = build_schema(
    id=LONG,
    client_id=LONG,
    bt_month=INT,
    bt_year=INT,
    first_usage_date=TIMESTAMP_NTZ,
    last_usage_date=TIMESTAMP_NTZ,
    cost=MONEY,
)
ARCHIVED_SUBTOTALS = build_schema(
    id=LONG, bill_total_id=LONG, unit_of_measure=LONG, quantity=QUANTITY_SUM, cost=MONEY
)
ARCHIVED_ITEMS = build_schema(
    id=LONG,
    bill_subtotal_id=LONG,
    usage_type_id=LONG,
    first_usage_date=TIMESTAMP_NTZ,
    last_usage_date=TIMESTAMP_NTZ,
    quantity=QUANTITY_SUM,
    unit_of_measure=LONG,
    price=PRICE,
    cost=MONEY,
)
ARCHIVED_PRICE_LOG = build_schema(
    u_year=INT,
    u_month=INT,
    client_id=LONG,
    type_id=LONG,
    first_ud=TIMESTAMP_NTZ,
    last_ud=TIMESTAMP_NTZ,
    quantity=QUANTITY_SUM,
    unit_of_measure=LONG,
    c_times=LONG,
    um_schema=STRING,
    db_link=STRING,
)

# Ledger tables. The billing period and client are denormalized onto every level so that data for
# a month or client can be read or overwritten without a join.

PERIOD_KEY_SCHEMA = build_schema(bill_year=INT, bill_month=INT)
BILL_KEY_SCHEMA = build_schema(PERIOD_KEY_SCHEMA, client_id=LONG)
DATE_RANGE_SCHEMA = build_schema(
    first_usage_date=TIMESTAMP_NTZ, last_usage_date=TIMESTAMP_NTZ
)

TOTALS = build_schema(BILL_KEY_SCHEMA, DATE_RANGE_SCHEMA, cost=MONEY, id=LONG)
SUBTOTALS = build_schema(
    BILL_KEY_SCHEMA,
    unit_of_measure=LONG,
    quantity=QUANTITY_SUM,
    cost=MONEY,
    id=LONG,
    bill_total_id=LONG,
)
ITEM_KEY_SCHEMA = build_schema(
    BILL_KEY_SCHEMA, unit_of_measure=LONG, type_id=LONG, price=PRICE
)
ITEMS = build_schema(
    ITEM_KEY_SCHEMA,
    DATE_RANGE_SCHEMA,
    quantity=QUANTITY_SUM,
    cost=MONEY,
    id=LONG,
    bill_subtotal_id=LONG,
)
ITEM_GROUPS = build_schema(
    ITEM_KEY_SCHEMA,
    DATE_RANGE_SCHEMA,
    quantity=QUANTITY_SUM,
    cost=MONEY,
    usage_count=LONG,
)
UNPRICED_GROUPS = build_schema(
    build_schema(BILL_KEY_SCHEMA, unit_of_measure=LONG, type_id=LONG),
    DATE_RANGE_SCHEMA,
    quantity=QUANTITY_SUM,
    usage_count=LONG,
)
PRICE_LOG = build_schema(UNPRICED_GROUPS, source_name=STRING, source_link=STRING)
