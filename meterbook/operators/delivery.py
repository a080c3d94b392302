"""Strict parsing of delivered text lines into usage rows. Values are never inferred or rounded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split, when

from meterbook.operators.joins import broadcast_if_small, union_all
from meterbook.operators.keys import filter_by_ids
from meterbook.runtime import checkpoint
from meterbook.schemas import USAGE_COLUMNS, USAGES

LOADED = "loaded"

# Validation patterns for each field. The digit limits match the column types.
_ID_PATTERN = r"[0-9]{1,18}"
_AMOUNT_PATTERN = r"-?[0-9]{1,12}(?:\.[0-9]{1,6})?"
_FIELD_PATTERNS = {
    "id": _ID_PATTERN,
    "client_id": _ID_PATTERN,
    "type_id": _ID_PATTERN,
    "u_date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    "quantity": _AMOUNT_PATTERN,
    "unit_of_measure": _ID_PATTERN,
    "price": f"(?:{_AMOUNT_PATTERN})?",
}
_VALID_LINE_PATTERN = (
    r"\A" + ",".join(f" *+{_FIELD_PATTERNS[name]} *+" for name in USAGE_COLUMNS) + r"\z"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into the seven usage columns, or set ``fault`` if the line is invalid.

    ``fault`` is 'malformed' (not seven fields), 'missing' (a field other than the price is empty)
    or 'bad_value' (any other error, including a header line). Spaces around a field are ignored.
    """
    field_exprs = {
        name: f"trim(_fields[{index}])" for index, name in enumerate(USAGE_COLUMNS)
    }
    required_fields = ", ".join(
        expr for name, expr in field_exprs.items() if name != "price"
    )
    parse_error = (
        when(
            F.expr(f"raw_line IS NULL OR size(_fields) != {len(field_exprs)}"),
            "malformed",
        )
        .when(F.expr(f"'' IN ({required_fields})"), "missing")
        .when(~col("raw_line").rlike(_VALID_LINE_PATTERN), "bad_value")
        .when(
            F.expr(f"try_cast({field_exprs['u_date']} AS TIMESTAMP_NTZ) IS NULL"),
            "bad_value",
        )
    )
    cast_exprs = [
        f"CAST(if(fault IS NULL, nullif({field_exprs[column.name]}, ''), NULL) AS {column.dataType.simpleString()})"
        f" AS {column.name}"
        for column in USAGES
    ]
    split_lines = lines.withColumn(
        "_fields", split("raw_line", ",", len(field_exprs) + 1)
    )
    return split_lines.withColumn("fault", parse_error).selectExpr(
        *lines.columns, "fault", *cast_exprs
    )


def assign_line_status(
    parsed_lines: DataFrame, existing_usages: DataFrame
) -> DataFrame:
    """Replace ``fault`` in checkpointed ``parsed_lines`` with a ``status`` that also flags duplicate ids.

    A valid line is 'known_id' if its id is in ``existing_usages``, 'repeat' if an earlier valid line has
    the same id, and otherwise 'loaded'. Only the conflicting ids are joined back to the lines.
    """
    valid_lines = parsed_lines.filter("fault IS NULL")
    existing_ids = filter_by_ids(existing_usages, valid_lines).selectExpr(
        "id", "true AS known"
    )
    id_counts = valid_lines.groupBy("id").agg(
        F.expr("min(line_id) AS first_line"), F.expr("count(*) AS lines")
    )
    conflicting_ids = (
        union_all([existing_ids, id_counts.filter("lines > 1")])
        .groupBy("id")
        .agg(F.expr("max(known) AS known"), F.expr("min(first_line) AS first_line"))
    )
    status = f"coalesce(fault, CASE WHEN known THEN 'known_id' WHEN line_id > first_line THEN 'repeat' END, '{LOADED}')"
    joined_lines = parsed_lines.join(
        broadcast_if_small(checkpoint(conflicting_ids)), "id", "left"
    )
    return joined_lines.selectExpr(
        *[name for name in parsed_lines.columns if name != "fault"],
        f"{status} AS status",
    )
