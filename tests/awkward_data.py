"""Generate a small synthetic dataset with many edge cases.

Values are sampled from short lists, so ties, duplicates and matching reversals are common. The data is
skewed: one client and one service account for a third of the rows.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from meterbook.sources.tables import INPUT_TABLES, table_path
from tests.builders import (
    make_arrow_table,
    make_upsert_change,
    make_delete_change,
    make_delivery_lines,
)

MONTHS = [
    "2020-03",
    "2020-04",
    "2020-10",
    "2020-11",
    "2020-12",
    "2021-01",
    "2021-02",
    "2021-03",
    "2021-03",
    "2021-04",
]
# 02:30 falls in a DST gap on 14 March 2021 in New York and on 28 March 2021 in Berlin.
TIMES = ["01 00:00:00", "02 00:00:00", "03 07:59:59", "14 02:30:00", "28 02:30:00"]
MONTH_ENDS = ["2020-12-31 23:59:59", "2021-02-28 23:59:59", "2021-03-31 23:59:59"]
QUANTITIES = ["1", "1", "-1", "2.5", "-2.5", "40", "700", "0", "0.000001"]
EXTREME_QUANTITIES = ["999999999999.999999", "-999999999999.999999"]
PRICES = ["1.5"] * 6 + ["2.000001", "2.000001", "0", "-3", "150", "0.000001", None]

# Deliberately corrupted lines.
MALFORMED_LINES = [
    None,
    "",
    "id,client_id,type_id,u_date,quantity,unit_of_measure,price",
    "1;2;3;2021-05-01 00:00:00;1;1;1",
    "90001,2,3,2021-05-01 00:00:00,1,1,1,1",
    "90002, ,3,2021-05-01 00:00:00,1,1,1",
    "90003,2,3,2021-02-29 00:00:00,1,1,1",
    "90004,2,3,2021-05-01 00:00:00,1e3,1,1",
    "90005,２,3,2021-05-01 00:00:00,1,1,1",
    "90006,2,3,2021-05-01 00:00:00,1,1,0.0000001",
]


def write_tables(folder: Path, **tables: list[tuple]) -> Path:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )
    return folder


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    usages = generate_usage_rows(rng, 1_500)
    return {
        "usages": usages,
        "branch_usages": usages[:20]
        + generate_usage_rows(rng, 200, first_id=10_000)[:-3],
        "usage_lines": _generate_usage_lines(rng, usages),
        "usage_changes": _generate_usage_changes(rng, usages),
        "bill_requests": [
            (
                request_id,
                "2021-04-01",
                *_generate_scope(rng),
                rng.choice(
                    [
                        None,
                        " ",
                        "usages",
                        " BRANCH_usages ",
                        "usages; drop table usages",
                    ]
                ),
                rng.choice([None, "", "zero_fill", "Partial ", "reject", "skip"]),
            )
            for request_id in range(150)
        ],
        "usage_lookups": [
            (lookup_id, *_generate_scope(rng), rng.choice([None, 1, 2, 9]))
            for lookup_id in range(150)
        ],
        **_generate_archive_tables(rng),
    }


def generate_usage_rows(
    rng: random.Random, num_rows: int, first_id: int = -5
) -> list[tuple]:
    ids = sorted(
        rng.sample(range(first_id, first_id + num_rows * 11 // 10), num_rows - 3)
    ) + [2**40, 2**62, 2**62 + 2]
    return [generate_usage_row(rng, usage_id) for usage_id in ids]


def generate_usage_row(rng: random.Random, usage_id: int) -> tuple:
    client_id, type_id, unit = 1, 10, 1
    if rng.random() >= 1 / 3:
        client_id = rng.randint(-1, 25)
        type_id = rng.choice([9, 10, 20, 30, 100])
        unit = rng.randint(1, 3)
    timestamp = (
        rng.choice(MONTH_ENDS)
        if rng.random() < 0.05
        else f"{rng.choice(MONTHS)}-{rng.choice(TIMES)}"
    )
    quantity = rng.choice(EXTREME_QUANTITIES if rng.random() < 0.004 else QUANTITIES)
    in_pricing_outage = type_id == 30 and (
        "2020-12-28" < timestamp < "2021-01-03" or unit == 3
    )
    return (
        usage_id,
        client_id,
        type_id,
        timestamp,
        quantity,
        unit,
        None if in_pricing_outage else rng.choice(PRICES),
    )


def _generate_usage_lines(rng: random.Random, usages: list[tuple]) -> list[tuple]:
    raw_lines = list(MALFORMED_LINES)
    for _ in range(200):
        usage_id = (
            abs(rng.choice(usages[:100])[0])
            if rng.random() < 0.1
            else rng.randint(50_000, 50_300)
        )
        row = list(generate_usage_row(rng, usage_id))
        row[3] = (
            f"{rng.choice(['2021-04', '2021-05', '2021-05', '2021-05'])}-{rng.choice(TIMES)}"
        )
        fields = ["" if value is None else str(value) for value in row]
        raw_lines.append(rng.choice(["", "00"]) + rng.choice([",", " , "]).join(fields))
    rng.shuffle(raw_lines)
    return make_delivery_lines(raw_lines)


def _generate_usage_changes(rng: random.Random, usages: list[tuple]) -> list[tuple]:
    unpriced_ids = [row[0] for row in usages if row[-1] is None]
    changes = []
    for change_id in range(300):
        usage_id = rng.choice(
            [
                rng.choice(usages[:40])[0],
                rng.choice(unpriced_ids),
                rng.randint(70_000, 70_030),
            ]
        )
        changed_at = f"{rng.choice(MONTHS)}-{rng.choice(TIMES)}"
        row = list(generate_usage_row(rng, usage_id))
        if rng.random() < 0.1:
            row[rng.randint(1, 5)] = None
        change = (
            make_delete_change(change_id, usage_id, changed_at)
            if rng.random() < 0.2
            else make_upsert_change(change_id, row, changed_at)
        )
        changes += [change] * rng.choice([1, 1, 1, 2])
    rng.shuffle(changes)
    return changes


def _generate_scope(rng: random.Random) -> tuple:
    year = rng.choice([None, 21, 2020, 2021, 2021])
    month = rng.choice([None, 0, 13, 3, 3, 3, 4])
    return year, month, rng.choice([None, 1, 2, 3, 99])


def _generate_archive_tables(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate archived bills with random foreign keys, covering reruns, orphan rows and parents without children."""
    date_range = ("2019-12-01", "2019-12-31 23:59:59")

    def random_amount() -> str:
        return rng.choice(
            ["0", "1", "1", "2", "0.000001", "-123456789012345678.123456"]
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, 5)

    def make_log_record() -> tuple:
        year, month = rng.choice(
            [(2019, 11), (2019, 12), (2019, 13), (2020, 0), (2020, 1), (2020, 2)]
        )
        group = (
            rng.randint(1, 12),
            10,
            "2021-03-28 02:30:00",
            date_range[1],
            random_amount(),
            1,
            2,
        )
        return (year, month, *group, "some_schema", rng.choice([None, "some_link"]))

    def make_total(total_id: int) -> tuple:
        return (
            total_id,
            rng.randint(1, 15),
            rng.choice([11, 12]),
            2019,
            *date_range,
            random_amount(),
        )

    def make_subtotal(subtotal_id: int) -> tuple:
        return (
            subtotal_id,
            rng.randint(0, 45),
            rng.randint(1, 3),
            random_amount(),
            random_amount(),
        )

    def make_item(item_id: int) -> tuple:
        return (
            item_id,
            rng.randint(0, 66),
            10,
            *date_range,
            random_amount(),
            1,
            "0",
            random_amount(),
        )

    return {
        "bill_total": with_duplicates([make_total(total_id) for total_id in range(40)]),
        "bill_subtotal": with_duplicates(
            [make_subtotal(subtotal_id) for subtotal_id in range(60)]
        ),
        "bill_item": with_duplicates([make_item(item_id) for item_id in range(90)]),
        "log_missing_prices": with_duplicates([make_log_record() for _ in range(40)]),
    }
