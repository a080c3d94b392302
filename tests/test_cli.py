"""End-to-end CLI tests, from ingesting a synthetic CSV delivery to exporting documents."""

from pyspark.sql.functions import lit

from meterbook import Ledger, calculate_bills, cli, schemas
from meterbook.operators import policies
from tests.builders import (
    make_upsert_change,
    collect_sorted_rows,
    source,
    table,
    usages,
)

DELIVERY = """id,client_id,type_id,u_date,quantity,unit_of_measure,price
100,1,10,2021-05-01 00:00:00,2,1,1.5
101,2,10,2021-05-02 00:00:00,3,1,
1,1,10,2021-05-03 00:00:00,4,1,1.5
"""


def run(capsys, command: str) -> tuple[int, list[str]]:
    exit_code = cli.main(command.split())
    captured = capsys.readouterr()
    return exit_code, (captured.out or captured.err).splitlines()


def write_delivery(base_dir):
    (base_dir / "delivery").mkdir()
    (base_dir / "delivery" / "may.csv").write_text(DELIVERY)
    return base_dir / "delivery"


def test_monthly_billing_end_to_end(spark, tmp_path, capsys):
    store_dir = tmp_path / "out" / "usages"
    ledger_dir = tmp_path / "out" / "ledger"
    usages(spark).write.parquet(str(tmp_path / "history"))
    changes = [make_upsert_change(1, (101, 2, 10, "2021-05-02", "3", 1, "2"))]
    table(spark, schemas.USAGE_CHANGES, changes).write.parquet(
        str(tmp_path / "changes")
    )
    delivery_dir = write_delivery(tmp_path)

    close_command = f"close --delivery {delivery_dir} --year 2021 --month 5 --output {tmp_path}/out --history {tmp_path}/history"
    assert run(capsys, close_command) == (
        0,
        ["item: 1", "log: 1", "subtotal: 1", "total: 1"],
    )
    assert run(capsys, f"load --delivery {delivery_dir} --store {store_dir}") == (
        0,
        ["bad_value: 1", "known_id: 3"],
    )
    assert run(capsys, f"offer --source {tmp_path}/history --store {store_dir}") == (
        0,
        ["known_id: 17"],
    )
    notices_command = f"notices --ledger {ledger_dir} --source {store_dir} --period 2021 5 --output {tmp_path}/notices"
    assert run(capsys, notices_command) == (0, ["notices: 1"])
    assert run(capsys, f"merge --changes {tmp_path}/changes --store {store_dir}") == (
        0,
        ["replaced: 1"],
    )
    assert run(capsys, f"retry --ledger {ledger_dir} --source {store_dir}") == (
        0,
        ["billed: 1"],
    )
    bill_command = f"bill --year 2021 --month 3 --clients 3 --policy partial --ledger {ledger_dir} --source {store_dir}"
    assert run(capsys, bill_command) == (0, ["log: 1", "subtotal: 1", "total: 1"])
    assert run(capsys, f"verify --ledger {ledger_dir}") == (0, [])
    assert run(
        capsys, f"export --ledger {ledger_dir} --output {tmp_path}/documents"
    ) == (0, [])
    assert (
        run(capsys, f"export --ledger {ledger_dir} --output {tmp_path}/documents")[0]
        == cli.EXIT_REJECTED
    )
    assert (
        run(capsys, f"retry --ledger {ledger_dir} --source {delivery_dir}")[0]
        == cli.EXIT_REJECTED
    )

    assert collect_sorted_rows(
        Ledger(spark, ledger_dir).bills().totals, "client_id", "cost"
    ) == [(1, 3), (2, 6), (3, 0)]
    assert spark.read.text(str(tmp_path / "documents")).count() == 3


def test_clients_option_accepts_table_path(spark, tmp_path, ledger, capsys):
    usages(spark).write.parquet(str(tmp_path / "usages"))
    usages(spark).filter("client_id IN (3, 4)").select("client_id").write.parquet(
        str(tmp_path / "listed")
    )
    bill_command = f"bill --year 2021 --month 3 --source {tmp_path}/usages --ledger {ledger.root.path}"
    assert run(capsys, f"{bill_command} --clients {tmp_path}/listed")[0] == 0
    assert collect_sorted_rows(ledger.bills().outcomes(), "client_id", "status") == [
        (3, "rejected"),
        (4, "billed"),
    ]


def test_queue_derives_source_names_from_directories(spark, tmp_path, ledger, capsys):
    usages(spark).write.parquet(str(tmp_path / "North.parquet"))
    requests_df = table(
        spark, schemas.BILL_REQUESTS, [(1, "2021-04-01", 2021, 3, None, "north", None)]
    )
    requests_df.write.parquet(str(tmp_path / "requests"))
    queue_command = f"queue --requests {tmp_path}/requests --ledger {ledger.root.path} --sources {tmp_path}/North.parquet"
    assert run(capsys, queue_command) == (0, ["billed: 3", "rejected: 2"])


def test_close_publishes_no_bills_when_verification_fails(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(
        policies, "zero_fill_price", lambda items: items.withColumn("price", lit(None))
    )
    exit_code, output_lines = run(
        capsys,
        f"close --delivery {write_delivery(tmp_path)} --year 2021 --month 5 --output {tmp_path}/out",
    )
    assert exit_code == cli.EXIT_VERIFICATION_FAILED
    assert "items.price is required" in output_lines[0]
    assert Ledger(spark, tmp_path / "out" / "ledger").bills().stacked().isEmpty()


def test_corrupt_ledger_and_invalid_name_return_distinct_exit_codes(
    spark, ledger, capsys
):
    assert run(capsys, f"verify --ledger {ledger.root.path}")[0] == cli.EXIT_REJECTED
    assert (
        run(
            capsys,
            f"bill --year 2021 --month 3 --ledger {ledger.root.path} --source a;b",
        )[0]
        == cli.EXIT_REJECTED
    )
    bills = calculate_bills(source(spark))
    ledger.adopt(bills._replace(totals=bills.totals.limit(0)))
    assert (
        run(capsys, f"verify --ledger {ledger.root.path}")[0]
        == cli.EXIT_VERIFICATION_FAILED
    )
