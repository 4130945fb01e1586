"""Tests for the CLI, from initial load to report export."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duebook.cli import build_parser, main
from duebook.commands import JOBS, REPORTS
from duebook.periods import Period
from duebook.queries.statements import load_statement
from duebook.sources.schemas import EXTRACT_SCHEMAS
from tests.support.compare import (
    assert_matches_statement,
    assert_same_table,
    collect_rows,
    collect_sorted_rows,
)
from tests.support.extracts import make_arrow_table, make_df, run_sql
from tests.support.rules import make_ledger_df
from tests.support.worked_example import LEDGER

FOLDER_ARGS = ["--source", "in", "--warehouse", "out"]


def test_every_command_has_help_text(capsys):
    parser = build_parser()
    for command in (*JOBS, *REPORTS):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command.__name__.replace("_", "-"), "--help"])
        assert command.__doc__.split()[0] in capsys.readouterr().out


def test_option_types_match_function_signatures():
    parse_args = build_parser().parse_args
    report_args = parse_args(
        ["customer-statistics", *FOLDER_ARGS, "--period", "..2014-06-15", "--fanout"]
    )
    assert (report_args.period, report_args.fanout) == (
        Period.parse("..2014-06-15"),
        True,
    )
    curve_args = parse_args(
        ["collection-curve", *FOLDER_ARGS, "--day", "2014-09-30", "--ages", "10", "20"]
    )
    assert (curve_args.day.month, curve_args.ages) == (9, [10, 20])
    with pytest.raises(SystemExit, match="2"):
        parse_args(["backfill-ledger", *FOLDER_ARGS, "--begin", "2012-01-01"])


def test_list_unused_prints_unreferenced_folders(spark, warehouse, capsys):
    for num_rows in (1, 2):
        warehouse.publish("numbers", spark.range(num_rows))
    main(
        [
            "list-unused",
            "--name",
            "numbers",
            "--source",
            "in",
            "--warehouse",
            warehouse.folder,
        ]
    )
    (output_line,) = capsys.readouterr().out.splitlines()
    assert output_line.startswith(f"{warehouse.folder}/numbers/write=1_")


def test_load_backfill_report_stream_and_export(
    spark, awkward_folder, warehouse, tmp_path
):
    def run(command):
        main(
            [
                *command.split(),
                "--source",
                awkward_folder,
                "--warehouse",
                warehouse.folder,
            ]
        )

    run("load-sales-schema")
    full_history_args = "--begin 1969-10-01 --end 2015-03-31 --today 2015-04-01"
    run(f"backfill-ledger {full_history_args} --quarters-per-step 170")
    assert_matches_statement(warehouse.read_ledger(), "build_ledger", awkward_folder)

    run("customer-statistics --period 2011-03-01..2014-06-15")
    # Reports read the warehouse tables, which exclude rows rejected during the load.
    reference_sql = f"""
        WITH products AS ({load_statement("load_products")}),
        order_lines AS ({load_statement("load_order_lines")})
        SELECT * FROM ({load_statement("customer_statistics")})
    """
    report_df = warehouse.read("reports/customer_statistics")
    assert_same_table(report_df.toArrow(), run_sql(awkward_folder, reference_sql))

    run("stream-overdue-payments")
    run(f"scan-table --name late_payments --export {tmp_path}/late --export-format orc")
    exported_df = spark.read.orc(f"{tmp_path}/late")
    assert_matches_statement(exported_df, "stream_overdue_payments", awkward_folder)


def run_command(command, warehouse, source="unused"):
    main([*command.split(), "--source", str(source), "--warehouse", warehouse.folder])


def parse_output_rows(capsys):
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    return [re.findall(r"[^| ]+", line) for line in lines[1:]]


def test_multi_file_report_is_displayed_and_exported_in_order(
    spark, warehouse, capsys, tmp_path
):
    details = [(None, None), (7, 9), (3, 2), (5, 2), (1, None)]
    rows = [(customer_id, *detail) for customer_id in range(4) for detail in details]
    report_df = make_df(
        spark, rows, "customer_id bigint, product_id bigint, order_qty bigint"
    )
    assert (
        len(
            warehouse.publish(
                "reports/customer_statistics", report_df.repartition(5)
            ).inputFiles()
        )
        > 1
    )

    run_command("scan-table --name reports/customer_statistics", warehouse)
    assert parse_output_rows(capsys) == [
        [str(value).replace("None", "NULL") for value in row] for row in rows
    ]
    run_command(
        f"scan-table --name reports/customer_statistics --export {tmp_path}/out",
        warehouse,
    )
    files = sorted((tmp_path / "out").glob("*.parquet"))
    assert [row for file in files for row in collect_rows(pq.read_table(file))] == rows


def test_newly_generated_report_is_displayed_in_order(
    spark, warehouse, capsys, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    warehouse.ledger.replace(make_ledger_df(spark, LEDGER))
    run_command("orders-per-customer --before 2013-01-01", warehouse)
    assert [row[0] for row in parse_output_rows(capsys)] == list("1234567")


def test_period_option_prunes_quarter_partitions(spark, warehouse):
    warehouse.ledger.replace(make_ledger_df(spark, LEDGER))
    for file in Path(warehouse.ledger.path).rglob("*.parquet"):
        if "2011-07-01" not in file.parent.name:
            file.write_text("corrupted on purpose for this test")
    run_command("overdue-payments --period 2011-07-01..2011-08-15", warehouse)
    assert collect_sorted_rows(warehouse.read("reports/overdue_payments")) == [
        (2, 6, 3)
    ]


def test_load_defaults_missing_timestamps_rejects_nulls_and_fills_paid_dates(
    warehouse, tmp_path
):
    schemas = EXTRACT_SCHEMAS | {
        "products": "product_id bigint, product_name string",
        "sales_orders": EXTRACT_SCHEMAS["sales_orders"].replace(
            "order_date timestamp_ntz, ", ""
        ),
    }
    rows = {
        "products": [(1, "bolt")],
        "customers": [(1, 1, None), (2, 1, "2012-01-01")],
        "sales_orders": [(1, 2, 1, 5, "2014-10-20", None, "2014-10-01")],
    }
    for name, schema in schemas.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), tmp_path / f"{name}.parquet"
        )
    options = "--loaded-at 2014-10-01T06:00:00 --fill-paid-dates"
    run_command(f"load-sales-schema {options}", warehouse, tmp_path)

    assert collect_rows(warehouse.read("products")) == [
        (1, "bolt", datetime(2014, 10, 1, 6))
    ]
    assert collect_rows(warehouse.read("customers")) == [(2, 1, datetime(2012, 1, 1))]
    rejected_df = warehouse.read("rejected_rows").drop("record")
    assert collect_rows(rejected_df) == [("customers", 1, "modified_at:not_null")]
    ledger_row = warehouse.read_ledger().first()
    assert ledger_row.order_date == date(2014, 10, 1)
    assert date(2014, 10, 11) <= ledger_row.paid_date <= date(2014, 10, 29)
