"""Tests that streaming jobs match batch results regardless of arrival order or failure point."""

import random
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from duebook.plans.ledger import close_quarter, publish_ledger
from duebook.plans.load import load_sales_schema
from duebook.queries.standing import load_inputs
from duebook.sources.extracts import Extracts
from duebook.streaming.corrections import (
    stream_overdue_payments,
    stream_payment_corrections,
)
from duebook.streaming.orders import stream_ledger_upkeep, stream_order_terms
from duebook.streaming.totals import stream_daily_order_value, stream_product_totals
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_statement, collect_sorted_rows
from tests.support.extracts import append_extract_file, write_extracts
from tests.support.rules import day, make_ledger_df, order, without_terms
from tests.support.stops import stopped_before_commit
from tests.support.worked_example import LEDGER


class StreamingJobCase(NamedTuple):
    start: Callable
    feeds: list[str]
    result: str
    other_tables: tuple[str, ...] = ()
    takes_calendar: bool = False
    reads_ledger: bool = False


JOB_CASES = [
    StreamingJobCase(
        stream_payment_corrections,
        ["payment_corrections"],
        "corrected_payments",
        ("state/seen_corrections",),
    ),
    StreamingJobCase(
        stream_overdue_payments,
        ["payment_corrections"],
        "late_payments",
        ("state/latest_corrections",),
        reads_ledger=True,
    ),
    StreamingJobCase(
        stream_order_terms,
        ["order_entries"],
        "order_quotes",
        ("unquoted_entries",),
        takes_calendar=True,
        reads_ledger=True,
    ),
    StreamingJobCase(
        stream_ledger_upkeep, ["sales_orders"], "sales_orders", takes_calendar=True
    ),
    StreamingJobCase(
        stream_daily_order_value,
        ["sales_orders"],
        "daily_order_value",
        ("state/seen_orders",),
    ),
    StreamingJobCase(
        stream_product_totals,
        ["sales_orders", "order_lines"],
        "quarterly_product_totals",
        ("state/seen_lines", "state/waiting_lines"),
    ),
]


@pytest.fixture(autouse=True)
def rewrite_partitions_early(monkeypatch):
    """Lower the compaction threshold so a few micro-batches cover partition appends and rewrites."""
    monkeypatch.setattr("duebook.sources.tables.MOST_PIECES", 2)


@pytest.mark.parametrize("job", JOB_CASES, ids=lambda job: job.start.__name__)
def test_matches_batch_with_out_of_order_input_and_pre_commit_failures(
    spark, tmp_path, warehouse, job
):
    tables = generate_edge_case_tables()
    folder = write_extracts(
        tmp_path / "extracts", tables | dict.fromkeys(job.feeds, [])
    )
    inputs = load_inputs(spark, folder)
    if job.reads_ledger:
        publish_ledger(warehouse, inputs.delivered_orders, inputs.calendar)

    def run_stream():
        calendar_args = [inputs.calendar] if job.takes_calendar else []
        job.start(warehouse, inputs.extracts, *calendar_args).awaitTermination()

    failure_points = [None, job.result, *job.other_tables]
    for feed in job.feeds:
        random.Random(0).shuffle(tables[feed])
    for batch_index, failing_table in enumerate(failure_points):
        for feed in job.feeds:
            append_extract_file(
                folder, feed, tables[feed][batch_index :: len(failure_points)]
            )
        if failing_table:
            with stopped_before_commit(failing_table):
                run_stream()
        run_stream()
        assert_matches_statement(warehouse.read(job.result), job.start.__name__, folder)


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path, warehouse):
    corrections = generate_edge_case_tables()["payment_corrections"]
    folder = write_extracts(
        tmp_path / "extracts", {"payment_corrections": corrections[:200]}
    )
    append_extract_file(folder, "payment_corrections", corrections[150:400])
    append_extract_file(folder, "payment_corrections", corrections[400:])

    query = stream_payment_corrections(
        warehouse, Extracts(spark, folder, batch_bytes=1)
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    result_df = warehouse.read("corrected_payments")
    assert_matches_statement(result_df, "stream_payment_corrections", folder)


def test_running_job_counts_late_arriving_correction_once(spark, tmp_path, warehouse):
    newer = (1, 5, "2012-01-01", "2012-03-02")
    older = (2, 5, None, "2012-03-01")
    folder = write_extracts(tmp_path / "extracts", {"payment_corrections": [newer]})
    query = stream_payment_corrections(
        warehouse, Extracts(spark, folder), every="1 second"
    )
    try:
        query.processAllAvailable()
        for batch in ([newer], [older, newer]):
            append_extract_file(folder, "payment_corrections", batch)
            query.processAllAvailable()
    finally:
        query.stop()
    result_df = warehouse.read("corrected_payments").drop("corrected_at")
    assert collect_sorted_rows(result_df) == [(5, 1, day("2012-01-01"), 2)]


def test_ledger_upkeep_builds_full_ledger_after_initial_load(
    spark, awkward_folder, warehouse
):
    inputs = load_inputs(spark, awkward_folder)
    load_sales_schema(warehouse, inputs.tables)
    stream_ledger_upkeep(warehouse, inputs.extracts, inputs.calendar).awaitTermination()
    assert_matches_statement(warehouse.read_ledger(), "build_ledger", awkward_folder)


def test_late_payments_include_new_orders_with_corrections_applied(
    spark, tmp_path, warehouse, calendar
):
    def run_and_collect():
        stream_overdue_payments(warehouse, Extracts(spark, folder)).awaitTermination()
        return collect_sorted_rows(warehouse.read("late_payments"))

    early_arriving_correction = (1, 18, "2012-01-30", "2012-02-01")
    folder = write_extracts(
        tmp_path / "extracts", {"payment_corrections": [early_arriving_correction]}
    )
    warehouse.ledger.replace(
        make_ledger_df(spark, LEDGER).where("year(order_date) = 2011")
    )
    initial_rows = run_and_collect()
    assert initial_rows == [(1, 3, 3), (2, 6, 3)]

    source_orders = [*without_terms(LEDGER), order(19, 8, "2012-02-01", "2012-02-20")]
    close_quarter(
        warehouse, make_ledger_df(spark, source_orders), calendar, day("2012-03-31")
    )
    append_extract_file(
        folder, "payment_corrections", [(2, 4, "2012-01-25", "2012-04-01")]
    )
    with stopped_before_commit("late_payments"):
        run_and_collect()
    assert run_and_collect() == sorted(
        [*initial_rows, (1, 4, 1), (7, 18, 6), (8, 19, 5)]
    )


@pytest.mark.parametrize("job", JOB_CASES[:2], ids=lambda job: job.start.__name__)
def test_small_batch_writes_only_changed_rows(
    spark, tmp_path, warehouse, monkeypatch, job
):
    monkeypatch.setattr("duebook.sources.tables.MOST_PIECES", 16)
    overdue_orders = [
        order(i, 1, "2012-01-02", "2012-02-01", 14, "2012-01-16") for i in range(500)
    ]
    warehouse.ledger.replace(make_ledger_df(spark, overdue_orders))
    corrections = [(i, i % 500, "2012-02-02", "2012-03-01") for i in range(512)]
    folder = write_extracts(
        tmp_path / "extracts", {"payment_corrections": corrections[:500]}
    )
    job.start(warehouse, Extracts(spark, folder)).awaitTermination()

    files_before = set(Path(warehouse.folder).rglob("*.parquet"))
    append_extract_file(folder, "payment_corrections", corrections[500:])
    job.start(warehouse, Extracts(spark, folder)).awaitTermination()
    new_files = set(Path(warehouse.folder).rglob("*.parquet")) - files_before
    assert [pq.read_metadata(file).num_rows for file in new_files] == [12, 12]
    assert warehouse.read(job.result).count() == 500
