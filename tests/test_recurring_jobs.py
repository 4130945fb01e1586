"""Tests for holiday changes and incremental runs against a persistent warehouse."""

import pytest

from duebook.operators.loading import build_holiday_table
from duebook.plans.holidays import apply_holiday_changes
from duebook.plans.inputs import StoredInputs
from duebook.plans.recurring import incremental_ledger_run
from duebook.sources.extracts import Extracts
from duebook.sources.schemas import LEDGER_SCHEMA
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_df
from tests.support.rules import day, derive, make_ledger_df, without_terms
from tests.support.stops import stopped_before_commit
from tests.support.worked_example import HOLIDAYS, LEDGER


@pytest.fixture(autouse=True)
def stored_holidays(spark, warehouse):
    warehouse.publish("holidays", build_holiday_table(spark, HOLIDAYS * 2))


def test_holiday_changes_update_due_dates_and_later_terms_after_interruption(
    spark, warehouse
):
    warehouse.ledger.replace(make_ledger_df(spark, LEDGER))
    rows = [
        (1, "2011-06-30", "add", "2014-06-02"),
        (2, "2011-06-24", "withdraw", "2014-06-02"),
    ] * 2
    rows += [(3, None, "add", "2014-06-03"), (4, "2011-07-19", "ADD", "2014-06-03")]
    with stopped_before_commit("sales_orders"):
        apply_holiday_changes(warehouse, make_df(spark, rows, "holiday_changes"))
    assert collect_sorted_rows(warehouse.read_ledger()) == LEDGER
    stale_change = (5, "2011-06-30", "withdraw", "2014-06-01")
    apply_holiday_changes(
        warehouse, make_df(spark, [stale_change, rows[-1]], "holiday_changes")
    )

    expected_holidays = [
        (1, HOLIDAYS[0]),
        (2, HOLIDAYS[1]),
        (4, HOLIDAYS[3]),
        (9, day("2011-06-30")),
    ]
    assert collect_sorted_rows(warehouse.read("holidays")) == expected_holidays
    expected = derive(LEDGER, [holiday for _, holiday in expected_holidays])
    assert collect_sorted_rows(warehouse.read_ledger()) == expected
    assert (expected[14].due_date, expected[15].term_days) == (day("2011-07-01"), 14)
    rewritten_partitions = warehouse.ledger.partitions_of(
        warehouse.ledger.read(written_after=1)
    )
    assert sorted(rewritten_partitions) == [day("2011-04-01"), day("2011-07-01")]
    rejected_df = warehouse.read("rejected_holiday_changes").select(
        "change_id", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [
        (3, "missing_holiday_date"),
        (4, "unknown_action"),
    ]


def test_stored_inputs_builds_calendar_from_stored_holidays(
    spark, awkward_folder, warehouse
):
    calendar = StoredInputs(Extracts(spark, awkward_folder), warehouse).calendar
    assert collect_sorted_rows(calendar.closed_weekdays.select("holiday_date")) == list(
        zip(HOLIDAYS)
    )


def test_incremental_run_logs_each_change_once_across_retries(spark, warehouse):
    first_order, second_order = without_terms(LEDGER[:2])
    order_rows = [(*first_order, "2011-08-10"), (*second_order, "2011-07-05")]
    orders_df = make_df(spark, order_rows, f"{LEDGER_SCHEMA}, entered_at timestamp_ntz")
    holiday_changes_df = make_df(
        spark, [(1, "2011-07-26", "add", "2011-08-31T23:00:00")], "holiday_changes"
    )

    def run_incremental(run_date, corrections):
        corrections_df = make_df(spark, corrections, "payment_corrections")
        changelog_df = incremental_ledger_run(
            warehouse, orders_df, corrections_df, holiday_changes_df, day(run_date)
        )
        return [row[1:] for row in collect_sorted_rows(changelog_df)]

    early_arriving_correction = (1, 1, None, "2011-07-20")
    expected_july_changes = [(2, "insert", 14, day("2011-07-19"), day("2011-07-22"))]
    assert (
        run_incremental("2011-07-31", [early_arriving_correction])
        == expected_july_changes
    )

    late_arriving_corrections = [(2, 2, "2011-07-29", "2011-07-30")]
    for table in ("sales_orders", "kept_corrections"):
        with stopped_before_commit(table):
            run_incremental("2011-08-31", late_arriving_corrections)
    assert run_incremental("2011-08-31", late_arriving_corrections) == [
        (1, "insert", 14, day("2011-06-16"), None),
        (2, "update", 21, day("2011-07-27"), day("2011-07-29")),
    ]
    assert warehouse.read("ledger_changes").count() == 3
