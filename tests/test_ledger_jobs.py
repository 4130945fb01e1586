"""Tests for ledger update jobs: stored results, rewritten partitions and failure recovery."""

import random
from datetime import date

import pytest

from duebook.periods import Period
from duebook.plans.ledger import (
    backfill_ledger,
    close_quarter,
    publish_ledger,
    refresh_stored_due_dates,
    refresh_stored_terms,
)
from duebook.plans.revisions import (
    add_orders,
    correct_and_backfill,
    merge_order_entries,
    upsert_orders,
    store_corrections,
)
from duebook.queries.standing import load_inputs
from duebook.sources.scratch import materialize
from duebook.sources.tables import ConcurrentChangeError
from tests.support.compare import assert_matches_statement, collect_sorted_rows
from tests.support.extracts import make_df
from tests.support.rules import day, derive, make_ledger_df, order, without_terms
from tests.support.stale import generate_stale_ledger
from tests.support.stops import stopped_before_commit
from tests.support.worked_example import HOLIDAYS, LEDGER

TODAY = date(2020, 1, 1)
BACKFILL_PERIOD = Period.parse("2011-04-01..2012-09-30")
STALE_ORDERS = generate_stale_ledger(random.Random(3))
BACKFILLED_ORDERS = derive(
    STALE_ORDERS, HOLIDAYS, redo=lambda row: row.order_date in BACKFILL_PERIOD
)


def write_ledger_rows(warehouse, orders):
    warehouse.ledger.replace(make_ledger_df(warehouse.spark, orders))


def read_ledger_rows(warehouse):
    return collect_sorted_rows(warehouse.read_ledger())


def rewritten_quarters(warehouse):
    """Return the quarter partitions written after the ledger's first version."""
    rewritten_df = warehouse.ledger.read(written_after=1)
    return sorted(str(start) for start in warehouse.ledger.partitions_of(rewritten_df))


def with_updated_order(orders, order_id, **updates):
    return [
        row._replace(**updates) if row.order_id == order_id else row for row in orders
    ]


@pytest.mark.parametrize(
    "text", ["2011-07-01..2011-09-13", "2011-10-05..", "..2011-06-02", ".."]
)
def test_read_ledger_filters_by_bounded_and_open_ended_periods(warehouse, text):
    write_ledger_rows(warehouse, LEDGER)
    period = Period.parse(text)
    expected = [row for row in LEDGER if row.order_date in period]
    assert collect_sorted_rows(warehouse.read_ledger(period)) == expected


def test_backfill_resumes_from_interrupted_step(warehouse, calendar):
    write_ledger_rows(warehouse, STALE_ORDERS)
    with stopped_before_commit("sales_orders", commits_allowed=1):
        backfill_ledger(
            warehouse,
            calendar,
            BACKFILL_PERIOD.begin,
            BACKFILL_PERIOD.end,
            TODAY,
            quarters_per_step=2,
        )
    first_step = Period.parse("2011-04-01..2011-09-30")
    assert read_ledger_rows(warehouse) == derive(
        STALE_ORDERS, HOLIDAYS, lambda row: row.order_date in first_step
    )

    backfill_ledger(
        warehouse,
        calendar,
        BACKFILL_PERIOD.begin,
        BACKFILL_PERIOD.end,
        TODAY,
        quarters_per_step=2,
    )
    assert read_ledger_rows(warehouse) == BACKFILLED_ORDERS
    assert warehouse.ledger.latest().version == 4
    assert len(rewritten_quarters(warehouse)) == 6


def test_backfill_can_be_split_and_is_idempotent(warehouse, calendar):
    write_ledger_rows(warehouse, STALE_ORDERS)
    backfill_ledger(
        warehouse, calendar, BACKFILL_PERIOD.begin, day("2012-01-01"), TODAY
    )
    backfill_ledger(warehouse, calendar, day("2012-01-01"), BACKFILL_PERIOD.end, TODAY)
    assert read_ledger_rows(warehouse) == BACKFILLED_ORDERS
    backfill_ledger(
        warehouse, calendar, BACKFILL_PERIOD.begin, BACKFILL_PERIOD.end, TODAY
    )
    assert read_ledger_rows(warehouse) == BACKFILLED_ORDERS


def test_backfill_with_future_end_date_is_noop(warehouse, calendar):
    write_ledger_rows(warehouse, STALE_ORDERS)
    backfill_ledger(
        warehouse,
        calendar,
        BACKFILL_PERIOD.begin,
        BACKFILL_PERIOD.end,
        today=day("2012-09-29"),
    )
    assert warehouse.ledger.latest().version == 1


def test_closing_consecutive_quarters_builds_full_ledger(spark, warehouse, calendar):
    warehouse.ledger.create_if_missing()
    source_df = make_ledger_df(spark, without_terms(LEDGER) * 2)
    for quarter in [
        "2011-04-01",
        "2011-08-15",
        "2011-12-31",
        "2011-12-31",
        "2012-01-01",
    ]:
        close_quarter(warehouse, source_df, calendar, day(quarter))
    assert read_ledger_rows(warehouse) == LEDGER


def test_each_refresh_updates_only_its_column_within_period(warehouse, calendar):
    stale_orders = with_updated_order(LEDGER, 9, term_days=14, due_date=None)
    write_ledger_rows(
        warehouse, with_updated_order(stale_orders, 2, term_days=14, due_date=None)
    )
    july = Period.parse("2011-07-01..2011-07-31")

    refresh_stored_terms(warehouse, july)
    assert read_ledger_rows(warehouse) == with_updated_order(
        stale_orders, 2, due_date=None
    )
    refresh_stored_due_dates(warehouse, calendar, july)
    assert read_ledger_rows(warehouse) == stale_orders
    assert rewritten_quarters(warehouse) == ["2011-07-01"]


def test_correction_propagates_to_later_quarters_idempotently(
    spark, warehouse, calendar
):
    write_ledger_rows(warehouse, LEDGER)
    rows = [
        (1, 1, "2011-06-20", "2012-02-02"),
        (2, 1, None, "2012-02-01"),
        (3, 99, None, TODAY),
    ]
    corrections_df = make_df(spark, rows, "payment_corrections")
    for _ in range(2):
        correct_and_backfill(warehouse, corrections_df, calendar)

    expected = with_updated_order(LEDGER, 1, paid_date=day("2011-06-20"))
    expected = with_updated_order(expected, 2, term_days=14, due_date=day("2011-07-19"))
    expected = with_updated_order(expected, 3, term_days=14, due_date=day("2011-10-18"))
    assert read_ledger_rows(warehouse) == expected
    assert warehouse.ledger.latest().version == 2
    assert rewritten_quarters(warehouse) == ["2011-04-01", "2011-07-01", "2011-10-01"]


def test_terms_are_recomputed_when_corrections_are_already_stored(
    spark, warehouse, calendar
):
    write_ledger_rows(warehouse, LEDGER)
    corrections_df = make_df(spark, [(1, 5, None, TODAY)], "payment_corrections")
    corrected = with_updated_order(LEDGER, 5, paid_date=None)

    store_corrections(warehouse, corrections_df)
    assert read_ledger_rows(warehouse) == corrected
    correct_and_backfill(warehouse, corrections_df, calendar)
    assert read_ledger_rows(warehouse) == derive(corrected, HOLIDAYS) != corrected


def test_reassigning_order_recomputes_terms_for_both_customers(
    spark, warehouse, calendar
):
    write_ledger_rows(warehouse, LEDGER)
    reassigned = order(1, 2, "2011-08-01", "2011-08-02")
    upsert_orders(warehouse, make_ledger_df(spark, [reassigned]), calendar)
    assert read_ledger_rows(warehouse) == derive([reassigned, *LEDGER[1:]], HOLIDAYS)


def test_add_orders_rewrites_only_partitions_with_changed_terms(
    spark, warehouse, calendar
):
    write_ledger_rows(warehouse, LEDGER)
    files_before = set(warehouse.read_ledger().inputFiles())
    backdated = order(19, 5, "2011-08-01", "2011-08-02")
    add_orders(
        warehouse,
        make_ledger_df(spark, [backdated, *without_terms(LEDGER[:3])]),
        calendar,
    )

    assert read_ledger_rows(warehouse) == derive([backdated, *LEDGER], HOLIDAYS)
    (replaced_file,) = files_before - set(warehouse.read_ledger().inputFiles())
    assert "2011-10-01" in replaced_file


def test_merge_order_entries_assigns_ids_once_across_retries(
    spark, awkward_folder, warehouse
):
    inputs = load_inputs(spark, awkward_folder)
    publish_ledger(warehouse, inputs.delivered_orders, inputs.calendar)
    with stopped_before_commit("sales_orders"):
        merge_order_entries(warehouse, inputs.entries, inputs.calendar)
    assert_matches_statement(warehouse.read_ledger(), "build_ledger", awkward_folder)

    for _ in range(2):
        merge_order_entries(warehouse, inputs.entries, inputs.calendar)
    assert_matches_statement(
        warehouse.read_ledger(), "merge_order_entries", awkward_folder
    )
    accepted_df, rejected_df = (
        warehouse.read(f"{status}_entries") for status in ("accepted", "rejected")
    )
    recorded_df = accepted_df.select("entry_id").union(rejected_df.select("entry_id"))
    assert collect_sorted_rows(recorded_df) == collect_sorted_rows(
        inputs.entries.select("entry_id").distinct()
    )


def test_late_arriving_entry_does_not_overwrite_newer_entry(spark, warehouse, calendar):
    write_ledger_rows(warehouse, LEDGER)
    for entry_id, total in [(20, 7), (10, 8)]:
        update_entry = (entry_id, 18, 7, None, total, "20120110", None, TODAY)
        insert_entry = (entry_id + 1, None, 9, None, total, "20120111", None, TODAY)
        entries_df = make_df(spark, [update_entry, insert_entry], "order_entries")
        merge_order_entries(warehouse, entries_df, calendar)
    totals_df = (
        warehouse.read_ledger().where("order_id >= 18").select("order_id", "total_due")
    )
    assert collect_sorted_rows(totals_df) == [(18, 7), (19, 7), (20, 8)]


def test_correction_detects_concurrent_append(spark, warehouse, calendar, monkeypatch):
    write_ledger_rows(warehouse, LEDGER)
    new_order = order(19, 1, "2011-07-06", None, 21, "2011-07-27")

    def materialize_with_concurrent_append(df):
        monkeypatch.undo()
        warehouse.ledger.append(make_ledger_df(spark, [new_order]))
        return materialize(df)

    monkeypatch.setattr(
        "duebook.plans.revisions.materialize", materialize_with_concurrent_append
    )
    corrections_df = make_df(
        spark, [(1, 1, "2011-06-20", TODAY)], "payment_corrections"
    )
    with pytest.raises(ConcurrentChangeError):
        correct_and_backfill(warehouse, corrections_df, calendar)
    correct_and_backfill(warehouse, corrections_df, calendar)
    corrected = with_updated_order([*LEDGER, new_order], 1, paid_date=day("2011-06-20"))
    assert read_ledger_rows(warehouse) == derive(corrected, HOLIDAYS)


def test_add_orders_fills_missing_terms_for_redelivered_orders(
    spark, warehouse, calendar
):
    write_ledger_rows(warehouse, without_terms(LEDGER))
    for batch in (LEDGER[1::2], LEDGER[::2]):
        add_orders(warehouse, make_ledger_df(spark, without_terms(batch)), calendar)
    assert read_ledger_rows(warehouse) == LEDGER
