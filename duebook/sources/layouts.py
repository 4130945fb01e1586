"""Schema, key and partitioning of each incrementally updated table."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.dates import quarter_start
from duebook.functions.ordering import (
    busiest_first,
    customer_report_order,
    product_report_order,
)
from duebook.sources import folds
from duebook.sources.schemas import EXTRACT_SCHEMAS, LEDGER_SCHEMA, STORED_SCHEMAS

_ID_RANGE_BITS = 20
_ID_PARTITIONS = 4096


class TableLayout(NamedTuple):
    """The arguments for a ``StoredTable``, plus its output sort order (``delivered_by``)."""

    schema: str | None = None
    key: tuple[str, ...] = ()
    partition_by: Callable[[], Column] | None = None
    fold: folds.Aggregator | None = None
    cluster_by: tuple[str, ...] = ()
    delivered_by: Callable[[], list[Column]] | None = None


def partition_by_quarter(date_col: str) -> Callable[[], Column]:
    """Partition by the calendar quarter of ``date_col``."""
    return lambda: quarter_start(date_col)


def partition_by_id_range(id_col: str) -> Callable[[], Column]:
    """Assign contiguous ID ranges to a fixed number of partitions.

    IDs are sequential, so a batch of recent rows touches only a few partitions.
    """
    return lambda: F.pmod(F.shiftright(id_col, _ID_RANGE_BITS), F.lit(_ID_PARTITIONS))


def make_id_keyed_layout(
    schema: str, id_col: str, aggregator: folds.Aggregator | None = None
) -> TableLayout:
    """Build a layout keyed and range-partitioned by a single ID column."""
    return TableLayout(schema, (id_col,), partition_by_id_range(id_col), aggregator)


def make_running_totals_layout(
    schema: str, key_cols: tuple[str, ...], date_col: str, money_col: str
) -> TableLayout:
    """Build a layout that sums non-key columns by key, partitioned by quarter of ``date_col``."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    sum_cols = [name for name in column_names if name not in key_cols]
    return TableLayout(
        schema,
        key_cols,
        partition_by_quarter(date_col),
        folds.make_sum_aggregator(key_cols, money_col, sum_cols),
    )


_ARRIVAL_FIELD = "arrival bigint"
_REVISION_FIELD = "revision bigint"
_HOLIDAY_CHANGES_SCHEMA = EXTRACT_SCHEMAS["holiday_changes"]
_CUSTOMERS_SCHEMA = EXTRACT_SCHEMAS["customers"]
_ENTRIES_SCHEMA = EXTRACT_SCHEMAS["order_entries"]
_CORRECTIONS_SCHEMA = (
    "order_id bigint, correction_id bigint, paid_date date, corrected_at timestamp_ntz"
)
_CORRECTIONS_WITH_COUNT_SCHEMA = f"{_CORRECTIONS_SCHEMA}, correction_count bigint"
_DAILY_TOTALS_SCHEMA = (
    "order_day date, territory_id bigint, order_count bigint, orders_value decimal(19,4), "
    "late_entries bigint"
)
_PRODUCT_TOTALS_SCHEMA = (
    "product_id bigint, quarter_start date, line_count bigint, total_qty bigint, "
    "total_value decimal(19,4)"
)

TABLE_LAYOUTS = {
    name: TableLayout(schema) for name, schema in STORED_SCHEMAS.items()
} | {
    "sales_orders": TableLayout(
        LEDGER_SCHEMA, ("order_id",), partition_by_quarter("order_date")
    ),
    "order_lines": TableLayout(
        STORED_SCHEMAS["order_lines"], cluster_by=("order_id", "line_id")
    ),
    # Sorted reports
    "reports/customer_statistics": TableLayout(delivered_by=customer_report_order),
    "reports/product_statistics": TableLayout(delivered_by=product_report_order),
    "reports/orders_per_customer": TableLayout(delivered_by=busiest_first),
    # Holiday changes
    "accepted_holiday_changes": make_id_keyed_layout(
        _HOLIDAY_CHANGES_SCHEMA, "change_id"
    ),
    "rejected_holiday_changes": make_id_keyed_layout(
        f"{_HOLIDAY_CHANGES_SCHEMA}, reason string", "change_id"
    ),
    # Recurring runs
    "kept_corrections": TableLayout(
        _CORRECTIONS_SCHEMA,
        ("order_id", "correction_id"),
        partition_by_id_range("order_id"),
    ),
    "ledger_changes": TableLayout(
        "run_date date, order_id bigint, change_type string, term_days int, due_date date, "
        "paid_date date",
        ("order_id", "run_date"),
        lambda: F.col("run_date"),
    ),
    "closed_months": TableLayout(
        "territory_id bigint, month_end date, opening_value decimal(19,4), "
        "restated_value decimal(19,4), invoiced_value decimal(19,4), "
        "collected_value decimal(19,4), closing_value decimal(19,4)",
        ("month_end", "territory_id"),
        partition_by_quarter("month_end"),
    ),
    "sales_facts": TableLayout(
        "line_id bigint, order_id bigint, customer_id bigint, home_territory_id bigint, "
        "product_id bigint, product_name string, order_date date, term_days int, due_date date, "
        "paid_date date, order_qty int, line_total decimal(19,4), billed_value decimal(19,4)",
        ("line_id",),
        partition_by_quarter("order_date"),
        cluster_by=("order_id", "line_id"),
    ),
    # Customers
    "customer_versions": TableLayout(
        _CUSTOMERS_SCHEMA,
        ("customer_id", "territory_id", "modified_at"),
        partition_by_id_range("customer_id"),
    ),
    "current_customers": make_id_keyed_layout(
        f"{_CUSTOMERS_SCHEMA}, version_count bigint", "customer_id"
    ),
    # Order entries
    "rejected_entries": make_id_keyed_layout(
        f"{_ENTRIES_SCHEMA}, reason string", "entry_id"
    ),
    "accepted_entries": make_id_keyed_layout(
        "entry_id bigint, order_id bigint, customer_id bigint, territory_id bigint, "
        "total_due decimal(19,4), order_date date, paid_date date",
        "entry_id",
    ),
    # Streaming output tables
    "corrected_payments": make_id_keyed_layout(
        _CORRECTIONS_WITH_COUNT_SCHEMA, "order_id", folds.counted_corrections
    ),
    "late_payments": make_id_keyed_layout(
        f"customer_id bigint, order_id bigint, overdue_days int, {_REVISION_FIELD}",
        "order_id",
        folds.still_late,
    ),
    "order_quotes": make_id_keyed_layout(
        "entry_id bigint, customer_id bigint, order_date date, term_days int, due_date date",
        "entry_id",
    ),
    "unquoted_entries": make_id_keyed_layout(
        f"{_ENTRIES_SCHEMA}, reason string", "entry_id"
    ),
    "daily_order_value": make_running_totals_layout(
        _DAILY_TOTALS_SCHEMA, ("order_day", "territory_id"), "order_day", "orders_value"
    ),
    "quarterly_product_totals": make_running_totals_layout(
        _PRODUCT_TOTALS_SCHEMA,
        ("product_id", "quarter_start"),
        "quarter_start",
        "total_value",
    ),
    # Streaming state persisted between micro-batches
    "state/seen_corrections": make_id_keyed_layout(
        f"{_CORRECTIONS_WITH_COUNT_SCHEMA}, {_ARRIVAL_FIELD}", "correction_id"
    ),
    "state/latest_corrections": make_id_keyed_layout(
        _CORRECTIONS_SCHEMA, "order_id", folds.last_correction
    ),
    "state/due_dates": make_id_keyed_layout(
        f"order_id bigint, customer_id bigint, due_date date, paid_date date, {_REVISION_FIELD}",
        "order_id",
        folds.last_revision,
    ),
    "state/seen_orders": make_id_keyed_layout(
        f"order_id bigint, {_DAILY_TOTALS_SCHEMA}, {_ARRIVAL_FIELD}", "order_id"
    ),
    "state/seen_lines": make_id_keyed_layout(
        f"line_id bigint, {_PRODUCT_TOTALS_SCHEMA}, {_ARRIVAL_FIELD}", "line_id"
    ),
    "state/order_quarters": make_id_keyed_layout(
        "order_id bigint, quarter_start date", "order_id"
    ),
    "state/waiting_lines": TableLayout(
        "line_id bigint, order_id bigint, product_id bigint, total_qty bigint, "
        "total_value decimal(19,4)",
        ("line_id",),
        partition_by_id_range("order_id"),
    ),
}
