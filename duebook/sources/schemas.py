"""Explicit schemas, keys and column constraints of the sales tables. No schema is inferred."""

from __future__ import annotations

from typing import NamedTuple

EXTRACT_SCHEMAS = {
    "holidays": "holiday_id bigint, holiday_date date",
    "territories": (
        "territory_id bigint, territory_name string, country_code string, modified_at timestamp_ntz"
    ),
    "customers": "customer_id bigint, territory_id bigint, modified_at timestamp_ntz",
    "products": "product_id bigint, product_name string, modified_at timestamp_ntz",
    "sales_orders": (
        "order_id bigint, customer_id bigint, territory_id bigint, total_due decimal(19,4), "
        "order_date timestamp_ntz, source_due_date timestamp_ntz, paid_date timestamp_ntz, "
        "entered_at timestamp_ntz"
    ),
    "order_lines": (
        "line_id bigint, order_id bigint, product_id bigint, order_qty int, "
        "unit_price decimal(19,4), line_total decimal(19,4)"
    ),
    "payment_corrections": (
        "correction_id bigint, order_id bigint, paid_date date, corrected_at timestamp_ntz"
    ),
    "order_entries": (
        "entry_id bigint, order_id bigint, customer_id bigint, territory_id bigint, "
        "total_due decimal(19,4), order_date string, paid_date date, entered_at timestamp_ntz"
    ),
    "holiday_changes": (
        "change_id bigint, holiday_date date, action string, changed_at timestamp_ntz"
    ),
}

SALES_TABLES = (
    "holidays",
    "territories",
    "customers",
    "products",
    "sales_orders",
    "order_lines",
)

# These columns default to the load time if the source omits them.
TIMESTAMP_COLUMNS = ("modified_at", "order_date")

# The ledger is the stored form of ``sales_orders``: timestamps truncated to dates, plus a term
# and a due date.
LEDGER_SCHEMA = (
    "order_id bigint, customer_id bigint, territory_id bigint, total_due decimal(19,4), "
    "order_date date, term_days int, due_date date, paid_date date"
)
LEDGER_COLUMNS = tuple(column.split()[0] for column in LEDGER_SCHEMA.split(", "))

STORED_SCHEMAS = {name: EXTRACT_SCHEMAS[name] for name in SALES_TABLES} | {
    "sales_orders": LEDGER_SCHEMA
}

PRIMARY_KEYS = {
    "territories": "territory_id",
    "customers": "customer_id",
    "products": "product_id",
    "sales_orders": "order_id",
    "order_lines": "line_id",
}


class ForeignKey(NamedTuple):
    """A reference from ``table.column`` to the primary key of the same name in ``parent``."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("customers", "territory_id", "territories"),
    ForeignKey("sales_orders", "customer_id", "customers"),
    ForeignKey("order_lines", "product_id", "products"),
    ForeignKey("order_lines", "order_id", "sales_orders"),
)

REQUIRED_COLUMNS = {
    "territories": ("territory_id", "territory_name", "country_code", "modified_at"),
    "customers": ("customer_id", "modified_at"),
    "products": ("product_id", "product_name", "modified_at"),
    "sales_orders": ("order_id", "customer_id", "total_due", "order_date"),
    "order_lines": ("line_id", "order_id", "product_id", "order_qty"),
}

# Maximum string lengths, in UTF-16 code units.
MAX_LENGTHS = {
    "territories": {"territory_name": 50, "country_code": 3},
    "products": {"product_name": 50},
}
