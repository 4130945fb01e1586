"""End-to-end pipeline from the source tables to the five standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.calendar import BusinessCalendar
from duebook.operators.integrity import (
    Tables,
    check_foreign_keys,
    check_primary_keys,
    union_all,
)
from duebook.operators.loading import load_orders, load_table
from duebook.operators.terms import build_ledger
from duebook.periods import Period
from duebook.plans.publishing import publish_tables
from duebook.reports.customers import customer_statistics
from duebook.reports.lateness import overdue_payments
from duebook.reports.products import product_statistics
from duebook.reports.terms import (
    extended_term_customers,
    stored_extended_term_customers,
)
from duebook.sources.schemas import SALES_TABLES
from duebook.sources.warehouse import Warehouse


def report_table_name(report: str) -> str:
    """Return the warehouse table name for a report."""
    return f"reports/{report}"


def rebuild_and_report(
    warehouse: Warehouse,
    tables: Tables,
    term_period: Period,
    overdue_period: Period,
    customer_period: Period,
    product_period: Period,
) -> DataFrame:
    """Load the tables, build the ledger, audit the keys and write the five standard reports.

    Loading drops only duplicate rows, and the audits drop none. Audit results are written to
    ``audits/`` and reports to ``reports/``. Returns the row count of each report.
    """
    loaded_tables = {name: load_table(name, tables[name]) for name in SALES_TABLES}
    calendar = BusinessCalendar(tables["holidays"])
    loaded_tables["sales_orders"] = build_ledger(
        load_orders(tables["sales_orders"]), calendar
    )
    stored_tables = publish_tables(
        warehouse, loaded_tables, distinct=loaded_tables.keys() - {"sales_orders"}
    )

    read_ledger = warehouse.read_ledger
    lines = stored_tables["order_lines"]
    products = stored_tables["products"]
    reports = {
        "extended_term_customers": extended_term_customers(
            read_ledger(term_period.with_history()),
            stored_tables["customers"],
            term_period,
        ),
        "stored_extended_term_customers": stored_extended_term_customers(
            read_ledger(term_period), term_period
        ),
        "overdue_payments": overdue_payments(
            read_ledger(overdue_period), overdue_period
        ),
        "customer_statistics": customer_statistics(
            read_ledger(customer_period), lines, products, customer_period
        ),
        "product_statistics": product_statistics(
            read_ledger(product_period), lines, products, product_period
        ),
    }
    outputs = {report_table_name(name): df for name, df in reports.items()}
    outputs["audits/primary_keys"] = check_primary_keys(stored_tables)
    outputs["audits/foreign_keys"] = check_foreign_keys(stored_tables)
    stored_outputs = publish_tables(warehouse, outputs)
    row_count = F.count("*").alias("row_count")
    return union_all(
        stored_outputs[report_table_name(name)].select(
            F.lit(name).alias("report"), row_count
        )
        for name in reports
    )
