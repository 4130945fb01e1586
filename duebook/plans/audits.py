"""Jobs that audit key constraints or publish tables that satisfy them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.operators.integrity import Tables, union_all, validate_constraints
from duebook.operators.loading import load_table
from duebook.operators.quarantine import (
    quarantined_rows,
    validate_customers,
    validate_lines,
    validate_orders,
    valid_rows,
)
from duebook.plans.publishing import publish_tables
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import Warehouse

CONSTRAINT_AUDIT_TABLE = "audits/constraints"
CONSISTENT_PREFIX = "consistent"
QUARANTINE_TABLE = f"{CONSISTENT_PREFIX}/quarantine"


def audit_constraints(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Validate all primary and foreign keys, then publish and return the results."""
    return warehouse.publish(CONSTRAINT_AUDIT_TABLE, validate_constraints(tables))


def quarantine_broken_keys(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Publish the five keyed tables under ``consistent/``, with unique keys and no orphan rows.

    Orphans and their dependent rows are written to ``consistent/quarantine``, which is returned.
    """
    customers = materialize(
        validate_customers(tables["customers"], tables["territories"])
    )
    orders = materialize(validate_orders(tables["sales_orders"], customers))
    lines = materialize(
        validate_lines(tables["order_lines"], orders, tables["products"])
    )
    validated = {"customers": customers, "sales_orders": orders, "order_lines": lines}

    valid_tables = {
        name: tables[name].distinct() for name in ("territories", "products")
    }
    valid_tables |= {name: valid_rows(df) for name, df in validated.items()}
    outputs = {
        f"{CONSISTENT_PREFIX}/{name}": load_table(name, df)
        for name, df in valid_tables.items()
    }
    outputs[QUARANTINE_TABLE] = union_all(
        quarantined_rows(name, df) for name, df in validated.items()
    )
    return publish_tables(warehouse, outputs)[QUARANTINE_TABLE]
