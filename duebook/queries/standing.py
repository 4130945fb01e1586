"""Fixed dates and setup helpers shared by the predefined queries."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import SparkSession

from duebook.periods import Period
from duebook.plans.inputs import Inputs
from duebook.plans.ledger import publish_ledger
from duebook.sources.extracts import Extracts
from duebook.sources.warehouse import Warehouse

# Periods of the five standard reports.
TERM_PERIOD = Period(date(2014, 4, 1), date(2014, 6, 30))
OVERDUE_PERIOD = Period(date(2014, 3, 1), date(2014, 6, 15))
CUSTOMER_PERIOD = Period(date(2011, 3, 1), date(2014, 6, 15))
PRODUCT_PERIOD = Period(date(2014, 3, 1), date(2014, 6, 30))

# Date ranges for the ledger's initial load and later backfills.
BOOTSTRAP_PERIOD = Period(date(2011, 4, 1), date(2014, 6, 30))
BACKFILL_PERIOD = Period(date(2012, 1, 1), date(2014, 6, 30))

EARLY_ORDERS_BEFORE = date(2011, 12, 31)
REPORTING_DAY = date(2014, 6, 30)
FIRST_DAY = date(2011, 1, 1)
EXTRACT_DAY = date(2014, 9, 30)
LAST_FEED_DAY = date(2014, 10, 31)

RUN_DATES = (REPORTING_DAY, date(2014, 7, 31), EXTRACT_DAY, LAST_FEED_DAY)
INTEREST_RATE = Fraction("0.08")


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Return inputs derived on demand from the Parquet extracts in ``folder``."""
    return Inputs(Extracts(spark, folder))


def build_warehouse_with_ledger(inputs: Inputs) -> Warehouse:
    """Create a temporary warehouse containing the ledger for the full order history."""
    warehouse = Warehouse.temporary(inputs.extracts.spark)
    publish_ledger(warehouse, inputs.delivered_orders, inputs.calendar)
    return warehouse
