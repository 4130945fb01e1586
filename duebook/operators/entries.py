"""Validation of order entries, the raw orders staged for loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import parse_compact_date

ORDER_FIELDS = ("customer_id", "territory_id", "total_due", "order_date", "paid_date")


def resolve_order_dates(entries: DataFrame) -> DataFrame:
    """Parse the ``order_date`` string into a date and record the outcome in ``date_status``.

    An empty string means the date was omitted and defaults to the entry date (``defaulted``). An
    explicit null is preserved (``missing``). Other strings parse (``given``) or are ``invalid``.
    """
    return entries.withColumns(
        {"order_date": _order_day(), "date_status": _date_status()}
    )


def valid_entries(entries: DataFrame) -> DataFrame:
    """Return deduplicated entries with a customer, a total and a parsed or defaulted order date."""
    parsed = resolve_order_dates(entries.where(_rejection_reason().isNull()))
    return parsed.select("entry_id", "order_id", *ORDER_FIELDS).dropDuplicates(
        ["entry_id"]
    )


def invalid_entries(entries: DataFrame) -> DataFrame:
    """Return the distinct rejected entries as received, with the first ``reason`` that applies."""
    return (
        entries.withColumn("reason", _rejection_reason())
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return the order fields from the entry with the highest ``entry_id`` per ``order_id``."""
    return entries.groupBy("order_id").agg(
        *(F.max_by(name, "entry_id").alias(name) for name in ORDER_FIELDS)
    )


def _order_day() -> Column:
    raw_date = F.col("order_date")
    return F.when(raw_date == "", F.col("entered_at").cast("date")).otherwise(
        parse_compact_date(raw_date)
    )


def _date_status() -> Column:
    raw_date = F.col("order_date")
    return (
        F.when(raw_date.isNull(), "missing")
        .when(raw_date == "", "defaulted")
        .when(parse_compact_date(raw_date).isNull(), "invalid")
        .otherwise("given")
    )


def _rejection_reason() -> Column:
    return (
        F.when(F.col("customer_id").isNull(), "missing_customer_id")
        .when(F.col("total_due").isNull(), "missing_total_due")
        .when(F.col("order_date").isNull(), "missing_order_date")
        .when(_order_day().isNull(), "invalid_order_date")
    )
