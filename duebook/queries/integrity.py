"""Predefined queries that run integrity checks on the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import integrity
from duebook.plans import audits
from duebook.queries.standing import load_inputs
from duebook.sources.warehouse import Warehouse


def validate_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the five primary and four foreign keys and return the stored result for each."""
    return audits.audit_constraints(
        Warehouse.temporary(spark), load_inputs(spark, folder).tables
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary key values."""
    return integrity.check_primary_keys(load_inputs(spark, folder).tables)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key references with no matching parent row."""
    return integrity.check_foreign_keys(load_inputs(spark, folder).tables)


def check_unique_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate dates in the holiday list."""
    return integrity.check_unique_holidays(load_inputs(spark, folder).holidays)


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each not-null and string length constraint."""
    return integrity.check_columns(load_inputs(spark, folder).tables)


def quarantine_broken_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Publish tables that satisfy all key constraints and return the quarantined rows."""
    warehouse = Warehouse.temporary(spark)
    return audits.quarantine_broken_keys(
        warehouse, load_inputs(spark, folder).tables
    ).drop("record")
