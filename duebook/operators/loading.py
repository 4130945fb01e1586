"""Conform source tables to the columns and types of the reporting schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.operators.lineup import SlicedWindow, running_count
from duebook.sources.schemas import EXTRACT_SCHEMAS, TIMESTAMP_COLUMNS, STORED_SCHEMAS


def load_table(
    table_name: str, source: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Conform ``source`` to the stored schema of ``table_name``.

    Ids, strings and amounts are copied unchanged. Business dates lose their time of day, and orders
    start with a null term and due date. Missing timestamp columns default to ``loaded_at``.
    """
    return add_missing_timestamps(table_name, source, loaded_at).to(
        StructType.fromDDL(STORED_SCHEMAS[table_name])
    )


def add_missing_timestamps(
    table_name: str, source: DataFrame, loaded_at: datetime | None
) -> DataFrame:
    """Add each timestamp column of ``table_name`` that ``source`` lacks, set to ``loaded_at``."""
    load_ts = F.lit(loaded_at and loaded_at.isoformat()).cast("timestamp_ntz")
    schema_cols = StructType.fromDDL(EXTRACT_SCHEMAS[table_name]).names
    return apply_defaults(
        source, {name: load_ts for name in TIMESTAMP_COLUMNS if name in schema_cols}
    )


def load_orders(source: DataFrame) -> DataFrame:
    """Conform order headers to the ledger schema, leaving ``term_days`` and ``due_date`` null."""
    return load_table("sales_orders", source)


def cast_to_dates(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the named columns to dates, dropping the time of day."""
    return df.withColumns({name: F.col(name).cast("date") for name in columns})


def build_holiday_table(spark: SparkSession, dates: Iterable[date]) -> DataFrame:
    """Build a holiday table from dates defined in code or configuration, with ids from 1."""
    return spark.createDataFrame(
        list(enumerate(dates, start=1)), STORED_SCHEMAS["holidays"]
    )


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add the default columns that ``df`` lacks. Nulls in existing columns are not filled."""
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def derive_paid_dates(
    orders: DataFrame,
    key: str = "order_id",
    base_date_col: str = "source_due_date",
    max_offset: int = 9,
) -> DataFrame:
    """Fill each null ``paid_date`` with a date within ``max_offset`` days of ``base_date_col``.

    This is for sources that record no payments. The offset is a hash of ``key``, so it is uniformly
    distributed and deterministic across loads. ``was_filled`` flags the rows that got a date.
    """
    offset = F.pmod(F.xxhash64(key), F.lit(2 * max_offset + 1)).cast("int") - max_offset
    return orders.withColumns(
        {
            "paid_date": F.coalesce("paid_date", F.date_add(base_date_col, offset)),
            "was_filled": F.col("paid_date").isNull()
            & F.col(base_date_col).isNotNull(),
        }
    )


def assign_surrogate_keys(
    df: DataFrame, key: str, order_by: str, existing_tables: Iterable[DataFrame] = ()
) -> DataFrame:
    """Assign sequential keys where ``key`` is null, ordered by the unique column ``order_by``.

    Keys continue without gaps after the maximum ``key`` in ``df`` and ``existing_tables``, or
    start at 1 if there is none. ``is_generated`` distinguishes generated keys from supplied ones.
    """
    existing_keys = df.select(key)
    for table in existing_tables:
        existing_keys = existing_keys.union(table.select(key))
    max_key = existing_keys.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    unkeyed_window = SlicedWindow.of(df.where(F.col(key).isNull()), [order_by])
    generated = (
        unkeyed_window.measure(_place=running_count())
        .rows.withColumns({key: max_key + F.col("_place"), "is_generated": F.lit(True)})
        .drop("_place")
    )
    supplied = df.where(F.col(key).isNotNull()).withColumn("is_generated", F.lit(False))
    return supplied.unionByName(generated)
