"""Referential integrity checks that quarantine orphan rows and cascade to their children.

Each ``validate_`` function returns one row per key, with a ``reason`` that is null for valid rows.
A validated parent table is the input for validating its child tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.customers import current_customers
from duebook.operators.joins import join_skewed, with_match_flag

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def validate_customers(customers: DataFrame, territories: DataFrame) -> DataFrame:
    """Return current customer versions, flagging unknown territories as ``missing_territory``."""
    current = current_customers(customers).select(*customers.columns)
    flagged = with_match_flag(current, territories, "territory_id", "_listed")
    is_orphan = F.col("territory_id").isNotNull() & ~F.col("_listed")
    return flagged.withColumn("reason", F.when(is_orphan, "missing_territory")).drop(
        "_listed"
    )


def validate_orders(orders: DataFrame, validated_customers: DataFrame) -> DataFrame:
    """Deduplicate orders and flag invalid ones as ``missing_customer`` or ``rejected_customer``."""
    return _validate_against_parent(
        orders.distinct(), validated_customers, "customer_id", "customer"
    )


def validate_lines(
    lines: DataFrame, validated_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate order lines and flag invalid ones.

    ``missing_order`` and ``rejected_order`` take precedence over ``missing_product``.
    """
    validated = _validate_against_parent(
        lines.distinct(), validated_orders, "order_id", "order"
    )
    flagged = with_match_flag(validated, products, "product_id", "_listed")
    reason = F.coalesce("reason", F.when(~F.col("_listed"), "missing_product"))
    return flagged.withColumn("reason", reason).drop("_listed")


def valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def quarantined_rows(table_name: str, validated: DataFrame) -> DataFrame:
    """Return invalid rows in the shared quarantine schema, with the full ``record`` as JSON."""
    columns = [column for column in validated.columns if column != "reason"]
    return validated.where(F.col("reason").isNotNull()).select(
        F.lit(table_name).alias("table_name"),
        F.col(columns[0]).alias("row_id"),
        "reason",
        F.to_json(F.struct(*columns), _JSON_OPTIONS).alias("record"),
    )


def _validate_against_parent(
    df: DataFrame, parents: DataFrame, join_key: str, parent_name: str
) -> DataFrame:
    parent_status = parents.select(join_key, F.col("reason").isNull().alias("_sound"))
    parent_valid = F.col("_sound")
    reason = F.when(parent_valid.isNull(), f"missing_{parent_name}").when(
        ~parent_valid, f"rejected_{parent_name}"
    )
    return join_skewed(df, parent_status, join_key, "left").select(
        *df.columns, reason.alias("reason")
    )
