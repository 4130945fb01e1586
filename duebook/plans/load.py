"""Jobs that load the sales tables into a warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.customers import current_customers
from duebook.operators.integrity import Tables, union_all, with_rule_violation
from duebook.operators.joins import join_skewed
from duebook.operators.loading import (
    cast_to_dates,
    derive_paid_dates,
    load_table,
    add_missing_timestamps,
)
from duebook.operators.quarantine import quarantined_rows, valid_rows
from duebook.plans.publishing import for_each_table, publish_tables
from duebook.sources.merges import insert_new, read_pruned, upsert
from duebook.sources.schemas import SALES_TABLES
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.spreading import spread
from duebook.sources.warehouse import Warehouse

REJECTED_ROWS_TABLE = "rejected_rows"
LOAD_AUDIT_TABLE = "audits/load"


class RowCountMismatchError(RuntimeError):
    """Raised when the loaded, rejected and duplicate row counts do not sum to the rows read."""


def load_sales_schema(
    warehouse: Warehouse,
    given_tables: Tables,
    loaded_at: datetime | None = None,
    fill_paid_dates: bool = False,
) -> DataFrame:
    """Overwrite the six sales tables from their sources and reconcile the row counts.

    A ``modified_at`` or ``order_date`` column missing from a source is filled with ``loaded_at``
    (default: the current time); explicit nulls are not filled. Rows are deduplicated, and those
    that violate a column rule go to ``rejected_rows`` with their reason. Key constraints are not
    checked here, and orders are stored without terms or due dates. With ``fill_paid_dates``, an
    unpaid order gets a paid date near the source's due date.

    The reconciliation is published to ``audits/load``. Its four counts are computed independently,
    and the job fails if they do not reconcile.
    """
    loaded_at = loaded_at or datetime.now()

    def deduplicate_and_validate(name: str) -> DataFrame:
        with_timestamps = add_missing_timestamps(name, given_tables[name], loaded_at)
        with_counts = (
            spread(with_timestamps, *given_tables[name].columns)
            .groupBy(*with_timestamps.columns)
            .count()
        )
        return materialize(with_rule_violation(name, with_counts))

    with scratch_scope(warehouse.spark):
        staged = for_each_table(warehouse.spark, SALES_TABLES, deduplicate_and_validate)
        valid_tables = {name: valid_rows(df) for name, df in staged.items()}
        if fill_paid_dates:
            orders = cast_to_dates(
                valid_tables["sales_orders"], "source_due_date", "paid_date"
            )
            valid_tables["sales_orders"] = derive_paid_dates(orders)
        accepted = {name: load_table(name, df) for name, df in valid_tables.items()}
        rejected = union_all(
            quarantined_rows(name, staged[name].drop("count")) for name in staged
        )
        stored = publish_tables(warehouse, {**accepted, REJECTED_ROWS_TABLE: rejected})
        audit = warehouse.publish(
            LOAD_AUDIT_TABLE, _reconcile_row_counts(given_tables, staged, stored)
        )
    for row in audit.collect():
        if row.rows_read != row.rows_repeated + row.rows_rejected + row.rows_loaded:
            raise RowCountMismatchError(f"the load does not add up: {row.asDict()}")
    return audit


def accepted_rows(name: str, source: DataFrame) -> DataFrame:
    """Return distinct rows that pass the column rules of table ``name``, in its stored schema."""
    return load_table(name, valid_rows(with_rule_violation(name, source.distinct())))


def upsert_customers(warehouse: Warehouse, customer_versions: DataFrame) -> DataFrame:
    """Upsert incoming customer versions into ``current_customers`` and return that table.

    Every distinct version is retained in ``customer_versions`` and the current row is selected
    from that history, so batches may overlap, be replayed or arrive out of order.
    """
    versions_table = warehouse.table("customer_versions").create_if_missing()
    current_table = warehouse.table("current_customers").create_if_missing()
    insert_new(versions_table, customer_versions.distinct())
    pruned_versions = read_pruned(versions_table, customer_versions)
    incoming_ids = customer_versions.select("customer_id").distinct()
    upsert(
        current_table,
        current_customers(join_skewed(pruned_versions, incoming_ids, "customer_id")),
    )
    return current_table.read()


def _reconcile_row_counts(sources: Tables, staged: Tables, stored: Tables) -> DataFrame:
    def select_metric(
        df: DataFrame, name: Column, metric: str, value: Column
    ) -> DataFrame:
        return df.select(name, F.lit(metric), value).toDF(
            "table_name", "figure", "amount"
        )

    one = F.lit(1)
    duplicate_count = F.col("count") - 1
    metric_dfs = [
        select_metric(
            stored[REJECTED_ROWS_TABLE], F.col("table_name"), "rows_rejected", one
        )
    ]
    for name in SALES_TABLES:
        metric_dfs += [
            select_metric(sources[name], F.lit(name), "rows_read", one),
            select_metric(
                staged[name].where(duplicate_count > 0),
                F.lit(name),
                "rows_repeated",
                duplicate_count,
            ),
            select_metric(
                stored[name].groupBy().count(),
                F.lit(name),
                "rows_loaded",
                F.col("count"),
            ),
        ]
    agg_exprs = (
        F.sum(F.when(F.col("figure") == metric, F.col("amount")).otherwise(0)).alias(
            metric
        )
        for metric in ("rows_read", "rows_repeated", "rows_rejected", "rows_loaded")
    )
    return union_all(metric_dfs).groupBy("table_name").agg(*agg_exprs)
