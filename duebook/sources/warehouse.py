"""Access to the warehouse tables that the jobs maintain."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.periods import Period
from duebook.sources.layouts import TABLE_LAYOUTS, TableLayout
from duebook.sources.scratch import new_scratch_path
from duebook.sources.tables import Commit, StoredTable


@dataclass(frozen=True)
class Warehouse:
    """A collection of stored tables, each in its own subfolder of ``folder``."""

    spark: SparkSession
    folder: str
    ledger_pinned_at: Commit | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint folder, deleted on application exit."""
        return cls(spark, new_scratch_path(spark))

    def table(self, name: str) -> StoredTable:
        """Return table ``name``, using the default layout if none is declared (e.g. reports)."""
        schema, key, partition_by, aggregator, cluster_by, _ = TABLE_LAYOUTS.get(
            name, TableLayout()
        )
        path = f"{self.folder}/{name}"
        partition_expr = partition_by and partition_by()
        return StoredTable(
            self.spark, path, schema, key, partition_expr, aggregator, cluster_by
        )

    @property
    def ledger(self) -> StoredTable:
        """The table of orders with their terms and due dates, partitioned by order quarter."""
        return replace(self.table("sales_orders"), pinned_at=self.ledger_pinned_at)

    def pin_ledger(self) -> Warehouse:
        """Return a copy with the ledger pinned to its current snapshot, for read-modify-write."""
        return replace(self, ledger_pinned_at=self.ledger.latest())

    def read(self, name: str) -> DataFrame:
        """Read a full table."""
        return self.table(name).read()

    def read_in_order(self, name: str) -> DataFrame:
        """Read a full table in its layout's sort order, if any. A plain scan is unordered."""
        sort_order = TABLE_LAYOUTS.get(name, TableLayout()).delivered_by
        return self.read(name).orderBy(*sort_order()) if sort_order else self.read(name)

    def read_ledger(self, period: Period = Period()) -> DataFrame:
        """Read the ledger rows for orders placed in ``period``, pruning other quarters."""
        return self.ledger.read(self.stored_quarters(period)).where(
            period.contains("order_date")
        )

    def stored_quarters(self, period: Period) -> list[date]:
        """Return the start dates of the ledger quarters that overlap ``period``."""
        quarters = period.whole_quarters()
        return [
            day
            for day in map(date.fromisoformat, self.ledger.partitions())
            if day in quarters
        ]

    def publish(self, name: str, df: DataFrame, distinct: bool = False) -> DataFrame:
        """Overwrite table ``name`` with ``df``, deduplicated if ``distinct``, and read it back."""
        table = self.table(name)
        table.replace(df, distinct=distinct)
        return table.read()
