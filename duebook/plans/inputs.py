"""Job and report inputs, exposed as properties that match their parameter names."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from duebook.operators.calendar import BusinessCalendar
from duebook.operators.integrity import Tables
from duebook.operators.loading import cast_to_dates, load_orders
from duebook.operators.orders import distinct_lines, deduplicate_orders
from duebook.operators.terms import build_ledger
from duebook.periods import Period
from duebook.sources.extracts import Extracts
from duebook.sources.schemas import SALES_TABLES
from duebook.sources.spreading import spread
from duebook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """Inputs computed on demand from the extracts, for runs that need no persisted tables."""

    extracts: Extracts

    @property
    def tables(self) -> Tables:
        """The six raw sales tables."""
        return self.extracts.sales_tables()

    @property
    def given_tables(self) -> Tables:
        """The raw sales tables, excluding timestamp columns absent from their source files."""
        return {name: self.extracts.read_as_given(name) for name in SALES_TABLES}

    @property
    def delivered_orders(self) -> DataFrame:
        """Orders in the ledger schema, before deduplication and term assignment."""
        return load_orders(self.extracts.read("sales_orders"))

    @property
    def entered_orders(self) -> DataFrame:
        """Orders with all source columns, duplicates included, and business dates cast to DATE."""
        orders = self.extracts.read("sales_orders")
        return cast_to_dates(orders, "order_date", "source_due_date", "paid_date")

    @property
    def delivered_lines(self) -> DataFrame:
        """Raw order lines, including duplicates."""
        return self.extracts.read("order_lines")

    @property
    def customer_versions(self) -> DataFrame:
        """Raw customer records."""
        return self.extracts.read("customers")

    @property
    def corrections(self) -> DataFrame:
        """The feed of paid date corrections."""
        return self.extracts.read("payment_corrections")

    @property
    def entries(self) -> DataFrame:
        """The feed of unvalidated orders."""
        return self.extracts.read("order_entries")

    @property
    def holidays(self) -> DataFrame:
        """The raw holiday list."""
        return self.extracts.read("holidays")

    @property
    def holiday_changes(self) -> DataFrame:
        """The feed of holiday additions and removals."""
        return self.extracts.read("holiday_changes")

    @cached_property
    def calendar(self) -> BusinessCalendar:
        """The business calendar built from the holiday list."""
        return BusinessCalendar(self.holidays)

    @property
    def orders(self) -> DataFrame:
        """Deduplicated orders, for reports that do not need terms or due dates."""
        return deduplicate_orders(self.delivered_orders)

    @property
    def ledger(self) -> DataFrame:
        """Deduplicated orders with their terms and due dates."""
        return build_ledger(self.delivered_orders, self.calendar)

    @property
    def lines(self) -> DataFrame:
        """Deduplicated order lines."""
        return distinct_lines(self.delivered_lines)

    @property
    def spread_lines(self) -> DataFrame:
        """Same rows as ``lines``, deduplicated in tasks that each handle part of an input split."""
        return distinct_lines(spread(self.delivered_lines, "line_id"))

    @property
    def products(self) -> DataFrame:
        """The product catalogue."""
        return self._read("products")

    @property
    def customers(self) -> DataFrame:
        """All versions of each customer record."""
        return self._read("customers")

    @property
    def territories(self) -> DataFrame:
        """The sales territories."""
        return self._read("territories")

    def _read(self, name: str) -> DataFrame:
        return self.extracts.read(name)


@dataclass(frozen=True)
class StoredInputs(Inputs):
    """Inputs backed by warehouse tables, so reports reflect all changes applied to them.

    Ledger reads are pruned to the quarter partitions that overlap ``ledger_span``.
    """

    warehouse: Warehouse
    ledger_span: Period = Period()

    @cached_property
    def calendar(self) -> BusinessCalendar:
        """The business calendar built from the stored holidays, falling back to the extract."""
        table = self.warehouse.table("holidays")
        return BusinessCalendar(table.read() if table.exists() else self.holidays)

    @property
    def orders(self) -> DataFrame:
        """The stored ledger."""
        return self.ledger

    @property
    def ledger(self) -> DataFrame:
        """The stored ledger."""
        return self.warehouse.read_ledger(self.ledger_span)

    @property
    def lines(self) -> DataFrame:
        """The stored order lines, already deduplicated at load time."""
        return self.warehouse.read("order_lines")

    @property
    def spread_lines(self) -> DataFrame:
        """The stored order lines."""
        return self.lines

    def _read(self, name: str) -> DataFrame:
        return self.warehouse.read(name)
