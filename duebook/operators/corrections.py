"""Apply paid date corrections, report their impact and build their version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.payments import CORRECTION_ORDER, latest_correction
from duebook.operators.calendar import BusinessCalendar
from duebook.operators.joins import join_skewed
from duebook.operators.lineup import SlicedWindow, lead_value, running_count, lag_value
from duebook.operators.updates import recompute_terms_and_due_dates
from duebook.sources.scratch import materialize


def deduplicate_corrections(corrections: DataFrame) -> DataFrame:
    """Deduplicate on ``correction_id``; rows that share an id are assumed to be identical."""
    return corrections.dropDuplicates(["correction_id"])


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each order, breaking timestamp ties by correction id."""
    return corrections.groupBy("order_id").agg(*latest_correction())


def correct_payments(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite ``paid_date`` from each order's latest correction, and add ``was_corrected``.

    Terms and due dates are not recomputed, and corrections of unknown orders are ignored.
    """
    latest = latest_corrections(corrections).select(
        "order_id", F.struct("paid_date").alias("_correction")
    )
    was_corrected = F.col("_correction").isNotNull()
    paid_date = F.when(was_corrected, F.col("_correction.paid_date")).otherwise(
        F.col("paid_date")
    )
    return (
        ledger.join(latest, "order_id", "left")
        .withColumns({"paid_date": paid_date, "was_corrected": was_corrected})
        .drop("_correction")
    )


def corrected_rows(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return only the corrected ledger rows, with ``is_changed`` set if the paid date differs."""
    corrected = correct_payments(
        ledger.withColumn("_stored", F.col("paid_date")), corrections
    )
    is_changed = ~F.col("paid_date").eqNullSafe(F.col("_stored"))
    return corrected.where("was_corrected").select(
        *ledger.columns, is_changed.alias("is_changed")
    )


def correction_impact(
    ledger: DataFrame, corrections: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Return the orders whose paid date, term or due date the corrections would change.

    An uncorrected order can appear: correcting its customer's earlier order can change its term.
    """
    compare_cols = ("paid_date", "term_days", "due_date")
    before = ledger.select("order_id", "customer_id", "order_date", *compare_cols)
    corrected = correct_payments(
        before.withColumn("old", F.struct(*compare_cols)), corrections
    )
    after = recompute_terms_and_due_dates(
        materialize(corrected), calendar, redo=F.lit(True)
    )
    diff_cols = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in compare_cols
        for side in ("old", "new")
    )
    return (
        after.withColumn("new", F.struct(*compare_cols))
        .where(F.col("old") != F.col("new"))
        .select("order_id", "customer_id", *diff_cols)
    )


def sequence_corrections(orders: DataFrame, corrections: DataFrame) -> SlicedWindow:
    """Return the deduplicated corrections of each known order, sorted chronologically.

    Each row has its order's columns, with the order's paid date renamed to ``original_date``.
    ``replaced_date`` is the previous paid date, and ``is_first`` flags an order's first correction.
    """
    originals = orders.withColumnRenamed("paid_date", "original_date")
    matched = join_skewed(deduplicate_corrections(corrections), originals, "order_id")
    window = SlicedWindow.of(matched, CORRECTION_ORDER, group_by=["order_id"])
    is_first = F.col("_before").isNull()
    previous_date = F.when(is_first, F.col("original_date")).otherwise(
        F.col("_before.paid_date")
    )
    return window.measure(_before=lag_value(F.struct("paid_date"))).derive(
        is_first=is_first, replaced_date=previous_date
    )


def changes_paid_date() -> Column:
    """Return whether a sequenced correction changes the paid date, using null-safe equality."""
    return ~F.col("paid_date").eqNullSafe(F.col("replaced_date"))


def paid_date_history(orders: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each corrected order's paid date.

    Version 0 is the original paid date. No-op corrections do not create a version.
    """
    window = sequence_corrections(orders.select("order_id", "paid_date"), corrections)
    is_changed = changes_paid_date()
    is_first = F.col("is_first")
    # Always keep an order's first correction, since version 0 is derived from it.
    versioned = (
        window.where(is_changed | is_first)
        .measure(
            version_no=running_count(is_changed),
            next_change=lead_value(F.col("corrected_at")),
        )
        .rows
    )
    first_change = F.when(is_changed, F.col("corrected_at")).otherwise(
        F.col("next_change")
    )
    original = _version_struct(
        F.lit(0), F.col("original_date"), F.lit(None), F.lit(None), first_change
    )
    corrected = _version_struct(
        *map(
            F.col,
            ("version_no", "paid_date", "correction_id", "corrected_at", "next_change"),
        )
    )
    versions = F.array(F.when(is_first, original), F.when(is_changed, corrected))
    return versioned.select("order_id", F.inline(F.array_compact(versions)))


def _version_struct(
    version_no: Column,
    paid_date: Column,
    correction_id: Column,
    valid_from: Column,
    valid_to: Column,
) -> Column:
    return F.struct(
        version_no.cast("int").alias("version_no"),
        paid_date.alias("paid_date"),
        correction_id.alias("correction_id"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
    )
