"""Monthly receivables rollforward from opening to closing balance, as known at each month end.

Each invoice, payment and payment reversal is a movement with a transaction month (``dated``) and
a posting month (``booked``). It takes effect in the later of the two, and counts as a restatement
if it was posted after its transaction month had closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import months_spanned
from duebook.functions.money import money_sum_if
from duebook.functions.payments import latest_correction
from duebook.periods import Period


def month_end_rollforward(
    entered_orders: DataFrame, corrections: DataFrame, period: Period
) -> DataFrame:
    """Compute the receivables rollforward for each territory and month of ``period``.

    The closing balance is opening + restated + invoiced - collected. Each month reflects the
    orders entered and the corrections made through its last day. Prepayments and credit notes
    are included, so a balance may be negative.
    """
    start_date, end_date = period.bounds()
    orders = entered_orders.dropDuplicates(["order_id"])
    transaction_month = F.col("dated")
    posting_month = F.col("booked")
    kind = F.col("kind")
    monthly_changes = (
        orders.join(_build_monthly_histories(corrections), "order_id", "left")
        .select("territory_id", F.inline(_build_movements()))
        .where(transaction_month.isNotNull())
        .groupBy(
            "territory_id",
            F.greatest(transaction_month, posting_month).alias("effective"),
            F.when(posting_month > transaction_month, "restated")
            .otherwise(kind)
            .alias("kind"),
        )
        .agg(F.sum("change").alias("change"))
    )
    effective_month = F.col("effective")
    month_end = F.col("month_end")
    change = F.col("change")
    in_month = effective_month == month_end
    return (
        monthly_changes.withColumn(
            "month", F.explode(months_spanned(F.lit(start_date), F.lit(end_date)))
        )
        .withColumn("month_end", F.last_day("month"))
        .groupBy("territory_id", month_end)
        .agg(
            money_sum_if(effective_month < month_end, change).alias("opening_value"),
            money_sum_if(in_month & (kind == "restated"), change).alias(
                "restated_value"
            ),
            money_sum_if(in_month & (kind == "invoiced"), change).alias(
                "invoiced_value"
            ),
            money_sum_if(in_month & (kind == "collected"), -change).alias(
                "collected_value"
            ),
            money_sum_if(effective_month <= month_end, change).alias("closing_value"),
        )
    )


def _build_monthly_histories(corrections: DataFrame) -> DataFrame:
    """Collect each order's corrected paid dates into a ``history`` array sorted by month.

    Only the latest correction in each month is kept, so the array stays small.
    """
    return (
        corrections.groupBy("order_id", F.last_day("corrected_at").alias("month"))
        .agg(*latest_correction())
        .groupBy("order_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "paid_date"))).alias(
                "history"
            )
        )
    )


def _build_movements() -> Column:
    """Build the array of an order's invoice, payment and correction movements.

    Each correction reverses the previous payment and posts the corrected one.
    """
    total_due = F.col("total_due")
    original_paid_date = F.col("paid_date")
    history = F.col("history")
    entered_month = F.last_day("entered_at")

    def build_movement(
        kind: str, day: Column, posting_month: Column, change: Column
    ) -> Column:
        fields = {
            "kind": F.lit(kind),
            "dated": F.last_day(day),
            "booked": posting_month,
            "change": change,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def expand_correction(correction: Column, index: Column) -> Column:
        previous_paid_date = F.when(index == 0, original_paid_date).otherwise(
            F.get(history, index - 1)["paid_date"]
        )
        posting_month = F.greatest(correction["month"], entered_month)
        return F.array(
            build_movement("collected", previous_paid_date, posting_month, total_due),
            build_movement(
                "collected", correction["paid_date"], posting_month, -total_due
            ),
        )

    base_movements = F.array(
        build_movement("invoiced", F.col("order_date"), entered_month, total_due),
        build_movement("collected", original_paid_date, entered_month, -total_due),
    )
    return F.coalesce(
        F.concat(base_movements, F.flatten(F.transform(history, expand_correction))),
        base_movements,
    )
