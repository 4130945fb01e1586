"""Tests that an incremental run with few changes limits shuffling of stored data."""

from duebook.operators.loading import build_holiday_table
from duebook.operators.terms import build_ledger
from duebook.plans.recurring import incremental_ledger_run
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_df
from tests.support.rules import day
from tests.support.shuffles import measured
from tests.support.worked_example import HOLIDAYS


def test_unmatched_stored_orders_are_filtered_before_joins(
    spark, warehouse, calendar, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    orders_df = spark.range(3000).selectExpr(
        "id AS order_id",
        "id AS customer_id",
        "id % 5 AS territory_id",
        "CAST(id AS decimal(19,4)) AS total_due",
        "date'2012-01-02' AS order_date",
        "order_date AS paid_date",
        "order_date AS entered_at",
    )
    warehouse.ledger.replace(build_ledger(orders_df.where("order_id > 0"), calendar))
    corrections_df = make_df(
        spark, [(1, 2999, None, "2012-01-03")], "payment_corrections"
    )
    feeds = (orders_df, corrections_df, make_df(spark, [], "holiday_changes"))
    holidays_df = build_holiday_table(spark, HOLIDAYS)
    with measured(spark) as metrics:
        changelog_df = incremental_ledger_run(
            warehouse, *feeds, day("2012-01-31"), holidays_df
        )
    assert collect_sorted_rows(changelog_df.select("order_id", "change_type")) == [
        (0, "insert"),
        (2999, "update"),
    ]
    # Expected shuffles: source IDs, stored IDs, customer history lookup and the rewritten quarter.
    assert 3000 <= metrics.shuffled_rows < 4.5 * 3000
