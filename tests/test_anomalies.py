"""Tests that injected anomalies are flagged with the right reason and normal payments are not."""

from datetime import date, timedelta

from duebook.models.anomalies import payment_anomalies
from duebook.queries import models
from duebook.queries.standing import load_inputs
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_df
from tests.support.rules import derive, make_ledger_df, order


def make_monthly_orders(customer_id, payment_delays):
    """Build one order per delay on successive month starts in 2012.

    Order IDs start at ``customer_id * 100``.
    """
    order_dates = [date(2012, month, 1) for month in range(1, 13)]
    return [
        order(
            customer_id * 100 + i,
            customer_id,
            order_date,
            order_date + timedelta(days=delay),
        )
        for i, (order_date, delay) in enumerate(zip(order_dates, payment_delays))
    ]


def test_flags_anomalous_payments_and_corrections(spark):
    orders = make_monthly_orders(1, [7, 8, 6, 7, 90, 8, 7, -3, 6, 7, 9, 7])
    orders += make_monthly_orders(2, [40, 45, 38, 42, 41, 39, 44, 40, 43, 2, 40, 41])
    # Too few payments to establish a baseline.
    orders += make_monthly_orders(3, [5, 6, 200])
    corrections = [
        (1, 200, "2012-01-13", "2012-12-31"),
        (2, 203, None, "2012-12-31"),
        (3, 206, "2012-08-20", "2012-08-01"),
        # Qualifies for the extended term, but another order in the quarter already does.
        (4, 210, None, "2012-12-31"),
        # A minor change, a no-op duplicate, and an unknown order.
        (5, 100, "2012-01-09", "2012-12-31"),
        (6, 200, "2012-01-13", "2013-01-01"),
        (7, 999, "2001-01-01", "2013-01-01"),
    ]
    anomalies_df = payment_anomalies(
        make_ledger_df(spark, derive(orders, [])),
        make_df(spark, corrections, "payment_corrections"),
    )
    assert collect_sorted_rows(
        anomalies_df.select("order_id", "correction_id", "reason")
    ) == [
        (104, None, "unusually_late"),
        (107, None, "paid_before_order"),
        (200, 1, "backdating_wins_term"),
        (203, 2, "withdrawal_wins_term"),
        (206, 3, "dated_in_future"),
        (209, None, "unusually_early"),
    ]


def test_anomaly_rate_is_nonzero_and_below_five_percent(spark, sample_folder):
    anomaly_count = models.payment_anomalies(spark, sample_folder).count()
    assert 0 < anomaly_count < 0.05 * load_inputs(spark, sample_folder).orders.count()
