"""Tests for model accuracy against baselines on holdout data, and for leakage past the cutoff."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duebook.models.cash import cash_receipts_forecast
from duebook.models.payments import days_to_pay_model, late_payment_model
from duebook.models.recommendations import product_recommendations
from duebook.models.segments import FEATURE_COLUMNS, payer_segments
from duebook.queries import models
from duebook.queries.standing import TERM_PERIOD, load_inputs
from duebook.queries.statements import load_statement
from tests.support.compare import collect_rows, collect_sorted_rows
from tests.support.extracts import make_df, run_sql
from tests.support.rules import derive, make_ledger_df, order

CUTOFF = "2014-03-31"


@pytest.fixture(scope="module", params=["sample_folder", "large_sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ledger(folder):
    ledger_pdf = run_sql(folder, load_statement("build_ledger")).to_pandas(
        date_as_object=False
    )
    return ledger_pdf.set_index("order_id").assign(
        total_due=lambda pdf: pdf.total_due.astype(float),
        days=lambda pdf: (pdf.paid_date - pdf.order_date).dt.days,
        missed=lambda pdf: ~(pdf.paid_date <= pdf.due_date),
    )


def with_predictions(ledger, predictions_df):
    holdout_pdf = ledger[ledger.order_date.between("2014-04-01", "2014-06-30")]
    predictions_pdf = predictions_df.toPandas().set_index("order_id")
    assert sorted(predictions_pdf.index) == sorted(holdout_pdf.index)
    return holdout_pdf.join(predictions_pdf, rsuffix="_reported")


def test_late_payment_model_beats_customer_miss_rate_baseline(spark, folder, ledger):
    train_pdf = ledger[ledger.due_date <= CUTOFF]
    pdf = with_predictions(ledger, models.late_payment_model(spark, folder))
    miss_rates = train_pdf.groupby("customer_id").missed.mean()
    baseline = pdf.customer_id.map(miss_rates).fillna(train_pdf.missed.mean())

    assert pdf.missed.equals(pdf.missed_reported)
    assert pdf.miss_probability.between(0, 1).all()
    model_brier, baseline_brier = (
        ((p - pdf.missed) ** 2).mean() for p in (pdf.miss_probability, baseline)
    )
    assert model_brier < baseline_brier


def test_days_to_pay_model_beats_customer_median_baseline(spark, folder, ledger):
    train_pdf = ledger[(ledger.order_date <= CUTOFF) & (ledger.paid_date <= CUTOFF)]
    pdf = with_predictions(ledger, models.days_to_pay_model(spark, folder))
    medians = train_pdf.groupby("customer_id").days.median()
    baseline = pdf.customer_id.map(medians).fillna(train_pdf.days.median())

    assert pdf.days.equals(pdf.actual_days)
    assert np.isfinite(pdf.predicted_days).all()
    model_mae, baseline_mae = (
        (p - pdf.days).abs().mean() for p in (pdf.predicted_days, baseline)
    )
    assert model_mae < baseline_mae


def test_cash_forecast_is_competitive_with_prior_year_weekly_mean(
    spark, folder, ledger
):
    orders_pdf = ledger.fillna({"territory_id": -1})
    orders_pdf["week_start"] = orders_pdf.paid_date - pd.to_timedelta(
        orders_pdf.paid_date.dt.weekday, "D"
    )
    receipts = orders_pdf.groupby(["territory_id", "week_start"]).total_due.sum()
    prior_year_pdf = orders_pdf[
        orders_pdf.paid_date.between("2013-07-01", "2014-06-29")
    ]
    weekly_mean = prior_year_pdf.groupby("territory_id").total_due.sum() / 52
    forecast = models.cash_receipts_forecast(spark, folder).toArrow()
    pdf = forecast.to_pandas(date_as_object=False).fillna({"territory_id": -1})
    actual = pdf.join(receipts, on=["territory_id", "week_start"]).total_due.fillna(0)

    assert (
        len(pdf)
        == 13 * orders_pdf[orders_pdf.order_date <= "2014-06-29"].territory_id.nunique()
    )
    assert np.allclose(pdf.actual_value.astype(float), actual)
    assert np.isfinite(pdf.forecast_value).all()
    baseline = pdf.territory_id.map(weekly_mean).fillna(0)
    model_error, baseline_error = (
        (p - actual).abs().sum() for p in (pdf.forecast_value, baseline)
    )
    assert model_error < 1.2 * baseline_error


def test_segments_are_compact_and_ordered_by_mean_days_to_pay(spark, folder, ledger):
    due_pdf = ledger[ledger.due_date <= "2014-06-30"]
    features_pdf = due_pdf.assign(
        late=due_pdf.paid_date > due_pdf.due_date, unpaid=due_pdf.days.isna()
    )
    by_customer = features_pdf.groupby("customer_id")
    expected = by_customer[["days", "late", "unpaid"]].mean()[
        by_customer.days.count() >= 3
    ]
    pdf = (
        models.payer_segments(spark, folder)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert np.allclose(pdf[FEATURE_COLUMNS], expected)
    assert list(pdf.groupby("segment").mean_days.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
    ]

    points = pdf[FEATURE_COLUMNS] / pdf[FEATURE_COLUMNS].std()
    centroids = points.groupby(pdf.segment).mean().to_numpy()
    nearest_segment = (
        np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2).argmin(axis=1)
        + 1
    )
    assert (nearest_segment == pdf.segment).mean() > 0.98
    mean_days_quartile = pd.qcut(pdf.mean_days.rank(method="first"), 4, labels=False)
    model_inertia, baseline_inertia = (
        ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        for labels in (pdf.segment, mean_days_quartile)
    )
    assert model_inertia < baseline_inertia


def test_recommendations_exclude_past_purchases_and_beat_best_sellers(spark, folder):
    sql = f"""
        SELECT customer_id, product_id, min(order_date)::DATE <= '{CUTOFF}' AS is_known
        FROM order_lines JOIN sales_orders USING (order_id) GROUP BY ALL
    """
    purchases_pdf = run_sql(folder, sql).to_pandas()
    train_pdf = purchases_pdf[purchases_pdf.is_known]
    holdout_pdf = purchases_pdf[~purchases_pdf.is_known]
    history = train_pdf.groupby("customer_id").product_id.agg(set)
    ground_truth = (
        holdout_pdf[holdout_pdf.customer_id.isin(history.index)]
        .groupby("customer_id")
        .product_id.agg(set)
    )
    buyer_counts = train_pdf.groupby("product_id").size()
    ranking = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    pdf = models.product_recommendations(spark, folder).toPandas()
    recommendations = pdf.groupby("customer_id").product_id.agg(set)

    assert recommendations.index.equals(history.index)
    assert pdf.offer_rank.value_counts().to_dict() == dict.fromkeys(
        range(1, 6), len(history)
    )
    assert all(
        len(recommended - purchased) == 5
        for recommended, purchased in zip(recommendations, history)
    )
    assert set(pdf.product_id) <= set(ranking)

    def recommend_by_popularity(customer):
        purchased = history[customer]
        return [
            product
            for product in ranking[: len(purchased) + 5]
            if product not in purchased
        ][:5]

    model_hits, baseline_hits = (
        sum(
            not products.isdisjoint(recommend(customer))
            for customer, products in ground_truth.items()
        )
        for recommend in (recommendations.get, recommend_by_popularity)
    )
    assert model_hits > baseline_hits


def test_recommendations_fill_top_k_unless_catalog_is_exhausted(spark):
    orders = [
        order(1, 1, "2014-01-01"),
        order(2, 2, "2014-01-01"),
        order(3, 3, "2014-01-01"),
    ]
    orders += [order(4, 1, "2014-04-01"), order(5, 4, "2014-04-01")]
    baskets = {1: range(1500), 2: range(1498), 3: [1499], 4: [9999], 5: [1]}
    items = [
        (order_id, product)
        for order_id, products in baskets.items()
        for product in products
    ]
    lines_df = make_df(spark, items, "order_id bigint, product_id bigint")
    recommendations_df = product_recommendations(
        make_ledger_df(spark, orders), lines_df, date(2014, 3, 31)
    )
    expected = [
        (2, 1, 1499),
        (2, 2, 1498),
        *((3, rank, rank - 1) for rank in range(1, 6)),
    ]
    assert collect_sorted_rows(recommendations_df) == expected


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [
        (lambda ledger_df: late_payment_model(ledger_df, TERM_PERIOD), "missed"),
        (lambda ledger_df: days_to_pay_model(ledger_df, TERM_PERIOD), "actual_days"),
        (
            lambda ledger_df: cash_receipts_forecast(ledger_df, date(2014, 3, 31)),
            "actual_value",
        ),
    ],
    ids=["late_payment", "days_to_pay", "cash_receipts"],
)
def test_payments_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_folder, predict, outcome
):
    ledger_df = load_inputs(spark, awkward_folder).ledger
    paid_date = F.col("paid_date")
    masked_df = ledger_df.withColumn(
        "paid_date", F.when(paid_date <= date(2014, 3, 31), paid_date)
    )
    full_preds, masked_preds = (
        collect_sorted_rows(predict(df).drop(outcome)) for df in (ledger_df, masked_df)
    )
    assert [row[-1] for row in full_preds] == pytest.approx(
        [row[-1] for row in masked_preds]
    )


@pytest.mark.parametrize(("history", "delay"), [(0, 3), (1, 3), (6, 3), (6, 40)])
def test_models_handle_sparse_history_and_constant_labels(spark, history, delay):
    order_dates = [date(2013, 1 + month, 1) for month in range(history)] + [
        date(2014, 5, 1)
    ]
    orders = [
        order(n, 1, order_date, order_date + timedelta(delay))
        for n, order_date in enumerate(order_dates)
    ]
    ledger_df = make_ledger_df(spark, derive(orders, []))

    ((_, missed, miss_probability),) = collect_rows(
        late_payment_model(ledger_df, TERM_PERIOD)
    )
    ((_, _, predicted_days),) = collect_rows(days_to_pay_model(ledger_df, TERM_PERIOD))
    assert (miss_probability, predicted_days) == pytest.approx(
        (float(missed), delay) if history else (0.5, 14)
    )
    segments = collect_rows(
        payer_segments(ledger_df, TERM_PERIOD.end).select("segment")
    )
    assert segments == ([(1,)] if history > 1 else [])


def test_cash_forecast_includes_long_open_order_given_similar_past_delay(spark):
    today = date(2014, 6, 29)
    delay = timedelta(weeks=42)
    paid_order = order(1, 1, date(2012, 1, 2), date(2012, 1, 2) + delay, territory=1)
    open_order = order(2, 2, today - timedelta(weeks=40), None, territory=2)
    forecast_df = cash_receipts_forecast(
        make_ledger_df(spark, [paid_order, open_order]), today, weeks=3
    )
    assert [
        row[-1] for row in collect_sorted_rows(forecast_df.where("territory_id = 2"))
    ] == [0, 100, 0]


def test_days_to_pay_model_predicts_negative_days_for_prepaying_customer(spark):
    order_dates = [date(2012, 1, 15) + timedelta(days=30 * step) for step in range(28)]
    orders = [
        order(100 * customer + n, customer, order_date, order_date + timedelta(delay))
        for customer, delay in enumerate([-10, 5, 15, 30])
        for n, order_date in enumerate(order_dates)
    ]
    predictions = collect_sorted_rows(
        days_to_pay_model(make_ledger_df(spark, orders), TERM_PERIOD)
    )
    assert [row[2] for row in predictions] == pytest.approx([-10, 5, 15, 30], abs=2)


def test_segments_are_independent_of_partition_count(spark, sample_folder, configure):
    results = []
    for num_partitions in (3, 7):
        configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        configure({"spark.sql.shuffle.partitions": num_partitions})
        results.append(collect_sorted_rows(models.payer_segments(spark, sample_folder)))
    assert results[0] == results[1]


def test_segmentation_raises_when_not_converged(spark, awkward_folder):
    with pytest.raises(ArithmeticError, match="did not settle"):
        payer_segments(
            load_inputs(spark, awkward_folder).ledger, TERM_PERIOD.end, max_iterations=1
        )


def test_recommendations_handle_very_large_baskets(spark):
    orders = [order(order_id, order_id // 3, "2014-01-01") for order_id in range(4)]
    large_baskets_df = spark.range(150_000).selectExpr(
        "id % 3 AS order_id", "id div 3 AS product_id"
    )
    lines_df = large_baskets_df.union(
        make_df(spark, [(3, 2)], "order_id bigint, product_id bigint")
    )
    recommendations_df = product_recommendations(
        make_ledger_df(spark, orders), lines_df, date(2014, 3, 31)
    )
    assert collect_sorted_rows(recommendations_df) == [
        (1, 1, 0),
        (1, 2, 1),
        (1, 3, 3),
        (1, 4, 4),
        (1, 5, 5),
    ]
