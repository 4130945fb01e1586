"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest

from duebook.models.recommendations import recommend_best_sellers
from duebook.operators.components import contract_edges
from duebook.operators.joins import join_skewed
from duebook.operators.quarantine import validate_orders
from duebook.operators.terms import build_ledger, with_prior_quarter_counts
from duebook.periods import Period
from duebook.queries import (
    customers,
    estimates,
    integrity,
    lateness,
    ledger,
    products,
    receivables,
    terms,
)
from duebook.reports.customers import customer_product_quantities
from duebook.reports.products import product_totals
from duebook.reports.terms import customer_term_history
from tests.support.rules import make_ledger_df
from tests.support.worked_example import LEDGER


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that executes a DataFrame and returns its final physical plan as text."""
    configure({"spark.sql.maxMetadataStringLength": 2000})

    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out

    return get_executed_plan


@pytest.fixture
def skewed_orders(spark, configure):
    """Orders where a third share one customer and date, with AQE thresholds scaled down to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        }
    )
    return spark.range(60_000).selectExpr(
        "id AS order_id",
        "if(id % 3 = 0, 0, id % 1000) AS customer_id",
        "id % 5 AS territory_id",
        "CAST(id AS decimal(19,4)) AS total_due",
        "date'2012-01-02' + int(id % 3) * 91 AS order_date",
        "order_date + int(id % 30) AS paid_date",
    )


@pytest.mark.parametrize(
    "query",
    [
        terms.extended_term_customers,
        lateness.overdue_payments,
        lateness.business_days_late,
        customers.customer_statistics_fanout,
        products.product_statistics,
        receivables.daily_open_receivables,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_use_only_equi_joins_and_no_python_udfs(
    spark, awkward_folder, plan_of, query
):
    plan = plan_of(query(spark, awkward_folder))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)


def test_orders_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_folder, plan_of
):
    plan = plan_of(lateness.overdue_payments(spark, awkward_folder))
    assert "GreaterThanOrEqual(order_date,2014-03-01" in plan
    assert not re.search("total_due|entered_at|territory_id", plan)


def test_customer_filter_is_pushed_down_to_orders_scans(spark, awkward_folder, plan_of):
    plan = plan_of(ledger.customer_orders(spark, awkward_folder))
    scans = [line for line in plan.splitlines() if "sales_orders.parquet" in line]
    assert scans and all("EqualTo(customer_id," in scan for scan in scans)


def test_read_ledger_prunes_partitions_outside_period(spark, warehouse):
    warehouse.ledger.replace(make_ledger_df(spark, LEDGER))
    files = warehouse.read_ledger(Period.parse("2011-11-15..")).inputFiles()
    assert sorted(file.split("/")[-2] for file in files) == [
        "part=2011-10-01",
        "part=2012-01-01",
    ]


def test_order_id_range_is_pushed_down_to_lines_scan(spark, awkward_folder, plan_of):
    plan = plan_of(products.product_totals(spark, awkward_folder))
    assert re.search(
        r"order_lines.parquet.*PushedFilters.*GreaterThanOrEqual\(order_id", plan
    )


def test_top_products_applies_group_limit_before_shuffle(
    spark, awkward_folder, plan_of
):
    plan = plan_of(customers.top_products_per_customer(spark, awkward_folder))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_term_history_uses_skew_join_for_hot_customer(skewed_orders, calendar, plan_of):
    assert "skew=true" in plan_of(
        customer_term_history(build_ledger(skewed_orders, calendar))
    )


def test_product_totals_uses_skew_join_for_hot_order(skewed_orders, plan_of):
    lines_df = skewed_orders.selectExpr(
        "order_id AS line_id",
        "customer_id AS order_id",
        "territory_id AS product_id",
        "1 AS order_qty",
        "total_due AS line_total",
    )
    assert "skew=true" in plan_of(product_totals(skewed_orders, lines_df, Period()))


@pytest.mark.parametrize(
    "query",
    [
        products.product_late_exposure,
        integrity.check_foreign_keys,
        estimates.approx_product_buyers,
    ],
    ids=lambda query: query.__name__,
)
def test_duplicates_are_aggregated_before_shuffle(
    spark, awkward_folder, configure, plan_of, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = plan_of(query(spark, awkward_folder))
    nodes = re.findall(
        r"Exchange hash|Aggregate|(?:order_lines|sales_orders)\.parquet", plan
    )
    scan_consumers = [
        consumer
        for consumer, node in zip(nodes, nodes[1:])
        if node.endswith(".parquet")
    ]
    assert set(scan_consumers) == {"Aggregate"}


def test_skew_join_applies_between_aggregations_on_join_key(skewed_orders, plan_of):
    counts_df = skewed_orders.groupBy("customer_id").count()
    joined_df = join_skewed(skewed_orders, counts_df, "customer_id")
    assert "skew=true" in plan_of(
        joined_df.groupBy("customer_id").max("count", "order_id")
    )


def test_customer_statistics_does_not_rescan_orders(spark, awkward_folder, plan_of):
    assert "sales_orders.parquet" not in plan_of(
        customers.customer_statistics(spark, awkward_folder)
    )


def test_order_validation_uses_skew_join_for_hot_customer(
    spark, skewed_orders, plan_of
):
    customers_df = spark.range(900).selectExpr(
        "id AS customer_id", "if(id = 5, 'bad', NULL) AS reason"
    )
    assert "skew=true" in plan_of(validate_orders(skewed_orders, customers_df))


def test_prior_quarter_counts_use_skew_join_for_hot_customer(skewed_orders, plan_of):
    history_df = skewed_orders.selectExpr("*", "order_date + 14 AS due_date")
    assert "skew=true" in plan_of(with_prior_quarter_counts(skewed_orders, history_df))


def test_name_lookup_uses_skew_join_for_hot_product(spark, skewed_orders, plan_of):
    orders_df = skewed_orders.selectExpr(
        "order_id", "order_id AS customer_id", "order_date", "order_date AS due_date"
    )
    lines_df = skewed_orders.selectExpr(
        "order_id", "customer_id AS product_id", "1 AS order_qty"
    )
    products_df = spark.range(1000).selectExpr(
        "id AS product_id", "string(id) AS product_name"
    )
    assert "skew=true" in plan_of(
        customer_product_quantities(orders_df, lines_df, products_df, Period())
    )


def test_edge_contraction_uses_skew_join_for_high_degree_node(
    spark, skewed_orders, plan_of
):
    edges_df = skewed_orders.selectExpr("customer_id AS a", "order_id AS b")
    leaders_df = spark.range(60_000).selectExpr("id AS node", "id div 2 AS leader")
    assert "skew=true" in plan_of(contract_edges(edges_df, leaders_df))


def test_best_seller_fallback_uses_skew_join_for_top_ranks(skewed_orders, plan_of):
    purchases_df = skewed_orders.selectExpr(
        "order_id AS customer_id", "order_id % 900 AS product_id"
    )
    recommendations_df = purchases_df.selectExpr("*", "1 AS offer_rank").where(
        "customer_id = 1"
    )
    plan = plan_of(
        recommend_best_sellers(purchases_df, recommendations_df, offers=2)
        .groupBy()
        .count()
    )
    assert re.search(r"skew=true\) \[~rank", plan)
