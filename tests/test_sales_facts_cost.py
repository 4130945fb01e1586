"""Tests that publishing sales facts shuffles each line twice, regardless of how orders are split."""

from duebook.plans.books import publish_sales_facts
from duebook.reports.facts import sales_facts
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_df
from tests.support.shuffles import measured


def make_sales_inputs(spark):
    ledger_df = spark.range(20).selectExpr(
        "id AS order_id",
        "id AS customer_id",
        "CAST(100 + id AS decimal(19,4)) AS total_due",
        "date'2012-01-02' + int(id) * 10 AS order_date",
        "14 AS term_days",
        "order_date + 14 AS due_date",
        "order_date AS paid_date",
    )
    line_rows = [
        (n, n % 30 % 20, n % 7, 1, None, n % 11 * (n % 2)) for n in range(3000)
    ]
    products_df = make_df(spark, [(1, "bolt", "2011-01-01")], "products")
    return (
        ledger_df,
        make_df(spark, line_rows, "order_lines"),
        products_df,
        make_df(spark, [], "customers"),
    )


def test_lines_are_shuffled_only_by_product_and_order(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": -1})
    with measured(spark) as metrics:
        facts_df = publish_sales_facts(warehouse, *make_sales_inputs(spark))
    assert facts_df.count() == 3000 <= metrics.shuffled_rows < 2.5 * 3000


def test_duplicates_and_small_order_threshold_do_not_affect_facts(spark):
    ledger_df, lines_df, *dimension_dfs = make_sales_inputs(spark)
    expected = collect_sorted_rows(sales_facts(ledger_df, lines_df, *dimension_dfs))
    for threshold in (0, 300):
        assert (
            collect_sorted_rows(
                sales_facts(
                    ledger_df, lines_df.union(lines_df), *dimension_dfs, threshold
                )
            )
            == expected
        )
