"""Tests that reports repartition order lines so no task aggregates an entire input split."""

import re
from unittest.mock import patch

import pytest

from duebook.queries import customers, products


@pytest.mark.parametrize(
    "query",
    [
        customers.customer_product_quantities,
        products.order_total_reconciliation,
        products.product_customer_quantities,
        products.product_averages,
        products.product_totals,
        products.product_statistics,
        products.top_customers_per_product,
    ],
    ids=lambda query: query.__name__,
)
def test_lines_are_repartitioned_before_deduplication(
    spark, awkward_folder, capsys, query
):
    with patch("duebook.reports.products.materialize", lambda df: df):
        query(spark, awkward_folder).explain()
    plan = capsys.readouterr().out
    nodes = re.findall(r"REPARTITION_BY_NUM|Aggregate|FileScan parquet \[line_id", plan)
    scan_consumers = {
        consumer
        for consumer, node in zip(nodes, nodes[1:])
        if node.startswith("FileScan")
    }
    assert scan_consumers == {"REPARTITION_BY_NUM"}
