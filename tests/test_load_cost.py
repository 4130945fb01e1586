"""Tests that loads repartition source data so no task aggregates an entire input split."""

import re
from unittest.mock import patch

from duebook.plans import load
from duebook.queries import standing


def test_rows_are_repartitioned_before_counting_duplicates(
    spark, awkward_folder, warehouse, capsys
):
    with patch.object(load, "materialize", wraps=load.materialize) as materialize_spy:
        load.load_sales_schema(
            warehouse, standing.load_inputs(spark, awkward_folder).tables
        )
    for call in materialize_spy.call_args_list:
        call.args[0].explain()
    nodes = re.findall("REPARTITION_BY_NUM|Aggregate|FileScan", capsys.readouterr().out)
    scan_consumers = {
        consumer for consumer, node in zip(nodes, nodes[1:]) if node == "FileScan"
    }
    assert scan_consumers == {"REPARTITION_BY_NUM"}
