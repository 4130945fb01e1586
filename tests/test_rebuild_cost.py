"""Tests that table writes and audits avoid unnecessary shuffles."""

from duebook.operators.integrity import check_foreign_keys, check_primary_keys
from duebook.sources.schemas import SALES_TABLES
from duebook.sources.sifting import anti_join
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_df
from tests.support.shuffles import measured

LINES = [(n, 1, 7, 1, 2, 2) for n in range(3000)]


def test_audits_shuffle_only_keys_and_candidate_violations(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows_by_table = {
        "order_lines": [*LINES, (5, 2, 8, 1, 2, 2)],
        "products": [(7, "bolt", None)],
        "sales_orders": [(1, *[None] * 7)],
    }
    tables = {
        name: make_df(spark, rows_by_table.get(name, []), name) for name in SALES_TABLES
    }
    with measured(spark) as metrics:
        assert collect_sorted_rows(check_primary_keys(tables)) == [
            ("order_lines", 5, 2, 2)
        ]
        assert collect_sorted_rows(check_foreign_keys(tables)) == [
            ("order_lines", 5, "order_id", 2),
            ("order_lines", 5, "product_id", 8),
        ]
    assert len(LINES) <= metrics.shuffled_rows < 1.5 * len(LINES)


def test_publish_sorts_and_deduplicates_lines_in_one_shuffle(spark, warehouse):
    source_df = make_df(spark, LINES + LINES[:9], "order_lines")
    with measured(spark) as metrics:
        stored_df = warehouse.publish("order_lines", source_df, distinct=True)
    assert collect_sorted_rows(stored_df) == LINES
    assert metrics.shuffled_rows == len(LINES) + 9


def test_anti_join_handles_bitmap_collisions(spark):
    ids = [None, -(2**63), -1, 0, 63, 64, 63 + 2**26, 2**63 - 1]
    left_df = make_df(spark, list(zip(ids)), "id bigint")
    right_df = make_df(spark, [(None,), (-1,), (63,), (63,)], "id int")
    expected = [(row_id,) for row_id in ids if row_id not in (-1, 63)]
    assert collect_sorted_rows(anti_join(left_df, right_df, ["id"])) == expected
