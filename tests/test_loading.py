"""Tests for loading, surrogate keys, customer upserts, quarantine and the full rebuild."""

import math
import random
from collections import Counter
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from duebook.operators.integrity import check_columns, validate_constraints
from duebook.operators.loading import (
    assign_surrogate_keys,
    derive_paid_dates,
    load_table,
)
from duebook.plans.audits import quarantine_broken_keys
from duebook.plans.load import (
    RowCountMismatchError,
    load_sales_schema,
    upsert_customers,
)
from duebook.plans.rebuild import rebuild_and_report, report_table_name
from duebook.queries import standing
from duebook.sources.schemas import PRIMARY_KEYS, SALES_TABLES
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_statement,
    collect_rows,
    collect_sorted_rows,
)
from tests.support.extracts import make_df
from tests.support.stops import stopped_before_commit


def test_load_retry_stores_each_valid_row_once(spark, awkward_folder, warehouse):
    tables = standing.load_inputs(spark, awkward_folder).tables
    with stopped_before_commit("order_lines"):
        load_sales_schema(warehouse, tables)
    summary_df = load_sales_schema(warehouse, tables)

    assert_matches_statement(summary_df, "load_sales_schema", awkward_folder)
    stored_tables = {name: warehouse.read(name) for name in SALES_TABLES}
    for name, df in stored_tables.items():
        assert_matches_statement(
            df, f"load_{name.removeprefix('sales_')}", awkward_folder
        )
    assert check_columns(stored_tables).where("violating_rows > 0").isEmpty()
    reasons = set(
        collect_rows(warehouse.read("rejected_rows").select("table_name", "reason"))
    )
    assert reasons >= {
        ("holidays", "holiday_date:unique"),
        ("order_lines", "order_qty:not_null"),
        ("products", "product_name:max_length"),
        ("products", "product_name:not_null"),
    }


def test_timestamp_defaults_to_load_time_only_when_column_is_missing(spark):
    now = datetime(2014, 10, 1, 8, 30)
    missing_column_df = make_df(
        spark, [(1, "bolt")], "product_id int, product_name string"
    )
    explicit_null_df = make_df(spark, [(1, "bolt", None)], "products")
    assert collect_rows(load_table("products", missing_column_df, now)) == [
        (1, "bolt", now)
    ]
    assert collect_rows(load_table("products", explicit_null_df, now)) == [
        (1, "bolt", None)
    ]


def test_paid_date_imputation_is_uniform_deterministic_and_preserves_other_rows(spark):
    orders_df = spark.range(6000).selectExpr(
        "id * 19 AS order_id",
        "if(id % 3 = 0, NULL, date'2012-02-25') AS source_due_date",
        "if(id % 5 = 0, date'2011-01-01', NULL) AS paid_date",
    )
    rows = collect_sorted_rows(derive_paid_dates(orders_df))
    offsets = Counter(
        (paid - due).days for _, due, paid, is_imputed in rows if is_imputed
    )
    mean_count = offsets.total() / 19

    assert sorted(offsets) == list(range(-9, 10))
    assert all(
        abs(count - mean_count) < 5 * math.sqrt(mean_count)
        for count in offsets.values()
    )
    unchanged_df = orders_df.where("paid_date IS NOT NULL OR source_due_date IS NULL")
    assert [row[:3] for row in rows if not row[3]] == collect_sorted_rows(unchanged_df)
    first_ten_df = orders_df.where("order_id < 190").repartition(3)
    assert collect_sorted_rows(derive_paid_dates(first_ten_df)) == rows[:10]


@pytest.mark.parametrize(
    ("brought", "first_new"), [([], 1), ([(5, -9)], -8), ([(5, 40)], 41)]
)
def test_surrogate_keys_continue_from_max_key_or_start_at_one(
    spark, brought, first_new
):
    df = make_df(spark, [(9, None), (2, None), *brought], "entry bigint, id bigint")
    generated_df = assign_surrogate_keys(df, "id", "entry").where("is_generated")
    assert collect_sorted_rows(generated_df) == [
        (2, first_new, True),
        (9, first_new + 1, True),
    ]


def test_customer_upsert_handles_out_of_order_batches_and_retries(
    spark, awkward_folder, warehouse
):
    versions = generate_edge_case_tables()["customers"]
    random.Random(0).shuffle(versions)
    first_df, second_df, third_df = (
        make_df(spark, versions[n::3], "customers") for n in range(3)
    )
    upsert_customers(warehouse, first_df)
    with stopped_before_commit("current_customers"):
        upsert_customers(warehouse, second_df)
    for batch_df in (second_df, third_df, first_df):
        current_df = upsert_customers(warehouse, batch_df)
    assert_matches_statement(current_df, "upsert_customers", awkward_folder)


def test_quarantine_satisfies_key_constraints_without_losing_ids(
    spark, awkward_folder, warehouse
):
    tables = standing.load_inputs(spark, awkward_folder).tables
    quarantined_rows = collect_rows(quarantine_broken_keys(warehouse, tables))
    published_tables = {
        name: warehouse.read(f"consistent/{name}") for name in PRIMARY_KEYS
    }

    assert (
        collect_rows(validate_constraints(published_tables).select("passed"))
        == [(True,)] * 9
    )
    for name, key in PRIMARY_KEYS.items():
        ids = collect_rows(published_tables[name].select(key))
        ids += [(row_id,) for table, row_id, *_ in quarantined_rows if table == name]
        assert sorted(ids) == collect_sorted_rows(tables[name].select(key).distinct())


def test_rebuild_retry_writes_complete_reports(spark, awkward_folder, warehouse):
    args = (
        warehouse,
        standing.load_inputs(spark, awkward_folder).tables,
        standing.TERM_PERIOD,
        standing.OVERDUE_PERIOD,
        standing.CUSTOMER_PERIOD,
        standing.PRODUCT_PERIOD,
    )
    with stopped_before_commit(report_table_name("overdue_payments")):
        rebuild_and_report(*args)
    written_reports = collect_rows(rebuild_and_report(*args))

    assert len(written_reports) == 5
    for report, _ in written_reports:
        assert_matches_statement(
            warehouse.read(report_table_name(report)), report, awkward_folder
        )
    assert_matches_statement(warehouse.read_ledger(), "build_ledger", awkward_folder)
    orphans_df = warehouse.read("audits/foreign_keys")
    assert_matches_statement(orphans_df, "check_foreign_keys", awkward_folder)


def test_load_raises_on_row_count_mismatch(
    spark, awkward_folder, warehouse, monkeypatch
):
    def load_with_dropped_customer(name, df):
        return load_table(
            name, df.where("customer_id != 7") if name == "customers" else df
        )

    monkeypatch.setattr("duebook.plans.load.load_table", load_with_dropped_customer)
    with pytest.raises(RowCountMismatchError, match="customers"):
        load_sales_schema(warehouse, standing.load_inputs(spark, awkward_folder).tables)


def test_order_line_files_are_range_partitioned_by_order_id(
    spark, sample_folder, warehouse, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines_df = warehouse.publish(
        "order_lines", standing.load_inputs(spark, sample_folder).lines
    )
    file_stats_df = lines_df.groupBy("_metadata.file_name").agg(
        F.min("order_id"), F.max("order_id")
    )
    id_ranges = collect_sorted_rows(file_stats_df.drop("file_name"))
    assert len(id_ranges) > 4 and all(
        prev[1] <= curr[0] for prev, curr in pairwise(id_ranges)
    )
