"""Tests for SlicedWindow functions over groups that span multiple slices."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from duebook.operators.lineup import (
    SlicedWindow,
    lead_value,
    running_count,
    lag_value,
    running_total,
)
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def rows(spark, configure):
    """Skewed data with half the rows in one group; tiny slices make many groups cross a boundary."""
    configure(
        {
            "spark.sql.shuffle.partitions": 23,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    return spark.range(600).selectExpr(
        "if(id % 2 = 0, 0, id % 37) AS owner",
        "id % 5 AS day",
        "id",
        "id % 11 - 5 AS amount",
        "nullif(id % 3, 0) AS note",
    )


def compute_with_window(df, group_by):
    window = Window.partitionBy(*group_by).orderBy("day", "id")
    return df.select(
        "*",
        F.row_number().over(window),
        F.sum("amount").over(window),
        F.lag("note").over(window),
        F.lead("note").over(window),
    )


def compute_with_lineup(sliced_window):
    note = F.col("note")
    return sliced_window.measure(
        place=running_count(),
        total=running_total(F.col("amount")),
        before=lag_value(note),
        after=lead_value(note),
    ).rows


@pytest.mark.parametrize("group_by", [["owner"], []])
def test_sliced_window_matches_native_window(rows, group_by):
    actual_df = compute_with_lineup(SlicedWindow.of(rows, ["day", "id"], group_by))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        compute_with_window(rows, group_by)
    )


def test_row_numbers_stay_contiguous_when_filter_empties_slices(rows):
    predicate = F.col("day").isin(0, 4)
    actual_df = compute_with_lineup(
        SlicedWindow.of(rows, ["day", "id"], ["owner"]).where(predicate)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        compute_with_window(rows.where(predicate), ["owner"])
    )


def test_skewed_group_is_distributed_across_slices(rows):
    sliced_df = SlicedWindow.of(rows, ["day", "id"], ["owner"]).sliced
    assert max(size for _, size in sliced_df.groupBy("_slice").count().collect()) < 60
