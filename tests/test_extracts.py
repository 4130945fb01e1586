"""Tests for reading extracts in each supported file format."""

import pytest

from duebook.sources.extracts import FORMAT_OPTIONS, Extracts
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize("name", ["products", "order_entries"])
@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_edge_case_rows_round_trip(spark, awkward_folder, tmp_path, file_format, name):
    df = Extracts(spark, awkward_folder).read(name)
    writer = df.write.format(file_format).options(**FORMAT_OPTIONS[file_format])
    writer.save(str(tmp_path / f"{name}.{file_format}"))
    assert collect_sorted_rows(
        Extracts(spark, str(tmp_path), file_format).read(name)
    ) == collect_sorted_rows(df)


def test_read_fails_on_malformed_record(spark, tmp_path):
    # The invalid date is synthetic test data.
    (tmp_path / "holidays.csv").write_text("holiday_id,holiday_date\n1,someday\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        Extracts(spark, str(tmp_path), "csv").read("holidays").collect()


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_missing_timestamp_column_is_omitted_instead_of_null_filled(
    spark, tmp_path, file_format
):
    df = spark.range(1).selectExpr("id AS product_id", "'bolt' AS product_name")
    writer = df.write.format(file_format).options(**FORMAT_OPTIONS[file_format])
    writer.save(str(tmp_path / f"products.{file_format}"))
    result_df = Extracts(spark, str(tmp_path), file_format).read_as_given("products")
    assert collect_sorted_rows(result_df) == [(0, "bolt")]
