"""Helpers for building small test tables as DataFrames or extract files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from duebook.sources.schemas import EXTRACT_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "decimal(19,4)": pa.decimal128(19, 4),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows, schema):
    """Build an Arrow table. Dates, timestamps and amounts may be strings or plain numbers."""
    columns = {}
    for index, (name, data_type) in enumerate(map(str.split, schema.split(", "))):
        string_values = [
            None if row[index] is None else str(row[index]) for row in rows
        ]
        columns[name] = pa.array(string_values, pa.string()).cast(
            _ARROW_TYPES[data_type]
        )
    return pa.table(columns)


def make_df(spark, rows, schema):
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of an extract."""
    schema = EXTRACT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_extract_file(folder, name, rows):
    """Append rows to an extract as a new Parquet file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"delivery-{len(list(table_dir.iterdir())):03}.parquet"
    # Write then rename so that a running stream never reads a partial file.
    temp_path = table_dir / "_draft"
    pq.write_table(make_arrow_table(rows, EXTRACT_SCHEMAS[name]), temp_path)
    temp_path.rename(path)


def write_extracts(folder, tables):
    """Write all extracts and return the folder path. Extracts not in ``tables`` are empty."""
    for name in EXTRACT_SCHEMAS:
        append_extract_file(folder, name, tables.get(name, []))
    return str(folder)


def run_sql(folder, sql):
    """Run a DuckDB query over the extracts in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()
