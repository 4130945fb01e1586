"""Readers for the raw extracts of the sales database and its three feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.sources.schemas import EXTRACT_SCHEMAS, SALES_TABLES, TIMESTAMP_COLUMNS

# Text formats keep microseconds, and fail on a malformed record rather than parse it as nulls.
_TEXT_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# CSV encodes null as \N, because an empty order date and a null one mean different things.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TEXT_OPTIONS,
    "csv": {
        **_TEXT_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class Extracts:
    """Reader for a folder that stores each table as a file or subfolder named ``<name>.<format>``.

    For streaming reads, ``batch_bytes`` is the approximate input size limit per micro-batch.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    batch_bytes: int = 64 * 2**30

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema, without deduplicating."""
        return self._load(name, EXTRACT_SCHEMAS[name])

    def read_as_given(self, name: str) -> DataFrame:
        """Read a raw table, omitting any ``TIMESTAMP_COLUMNS`` that are absent from all its files.

        In contrast, ``read`` fills those columns with nulls.
        """
        schema = StructType.fromDDL(EXTRACT_SCHEMAS[name])
        missing_cols = set(TIMESTAMP_COLUMNS).intersection(schema.names)
        if missing_cols:
            missing_cols -= set(self._load(name, None, mergeSchema="true").columns)
        return self._load(
            name,
            StructType([field for field in schema if field.name not in missing_cols]),
        )

    def sales_tables(self) -> dict[str, DataFrame]:
        """Return the six raw tables of the sales schema, keyed by name."""
        return {name: self.read(name) for name in SALES_TABLES}

    def stream(self, name: str) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        # The file source requires a folder or a glob pattern. A glob also matches a single file.
        return self.spark.readStream.load(
            f"{self.folder}/{{{name}.{self.file_format}}}",
            format=self.file_format,
            schema=EXTRACT_SCHEMAS[name],
            maxBytesPerTrigger=self.batch_bytes,
            **FORMAT_OPTIONS[self.file_format],
        )

    def _load(
        self, name: str, schema: StructType | str | None, **options: str
    ) -> DataFrame:
        path = f"{self.folder}/{name}.{self.file_format}"
        options |= FORMAT_OPTIONS[self.file_format]
        return self.spark.read.load(path, self.file_format, schema, **options)
