"""Key and column constraint checks. Parquet enforces neither, so each check reports violations.

``tables`` maps table names to their raw DataFrames, duplicates included.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.text import utf16_length
from duebook.operators.joins import join_skewed, with_match_flag
from duebook.sources.schemas import (
    FOREIGN_KEYS,
    MAX_LENGTHS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
)
from duebook.sources.scratch import materialize
from duebook.sources.sifting import prefilter_by_key

Tables = Mapping[str, DataFrame]


class ColumnRule(NamedTuple):
    """A rule on one column, and the condition under which a row violates it."""

    column: str
    name: str
    is_broken: Column


def column_rules(table_name: str) -> list[ColumnRule]:
    """Return the not-null and max-length rules declared for a table. Empty strings pass both."""
    not_null_rules = [
        ColumnRule(column, "not_null", F.col(column).isNull())
        for column in REQUIRED_COLUMNS.get(table_name, ())
    ]
    max_length_rules = [
        ColumnRule(column, "max_length", utf16_length(column) > limit)
        for column, limit in MAX_LENGTHS.get(table_name, {}).items()
    ]
    return not_null_rules + max_length_rules


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def check_columns(tables: Tables) -> DataFrame:
    """Count the checked and violating rows for every column rule, in one scan per table."""
    return union_all(
        _check_table_columns(name, tables[name]) for name in REQUIRED_COLUMNS
    )


def with_rule_violation(table_name: str, df: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule of ``table_name`` that the row violates, or null."""
    if table_name == "holidays":
        min_ids = df.groupBy("holiday_date").agg(
            F.min("holiday_id").alias("holiday_id")
        )
        flagged = with_match_flag(df, min_ids, "holiday_id", "_first")
        reason = F.when(~F.col("_first"), "holiday_date:unique")
        return flagged.withColumn("reason", reason).drop("_first")
    reasons = (
        F.when(rule.is_broken, f"{rule.column}:{rule.name}")
        for rule in column_rules(table_name)
    )
    return df.withColumn("reason", F.coalesce(*reasons))


def find_duplicates(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the values of ``columns`` that occur more than once, treating nulls as equal.

    Each row includes its ``row_count`` and the aggregates in ``extra_aggs``.
    """
    counts = df.groupBy(*columns).agg(F.count("*").alias("row_count"), *extra_aggs)
    return counts.where(F.col("row_count") > 1)


def check_unique_holidays(holidays: DataFrame) -> DataFrame:
    """Return the duplicate holiday dates, with the lowest id of each."""
    return find_duplicates(
        holidays, ["holiday_date"], F.min("holiday_id").alias("first_holiday_id")
    )


def check_primary_keys(tables: Tables) -> DataFrame:
    """Return null or duplicate primary keys. ``distinct_rows`` is 1 for exact duplicates."""
    return union_all(_find_duplicate_keys(name, tables[name]) for name in PRIMARY_KEYS)


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Return each distinct reference to a missing parent row. Null foreign keys are ignored."""
    return union_all(
        _find_orphan_rows(*foreign_key, tables) for foreign_key in FOREIGN_KEYS
    )


def validate_constraints(tables: Tables) -> DataFrame:
    """Return a pass/fail result and a violating row count for each primary and foreign key."""
    results = []
    for table_name, key in PRIMARY_KEYS.items():
        key_counts = tables[table_name].groupBy(key).count()
        is_violation = F.col(key).isNull() | (F.col("count") > 1)
        results.append(
            _summarize_constraint(
                key_counts, is_violation, table_name, key, "primary_key"
            )
        )
    for table_name, column, parent in FOREIGN_KEYS:
        # Pre-aggregate both sides to one row per key, so a hot key cannot skew the join.
        parents = (
            tables[parent]
            .groupBy(column)
            .count()
            .withColumnRenamed("count", "parent_rows")
        )
        key_counts = (
            tables[table_name].groupBy(column).count().join(parents, column, "left")
        )
        is_violation = F.col(column).isNotNull() & F.col("parent_rows").isNull()
        results.append(
            _summarize_constraint(
                key_counts, is_violation, table_name, column, "foreign_key"
            )
        )
    return union_all(results).withColumn("passed", F.col("violating_rows") == 0)


def _check_table_columns(table_name: str, df: DataFrame) -> DataFrame:
    results = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.count_if(rule.is_broken).alias("violating_rows"),
        )
        for rule in column_rules(table_name)
    ]
    return df.agg(F.array(*results).alias("findings")).select(F.inline("findings"))


def _find_duplicate_keys(table_name: str, df: DataFrame) -> DataFrame:
    """Find null or duplicate keys, counting keys first to limit full-row comparisons."""
    key = PRIMARY_KEYS[table_name]
    invalid_keys = (
        df.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull())
    )
    return (
        prefilter_by_key(df, invalid_keys, key)
        .groupBy(*df.columns)
        .count()
        .groupBy(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where((F.col("row_count") > 1) | F.col("key_value").isNull())
    )


def _find_orphan_rows(
    table_name: str, column: str, parent: str, tables: Tables
) -> DataFrame:
    """Find rows with no parent. Each key is looked up once, and only orphan rows are shuffled."""
    child_rows = tables[table_name].select(
        F.col(PRIMARY_KEYS[table_name]).alias("row_id"), column
    )
    child_rows = child_rows.where(F.col(column).isNotNull())
    parent_keys = (
        tables[parent].select(column).distinct().withColumn("_listed", F.lit(True))
    )
    child_keys = child_rows.select(column).distinct().join(parent_keys, column, "left")
    missing = materialize(child_keys.where(F.col("_listed").isNull()).select(column))
    return join_skewed(
        prefilter_by_key(child_rows, missing, column).distinct(), missing, column
    ).select(
        F.lit(table_name).alias("table_name"),
        "row_id",
        F.lit(column).alias("column_name"),
        F.col(column).alias("missing_id"),
    )


def _summarize_constraint(
    key_counts: DataFrame, is_violation: Column, table_name: str, column: str, kind: str
) -> DataFrame:
    return key_counts.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(kind).alias("kind"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum(F.when(is_violation, F.col("count"))), F.lit(0)).alias(
            "violating_rows"
        ),
    )
