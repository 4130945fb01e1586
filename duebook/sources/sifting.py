"""Bitmap prefiltering for joins, to avoid shuffling rows that cannot match.

The right side's join keys are encoded in a bitmap of at most 2**26 bits regardless of data volume,
so it is always safe to broadcast. Collisions can cause false positives, so an exact join must
follow. That join evaluates the right side again, so materialize it first if it is expensive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

_WORD_BITS, _WORDS = 6, 2**20


def prefilter_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``left`` whose integer ``key`` occurs in ``right``, including null keys.

    The result may contain false positives.
    """
    return _join_bitmap(left, right, key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left anti join on ``keys``, scanning ``left`` twice but shuffling only candidate matches."""
    first_key = keys[0]
    if not isinstance(left.schema[first_key].dataType, IntegralType):
        return left.join(right, list(keys), "left_anti")
    false_positives = prefilter_by_key(left, right, first_key).join(
        right, list(keys), "left_anti"
    )
    return false_positives.unionByName(
        _join_bitmap(left, right, first_key, "left_anti")
    )


def _join_bitmap(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    key_value = F.zeroifnull(F.col(key).cast("bigint"))
    word_index = F.shiftright(key_value, _WORD_BITS).bitwiseAND(_WORDS - 1)
    bit_offset = key_value.bitwiseAND(2**_WORD_BITS - 1).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    bitmap = right.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return left.join(F.broadcast(bitmap), is_set, how)
