"""Exact top-k inner product search, using branch and bound over a columnar layout.

Query and corpus vectors are hash-partitioned into blocks, and each task searches one pair of
blocks, so neither side is broadcast or has to fit in memory. A task stores vectors by dimension and
accumulates scores a few dimensions at a time. The product of the remaining norms is an upper bound
on what the remaining dimensions can add, and candidates that can no longer reach the top k are
pruned (de Vries et al., SIGMOD 2002).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RESULT_COLUMNS = "query_id long, vec_id long, score long"
_BLOCK_DIMENSIONS = 16

# Chunk sizes for scoring. Row chunks start small to establish pruning thresholds early.
_QUERY_CHUNK = 128
_FIRST_ROW_CHUNK = 64
_ROW_CHUNK = 1024

# Below this fraction of remaining candidates, gathering them is cheaper than a full matrix product.
_COMPACTION_THRESHOLD = 1 / 16

_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null or non-finite values become null."""

    def quantize_component(value: Column) -> Column:
        as_double = value.cast("double")
        return F.when(F.abs(as_double) < float("inf"), F.floor(as_double * scale))

    return F.transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_queries: int = 8192,
    block_rows: int = 16384,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The score is
    the exact inner product, and ties are broken by the smaller id. ``skip_own_id`` excludes the row
    with the query's own id. The block sizes limit the work per task and do not affect the result.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded, and scores are clamped to the 64-bit range. A
    query with fewer than ``k`` candidates returns all of them.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_query_blocks = queries.count() // block_queries + 1
    n_corpus_blocks = corpus.count() // block_rows + 1

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        hits = [
            np.empty((3, 0), np.int64),
            *_search_tile(query_block, corpus_block, k, skip_own_id),
        ]
        return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])

    query_groups = _replicate_to_tiles(
        queries, n_query_blocks, n_corpus_blocks
    ).groupBy("own_block", "other_block")
    corpus_groups = _replicate_to_tiles(
        corpus, n_corpus_blocks, n_query_blocks
    ).groupBy("other_block", "own_block")
    hits = query_groups.cogroup(corpus_groups).applyInArrow(search, _RESULT_COLUMNS)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _replicate_to_tiles(
    vectors: DataFrame, n_own_blocks: int, n_other_blocks: int
) -> DataFrame:
    """Hash valid, deduplicated vectors into blocks and replicate them per other-side block."""
    return (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .where(
            F.col("vec_id").isNotNull()
            & F.forall("vector", lambda value: value.isNotNull())
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn(
            "own_block", F.pmod(F.xxhash64("vec_id"), F.lit(n_own_blocks)).cast("int")
        )
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
    )


class _ColumnarVectors(NamedTuple):
    """Vectors in columnar layout, sorted by ascending id along the last axis of each array."""

    ids: np.ndarray
    blocks: np.ndarray
    """Vector components, indexed by dimension block and then by dimension within the block."""
    remaining: np.ndarray
    """For each block, the norm of all subsequent dimensions, rounded up."""

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: pa.ListArray, padded_dim: int, dtype: type
    ) -> _ColumnarVectors:
        matrix = np.zeros((len(ids), padded_dim), dtype)
        value_mask = np.arange(padded_dim) < vectors.value_lengths().to_numpy()[:, None]
        matrix[value_mask] = vectors.flatten().to_numpy()
        blocks = np.ascontiguousarray(matrix.T).reshape(-1, _BLOCK_DIMENSIONS, len(ids))
        squared_norms = np.square(blocks.astype(float)).sum(axis=1)
        suffix_sums = np.zeros_like(squared_norms)
        suffix_sums[:-1] = np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
        return cls(ids, blocks, np.sqrt(suffix_sums) * (1 + 1e-9))

    def chunk(self, start: int, size: int) -> _ColumnarVectors:
        return _ColumnarVectors(*(values[..., start : start + size] for values in self))


def _search_tile(
    queries: pa.Table, corpus: pa.Table, k: int, skip_own_id: bool
) -> Iterator[np.ndarray]:
    if not queries.num_rows or not corpus.num_rows:
        return
    tables = [table.sort_by("vec_id") for table in (queries, corpus)]
    vector_cols = [table["vector"].combine_chunks() for table in tables]
    max_dim = max(
        int(col.value_lengths().to_numpy().max(initial=1)) for col in vector_cols
    )
    padded_dim = max_dim + -max_dim % _BLOCK_DIMENSIONS
    max_abs = [
        np.abs(col.flatten().to_numpy().astype(float)).max(initial=0)
        for col in vector_cols
    ]
    # Doubles sum integers exactly up to 2 ** 53. Fall back to Python integers for larger scores.
    dtype = float if padded_dim * max_abs[0] * max_abs[1] < 2**51 else object
    query_vectors, corpus_vectors = (
        _ColumnarVectors.of(table["vec_id"].to_numpy(), col, padded_dim, dtype)
        for table, col in zip(tables, vector_cols)
    )
    for start in range(0, len(query_vectors.ids), _QUERY_CHUNK):
        yield _find_top_k(
            query_vectors.chunk(start, _QUERY_CHUNK), corpus_vectors, k, skip_own_id
        )


def _find_top_k(
    queries: _ColumnarVectors, corpus: _ColumnarVectors, k: int, skip_own_id: bool
) -> np.ndarray:
    """Return the query ids, corpus ids and scores of each query's top ``k`` matches.

    The corpus is scanned in id order, so a later row needs a strictly higher score to replace one.
    """
    thresholds = np.full(len(queries.ids), -np.inf, queries.blocks.dtype)
    top_k = [np.empty(0, dtype) for dtype in (np.intp, np.int64, thresholds.dtype)]
    start, chunk_size = 0, _FIRST_ROW_CHUNK
    while start < len(corpus.ids):
        chunk = corpus.chunk(start, chunk_size)
        start = start + chunk_size
        chunk_size = min(2 * chunk_size, _ROW_CHUNK)
        query_idx, row_idx, scores = _find_pairs_above_threshold(
            queries, chunk, thresholds
        )
        is_eligible = (queries.ids[query_idx] != chunk.ids[row_idx]) | (not skip_own_id)
        candidates = (
            query_idx[is_eligible],
            chunk.ids[row_idx[is_eligible]],
            scores[is_eligible],
        )
        query_idx, ids, scores = map(np.concatenate, zip(top_k, candidates))
        order = np.lexsort((ids, -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = [values[order[rank < k]] for values in (query_idx, ids, scores)]
        kth_idx = order[rank == k - 1]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
    query_idx, ids, scores = top_k
    return np.stack(
        [
            queries.ids[query_idx],
            ids,
            scores.clip(_LONG.min, _LONG.max).astype(np.int64),
        ]
    )


def _find_pairs_above_threshold(
    queries: _ColumnarVectors, corpus: _ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and score of each pair exceeding its query's threshold."""
    block_iter = zip(queries.blocks, corpus.blocks, queries.remaining, corpus.remaining)
    scores = np.zeros((len(queries.ids), len(corpus.ids)), thresholds.dtype)
    for query_block, corpus_block, query_tail_norms, corpus_tail_norms in block_iter:
        scores += query_block.T @ corpus_block
        is_candidate = (
            np.outer(query_tail_norms, corpus_tail_norms) > thresholds[:, None] - scores
        )
        if np.count_nonzero(is_candidate) < _COMPACTION_THRESHOLD * is_candidate.size:
            break
    query_idx, row_idx = np.nonzero(is_candidate)
    scores = scores[query_idx, row_idx]
    for query_block, corpus_block, query_tail_norms, corpus_tail_norms in block_iter:
        scores += (query_block[:, query_idx] * corpus_block[:, row_idx]).sum(axis=0)
        is_candidate = (
            query_tail_norms[query_idx] * corpus_tail_norms[row_idx]
            > thresholds[query_idx] - scores
        )
        query_idx = query_idx[is_candidate]
        row_idx = row_idx[is_candidate]
        scores = scores[is_candidate]
    return query_idx, row_idx, scores
