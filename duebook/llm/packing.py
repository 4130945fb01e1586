"""Pack documents into fixed-length token sequences using online, bounded-space bin packing.

Each task tokenizes its partition and keeps a fixed number of context windows open. Each piece goes
into the best-fit window, and the fullest window is emitted when none fits (Csirik and Johnson,
Algorithmica 2001). Only the windows still open at the end are shuffled and merged.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import (
    arrow_schema,
    limit_arrow_batch_size,
    slice_batches,
    to_batches,
)
from duebook.llm.columns import text_or_empty
from duebook.llm.tokens import ID_BYTES, ids_to_bytes, build_text_encoder
from duebook.sources.scratch import materialize

SEQUENCE_COLUMNS = (
    "sequence_id long, n_tokens long, token_ids binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)

# A sequence id encodes the task that produced it, a merge flag bit, and a counter.
_COUNTER_BITS = 32
_TASK_SHIFT = _COUNTER_BITS + 1

# Number of partitions whose leftover windows are merged by a single task.
_MERGED_PARTITIONS = 8

# Tokenize text in slices small enough for the working arrays to fit in the CPU cache.
_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, padding and splitting options for packing.

    A window that would be emitted with more than ``max_padding`` unused slots is first filled by
    splitting a piece. With ``max_padding=capacity``, only documents over ``capacity`` are split.
    """

    end_id: int
    pad_id: int = 0
    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "capacity and open_windows must be positive, max_padding not negative"
            )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        head = self.ids[: length * ID_BYTES]
        rest = self.ids[length * ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=rest
        )


@dataclass
class Window:
    """A buffer for a sequence that is being packed."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        head, rest = piece.cut(min(self.room, piece.length))
        self.pieces.append(head)
        self.room -= head.length
        return rest


class BestFitPacker:
    """A best-fit bin packer that keeps one task's open windows sorted fullest first."""

    def __init__(self, config: PackingConfig) -> None:
        self._packing = config
        self.windows: list[Window] = []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Pack a piece of any length and yield any windows closed as a result."""
        while piece.length >= self._packing.capacity:
            window = Window(self._packing.capacity)
            piece = window.fill(piece)
            yield window
        while piece.length:
            best_index = bisect_left(self.windows, piece.length, key=attrgetter("room"))
            if best_index == self._packing.open_windows:
                fullest = self.windows.pop(0)
                if fullest.room > self._packing.max_padding:
                    piece = fullest.fill(piece)
                yield fullest
                continue
            fits = best_index < len(self.windows)
            window = (
                self.windows.pop(best_index) if fits else Window(self._packing.capacity)
            )
            piece = window.fill(piece)
            if window.room:
                insort(self.windows, window, key=attrgetter("room"))
            else:
                yield window

    def close(self) -> Iterator[Window]:
        """Flush all open windows, filling gaps over ``max_padding`` from the emptiest window."""
        while self.windows:
            fullest = self.windows.pop(0)
            while self.windows and fullest.room > self._packing.max_padding:
                emptiest = self.windows[-1]
                piece = emptiest.pieces.pop()
                emptiest.room += piece.length
                if (rest := fullest.fill(piece)).length:
                    emptiest.fill(rest)
                if not emptiest.pieces:
                    self.windows.pop()
            yield fullest


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig
) -> DataFrame:
    """Tokenize each ``text``, append the EOS token, and pack into rows of ``SEQUENCE_COLUMNS``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and only needs to exist on the driver.
    ``token_ids`` holds little-endian unsigned 32-bit ids, padded to capacity unless their count,
    ``n_tokens``, is a power of two. ``pieces`` records each piece's ``doc_id``, token range and
    offset in the sequence. Sequence ids are unique but not consecutive; both they and the packing
    layout depend on how ``docs`` is partitioned.

    A null or empty text produces only the EOS token. Every row is packed, including duplicates
    and rows with a null id. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    staged_columns = f"{SEQUENCE_COLUMNS}, leftover boolean"
    staged_schema = arrow_schema(staged_columns)
    schema = arrow_schema(SEQUENCE_COLUMNS)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _TASK_SHIFT
        windows = _pack_online(
            _tokenize_batches(batches, tokenizer_bc.value, config.end_id), config
        )
        rows = (
            _build_sequence_row(sequence_id, window, config) | {"leftover": is_leftover}
            for sequence_id, (window, is_leftover) in enumerate(windows, first_id)
        )
        return to_batches(rows, staged_schema, 1 + 2**19 // config.capacity)

    def merge_leftovers(key: tuple, leftovers: pa.Table) -> pa.Table:
        first_id = key[0].as_py() << _TASK_SHIFT | 1 << _COUNTER_BITS
        windows = _repack(leftovers.sort_by("sequence_id").to_pylist(), config)
        rows = [
            _build_sequence_row(*id_and_window, config)
            for id_and_window in enumerate(windows, first_id)
        ]
        return pa.Table.from_pylist(rows, schema)

    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").cast("binary")
    )
    staged_df = materialize(
        texts_df.toDF("doc_id", "text").mapInArrow(pack_partition, staged_columns)
    )
    merged_df = (
        staged_df.where("leftover")
        .withColumn(
            "group",
            F.floor(F.shiftright("sequence_id", _TASK_SHIFT) / _MERGED_PARTITIONS),
        )
        .groupBy("group")
        .applyInArrow(merge_leftovers, SEQUENCE_COLUMNS)
    )
    return staged_df.where(~F.col("leftover")).drop("leftover").unionByName(merged_df)


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its own ``token_ids``."""
    start_byte = F.col("offset") * ID_BYTES + 1
    num_bytes = F.col("length") * ID_BYTES
    pieces_df = sequences_df.select("sequence_id", F.inline("pieces"), "token_ids")
    return pieces_df.withColumn(
        "token_ids", F.col("token_ids").substr(start_byte, num_bytes)
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[Piece]:
    encode = build_text_encoder(tokenizer_json)
    eos_bytes = ids_to_bytes([end_id])
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())
        ):
            yield Piece(
                doc_id, 0, len(ids) // ID_BYTES + 1, memoryview(ids + eos_bytes)
            )


def _pack_online(
    documents: Iterable[Piece], config: PackingConfig
) -> Iterator[tuple[Window, bool]]:
    """Pack ``documents``, yielding each window and whether it was still open at the end."""
    packer = BestFitPacker(config)
    for document in documents:
        yield from ((window, False) for window in packer.place(document))
    yield from ((window, True) for window in packer.windows)


def _repack(sequences: Iterable[dict], config: PackingConfig) -> Iterator[Window]:
    """Repack the pieces of ``sequences``, longest first (best-fit decreasing)."""
    pieces = []
    for sequence in sequences:
        for piece in sequence["pieces"]:
            start_byte = piece["offset"] * ID_BYTES
            num_bytes = piece["length"] * ID_BYTES
            ids = memoryview(sequence["token_ids"])[start_byte : start_byte + num_bytes]
            pieces.append(
                Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], ids)
            )
    packer = BestFitPacker(config)
    for piece in sorted(pieces, key=attrgetter("length"), reverse=True):
        yield from packer.place(piece)
    yield from packer.close()


def _build_sequence_row(
    sequence_id: int, window: Window, config: PackingConfig
) -> dict:
    pieces, n_tokens = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, n_tokens)
        )
        n_tokens += piece.length
    padding = (
        b""
        if n_tokens.bit_count() == 1
        else ids_to_bytes([config.pad_id]) * window.room
    )
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "token_ids": b"".join([*(piece.ids for piece in window.pieces), padding]),
        "pieces": pieces,
    }
