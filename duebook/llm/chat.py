"""Format conversations as training text with a loss mask, using vectorized operations.

Spark escapes and sorts the turns. Each task then computes offsets from the cumulative segment
lengths and scatters markers, roles and texts into one preallocated Arrow buffer. Turns are never
converted to Python strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.batches import (
    arrow_schema,
    limit_arrow_batch_size,
    concat_ranges,
    slice_batches,
    to_batches,
)
from duebook.llm.columns import text_or_empty

FORMATTED_COLUMNS = (
    "conv_id long, block long, part long, is_whole boolean, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
DIGEST_COLUMNS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)

# Scatter indices take eight bytes for each byte of text, so texts are assembled in small slices.
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``begin``, role, ``separator``, text and ``end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any marker. Escaping is reversible and ensures markers appear only as delimiters.
    """

    begin: str = "<turn>"
    separator: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        if any(len(marker) < 2 or "\\" in marker for marker in markers):
            raise ValueError("a marker needs two or more characters, and no backslash")
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "the first character of a marker may not recur inside any marker"
            )
        if any(marker.startswith(other) for marker, other in permutations(markers, 2)):
            raise ValueError("no marker may begin with another")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and template markers in ``text``."""
        marker_patterns = (
            rf"\Q{marker[0]}\E(?=\Q{marker[1:]}\E)" for marker in astuple(self)
        )
        return F.regexp_replace(text, "|".join([r"\\", *marker_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""
        turn_pattern = F.lit(
            rf"(?s)\Q{self.begin}\E(.*?)\Q{self.separator}\E(.*?)\Q{self.end}\E"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    block_turns: int = 256,
    part_bytes: int = 2**20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    A typical conversation produces one row of ``FORMATTED_COLUMNS`` with ``is_whole`` set.
    ``loss_spans`` are the end-exclusive code point ranges covering the texts of ``loss_roles``.
    Long conversations are split at turn boundaries: a new ``block`` starts every ``block_turns``
    turn numbers and may be processed by a different task. Within a block, a new ``part`` starts
    roughly every ``part_bytes`` bytes.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, in a null block.
    Rows with duplicate turn numbers are all kept, ordered by role and text. Rows with a null
    ``conv_id`` form one conversation.
    """
    limit_arrow_batch_size(turns.sparkSession)
    normalized = turns.select(
        F.col("conv_id").cast("long"),
        F.expr(f"turn div {block_turns:d}").alias("block"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    prepared = _split_into_parts(
        normalized, len("".join(astuple(template))), part_bytes
    ).withColumns(
        {
            "in_loss": F.col("role").isin(*loss_roles),
            "role": template.escape(F.col("role")),
            "text": template.escape(F.col("text")),
        }
    )
    schema = arrow_schema(FORMATTED_COLUMNS)

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_parts(
            slice_batches(batches, "text", _SLICE_BYTES)
        ):
            yield pa.record_batch(_format_parts(batch, template), schema=schema)

    return prepared.mapInArrow(format_partition, FORMATTED_COLUMNS)


def _split_into_parts(
    turns: DataFrame, marker_bytes: int, part_bytes: int
) -> DataFrame:
    """Add ``part``, ``opens_part`` and ``is_whole`` columns and sort turns within each block."""
    # A sentinel row with null text flags block 0 when other blocks exist, avoiding a join.
    split_conv_ids = (
        turns.where(~F.col("block").eqNullSafe(0)).select("conv_id").distinct()
    )
    sentinels = split_conv_ids.withColumn("block", F.lit(0))
    is_sentinel = F.col("text").isNull()
    sort_keys = [F.asc_nulls_last("turn"), "role", "text"]
    block_window = Window.partitionBy("conv_id", "block")
    preceding_window = block_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    turn_bytes = F.octet_length("role") + F.octet_length("text") + marker_bytes
    is_split = F.bool_or(is_sentinel | (F.col("part") > 0)).over(block_window)
    return (
        turns.unionByName(sentinels, allowMissingColumns=True)
        .withColumn(
            "part",
            F.floor(
                F.zeroifnull(F.sum(turn_bytes).over(preceding_window)) / part_bytes
            ),
        )
        .withColumn(
            "opens_part",
            F.lag("part", 1, -1).over(block_window.orderBy(*sort_keys))
            != F.col("part"),
        )
        .withColumn("is_whole", F.col("block").eqNullSafe(0) & ~is_split)
        .where(~is_sentinel)
        .sortWithinPartitions(
            "conv_id", "block", *sort_keys, "part", F.desc("opens_part")
        )
    )


def _align_batches_to_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch turns so that every batch ends on a part boundary."""
    pending = []
    for batch in batches:
        part_starts = np.flatnonzero(batch["opens_part"])
        if len(part_starts) and (pending or part_starts[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, part_starts[-1])])
            pending, batch = [], batch.slice(part_starts[-1])
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _format_parts(turns: pa.RecordBatch, template: ChatTemplate) -> list[pa.Array]:
    begin, separator, end = (
        pa.repeat(marker, len(turns)) for marker in astuple(template)
    )
    role, text = (turns[name].cast(pa.string()) for name in ("role", "text"))
    segments = [begin, role, separator, text, end]
    text_index = 3
    part_bounds = np.append(np.flatnonzero(turns["opens_part"]), len(turns))

    byte_starts, byte_lengths = _compute_segment_offsets(
        [pc.binary_length(segment) for segment in segments]
    )
    buffer = pa.allocate_buffer(int(byte_lengths.sum()))
    buffer_view = np.frombuffer(buffer, np.uint8)
    for index, segment in enumerate(segments):
        buffer_view[concat_ranges(byte_starts[:, index], byte_lengths[:, index])] = (
            _get_string_bytes(segment)
        )
    offsets = pa.array(
        np.append(byte_starts[:, 0], buffer.size)[part_bounds], pa.int32()
    )
    formatted = pa.StringArray.from_buffers(
        len(part_bounds) - 1, offsets.buffers()[1], buffer
    )

    char_starts, char_lengths = _compute_segment_offsets(
        [pc.utf8_length(segment) for segment in segments]
    )
    part_starts = np.repeat(char_starts[part_bounds[:-1], 0], np.diff(part_bounds))
    loss_indices = np.flatnonzero(turns["in_loss"])
    span_starts = char_starts[loss_indices, text_index] - part_starts[loss_indices]
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + char_lengths[loss_indices, text_index]],
        ["start", "end"],
    )
    loss_spans = pa.ListArray.from_arrays(
        np.searchsorted(loss_indices, part_bounds), spans
    )

    keys = turns.select(["conv_id", "block", "part", "is_whole"]).take(part_bounds[:-1])
    return [*keys.columns, formatted, loss_spans]


def _compute_segment_offsets(
    segment_lengths: Sequence[pa.Array],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of contiguous segments, with one row per turn."""
    lengths = np.column_stack(segment_lengths).astype(np.int64)
    return np.cumsum(lengths).reshape(lengths.shape) - lengths, lengths


def _get_string_bytes(strings: pa.StringArray) -> np.ndarray:
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash formatted conversations into ``DIGEST_COLUMNS`` to compare with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the unescaped text in the loss spans. Unsplit conversations are hashed before the
    shuffle. SHA-256 is sequential, so the parts of a split conversation are parsed in parallel and
    then streamed through a single task, which holds only one batch in memory at a time.
    """
    text = F.col("text")
    turns = F.col("turns")
    newline = F.lit("\n")
    loss_texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(
            text.substr(span.start + 1, span.end - span.start)
        ),
    )
    lines = F.transform(
        turns, lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    hash_inputs = {"turns_sha256": F.concat_ws("", lines), "loss_sha256": F.col("loss")}
    parsed = formatted.withColumns(
        {"turns": template.parse(text), "loss": F.concat_ws("", loss_texts)}
    )
    parts = parsed.select(
        "conv_id",
        "block",
        "part",
        "is_whole",
        F.size(turns).alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length(text).alias("formatted_chars"),
        *(
            F.when(F.col("is_whole"), F.sha2(content, 256))
            .otherwise(content)
            .alias(name)
            for name, content in hash_inputs.items()
        ),
    )
    schema = arrow_schema(DIGEST_COLUMNS)

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "turns_sha256", _SLICE_BYTES)
        rows = (row for batch in slices for row in batch.to_pylist())
        digests = (
            _digest_parts(group) for _, group in groupby(rows, itemgetter("conv_id"))
        )
        return to_batches(digests, schema, 10_000)

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("block"), "part")
        .mapInArrow(digest_partition, DIGEST_COLUMNS)
    )


def _digest_parts(parts: Iterable[dict]) -> dict:
    """Combine the parts of one conversation into a single digest row.

    Unless ``is_whole`` is set, a part's digest columns still contain the text to be hashed.
    """
    hashers = {name: hashlib.sha256() for name in ("turns_sha256", "loss_sha256")}
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        if part["is_whole"]:
            return part
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
        for name in counts:
            counts[name] += part[name]
    return (
        part | counts | {name: hasher.hexdigest() for name, hasher in hashers.items()}
    )
