"""Tests that formatted conversations round-trip losslessly. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from duebook.llm.chat import ChatTemplate, digest_conversations, format_conversations
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_records, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        digests[conv_id] = (len(rows), hashes[0], len(loss_text), hashes[1])
    return digests


def collect_digests(formatted_df, template=ChatTemplate()):
    return {
        row[0]: row[1:5]
        for row in digest_conversations(formatted_df, template).collect()
    }


def test_formats_expected_text_and_loss_mask(spark):
    turns = [
        (5, 1, "assistant", "é😀 </turn>\\"),
        (5, 0, "user", "hi"),
        (5, 2, "assistant", None),
    ]
    [row] = collect_records(format_conversations(table(spark, turns, TURNS_SCHEMA)))
    assert row["text"] == (
        "<turn>user<text>hi</turn>"
        r"<turn>assistant<text>é😀 <\/turn>\\</turn>"
        "<turn>assistant<text></turn>"
    )
    loss_texts = [
        row["text"][span["start"] : span["end"]] for span in row["loss_spans"]
    ]
    assert loss_texts == [r"é😀 <\/turn>\\", ""] and row["is_whole"]


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("«(", "$1", "«.\n")])
def test_adversarial_turns_round_trip_across_batches_and_parts(
    spark, configure, template
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(3)
    fragments = [
        "\\",
        "<",
        "/",
        "turn>",
        "\n",
        "😀",
        "a",
        template.begin,
        template.separator,
        template.end,
    ]
    roles = ["user", "assistant", "assistant", None, "a\nb", template.separator]
    turns = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(-3, 9)]),
            rng.choice(roles),
            rng.choice([*EDGE_CASE_TEXTS, *["".join(rng.choices(fragments, k=8))] * 9]),
        )
        for _ in range(500)
    ]
    turns += turns[:80]
    formatted_df = format_conversations(
        table(spark, turns, TURNS_SCHEMA), template, block_turns=5, part_bytes=150
    )
    assert collect_digests(formatted_df, template) == reference_digests(turns)


def test_large_conversation_is_split_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = [(1, turn, "assistant", f"line {turn}") for turn in range(5000)]
    turns += [(2, 0, "assistant", "long é " * 500_000), (2, 1, "user", "thanks")]
    formatted_df = format_conversations(table(spark, turns, TURNS_SCHEMA))
    partition_ids = (
        formatted_df.where("conv_id = 1").select(F.spark_partition_id()).collect()
    )
    assert len(partition_ids) == 20 and len(set(partition_ids)) > 4
    assert collect_digests(formatted_df) == reference_digests(turns)


def test_handles_column_name_collisions_and_empty_input(spark):
    colliding_df = table(
        spark,
        [(1, 0, None, None, "x", "y")],
        f"{TURNS_SCHEMA}, part string, block string",
    )
    assert collect_digests(format_conversations(colliding_df)) == reference_digests(
        [(1, 0, "", "")]
    )
    assert collect_digests(format_conversations(table(spark, [], TURNS_SCHEMA))) == {}


@pytest.mark.parametrize(
    "markers",
    [("<", "[a", "[b"), ("<a", "<b\\", "<c"), ("##", "<a", "<b"), ("<a", "<ab", "<c")],
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
