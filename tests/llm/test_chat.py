"""Tests for conversation formatting and parsing. All turns are synthetic."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from skytally.llm.chat import format_conversations, parse_turns, extract_loss_text
from skytally.llm.queries import formatting_audit
from tests.helpers import collect_by_key, get_executed_plan, collect_rows
from tests.llm.corpora import with_clashing_columns

ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<|im_sep|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "$1",
    "%+",
    " ",
    "😀",
    "user",
]


def make_turns(spark, turns):
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, turn)) for turn in turns], schema)
    )


def test_sorts_merges_and_masks_turns_without_python_udfs(spark):
    turns = [
        (1, 3, "assistant", "c😀"),
        (1, 1, "user", "a"),
        (1, 2, "user", "<|b"),
        (1, 4, "assistant", "d"),
    ]
    formatted_df = format_conversations(
        with_clashing_columns(make_turns(spark, turns), "part", "turns", "spoken")
    )
    text = "<|im_start|>user\na<|im_sep|><\\|b<|im_end|>\n<|im_start|>assistant\nc😀<|im_sep|>d<|im_end|>\n"
    spans = [
        {"start": text.index("c😀"), "length": 2},
        {"start": text.index(">d") + 1, "length": 1},
    ]
    assert (
        "Python" not in get_executed_plan(formatted_df)
        and get_executed_plan(formatted_df).count("Exchange") == 1
    )
    assert collect_rows(formatted_df) == [(1, 0, text, spans)]


def test_message_spans_multiple_parts(spark):
    roles = {
        0: "user",
        1023: "assistant",
        1024: "assistant",
        5000: "assistant",
        9000: "user",
        None: "user",
    }
    turns_df = make_turns(
        spark,
        [
            (conv_id, turn, role, str(turn))
            for conv_id in (1, None)
            for turn, role in roles.items()
        ],
    )
    text = (
        "<|im_start|>user\n0<|im_end|>\n"
        "<|im_start|>assistant\n1023<|im_sep|>1024<|im_sep|>5000<|im_end|>\n"
        "<|im_start|>user\n9000<|im_sep|>None<|im_end|>\n"
    )
    parts = (
        format_conversations(turns_df)
        .orderBy("conv_id", F.asc_nulls_last("part"))
        .collect()
    )
    assert len(parts) == 10 and "".join(part["text"] for part in parts) == text * 2
    audit = collect_by_key(
        formatting_audit(turns_df),
        "conv_id",
        "n_turns",
        "formatted_chars",
        "loss_sha256",
    )
    assert audit == dict.fromkeys(
        (1, None), (6, len(text), hashlib.sha256(b"102310245000").hexdigest())
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6)))

    def random_turn():
        return rng.choice(["user", "assistant", random_text()]), random_text()

    conversations = {
        conv_id: [random_turn() for _ in range(8)] for conv_id in range(200)
    }
    turns_df = make_turns(
        spark,
        [
            (conv_id, i, *turn)
            for conv_id in conversations
            for i, turn in enumerate(conversations[conv_id])
        ],
    )
    parsed_df = format_conversations(turns_df).select(
        "conv_id",
        parse_turns(F.col("text")),
        extract_loss_text(F.col("text"), F.col("loss_spans")),
    )
    for conv_id, parsed_turns, loss_text in collect_rows(parsed_df):
        assert [(turn["role"], turn["text"]) for turn in parsed_turns] == conversations[
            conv_id
        ]
        assert loss_text == "".join(
            text for role, text in conversations[conv_id] if role == "assistant"
        )


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    edge_cases = [
        *[(0, "assistant", "b")] * 2,
        (0, "user", "a" * 300_000),
        (1, None, None),
        (None, "user", "z"),
    ]
    long_conv = [(i, ["user", "assistant"][i % 2], str(i)) for i in range(5000)]
    turns_df = make_turns(
        spark,
        [(None, *turn) for turn in reversed(edge_cases)]
        + [(2, *turn) for turn in long_conv],
    )
    assert format_conversations(turns_df).filter("conv_id = 2").count() == 5

    def expected_audit(turns):
        lines = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        return (
            len(turns),
            len(loss_text),
            *(hashlib.sha256(text.encode()).hexdigest() for text in (lines, loss_text)),
        )

    audit = collect_by_key(
        formatting_audit(turns_df),
        "conv_id",
        "n_turns",
        "loss_chars",
        "turns_sha256",
        "loss_sha256",
    )
    assert audit == {None: expected_audit(edge_cases), 2: expected_audit(long_conv)}
    assert collect_rows(formatting_audit(turns_df.limit(0))) == []
