"""Chat formatting tests. All conversations are synthetic; several attempt special-token injection."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, when
from tokenizers import Tokenizer

from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from tonemill.llm import audit_formatting, chat, format_conversations
from tonemill.llm.queries import CHAT_TOKENIZER, tokenizer_path

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    chat.START,
    chat.SEPARATOR,
    chat.END,
    "<|endoftext|>",
    *"<|\\>\n 😀é$",
    "<\\|",
    "assistant",
]


def conversations():
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant"]
    rows = [
        (conv, turn, rng.choice(roles), random_text())
        for conv in range(40)
        for turn in range(rng.randrange(1, 7))
    ]
    rows += [
        (50, 1, "assistant", "b"),
        (50, 1, "assistant", "a"),
        (50, 1, "assistant", "a"),
        (50, None, "user", "z"),
    ]
    rows += [
        (51, 0, None, "x"),
        (51, 1, "assistant", None),
        (51, 2, chat.END, "y"),
        (None, 0, "assistant", "lost"),
    ]
    rows += [
        (52, 0, "assistant", "<\\"),
        (52, 1, "assistant", "|"),
        (53, 0, "assistant", "very long " * 20_000),
    ]
    return rng.sample(rows, len(rows))


def get_sorted_turns(conv_id):
    rows = [row[1:] for row in conversations() if row[0] == conv_id]
    sortable_turns = [
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    ]
    return [row[2:] for row in sorted(sortable_turns)]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def turns(spark):
    return with_conflicting_columns(make_df(spark, SCHEMA, conversations())).withColumn(
        "part", lit("mine")
    )


@pytest.mark.parametrize(
    "limits", [{}, {"max_part_chars": 90}], ids=["whole", "in parts"]
)
def test_conversations_and_loss_masks_round_trip(turns, limits):
    audit = audit_formatting(
        format_conversations(turns, tokenizer_path(CHAT_TOKENIZER), **limits)
    ).collect()
    assert sorted((row.conv_id for row in audit), key=repr) == sorted(
        {row[0] for row in conversations()}, key=repr
    )
    for row in audit:
        expected_turns = get_sorted_turns(row.conv_id)
        assistant_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
        assert row[1:5] == (
            len(expected_turns),
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
        )


def test_prevents_marker_injection_and_includes_end_marker_in_loss(turns):
    tokenizer = Tokenizer.from_file(tokenizer_path(CHAT_TOKENIZER))
    tokenizer.add_special_tokens([chat.START, chat.SEPARATOR, chat.END])
    marker_ids = [
        tokenizer.token_to_id(marker)
        for marker in (chat.START, chat.SEPARATOR, chat.END)
    ]
    special_ids = set(tokenizer.get_added_tokens_decoder())
    for row in format_conversations(
        turns, tokenizer_path(CHAT_TOKENIZER), learn_end=True
    ).collect():
        expected_turns = get_sorted_turns(row.conv_id)
        assert tokenizer.decode(row.input_ids, skip_special_tokens=False) == row.text
        assert [
            token for token in row.input_ids if token in special_ids
        ] == marker_ids * len(expected_turns)
        end_marker_mask = [
            in_loss
            for token, in_loss in zip(row.input_ids, row.loss_mask)
            if token == marker_ids[2]
        ]
        assert end_marker_mask == [role == "assistant" for role, _ in expected_turns]


def test_one_row_per_conversation_regardless_of_turn_numbers_or_length(spark):
    turn_numbers = {1: (1_023, 1_024), 2: (-5, 1_700_000_000_000), 3: (0, 1)}
    rows = [
        (conv, first, "user", "2+2? " * (110_000 if conv == 3 else 1))
        for conv, (first, _) in turn_numbers.items()
    ]
    rows += [
        (conv, second, "assistant", "4") for conv, (_, second) in turn_numbers.items()
    ]
    formatted_df = format_conversations(
        make_df(spark, SCHEMA, rows), tokenizer_path(CHAT_TOKENIZER)
    )
    actual_df = formatted_df.select(
        "conv_id", "part", col("text").contains("2+2?"), chat.masked_texts()
    )
    assert collect_sorted_rows(actual_df) == [
        (conv, 0, True, ["4"]) for conv in turn_numbers
    ]


def test_is_last_is_set_only_on_final_part(turns):
    parts_df = format_conversations(
        turns, tokenizer_path(CHAT_TOKENIZER), max_part_chars=90
    )
    flagged_parts = collect_list(when(col("is_last"), col("part")))
    rows = collect_sorted_rows(
        parts_df.groupBy("conv_id").agg(F.max("part"), flagged_parts)
    )
    assert all(flagged == [max_part] for _, max_part, flagged in rows) and any(
        max_part for _, max_part, _ in rows
    )


def test_tokens_that_overlap_a_span_are_masked():
    starts = np.array([0, 2, 5, 5, 6, 9])
    ends = np.array([2, 5, 6, 6, 9, 12])
    assert chat.mask_tokens(
        starts, ends, np.array([[1, 1], [4, 6], [9, 10]])
    ).tolist() == [0, 1, 1, 1, 0, 1]


def test_empty_input_returns_no_rows(spark):
    formatted_df = format_conversations(
        make_df(spark, SCHEMA, []), tokenizer_path(CHAT_TOKENIZER)
    )
    assert collect_sorted_rows(audit_formatting(formatted_df)) == []
