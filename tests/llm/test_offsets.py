"""The texts and small vocabularies defined here are synthetic test data."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.support import read_rows
from tonemill.llm import chat
from tonemill.llm.offsets import OffsetEncoder, byte_ranks
from tonemill.llm.queries import CHAT_TOKENIZER, WORD_TOKENIZER, tokenizer_path

FRAGMENTS = [
    chat.START,
    chat.END,
    "<|endoftext|>",
    "'s",
    "'LL",
    " the",
    "ing",
    *" \n\t\r\x00\x1c\x85\xa0　é😀語٣7<|",
]


@cache
def loaded(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.add_special_tokens([chat.START, chat.SEPARATOR, chat.END])
    return tokenizer, OffsetEncoder.of(tokenizer).start()


def assert_matches_reference_tokenizer(text, name=CHAT_TOKENIZER):
    tokenizer, encode = loaded(name)
    expected, (ids, starts, ends) = tokenizer.encode(
        text, add_special_tokens=False
    ), encode(text)
    assert (ids.tolist(), list(zip(starts.tolist(), ends.tolist()))) == (
        expected.ids,
        expected.offsets,
    )


def make_tokenizer(merges, tokens):
    vocab = {
        token: token_id
        for token_id, token in enumerate(
            [*pre_tokenizers.ByteLevel.alphabet(), *tokens]
        )
    }
    tokenizer = Tokenizer(models.BPE(vocab, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x52F), max_size=30
    ).map("".join)
)
def test_ids_and_offsets_match_reference_tokenizer(text):
    assert_matches_reference_tokenizer(text)


def test_sample_conversations_match_reference_tokenizer(medium_dir):
    for turn in read_rows(medium_dir, "conversations"):
        assert_matches_reference_tokenizer(turn["text"] or "")


@pytest.mark.parametrize("repeated", [" ", "é"], ids=["blanks", "letters"])
def test_encodes_over_a_million_repeated_characters(repeated):
    assert_matches_reference_tokenizer(repeated * 1_010_000 + "x")


def test_unsupported_tokenizer_falls_back_to_native_encoder():
    assert (
        byte_ranks(loaded(CHAT_TOKENIZER)[0])
        and byte_ranks(loaded(WORD_TOKENIZER)[0]) is None
    )
    assert_matches_reference_tokenizer("Two  Words, é" + chat.END, WORD_TOKENIZER)


def test_byte_ranks_returns_none_when_ranks_conflict_with_merges():
    merges = [("a", "b"), ("b", "c")]
    assert (
        byte_ranks(make_tokenizer([*merges, ("ab", "c")], ["ab", "bc", "abc"]))[b"abc"]
        == 258
    )
    assert (
        byte_ranks(make_tokenizer([*merges, ("a", "bc")], ["ab", "bc", "abc"])) is None
    )
    assert byte_ranks(make_tokenizer(merges, ["bc", "ab"])) is None
