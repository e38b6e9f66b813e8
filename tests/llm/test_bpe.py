import random
from itertools import count, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.llm.corpus import documents
from tests.support import collect_sorted_rows
from tonemill.llm import BpeCodec, bpe
from tonemill.llm.merges import MergeTransducer, TextAssembler
from tonemill.llm.queries import CHAT_TOKENIZER, WORD_TOKENIZER, tokenizer_path

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u3000\u0301İΣß😀日9.!",
    "'s",
    "'LL",
    "the",
    "ing",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, CHAT_TOKENIZER])
def both(request):
    path = tokenizer_path(request.param)
    return bpe.load_tables(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(tables_and_reference, text):
    tables, reference = tables_and_reference
    (ids,) = bpe.Encoder(tables).encode(pa.array([text])).to_pylist()
    assert ids == reference.encode(text, add_special_tokens=False).ids
    assembler = TextAssembler(*tables["declared"])
    decoded = "".join(assembler.feed([token]) for token in ids) + assembler.finish()
    assert decoded == reference.decode(ids, skip_special_tokens=False)


@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20))
@settings(deadline=None, max_examples=300)
def test_encode_and_decode_match_reference_for_arbitrary_text(both, fragments):
    assert_matches_reference_tokenizer(both, "".join(fragments))


def test_inputs_longer_than_window_match_reference(both, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED", 10)
    rng = random.Random(0)
    for alphabet in ("a", "ha", "etaoinsr", "=-.", "😀日é", FRAGMENTS):
        assert_matches_reference_tokenizer(
            both, "".join(rng.choices(alphabet, k=4_001))
        )


def test_decoding_invalid_and_unknown_tokens_matches_reference(both):
    (tables, reference), rng = both, random.Random(0)
    assembler = TextAssembler(*tables["declared"])
    for _ in range(300):
        ids = rng.choices([*range(94, 256), 999_999], k=6)
        decoded = assembler.feed(ids[:3]) + assembler.feed(ids[3:]) + assembler.finish()
        assert decoded == reference.decode(ids, skip_special_tokens=False)


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = random.Random(0)
    for _ in range(300):
        merges = {}
        for _ in range(rng.randrange(12)):
            merges.setdefault(
                (rng.randrange(3 + len(merges)), rng.randrange(3 + len(merges))),
                3 + len(merges),
            )
        transducer = MergeTransducer.compile(
            [(*pair, merged_id) for pair, merged_id in merges.items()]
        )
        word = rng.choices(range(3), k=300)
        assert list(transducer.transduce(word)) == transducer.merge(word)


def test_symbol_at_max_lookahead_can_change_first_token():
    transducer = MergeTransducer.compile(
        [(left, left + 1, 100 + left) for left in reversed(range(8))]
    )
    assert transducer.lookahead == 8
    assert (
        transducer.merge(list(range(8)))[0],
        transducer.merge(list(range(9)))[0],
    ) == (100, 0)
    with pytest.raises(ValueError, match="made before it"):
        MergeTransducer.compile([(5, 1, 6), (0, 1, 5)])


def test_transducer_streams_tokens_from_unbounded_input():
    read_counter = count()
    tokens = MergeTransducer.compile([(0, 0, 1), (1, 1, 2)]).transduce(
        0 for _ in read_counter
    )
    assert list(islice(tokens, 1_000)) == [2] * 1_000 and next(read_counter) < 4_020


def test_codec_handles_edge_case_rows(spark):
    path = tokenizer_path(WORD_TOKENIZER)
    codec = BpeCodec(spark, path)
    reference = Tokenizer.from_file(path)
    rows = [
        (None, "Héllo,  WORLD"),
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (4, "long text " * 30_000),
    ]
    ids = codec.encode(col("text"))
    columns = ["doc_id", ids, codec.decode(ids), codec.decode(ids, readable=True)]
    actual = collect_sorted_rows(documents(spark, rows).select(*columns))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    assert [row[1:3] for row in actual] == [
        (tokens, reference.decode(tokens)) for tokens in expected
    ]
    assert actual[0][3] == "héllo , world "
    assert collect_sorted_rows(documents(spark, []).select(*columns)) == []
    assert collect_sorted_rows(
        spark.range(1).select(codec.decode(lit(None).cast("array<int>")))
    ) == [("",)]
