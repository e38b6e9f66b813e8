import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import whitespace_tokenize
from tonemill.llm.binomial import collision_threshold
from tonemill.llm.packets import pack_by_shard, distinct_rows, pack, unpack
from tonemill.llm.words import TokenizedTexts, iter_text_slices

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB \n\t\x1c\xa0É😀.", max_size=12), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_tokenization_matches_whitespace_split(texts):
    tokenized = TokenizedTexts.split(pa.array(["skipped", *texts], pa.string())[1:])
    assert tokenized.distinct.take(tokenized.codes).to_pylist() == [
        word for text in texts for word in whitespace_tokenize(text)
    ]
    assert tokenized.counts.tolist() == [
        len(whitespace_tokenize(text)) for text in texts
    ]


def test_text_slices_preserve_texts_and_order():
    texts = ["a" * size for size in (3, 50, 0, 7, 7, 7)]
    slices = list(
        iter_text_slices(
            [pa.array([*texts, None]), pa.array([], pa.string())], limit=16
        )
    )
    assert len(slices) > 2 and pa.concat_arrays(slices).to_pylist() == [*texts, ""]


@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300), max_size=5),
        max_size=5,
    )
)
@settings(deadline=None)
def test_pack_unpack_round_trip(segments):
    values = np.array(sum(segments, []), np.int64)
    offsets = np.cumsum([0, *map(len, segments)])
    assert [part.tolist() for part in unpack(pack(values, offsets))] == [
        values.tolist(),
        offsets.tolist(),
    ]


def test_pack_by_shard_preserves_order_within_shard():
    packets = pack_by_shard(
        np.array([70_000, 1, 70_000, 1]), {"value": np.array([9, 8, 7, 6])}
    )
    assert packets["shard"].to_pylist() == [1, 70_000] and unpack(packets["value"])[
        0
    ].tolist() == [8, 6, 9, 7]


def test_distinct_rows_handles_large_ids():
    rows = np.random.default_rng(0).integers(2**40 - 3, 2**40, (200, 4))
    distinct, inverse_indices = distinct_rows(list(rows.T))
    assert np.array_equal(np.column_stack(distinct), np.unique(rows, axis=0))
    assert np.array_equal(np.column_stack(distinct)[inverse_indices], rows)


def test_collision_thresholds():
    assert [collision_threshold(4, 0.5, rate) for rate in (0.01, 0.3, 0.32, 0.7)] == [
        1,
        1,
        2,
        3,
    ]
    assert collision_threshold(9, 1.0, 0.01) == 9
