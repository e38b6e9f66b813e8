"""Tests for text cleaning and tokenization. All texts and addresses are synthetic."""

import random
import time

import pytest
from pyspark.sql.functions import col, length, lit

from tests import brute_force
from tests.support import make_df
from tonemill.config import ENGLISH_STOP_WORDS, Cleaning
from tonemill.functions import text
from tonemill.functions.sequences import cap_ids, pad
from tonemill.operators.cleaning import drop_listed_words


def apply(spark, function, texts):
    return [
        row[0]
        for row in make_df(spark, "text string", zip(texts))
        .select(function(col("text")))
        .collect()
    ]


def test_default_cleaning(spark):
    expected = {
        "<p>What a SPLENDID night... 9/10, go!": "what a splendid night go",
        "a < b and c > d": "a d",
        "a<b\nc>d": "ab cd",
        "a<b\rc>d": "a d",
        "&amp;lt;b&amp;gt;x": "bx",
        "&copy; 2020": "copy",
        "Awwww so cute": "a so cute",
        "see HTTP://x.example/z now http": "see now http",
        "mail a@b.example, @you me@": "mail you me",
        "well-made, don't": "wellmade dont",
        "a\xa0b\x1cc ٣ 𝟗 x²": "a b c x²",
        "It’s “ÉTÉ” İ ΟΔΟΣ": "it’s “été” i\u0307 οδος",
        "$1 \\1 123 !!!": "",
        None: "",
    }
    assert apply(spark, text.clean, expected) == list(expected.values())


def test_cleaning_matches_brute_force_on_random_fragments(spark):
    fragments = [
        *"<<>>\n\r  @@&;'.-$\\aBw1٣Σİ😀\xa0\x1f \u200b\x00",
        "http",
        "www",
        "WWW",
        "&amp;",
        "lt;",
        "&nbsp;",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5_000)]
    assert apply(spark, text.clean_html, texts) == [
        brute_force.strip_html(t) for t in texts
    ]
    assert apply(spark, text.clean, texts) == [
        " ".join(brute_force.clean_words(t)) for t in texts
    ]
    assert apply(spark, text.words, texts) == [t.split() for t in texts]
    with_punctuation = apply(
        spark, lambda column: text.remove_special(column, keep_punctuation=True), texts
    )
    assert with_punctuation == [
        " ".join(brute_force.normalize_words(t, dropped="")) for t in texts
    ]


def test_cleaning_pathological_inputs_takes_linear_time(spark):
    size = 1_000_000
    apply(spark, text.clean, ["É"])
    start_time = time.monotonic()
    texts = [
        "a" * size,
        "<" * size,
        "<\n" * size,
        "é1" * size,
        "@" + "a" * size + "@",
        "a\t" * size,
    ]
    lengths = apply(
        spark, lambda column: length(text.clean(column, Cleaning(stem=True))), texts
    )
    assert lengths == [size, 0, 0, size, size, 2 * size - 1]
    assert time.monotonic() - start_time < 60


def test_stop_word_removal_lemmatization_and_stemming(spark):
    assert len(set(ENGLISH_STOP_WORDS)) == 177
    assert apply(
        spark, text.remove_stop_words, ["This is NOT good Good dont don't", None]
    ) == ["good Good dont", ""]
    assert apply(spark, text.lemmatize, ["amazing thing loved used really only"]) == [
        "amaz thing lov used real only"
    ]
    assert apply(
        spark, text.stem, ["attention nation kindness actions class was this really"]
    ) == ["atten nation kind action class was thi really"]


def test_lemmatization_disables_stemming(spark):
    cleaning = Cleaning(lemmatize=True, stem=True)
    assert apply(
        spark, lambda column: text.clean(column, cleaning), ["Actors walked"]
    ) == ["actors walk"]


def test_tokenizer_normalizes_text_when_cleaning_is_disabled(spark):
    no_cleaning = Cleaning(remove_html=False, lowercase=False, remove_special=False)
    tokens = apply(
        spark,
        lambda column: text.tokenize(column, no_cleaning),
        [" Well-made,<br>DON'T\t2\r3\xa0x "],
    )
    assert tokens == ["well made br don't 2\r3\xa0x"]


def test_preview_adds_ellipsis_only_when_truncated(spark):
    assert apply(
        spark, lambda column: text.preview(column, 2), ["😀😀", "😀😀😀", None]
    ) == ["😀😀", "😀😀...", None]


@pytest.mark.parametrize("max_inline", [100, 1])
def test_stop_word_removal_is_independent_of_inline_threshold(spark, max_inline):
    corpus = make_df(
        spark,
        "id long, text string",
        [(1, "The cat, the\nCat the,"), (2, None), (3, "A a"), (4, " ")],
    )
    stop_words = make_df(spark, "word string", zip(["the", "the", "a", "Cat"]))
    result = drop_listed_words(corpus, "id", "text", stop_words, max_inline)
    assert sorted(map(tuple, result.collect())) == [
        (1, "cat, Cat the,", 2),
        (2, "", 0),
        (3, "", 2),
        (4, "", 0),
    ]


@pytest.mark.parametrize(
    ("max_len", "side", "expected"),
    [
        (3, "post", [3, 1, 1]),
        (3, "pre", [1, 4, 2]),
        (7, "post", [3, 1, 1, 4, 2, 0, 0]),
        (7, "pre", [0, 0, 3, 1, 1, 4, 2]),
    ],
)
def test_padding_and_truncating(spark, max_len, side, expected):
    assert (
        spark.range(1).select(pad(lit([3, 1, 1, 4, 2]), max_len, side, side)).first()[0]
        == expected
    )


def test_padding_rejects_unknown_side(spark):
    with pytest.raises(ValueError, match="middle"):
        pad(lit([1]), 3, padding="middle")


def test_cap_ids_maps_out_of_range_ids_to_oov(spark):
    assert spark.range(1).select(cap_ids(lit([5, 4, 1, 0]), 5)).first()[0] == [
        1,
        4,
        1,
        0,
    ]


def test_remove_special_strips_all_unicode_digits(spark):
    digits = "".join(filter(str.isdecimal, map(chr, range(0x20000))))
    assert (
        spark.range(1).select(text.remove_special(lit(f"a{digits}b"))).first()[0]
        == "ab"
    )
