"""Text cleaning, tokenization and length metrics.

Every regex runs in linear time, so a very long word or an unclosed tag cannot stall a task.
Steps that apply to few rows are guarded by a substring check, which is much cheaper than
a regex pass.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substring,
    trim,
    when,
)

from tonemill.config import ENGLISH_STOP_WORDS, Cleaning
from tonemill.functions.binding import let

# HTML entities to decode, in replacement order.
HTML_ENTITIES = {
    "&nbsp;": " ",
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
}
# Prefixes used to detect URLs.
URL_PREFIXES = ("http", "www")
# Regex patterns for the suffixes to strip, and the minimum length of the remaining stem.
LEMMA_SUFFIXES = ("ing", "ed", "ly")
STEM_SUFFIXES = ("tion", "ness", "ing", "ed", "(?<!s)s")
MIN_STEM_LENGTH = 3

_WHITE_SPACE = r"\p{IsWhite_Space}\x1C-\x1F"
# Decimal digits, including those of the Kawi, Tangsa and Nag Mundari scripts, which are newer than Java 17.
_DIGITS = r"\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}"
_PUNCTUATION = r"\p{Punct}"
# Group 1 captures the text before a tag, including unclosed brackets, to avoid rescanning it.
_UP_TO_TAG = r"\G((?:[^<]+|<(?>[^>\n]*)(?!>))*+)<[^>\n]*>"
_URL = f"(?:{'|'.join(URL_PREFIXES)})[^ ]+"
_EMAIL = r"(?<![^ ])[^ ](?>[^ @]*)@[^ ]+"
_TOKEN_SEPARATOR = r"[\p{Punct}\t\n](?<!')"


def _apply_if_contains(
    text: Column, substrings: Iterable[str], transform: Callable[[Column], Column]
) -> Column:
    def apply_on_match(value: Column) -> Column:
        return when(
            reduce(or_, map(value.contains, substrings)), transform(value)
        ).otherwise(value)

    return let(text, apply_on_match)


def _replace_if_contains(
    text: Column, substrings: Iterable[str], pattern: str, replacement: str
) -> Column:
    return _apply_if_contains(
        text, substrings, lambda value: regexp_replace(value, pattern, replacement)
    )


def _null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def _replace_runs(
    text: Column, char_class: str, replacement: str, usual: str
) -> Column:
    """Replace each run of characters in ``char_class``. The pattern also matches at the end of the text.

    ``usual`` lists common characters outside ``char_class``. Consuming them in one loop is about twice
    as fast in Java as attempting a match at every position.
    """
    return regexp_replace(
        text, f"((?:[{usual}]+|[^{char_class}])*+)[{char_class}]*", f"$1{replacement}"
    )


def _normalize_whitespace(text: Column) -> Column:
    return _replace_runs(text, _WHITE_SPACE, " ", usual=r"\p{Print}")


def _collapse_spaces(text: Column) -> Column:
    return _replace_if_contains(trim(text), ["  "], "  +", " ")


def _decode_entities(text: Column) -> Column:
    for entity, character in HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def _strip_suffixes(text: Column, suffixes: Sequence[str]) -> Column:
    suffix_pattern = f"([^ ]{{{MIN_STEM_LENGTH}}})(?:{'|'.join(suffixes)})(?![^ ])"
    return regexp_replace(
        _collapse_spaces(_normalize_whitespace(_null_to_empty(text))),
        suffix_pattern,
        "$1",
    )


def split_tokens(tokens: Column) -> Column:
    """Split on ASCII spaces only, returning an empty array for an empty string."""
    return array_remove(split(tokens, " "), "")


def words(text: Column) -> Column:
    """Split text into words on any whitespace. Returns null for null input."""
    return split_tokens(_normalize_whitespace(text))


def word_count(text: Column) -> Column:
    """Count the :func:`words` in a text. Returns null for null input."""
    return array_size(words(text))


def preview(text: Column, max_length: int = 100) -> Column:
    """Truncate text for display, appending ``...`` only if it exceeds ``max_length``."""
    return when(
        length(text) > max_length, concat(substring(text, 1, max_length), lit("..."))
    ).otherwise(text)


def clean_html(text: Column) -> Column:
    """Replace each single-line HTML tag with a space, then decode common entities."""
    without_tags = _replace_if_contains(_null_to_empty(text), ["<"], _UP_TO_TAG, "$1 ")
    return _apply_if_contains(without_tags, ["&"], _decode_entities)


def remove_special(text: Column, keep_punctuation: bool = False) -> Column:
    """Remove URLs, email addresses, decimal digits and ASCII punctuation, then collapse whitespace."""
    text = _normalize_whitespace(_null_to_empty(text))
    text = _replace_if_contains(text, URL_PREFIXES, _URL, "")
    text = _replace_if_contains(text, ["@"], _EMAIL, "")
    chars_to_remove = _DIGITS if keep_punctuation else _DIGITS + _PUNCTUATION
    return _collapse_spaces(
        _replace_runs(text, chars_to_remove, "", usual=f"{string.ascii_letters} ")
    )


def is_stop_word(word: Column, stop_words: Sequence[str]) -> Column:
    """Check whether the lowercased word is in ``stop_words``. The list itself is not normalized."""
    return lower(word).isin(list(stop_words))


def filter_stop_words(word_array: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words from an array, preserving case, order and duplicates."""
    return F.filter(word_array, lambda word: ~is_stop_word(word, stop_words))


def remove_stop_words(
    text: Column, stop_words: Sequence[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Remove stop words from a text and join the remaining words with single spaces."""
    return concat_ws(" ", filter_stop_words(words(text), stop_words))


def lemmatize(text: Column) -> Column:
    """Strip one of ``ing``, ``ed`` and ``ly`` from each word that is long enough."""
    return _strip_suffixes(text, LEMMA_SUFFIXES)


def stem(text: Column) -> Column:
    """Strip one of ``tion``, ``ness``, ``ing``, ``ed`` and a single ``s`` from each word that is long enough."""
    return _strip_suffixes(text, STEM_SUFFIXES)


def clean(text: Column, cleaning: Cleaning = Cleaning()) -> Column:
    """Apply the steps enabled in ``cleaning``. Returns an empty string for null input."""
    text = clean_html(text) if cleaning.remove_html else _null_to_empty(text)
    if cleaning.lowercase:
        text = lower(text)
    if cleaning.remove_special:
        text = remove_special(text)
    if cleaning.remove_stop:
        text = remove_stop_words(text, cleaning.stop_words)
    if cleaning.lemmatize:
        return lemmatize(text)
    return stem(text) if cleaning.stem else text


def tokenize(text: Column, cleaning: Cleaning = Cleaning()) -> Column:
    """Clean a text and return its tokens joined by single spaces.

    Regardless of the cleaning flags, tokens are lowercased and delimited by a space, tab, line feed or
    ASCII punctuation other than the apostrophe. They are returned as one string because that is much
    cheaper to cache and to pass through Arrow than an array of short strings.
    """
    text = clean(text, cleaning)
    if not cleaning.lowercase:
        text = lower(text)
    if not cleaning.remove_special:
        text = _collapse_spaces(regexp_replace(text, _TOKEN_SEPARATOR, " "))
    return text


def token_count(text: Column, cleaning: Cleaning = Cleaning()) -> Column:
    """Count the tokens in a raw text before padding or truncation. Returns 0 for null input."""
    return array_size(split_tokens(tokenize(text, cleaning)))
