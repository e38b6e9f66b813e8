"""Column expressions for token ID sequences."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    array_size,
    concat,
    greatest,
    lit,
    transform,
    when,
)

PADDING_ID = 0
UNKNOWN_ID = 1
FIRST_WORD_ID = 2
UNKNOWN_WORD = "<OOV>"
SIDES = ("pre", "post")


def pad(
    ids: Column, max_len: int, padding: str = "post", truncating: str = "post"
) -> Column:
    """Pad or truncate a token ID array to exactly ``max_len``, at the start (``pre``) or end (``post``)."""
    for side in (padding, truncating):
        if side not in SIDES:
            raise ValueError(f"Expected one of {SIDES}, got {side!r}")
    excess = array_size(ids) - max_len
    start = lit(1) if truncating == "post" else greatest(excess, lit(0)) + 1
    truncated_ids = F.slice(ids, start, max_len)
    padding_ids = array_repeat(lit(PADDING_ID), -excess)
    return (
        concat(truncated_ids, padding_ids)
        if padding == "post"
        else concat(padding_ids, truncated_ids)
    )


def cap_ids(ids: Column, max_words: int) -> Column:
    """Re-encode for a smaller vocabulary. IDs are ranked by frequency, so only those >= ``max_words`` change."""
    return transform(
        ids, lambda token_id: when(token_id < max_words, token_id).otherwise(UNKNOWN_ID)
    )


def count_unknown(ids: Column) -> Column:
    """Count the out-of-vocabulary tokens in a sequence."""
    return array_size(ids) - array_size(array_remove(ids, UNKNOWN_ID))
