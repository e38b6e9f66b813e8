"""Chat formatting for supervised fine-tuning, with a loss mask over assistant messages.

Each turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. The markers are special tokens,
so no token crosses a message boundary and the mask aligns exactly with the message text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tonemill.llm.offsets import Encoded, OffsetEncoder
from tonemill.session import shuffle_partitions
from tonemill.sources.tables import require_columns

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"

_ROWS_PER_BATCH = 128
_ROW_CHARS, _BATCH_CHARS = 256, 1 << 19
_FORMATTED_SCHEMA = (
    "part int, is_last boolean, text string, input_ids array<int>, token_starts array<int>, token_ends array<int>, "
    "loss_mask array<boolean>"
)
_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"
_DIGEST_SOURCES = {"turns_sha256": "transcript", "loss_sha256": "learned"}


def escape(text: Column) -> Column:
    """Escape control strings by adding a backslash wherever zero or more backslashes separate ``<`` and ``|``."""
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*\|)", r"<$1")


def mask_tokens(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens overlapping the sorted, disjoint ``spans``, using binary search on their offsets."""
    deltas = np.zeros(len(starts) + 1, np.int32)
    spans = spans[spans[:, 0] < spans[:, 1]]
    np.add.at(deltas, np.searchsorted(ends, spans[:, 0], "right"), 1)
    np.add.at(deltas, np.searchsorted(starts, spans[:, 1], "left"), -1)
    return np.cumsum(deltas[:-1]) > 0


def _load_tokenizer(path: str) -> OffsetEncoder:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    special_tokens = [
        token.content
        for token in tokenizer.get_added_tokens_decoder().values()
        if token.special
    ]
    if unescapable := [token for token in special_tokens if "<|" not in token]:
        raise ValueError(
            f"Texts could smuggle in the special tokens {unescapable}, which escaping does not cover"
        )
    return OffsetEncoder.of(tokenizer)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_by_size(
        rows, lambda row: len(row.get("text", "")) + _ROW_CHARS, _BATCH_CHARS
    ):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _chunk_by_size(
    rows: Iterable[dict], size_of: Callable[[dict], int], limit: float
) -> Iterator[list[dict]]:
    """Group consecutive rows into chunks of total size at most ``limit``. An oversized row gets its own chunk."""
    chunk, chunk_size = [], 0
    for row in rows:
        if chunk and chunk_size + size_of(row) > limit:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(row)
        chunk_size += size_of(row)
    if chunk:
        yield chunk


def _rendered_length(turn: dict) -> int:
    return len(turn["header"]) + len(turn["text"]) + len(END)


def _render(
    turns: Sequence[dict], encode: Callable[[str], Encoded], learn_end: bool
) -> dict:
    segments = [
        segment for turn in turns for segment in (turn["header"], turn["text"], END)
    ]
    segment_ends = np.cumsum([len(segment) for segment in segments]).reshape(-1, 3)
    spans = segment_ends[[turn["learned"] for turn in turns]][
        :, [0, 2 if learn_end else 1]
    ]
    text = "".join(segments)
    ids, starts, ends = encode(text)
    mask = mask_tokens(starts, ends, spans)
    return {
        "text": text,
        "input_ids": ids,
        "token_starts": starts,
        "token_ends": ends,
        "loss_mask": mask,
    }


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    loss_roles: Sequence[str] = ("assistant",),
    learn_end: bool = False,
    max_part_chars: int | None = None,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as full conversations and tokenize each once.

    Returns ``conv_id, part, is_last, text, input_ids``, each token's code point offsets as
    ``token_starts`` and ``token_ends``, and a ``loss_mask`` over the messages of ``loss_roles``, including
    their end markers if ``learn_end`` is set. Control strings in roles and texts are escaped.

    By default each conversation is one row, with ``part`` 0 and ``is_last`` true. Set ``max_part_chars`` if one may
    exceed task memory: longer conversations are then split into parts at turn boundaries, without changing the tokens.

    Turns are sorted by ``turn`` (nulls first), then role and text; duplicate rows are kept. A null role or text
    is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    require_columns(
        turns, ["conv_id", "turn", "role", "text"], "table of conversations"
    )
    tokenizer = turns.sparkSession.sparkContext.broadcast(
        vars(_load_tokenizer(tokenizer_path))
    )
    schema = StructType(
        [turns.schema["conv_id"], *StructType.fromDDL(_FORMATTED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = None
        for conv_id, conv_turns in groupby(_rows(batches), itemgetter("conv_id")):
            encode = encode or OffsetEncoder(**tokenizer.value).start()
            parts = _chunk_by_size(
                conv_turns, _rendered_length, max_part_chars or math.inf
            )
            for index, (part, next_part) in enumerate(pairwise(chain(parts, [None]))):
                yield {
                    "conv_id": conv_id,
                    "part": index,
                    "is_last": not next_part,
                    **_render(part, encode, learn_end),
                }

    sorted_turns = (
        turns.select("conv_id", "turn", "role", "text")
        .fillna("", ["role", "text"])
        .repartition(shuffle_partitions(turns), "conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    escaped_turns = sorted_turns.select(
        "conv_id",
        concat(lit(START), escape(F.col("role")), lit(SEPARATOR)).alias("header"),
        escape(F.col("text")).alias("text"),
        F.col("role").isin(*loss_roles).alias("learned"),
    )
    return escaped_turns.mapInArrow(
        lambda batches: _to_record_batches(format_partition(batches), arrow_schema),
        schema,
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of structs with the unescaped ``role`` and ``text``."""

    def parse_turn(rendered: Column) -> Column:
        role = substring_index(rendered, SEPARATOR, 1)
        content = substring_index(rendered, SEPARATOR, -1)
        return struct(
            unescape(replace(role, lit(START))).alias("role"),
            unescape(content).alias("text"),
        )

    return transform(array_remove(split(text, END.replace("|", r"\|")), ""), parse_turn)


def masked_texts() -> Column:
    """Return the unescaped text of each contiguous span in a formatted row's loss mask."""
    mask = F.col("loss_mask")

    def get_boundaries(offsets_col: str, direction: int) -> Column:
        return F.filter(
            offsets_col,
            lambda _, i: mask[i] & ~coalesce(get(mask, i + direction), lit(False)),
        )

    def extract_span(start: Column, end: Column) -> Column:
        return unescape(substr("text", start + 1, end - start))

    return zip_with(
        get_boundaries("token_starts", -1),
        get_boundaries("token_ends", 1),
        extract_span,
    )


def audit_formatting(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums to reconcile against the source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256`` over all text in the loss mask; ``formatted_chars`` and ``n_tokens``.
    Single-part conversations are hashed before the shuffle. Only the text of multi-part conversations
    is shuffled, and it is hashed incrementally, one part at a time.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, parts in groupby(_rows(batches), itemgetter("conv_id")):
            sums = dict.fromkeys(
                ("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0
            )
            hashers = {name: hashlib.sha256() for name in _DIGEST_SOURCES}
            for part in parts:
                for name, text_col in _DIGEST_SOURCES.items():
                    hashers[name].update(part[text_col].encode())
                sums = {name: total + part[name] for name, total in sums.items()}
            yield {
                "conv_id": conv_id,
                **{name: part[name] or hashers[name].hexdigest() for name in hashers},
                **sums,
            }

    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed = formatted.withColumn("turns", parse_turns(F.col("text"))).select(
        "conv_id",
        "part",
        "is_last",
        array_size("turns").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        array_join(masked_texts(), "").alias("learned"),
        length("text").alias("formatted_chars"),
        array_size("input_ids").alias("n_tokens"),
    )
    is_single_part = F.col("is_last") & (F.col("part") == 0)
    return (
        parsed.withColumn("loss_chars", length("learned"))
        .withColumns(
            {
                name: when(is_single_part, sha2(col, 256))
                for name, col in _DIGEST_SOURCES.items()
            }
        )
        .withColumns(
            {
                col: when(is_single_part, "").otherwise(F.col(col))
                for col in _DIGEST_SOURCES.values()
            }
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            lambda batches: _to_record_batches(audit_partition(batches), arrow_schema),
            schema,
        )
    )
