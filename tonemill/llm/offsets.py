"""Tokenize text and compute the code point offsets of each token."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import count, pairwise

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Token ids, start offsets and exclusive end offsets. Offsets are in code points.
Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in tokenizer files.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition["normalizer"]
            or definition["post_processor"]
        )
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and not any(
            b.startswith(a)
            for a, b in pairwise(sorted(token["content"] for token in added_tokens))
        )
    )


def byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return ``None`` if merging by lowest id may differ from the merge list.

    The two are equivalent when ids follow merge order and every token encodes to itself in isolation:
    adjacent tokens can then form a token only if they are the exact pair in the merge list.
    """
    definition = json.loads(tokenizer.to_str())
    if not _is_plain_byte_level(definition):
        return None
    model = tokenizer.model
    extra_code_points = count(0x100)
    char_to_byte = {
        chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points)): byte
        for byte in range(0x100)
    }
    vocab = definition["model"]["vocab"]
    merged_tokens = ["".join(pair) for pair in definition["model"]["merges"]]
    is_equivalent = (
        set("".join(merged_tokens)) <= char_to_byte.keys() <= vocab.keys()
        and all(
            vocab[earlier] < vocab[later] for earlier, later in pairwise(merged_tokens)
        )
        and not definition["model"]["ignore_merges"]
        and all(len(model.tokenize(token)) == 1 for token in merged_tokens)
    )
    return (
        {
            bytes(map(char_to_byte.get, token)): vocab[token]
            for token in [*char_to_byte, *merged_tokens]
        }
        if is_equivalent
        else None
    )


@dataclass(frozen=True)
class OffsetEncoder:
    """A serializable tokenizer for use on executors. Encoding is several times faster when ``ranks`` is set."""

    definition: str
    ranks: dict[bytes, int] | None
    added: dict[str, int]

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> OffsetEncoder:
        added_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        return cls(tokenizer.to_str(), byte_ranks(tokenizer), added_tokens)

    def start(self) -> Callable[[str], Encoded]:
        """Build the lookup tables and return an encode function. Call once per task.

        If a code point's bytes are split across tokens, each token's span includes the whole code point.
        """
        get_tokenizer = cache(lambda: Tokenizer.from_str(self.definition))

        def encode_with_huggingface(text: str) -> Encoded:
            encoding = get_tokenizer().encode(text, add_special_tokens=False)
            return (
                np.array(encoding.ids, np.int32),
                *np.array(encoding.offsets, np.int32).reshape(-1, 2).T,
            )

        if self.ranks is None:
            return encode_with_huggingface
        encoder = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.added,
        )
        n_bytes = np.zeros(encoder.n_vocab, np.int64)
        n_bytes[list(self.ranks.values())] = list(map(len, self.ranks))
        n_bytes[list(self.added.values())] = [
            len(token.encode()) for token in self.added
        ]

        def encode_with_tiktoken(text: str) -> Encoded:
            try:
                ids = encoder.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # tiktoken's regex engine fails on a run of about a million whitespace characters.
                return encode_with_huggingface(text)
            code_points = np.cumsum(
                np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80, dtype=np.int32
            )
            byte_ends = np.cumsum(n_bytes[ids])
            return (
                ids.view(np.int32),
                code_points[byte_ends - n_bytes[ids]] - 1,
                code_points[byte_ends - 1],
            )

        return encode_with_tiktoken
