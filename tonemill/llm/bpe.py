"""Text encoding and decoding with a pretrained byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tonemill.llm.merges import MergeTransducer, TextAssembler
from tonemill.llm.words import (
    WHITESPACE,
    slice_by_size,
    concat_with_offsets,
    iter_text_slices,
)
from tonemill.operators.batches import iter_chunks

_PROBE_TEXT = "It's 12 o'clock.\n\n  Caf\u00e9 au lait!\r\n\tx, y,z ,\n"
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = b"\xc2\x9a\x80\x81"
_REMEMBERED = 1 << 18
_MAX_CACHED_LENGTH = 64
_DECODE_CHUNK_SIZE = 1 << 12


def _byte_alphabet() -> dict[str, int]:
    """Map BPE characters to bytes. Visible Latin-1 bytes represent themselves; the rest use code points from U+0100."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe word boundaries. Return the segments and each text's segment offset, plus the end offset.

    Splits occur before a run of whitespace, and between an ASCII letter and clause-ending punctuation.
    """
    raw, offsets = concat_with_offsets(texts)

    def byte_mask(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_space = byte_mask(WHITESPACE.encode())
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[2:-1] = (
        is_space[2:] & ~is_space[1:-1] & ~byte_mask(_MULTIBYTE_SPACE_BYTES)[:-2]
    )
    is_boundary[1:-1] |= (
        byte_mask(b".,;:!?")[1:] & byte_mask(string.ascii_letters.encode())[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(raw)
    )
    return segments, np.searchsorted(boundaries, offsets)


class _BoundedCache(dict):
    """Two-generation memoization cache. An entry is evicted if it goes unused while the cache fills twice."""

    def __init__(self, function: Callable[[str], bytes]):
        self._function, self._earlier = function, {}

    def __missing__(self, key: str) -> bytes:
        value = self._earlier.get(key) or self._function(key)
        if len(self) >= _REMEMBERED:
            self._earlier = self.copy()
            self.clear()
        if len(key) <= _MAX_CACHED_LENGTH:
            self[key] = value
        return value


def load_tables(path: str) -> dict:
    """Load the encoding and decoding tables from the ``tokenizers`` JSON file of a byte-level BPE model.

    The normalizer and pre-tokenizer are reused as is, since they include their own Unicode tables.
    """
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    model = config["model"]
    alphabet = _byte_alphabet()
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [name for name in options if model.get(name)]
    unsupported += [
        name for name in flags if any(token[name] for token in config["added_tokens"])
    ]
    if (
        model["type"] != "BPE"
        or unsupported
        or (config["decoder"] or {}).get("type", "ByteLevel") != "ByteLevel"
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE tokenizer: {unsupported}"
        )
    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    if tokenizer.pre_tokenizer is None or any(
        symbol not in ids or symbol + suffix not in ids for symbol in alphabet
    ):
        raise ValueError(f"{path} has no pre-tokenizer, or no token for some byte")

    def decode_token(token: str) -> bytes:
        stem = token.removesuffix(suffix)
        return bytes(alphabet[symbol] for symbol in stem) + b" " * (stem != token)

    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    verbatim = {
        token_id: token.encode() for token, token_id in (ids | special_ids).items()
    }
    readable = verbatim | {
        token_id: decode_token(token)
        for token, token_id in ids.items()
        if token not in special_ids
    }

    def build_decode_table(
        tokens: dict[int, bytes], separator: bytes
    ) -> tuple[pa.Array, bytes]:
        entries = [
            separator + tokens[token_id] if token_id in tokens else b""
            for token_id in range(max(tokens) + 1)
        ]
        return pa.array(entries, pa.large_binary()), separator

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    tables = {
        "transducer": vars(
            MergeTransducer.compile([(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        ),
        "inner": {symbol: ids[symbol] for symbol in alphabet},
        "final": {symbol: ids[symbol + suffix] for symbol in alphabet},
        "specials": special_ids,
        "normalizer": tokenizer.normalizer,
        "pre_tokenizer": tokenizer.pre_tokenizer,
        "readable": build_decode_table(readable, b""),
        # If the file has no decoder, the raw token strings are joined with spaces.
        "declared": (
            build_decode_table(readable, b"")
            if config["decoder"]
            else build_decode_table(verbatim, b" ")
        ),
    }
    split_words = Encoder(tables).words
    probe_segments = _split_segments(pa.array([_PROBE_TEXT]))[0].to_pylist()
    splits_specials = len(
        _split_segments(pa.array(list(special_ids), pa.string()))[0]
    ) > len(special_ids)
    if splits_specials or split_words(_PROBE_TEXT) != [
        word for segment in probe_segments for word in split_words(segment)
    ]:
        raise ValueError(
            f"{path} cannot be streamed: its words reach across white space or punctuation"
        )
    return tables


class Encoder:
    """Encodes each word with the merge transducer, keeping recent segments and words in bounded caches."""

    def __init__(self, tables: dict):
        self._transduce = MergeTransducer(**tables["transducer"]).transduce
        self._inner = tables["inner"]
        self._final = tables["final"]
        self._specials = tables["specials"]
        self._normalize = (
            tables["normalizer"].normalize_str
            if tables["normalizer"] is not None
            else str
        )
        self._pre_tokenize = tables["pre_tokenizer"].pre_tokenize_str
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._segment_ids, self._word_ids = _BoundedCache(
            self._encode_segment
        ), _BoundedCache(self._encode_word)

    def words(self, text: str) -> list[str]:
        return [word for word, _ in self._pre_tokenize(self._normalize(text))]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, text_offsets = _split_segments(texts)
        dict_array = segments.dictionary_encode()
        encoded = map(
            self._segment_ids.__getitem__,
            dict_array.dictionary.to_numpy(zero_copy_only=False),
        )
        ids, byte_offsets = concat_with_offsets(
            pa.array(list(encoded), pa.large_binary()).take(dict_array.indices)
        )
        return pa.ListArray.from_arrays(
            (byte_offsets[text_offsets] // 4).astype(np.int32),
            np.frombuffer(ids, np.int32),
        )

    def _encode_segment(self, segment: str) -> bytes:
        """Return the segment's token ids packed as 32-bit integers."""
        if segment in self._specials:
            return array("i", [self._specials[segment]]).tobytes()
        if self._special.search(segment):
            return b"".join(map(self._encode_segment, self._special.split(segment)))
        return b"".join(map(self._word_ids.__getitem__, self.words(segment)))

    def _encode_word(self, word: str) -> bytes:
        symbols = chain(
            map(self._inner.__getitem__, word[:-1]), (self._final[word[-1]],)
        )
        return array("i", self._transduce(symbols)).tobytes()


def decode_lists(assembler: TextAssembler, id_lists: pa.ListArray) -> Iterator[str]:
    for row in id_lists:
        ids = row.values.drop_null().to_numpy() if row.is_valid else ()
        yield "".join(
            map(assembler.feed, iter_chunks(ids, _DECODE_CHUNK_SIZE))
        ) + assembler.finish()


class BpeCodec:
    """Column functions for the tokenizer file at ``path``. Its fixed-size tables are broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._tables = spark.sparkContext.broadcast(load_tables(path))

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids, without adding special tokens, truncating or padding.

        Null and empty texts produce an empty array. A special token string in the text is encoded as that
        token. Runtime is linear in the text length, even for a single long word.
        """

        @arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Store the encoder with the broadcast tables so all tasks on a worker reuse its caches.
            tables = self._tables.value
            return map(
                tables.setdefault("encoder", Encoder(tables)).encode,
                iter_text_slices(batches),
            )

        return token_ids(text)

    def assembler(self, readable: bool = False) -> TextAssembler:
        """Create a decoder for one token stream. It follows the file's config unless ``readable`` forces plain text."""
        return TextAssembler(
            *self._tables.value["readable" if readable else "declared"]
        )

    def decode(self, ids: Column, readable: bool = False) -> Column:
        """Decode ids, keeping special tokens. Null and unknown ids are skipped; a null list gives an empty string."""

        @arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            assembler = self.assembler(readable)
            for id_lists in batches:
                for row_slice in slice_by_size(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                ):
                    yield pa.array(
                        decode_lists(assembler, id_lists[row_slice]), pa.string()
                    )

        return decoded(ids)
