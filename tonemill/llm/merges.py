"""Streaming byte-pair encoding (BPE) and decoding in constant memory."""

from __future__ import annotations

import codecs
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa

from tonemill.llm.words import concat_with_offsets

_NO_MERGE_RANK = sys.maxsize


@dataclass(frozen=True)
class MergeTransducer:
    """Streaming BPE encoder that converts a word's symbols to tokens using a bounded buffer.

    Pair ``p`` merges at rank ``ranks[p]`` into the token ``made[rank]``, which covers ``widths[token]``
    symbols. Further input cannot change a token that ends at least ``lookahead`` symbols earlier.
    """

    ranks: Mapping[tuple[int, int], int]
    made: Sequence[int]
    widths: Mapping[int, int]
    lookahead: int

    @classmethod
    def compile(cls, merges: Sequence[tuple[int, int, int]]) -> MergeTransducer:
        """Build a transducer from ``(left, right, merged)`` token ids in priority order.

        To derive the lookahead, compare the tokenization of a text with and without a suffix. The two
        agree up to a boundary, initially the end of the text. A rule moves the boundary back only if its
        right token immediately follows it. The boundary then moves by the width of the left token and
        is followed by either the left or the merged token. One pass over the rules gives, for each token,
        the maximum distance from the end of the text to a boundary that it can follow.
        """
        merged_ids = {merged for _, _, merged in merges}
        widths: dict[int, int] = {}
        max_distance: dict[int, int] = {}
        for left, right, merged in merges:
            if merged in widths or any(
                part in merged_ids and part not in widths for part in (left, right)
            ):
                raise ValueError(
                    f"Token {merged} is not made exactly once, from tokens that were made before it"
                )
            widths[merged] = widths.get(left, 1) + widths.get(right, 1)
            max_distance[left] = max_distance[merged] = max(
                max_distance.get(left, 0),
                max_distance.get(right, 0) + widths.get(left, 1),
            )
        ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        return cls(
            ranks,
            [merged for _, _, merged in merges],
            widths,
            max(max_distance.values(), default=0),
        )

    def transduce(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokenize one word, yielding stable tokens after each full chunk and flushing the buffer at the end."""
        symbols = iter(symbols)
        chunk_size = 2 * self.lookahead + 1
        buffer: list[int] = []
        while len(chunk := list(islice(symbols, chunk_size))) == chunk_size:
            buffer += chunk
            stable_end = len(buffer) - self.lookahead
            consumed = 0
            for token in self.merge(buffer.copy()):
                if consumed + (width := self.widths.get(token, 1)) > stable_end:
                    break
                consumed += width
                yield token
            del buffer[:consumed]
        yield from self.merge(buffer + chunk)

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the lowest-rank merge, leftmost first, until none applies. Modifies ``tokens`` in place."""
        get_rank, merged_ids = self.ranks.get, self.made
        ranks = list(map(get_rank, zip(tokens, tokens[1:]), repeat(_NO_MERGE_RANK)))
        while ranks and (min_rank := min(ranks)) != _NO_MERGE_RANK:
            pos = ranks.index(min_rank)
            tokens[pos] = merged = merged_ids[min_rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged), _NO_MERGE_RANK)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged, tokens[pos + 1]), _NO_MERGE_RANK)
        return tokens


class TextAssembler:
    """Incremental decoder from token ids to text.

    A token may end partway through a UTF-8 character, so the decoder buffers up to three incomplete
    bytes. It also tracks whether a token has been seen. Invalid byte sequences are replaced with U+FFFD.

    ``token_bytes`` holds each id's bytes, prefixed with ``separator``, which is stripped from the first token.
    """

    def __init__(self, token_bytes: pa.Array, separator: bytes = b""):
        self._spellings = token_bytes
        self._separator = separator
        self._unfinished, self._started = b"", False

    def feed(self, tokens: Sequence[int] | np.ndarray) -> str:
        """Decode ``tokens`` and return the completed characters. Unknown ids are skipped."""
        ids = np.asarray(tokens, np.int64)
        new_bytes, _ = concat_with_offsets(
            self._spellings.take(ids[(ids >= 0) & (ids < len(self._spellings))])
        )
        if not new_bytes:
            return ""
        data = (
            self._unfinished + new_bytes
            if self._started
            else new_bytes.removeprefix(self._separator)
        )
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished, self._started = data[consumed:], True
        return text

    def finish(self) -> str:
        """Flush any buffered bytes as text and reset the decoder."""
        remaining, self._unfinished, self._started = self._unfinished, b"", False
        return remaining.decode(errors="replace")
