"""URL filtering with glob-based allow and block rules, all matched in a single pass over each URL."""

from __future__ import annotations

import posixpath
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
)

from tonemill.llm.words import iter_text_slices
from tonemill.operators.batches import iter_chunks
from tonemill.operators.joins import MAX_BROADCAST_BYTES
from tonemill.sources.tables import require_columns

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_GLOB_ELEMENT = re.compile(r"\\.|\*+|.", re.DOTALL)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MAX_STATE_WORDS = 1 << 20
_STEPS_BETWEEN_CHECKS = 64


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs whose concatenated host and path fully match one of the ``globs``.

    In a glob, ``?`` matches one character and ``*`` any sequence of characters, both excluding ``/``.
    ``**`` matches any sequence including ``/``, and a backslash escapes the next character.
    """

    verdict: str
    name: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, got {self.verdict!r}"
            )

    @classmethod
    def glob(cls, verdict: str, glob: str) -> UrlRule:
        return cls(verdict, glob, (glob,))

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "/") -> UrlRule:
        """Create a rule matching the prefix ``path`` on a host and all its subdomains."""
        if not path.startswith("/"):
            raise ValueError(f"A path begins with a slash, got {path!r}")
        name = host.translate(_ASCII_LOWER) + path
        escaped = re.sub(r"[\\*?]", r"\\\g<0>", name)
        return cls(verdict, name, (f"{escaped}**", f"*.{escaped}**"))


class GlobAutomaton:
    """A Shift-And automaton for multiple globs, with its states stored as a bit vector of 64-bit words.

    Each glob has a start bit and one bit per character it must consume; a star is a self-loop on the
    preceding bit. Each input character shifts the active bits by one, applies its advance mask, and
    retains the bits in its loop mask. No character advances into a start bit, so state cannot leak
    between adjacent globs. Matching exits early once no further input can change the active bits.
    """

    def __init__(self, globs: Sequence[str]):
        parsed = [_GLOB_ELEMENT.findall(glob) for glob in globs]
        self._alphabet = np.array(
            sorted(
                {ord("/"), *(ord(element[-1]) for glob in parsed for element in glob)}
            )
        )
        n_bits = sum(1 + sum(element[0] != "*" for element in glob) for glob in parsed)
        shape = (len(self._alphabet) + 1, n_bits // 64 + 1)
        if 2 * 8 * shape[0] * shape[1] > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"The masks of these {len(globs)} globs would exceed {MAX_BROADCAST_BYTES} bytes"
            )
        self._advance = np.zeros(shape, np.uint64)
        self._loop = np.zeros(shape, np.uint64)
        self._start = np.zeros(shape[1], np.uint64)
        self._final = np.zeros(shape[1], np.uint64)

        char_to_row = {chr(code): row for row, code in enumerate(self._alphabet)}
        not_slash = np.arange(shape[0]) != char_to_row["/"]
        accepting, bit = [], -1
        for glob in parsed:
            bit += 1
            self._start[bit // 64] |= np.uint64(1 << bit % 64)
            for element in glob:
                if element[0] == "*":
                    self._loop[
                        not_slash if element == "*" else slice(None), bit // 64
                    ] |= np.uint64(1 << bit % 64)
                else:
                    bit += 1
                    rows = not_slash if element == "?" else char_to_row[element[-1]]
                    self._advance[rows, bit // 64] |= np.uint64(1 << bit % 64)
            accepting.append(bit)
            if glob and glob[-1].startswith("**"):
                self._final[bit // 64] |= np.uint64(1 << bit % 64)
        self._accepting = np.array(accepting, np.uint64)

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or the number of globs if none matches."""
        batch_size = max(
            1, _MAX_STATE_WORDS // max(len(self._start), len(self._accepting))
        )
        return np.concatenate(
            [
                np.zeros(0, np.int64),
                *map(self._simulate, iter_chunks(texts, batch_size)),
            ]
        )

    def _simulate(self, texts: Sequence[str]) -> np.ndarray:
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        symbols = np.where(
            np.isin(codes, self._alphabet),
            np.searchsorted(self._alphabet, codes),
            len(self._alphabet),
        )
        lengths = np.array([len(text) for text in texts])
        # Sort by descending length so that texts with remaining input are always the leading rows.
        order = np.argsort(-lengths)
        starts = (np.cumsum(lengths) - lengths)[order]
        states = np.tile(self._start, (len(texts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            active = states[:n_active]
            current_symbols = symbols[starts[:n_active] + position]
            if (
                position % _STEPS_BETWEEN_CHECKS == 0
                and not (active & ~self._final).any()
            ):
                break
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            active[:] = (shifted & self._advance[current_symbols]) | (
                active & self._loop[current_symbols]
            )
        accepted = (
            states[:, self._accepting // 64] >> self._accepting % 64
        ) & np.uint64(1)
        return np.column_stack([accepted > 0, np.ones(len(texts), bool)]).argmax(
            axis=1
        )[np.argsort(order)]


def extract_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, excluding the query and fragment."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def canonical(address: str) -> str:
    """Strip userinfo, port and trailing host dots, and resolve percent escapes, dot segments and repeated slashes."""
    authority, _, path = address.partition("/")
    host = re.sub(r":[0-9]*\Z", "", authority.rpartition("@")[2]).rstrip(".")
    path = f"/{unquote(path)}"
    resolved = posixpath.normpath(f"/.{path}").rstrip("/")
    return host + resolved + "/" * path.endswith(("/", "/.", "/.."))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Apply URL rules, adding or replacing the ``host``, ``path``, ``rule`` (matched name) and ``verdict`` columns.

    The matching rule with the longest name takes precedence, with ties broken by rule order. If no rule
    matches the raw URL, ``rule`` is null and the verdict comes from matching its :func:`canonical` form,
    falling back to ``default``. A null URL, or one without ``://``, has an empty host and path. Rows are
    evaluated independently, with no length limit and no shuffle. Empty input returns no rows.
    """
    require_columns(pages, [url_col], "table of pages")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    automaton = GlobAutomaton([glob for rule in sorted_rules for glob in rule.globs])
    outcomes = [
        (rule.name, rule.verdict) for rule in sorted_rules for _ in rule.globs
    ] + [(None, default)]
    names, verdicts = (pa.array(column, pa.string()) for column in zip(*outcomes))

    @arrow_udf("struct<rule: string, verdict: string>")
    def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for addresses in iter_text_slices(batches):
            raw_matches = automaton.first_match(addresses.to_pylist())
            unmatched = np.flatnonzero(raw_matches == len(names) - 1)
            matches = raw_matches.copy()
            matches[unmatched] = automaton.first_match(
                [*map(canonical, addresses.take(unmatched).to_pylist())]
            )
            yield pa.StructArray.from_arrays(
                [names.take(raw_matches), verdicts.take(matches)], ["rule", "verdict"]
            )

    outcome = match_rules(concat("host", "path"))
    parsed_pages = pages.withColumns(extract_host_and_path(col(url_col)))
    return parsed_pages.withColumns(
        {"rule": outcome["rule"], "verdict": outcome["verdict"]}
    )
