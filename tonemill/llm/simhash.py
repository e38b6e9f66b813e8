"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

A fingerprint is split into segments, whose popcounts are the coordinates of its grid cell. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two cells is a lower bound
on the Hamming distance between their fingerprints. A range join of the occupied cells therefore has
no false negatives, and the candidate pairs are then verified against the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tonemill.llm.components import connected_components
from tonemill.llm.tables import row_key, materialize, select_texts, anti_join_rows
from tonemill.llm.words import (
    TokenizedTexts,
    concat_with_offsets,
    positions_within_runs,
    iter_text_slices,
)
from tonemill.operators.batches import iter_chunks
from tonemill.operators.joins import salted_join
from tonemill.session import spread

_HASH_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimHashing:
    """SimHash over shingles of ``shingle_words`` words, matching up to a Hamming distance of ``max_distance``.

    ``segment_bits`` and ``pack_size`` only affect performance. Narrow segments give a finer grid: with
    ``segment_bits`` of 2, about one in 10^10 pairs of unrelated fingerprints is within grid distance 2,
    and with 4 about one in 10^7. Wider segments give each cell fewer neighbours, which helps at larger
    distances. Skewed cells are verified in buckets of about ``pack_size`` fingerprints.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    segment_bits: int = 2
    pack_size: int = 512

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.pack_size) < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words and pack_size must be positive, and max_distance not negative"
            )
        if self.segment_bits not in (2, 4, 8, 16, 32):
            raise ValueError(
                f"segment_bits must be 2, 4, 8, 16 or 32, got {self.segment_bits}"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return a signed long of the bits set in more than half of the XXH64 hashes of the full text's shingles."""

        @arrow_udf("long")
        def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(_majority_bits(*self._shingle_hashes(texts)))
                for texts in iter_text_slices(batches)
            )

        return simhash(text)

    def cell(self, fingerprint: Column) -> Column:
        """Return the grid coordinates packed into one long, with each segment replaced by its popcount."""
        popcounts = (
            shiftleft(
                bit_count(shiftright(fingerprint, shift).bitwiseAND(self._mask)).cast(
                    "long"
                ),
                shift,
            )
            for shift in range(0, 64, self.segment_bits)
        )
        return reduce(lambda acc, popcount: acc.bitwiseOR(popcount), popcounts)

    def surroundings(self, cells: DataFrame, radius: int) -> DataFrame:
        """Pair each ``cell`` with every grid ``point`` within Manhattan distance ``radius``."""
        moves = [
            (0, 0),
            *(
                (shift, delta)
                for shift in range(0, 64, self.segment_bits)
                for delta in (-1, 1)
            ),
        ]
        moves_col = array(
            *(
                struct(lit(shift).alias("at"), lit(delta).alias("by"))
                for shift, delta in moves
            )
        )
        coord = call_function("shiftright", col("point"), col("at")).bitwiseAND(
            self._mask
        )
        new_coord = coord + col("by")
        new_point = col("point").bitwiseXOR(
            call_function("shiftleft", coord.bitwiseXOR(new_coord), col("at"))
        )
        points = cells.select("cell", col("cell").alias("point"))
        for step in range(radius):
            in_bounds = points.select("*", inline(moves_col)).filter(
                new_coord.between(0, self.segment_bits)
            )
            points = in_bounds.select("cell", new_point.alias("point"))
            points = points.distinct() if step else points
        return points

    @property
    def _mask(self) -> int:
        return (1 << self.segment_bits) - 1

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all shingle hashes and the number of shingles per text."""
        words = TokenizedTexts.split(texts)
        terminated = pc.binary_join_element_wise(
            words.distinct.cast(pa.string()), "", " "
        )
        buffer, offsets = concat_with_offsets(terminated.take(words.codes))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = words.counts - widths + (widths > 0)
        starts = np.repeat(
            np.cumsum(words.counts) - words.counts, counts
        ) + positions_within_runs(counts)
        spans = np.column_stack(
            [offsets[starts], offsets[starts + np.repeat(widths, counts)] - 1]
        )
        hashes = (
            xxh64_intdigest(buffer[start:end], self.seed)
            for chunk in iter_chunks(spans, _HASH_BATCH_SIZE)
            for start, end in zip(*chunk.T.tolist())
        )
        return np.fromiter(hashes, "<u8", len(spans)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes. Per-byte histograms need 8 passes instead of 64."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    n_bins = len(counts) * 256
    lanes = hashes.view(np.uint8).reshape(-1, 8).T
    votes = [
        np.bincount(bin_offsets + lane, minlength=n_bins).reshape(-1, 256)
        @ byte_to_bits
        for lane in lanes
    ]
    return np.packbits(2 * np.hstack(votes) > counts[:, None], axis=1).view("<i8")[:, 0]


def link_fingerprints(
    fingerprints: DataFrame, hasher: SimHashing = SimHashing()
) -> DataFrame:
    """Return each fingerprint pair ``a, b`` within Hamming distance ``max_distance`` exactly once.

    The input must be a materialized table of distinct ``fingerprint`` values. Nearby cells are joined on a
    midpoint. The grid limits the cells per point (65 by default), so no input can skew that join key.
    """
    indexed = materialize(
        fingerprints.select(
            "fingerprint", hasher.cell(col("fingerprint")).alias("cell")
        )
    )
    cells = materialize(
        indexed.groupBy("cell").agg(
            ceil(count("*") / hasher.pack_size).alias("n_packs")
        )
    )

    half_distance = hasher.max_distance // 2
    left_points = hasher.surroundings(
        spread(cells), hasher.max_distance - half_distance
    )
    right_points = hasher.surroundings(spread(cells), half_distance).withColumnRenamed(
        "cell", "other"
    )
    # Force a sort-merge join: Spark's size estimate ignores the dozens of points per cell and would allow a broadcast.
    matches = left_points.join(right_points.hint("merge"), "point").filter(
        col("cell") < col("other")
    )
    cell_pairs = materialize(
        matches.select("cell", "other").distinct().union(cells.select("cell", "cell"))
    )

    sized = salted_join(indexed, cells.filter(col("n_packs") > 1), "cell", "left")
    bucket = pmod(xxhash64("fingerprint"), coalesce("n_packs", lit(1))).alias("pack")
    buckets = materialize(
        sized.groupBy("cell", bucket)
        .agg(collect_list("fingerprint").alias("own"))
        .drop("pack")
    )
    joined = salted_join(
        materialize(salted_join(buckets, cell_pairs, "cell")),
        buckets.toDF("other", "theirs"),
        "other",
    )
    candidates = joined.withColumn("a", explode("own")).withColumn(
        "b", explode("theirs")
    )
    is_unique_pair = (col("cell") != col("other")) | (col("a") < col("b"))
    is_within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= hasher.max_distance
    return candidates.filter(is_unique_pair & is_within_distance).select("a", "b")


def find_simhash_groups(
    docs: DataFrame, hasher: SimHashing = SimHashing()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id, fingerprint, component_id, row_key`` for every input row.

    Matches are transitive, and ``component_id`` is the smallest id in the connected component. Exact
    duplicates share a fingerprint, which enters the similarity join only once. Texts are split on ASCII
    whitespace with A-Z lowercased. Every occurrence of a shingle counts, and a tie leaves the bit at 0.
    A text shorter than a shingle is treated as a single shingle.

    Null texts and texts without words get fingerprint 0 and are matched normally. Duplicate rows are
    preserved, and a shared id does not imply a match. Rows with a null id are matched too; a group of
    only such rows has a null ``component_id``. Empty input returns no rows, and other columns are ignored.
    """
    fingerprint = hasher.fingerprint(col("text")).alias("fingerprint")
    hashed = materialize(
        select_texts(docs).select(row_key().alias("row_key"), fingerprint)
    )
    nodes = materialize(
        hashed.groupBy("fingerprint").agg(F.min("row_key.doc_id").alias("first_id"))
    )

    roots = connected_components(link_fingerprints(nodes, hasher)).withColumnRenamed(
        "node", "fingerprint"
    )
    members = nodes.join(roots, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    members = materialize(members)
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup = salted_join(members, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return salted_join(hashed, lookup, "fingerprint").select(
        "row_key.doc_id", "fingerprint", "component_id", "row_key"
    )


def drop_simhash_duplicates(
    docs: DataFrame, hasher: SimHashing = SimHashing()
) -> DataFrame:
    """Keep the rows with the smallest id in each :func:`find_simhash_groups` group, preserving all columns."""
    duplicates = find_simhash_groups(docs, hasher).filter(
        ~col("doc_id").eqNullSafe(col("component_id"))
    )
    return anti_join_rows(docs, materialize(duplicates.select("row_key")))
