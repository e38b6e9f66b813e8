"""An n-gram language model with Good-Turing discounts and Katz backoff, kept in partitioned tables.

A seen n-gram gets its discounted count's share of its context. What the discounts free goes to the
unseen words in proportion to the next shorter model, and at the shortest to the unknown word. No
n-gram is pruned, and n-grams are exact rows of word ids, not hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    col,
    get,
    greatest,
    least,
    lit,
    log10,
    octet_length,
)
from pyspark.sql.types import StructField, StructType

from tonemill.llm.lexicon import (
    NO_WORD,
    START,
    Block,
    Lexicon,
    WordCounts,
    repartition_by_chunk,
    compute_chunk_count,
)
from tonemill.llm.packets import (
    pack_by_shard,
    distinct_rows,
    pack,
    row_codes,
    shard_order,
    unpack,
)
from tonemill.llm.tables import materialize
from tonemill.llm.words import mix64
from tonemill.operators.joins import broadcast_if_small, salted_join
from tonemill.operators.ordering import with_row_number
from tonemill.sources import files
from tonemill.sources.versions import Versions

SHARD_TOKENS = 1 << 20

# Counts up to this threshold are re-estimated by Good-Turing; larger ones are considered reliable.
_MAX_DISCOUNTED = 5
# Reliable counts are still discounted by this much, so every context reserves some mass for unseen words.
_RESERVED_MASS = 0.01
_BYTES_AT_ONCE = 16 << 20
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, n_backed_off long, base_score double, score double"
)


def good_turing_discounts(frequencies: Mapping[int, int]) -> np.ndarray:
    """Compute absolute discounts by count from the count-of-counts. The last applies to all reliable counts.

    Sparse or heavily duplicated text makes the frequencies so uneven that Katz's estimate can fall outside
    (0, count), in which case they are smoothed first. With fewer than two nonzero frequencies, the discount is 0.5.
    """
    count_freqs = np.array(
        [frequencies.get(count, 0) for count in range(_MAX_DISCOUNTED + 2)], float
    )
    counts = np.arange(1, _MAX_DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = (_MAX_DISCOUNTED + 1) * count_freqs[-1] / count_freqs[1]
        discounts = (counts - (counts + 1) * count_freqs[2:] / count_freqs[1:-1]) / (
            1 - cutoff_ratio
        )
    if np.count_nonzero(count_freqs[1:]) < 2:
        discounts = np.full(len(counts), 0.5)
    elif not (cutoff_ratio < 1 and np.all((discounts > 0) & (discounts < counts))):
        discounts = _smoothed_discounts(count_freqs, counts)
    return np.array([0.0, *discounts, _RESERVED_MASS])


def _smoothed_discounts(count_freqs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute Katz discounts, always in (0, count), from a power-law fit of the frequencies (Gale and Sampson, 1995)."""
    observed = np.flatnonzero(count_freqs[1:]) + 1
    exponent = (
        1
        + np.polyfit(
            np.log(observed),
            np.log(count_freqs[observed]),
            1,
            w=np.sqrt(count_freqs[observed]),
        )[0]
    )
    log_step = np.log1p(1 / counts)
    log_span = np.log(_MAX_DISCOUNTED + 1)
    fraction = (
        np.expm1(exponent * log_step) / np.expm1(exponent * log_span)
        if exponent
        else log_step / log_span
    )
    # Clip because a very steep power law would round the discount to the full count or to zero.
    return np.clip(counts * fraction, _RESERVED_MASS, counts - _RESERVED_MASS)


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts.take(counts, mode="clip")


def _discounted_column(discounts: np.ndarray) -> Column:
    return col("count") - get(
        lit(discounts.tolist()), least("count", lit(len(discounts) - 1)).cast("int")
    )


class Unigrams:
    """The discounted unigram model, and the add-one smoothed model used as a baseline."""

    def __init__(self, words: WordCounts):
        counts, freqs = words.spectrum()
        self.words = words
        self.n_tokens = int(counts @ freqs)
        self.n_types = int(freqs.sum())
        self._discounts = good_turing_discounts(
            {n: freqs[counts == n].sum() for n in range(_MAX_DISCOUNTED + 2)}
        )
        self._freed = (
            self._discounts.take(counts, mode="clip") @ freqs if self.n_tokens else 1.0
        )

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(
            counts > 0, _apply_discounts(counts, self._discounts), self._freed
        ) / max(self.n_tokens, 1)

    def add_one_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.n_tokens + self.n_types + 1)


def _word_columns(order: int) -> list[str]:
    """Return word column names, numbered back from the last word so an n-gram and its suffix share columns."""
    return [f"back{distance}" for distance in reversed(range(order))]


def _assign_shards(columns: Sequence[np.ndarray], n_shards: int) -> np.ndarray:
    """Hash-partition n-grams on all their words to avoid skew from frequent words or contexts."""
    hashes = reduce(
        lambda acc, column: mix64(acc + column.view(np.uint64)), columns, np.uint64(0)
    )
    return (hashes % np.uint64(n_shards)).view(np.int64)


def count_ngrams(corpus: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the ``count`` of every n-gram in an encoded corpus, pre-aggregating each block before the shuffle.

    Each shard aggregates its packets incrementally, so an n-gram that occurs in every block uses no extra memory.
    """
    names = _word_columns(order)

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                ngrams, codes = Block.read(batch, row_idx).ngrams(order)
                yield pack_by_shard(
                    _assign_shards(ngrams, n_shards),
                    {**dict(zip(names, ngrams)), "count": np.bincount(codes)},
                )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys([*names, "count"], np.zeros(0, np.int64))
        for packets in _coalesce_batches(batches):
            *words, counts = (
                np.append(values, unpack(packets[name])[0])
                for name, values in totals.items()
            )
            ngrams, codes = distinct_rows(words)
            totals = dict(
                zip(totals, [*ngrams, np.bincount(codes, counts).astype(np.int64)])
            )
        yield pa.record_batch(totals)

    packets = corpus.mapInArrow(
        count_per_block, _build_schema("shard long", [*names, "count"], "binary")
    )
    by_shard = repartition_by_chunk(packets, "shard", n_shards).groupBy("shard")
    return materialize(
        by_shard.applyInArrow(merge_counts, _build_schema("count long", names, "long"))
    )


def _build_schema(first: str, names: Sequence[str], kind: str) -> str:
    return ", ".join([first, *(f"{name} {kind}" for name in names)])


@dataclass(frozen=True, eq=False)
class KatzModel:
    """A Katz backoff model. Each ``entries`` row has ``order`` left-padded word ids and ``count`` or ``log_backoff``."""

    lexicon: Lexicon
    entries: DataFrame
    discounts: Mapping[int, np.ndarray]

    @property
    def order(self) -> int:
        return max(self.discounts)

    @property
    def n_train_tokens(self) -> int:
        return Unigrams(self.lexicon.counts).n_tokens

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 2) -> KatzModel:
        """Fit the model on each full ``text``: its words followed by one end token. Null text is treated as empty.

        Duplicate rows are counted every time they occur. With empty input, every token is unknown and has
        probability 1.
        """
        lexicon = Lexicon.count(docs)
        return cls.fit_encoded(lexicon, lexicon.encode(docs), order)

    @classmethod
    def fit_encoded(
        cls, lexicon: Lexicon, corpus: DataFrame, order: int = 2
    ) -> KatzModel:
        """Fit the model on an encoded corpus, which must hold the same documents ``lexicon`` was built from."""
        if order < 2:
            raise ValueError(f"Backoff needs an order of at least 2, got {order}")
        unigrams = Unigrams(lexicon.counts)
        n_shards = compute_chunk_count(corpus, unigrams.n_tokens, SHARD_TOKENS)

        @arrow_udf("double")
        def unigram_probability(ids: pa.Array) -> pa.Array:
            return pa.array(unigrams.probability(unigrams.words.of(ids.to_numpy())))

        tables = []
        discounts = {}
        lower_order_probs = None
        for length in range(2, order + 1):
            names = _word_columns(length)
            ngram_counts = count_ngrams(corpus, length, n_shards)
            # The n-gram consisting only of start tokens provides a context count and is never predicted.
            seen = ngram_counts.filter(col("back0") != START)
            count_freqs = (
                seen.filter(col("count") <= _MAX_DISCOUNTED + 1)
                .groupBy("count")
                .agg(F.count("*"))
            )
            discounts[length] = good_turing_discounts(dict(count_freqs.collect()))
            seen = seen.withColumn("kept", _discounted_column(discounts[length]))

            if lower_order_probs is None:
                with_lower_order = seen.withColumn(
                    "shorter", unigram_probability("back0")
                )
            else:
                with_lower_order = salted_join(seen, lower_order_probs, names[1:])
            contexts = with_lower_order.groupBy(*names[:-1]).agg(
                F.sum("count").alias("total"),
                F.sum(col("count") - col("kept")).alias("freed"),
                greatest(1 - F.sum("shorter"), lit(np.finfo(float).eps)).alias(
                    "unseen"
                ),
            )
            log_backoff = log10(col("freed") / col("total") / col("unseen"))
            contexts = materialize(
                contexts.select(*names[:-1], "total", log_backoff.alias("log_backoff"))
            )
            tables += [
                ngram_counts,
                contexts.drop("total").toDF(*names[1:], "log_backoff"),
            ]
            if length < order:
                with_totals = salted_join(seen, contexts, names[:-1])
                lower_order_probs = with_totals.select(
                    *names, (col("kept") / col("total")).alias("shorter")
                )

        entries = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tables,
        )
        return cls(
            lexicon,
            entries.fillna(NO_WORD).select(
                *_word_columns(order), "count", "log_backoff"
            ),
            discounts,
        )

    def save(self, path: str) -> None:
        spark = self.entries.sparkSession
        words = self.lexicon.counts
        with Versions(spark, path).publish() as model_dir:
            self.lexicon.table.write.parquet(f"{model_dir}/lexicon")
            self.entries.write.parquet(f"{model_dir}/entries")
            discounts = {
                length: values.tolist() for length, values in self.discounts.items()
            }
            metadata = {
                "first_ids": words.first_ids.tolist(),
                "counts": words.counts.tolist(),
                "discounts": discounts,
            }
            files.write_json(spark, f"{model_dir}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        model_dir = Versions(spark, path).require_latest("language model")
        metadata = files.read_json(spark, f"{model_dir}/model.json")
        words = WordCounts(
            np.array(metadata["first_ids"]), np.array(metadata["counts"])
        )
        discounts = {
            int(length): np.array(values)
            for length, values in metadata["discounts"].items()
        }
        lexicon = Lexicon(spark.read.parquet(f"{model_dir}/lexicon"), words)
        return cls(lexicon, spark.read.parquet(f"{model_dir}/entries"), discounts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each full ``text``, producing one output row per input row regardless of its ``doc_id``.

        Returns ``doc_id``, ``n_tokens`` (words plus the end token), ``n_known``, ``n_backed_off`` (tokens whose
        highest-order n-gram is unseen), ``score`` (the text's log10 probability) and ``base_score`` (the same
        under add-one unigrams). Null or empty text is scored as just the end token. Other columns are ignored.
        """
        return self.score_encoded(self.lexicon.encode(docs))

    def score_encoded(self, corpus: DataFrame) -> DataFrame:
        """Score blocks encoded with this model's lexicon.

        Each block requests its distinct n-grams from the shards that store them, receives counts and
        backoff weights in request order, and runs the backoff recursion over its tokens. Each shard keeps
        only its own entries in memory and streams the requests, regardless of the number of blocks.
        """
        n_blocks, n_bytes = corpus.agg(F.count("*"), F.sum(octet_length("ids"))).first()
        estimated_load = self.entries.count() + (n_bytes or 0) * (self.order - 1) // 2
        n_shards = compute_chunk_count(corpus, estimated_load, SHARD_TOKENS)
        scorer = _Scorer(Unigrams(self.lexicon.counts), self.discounts, n_shards)
        key_cols = _word_columns(self.order)
        value_cols = ["count", "log_backoff"]
        block_ids = broadcast_if_small(
            with_row_number(corpus.select("block"), ["block"], "number")
        )
        corpus = corpus.join(block_ids, "block").select(
            col("number").cast("int").alias("block"), "doc_ids", "ids"
        )

        requests = corpus.mapInArrow(
            scorer.questions,
            _build_schema("shard long", key_cols, "binary") + ", block int",
        )
        entries = self.entries.mapInArrow(
            scorer.holdings,
            _build_schema("shard long", [*key_cols, *value_cols], "binary"),
        )
        packets = repartition_by_chunk(
            entries.unionByName(requests, allowMissingColumns=True), "shard", n_shards
        )
        entries_first = packets.sortWithinPartitions("shard", asc_nulls_first("block"))
        responses = entries_first.mapInArrow(
            scorer.answers, _build_schema("block int, shard int", value_cols, "binary")
        )
        blocks, lookups = (
            repartition_by_chunk(df, "block", n_blocks).groupBy("block")
            for df in (corpus, responses)
        )
        doc_id = StructField("doc_id", corpus.schema["doc_ids"].dataType.elementType)
        schema = StructType([doc_id, *StructType.fromDDL(_SCORES_SCHEMA)])
        # Use a lambda: Spark counts the function's parameters and would mistake a method's self for the grouping key.
        return blocks.cogroup(lookups).applyInArrow(
            lambda left, right: scorer.scores(left, right), schema
        )


class _Scorer:
    """The executor-side steps of :meth:`KatzModel.score_encoded`."""

    def __init__(
        self, unigrams: Unigrams, discounts: Mapping[int, np.ndarray], n_shards: int
    ):
        self._unigrams = unigrams
        self._discounts = discounts
        self._n_shards = n_shards
        self._order = max(discounts)
        self._names = _word_columns(self._order)

    def _wanted(self, block: Block) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return a block's distinct n-grams and, per length, the index of the n-gram ending at each position."""
        padded_ngrams, indices, n_rows = [], [], 0
        for length in range(1, self._order + 1):
            ngrams, codes = block.ngrams(length)
            padded_ngrams.append(
                [np.full_like(ngrams[0], NO_WORD)] * (self._order - length) + ngrams
            )
            indices.append(codes + n_rows)
            n_rows += len(ngrams[0])
        return [np.concatenate(column) for column in zip(*padded_ngrams)], indices

    def questions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"]):
                ngrams, _ = self._wanted(Block.read(batch, row_idx))
                packets = pack_by_shard(
                    _assign_shards(ngrams, self._n_shards),
                    dict(zip(self._names, ngrams)),
                )
                yield packets.append_column("block", pa.repeat(block_id, len(packets)))

    def holdings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _coalesce_batches(batches):
            columns = {name: entries[name].to_numpy() for name in entries.column_names}
            yield pack_by_shard(
                _assign_shards([columns[name] for name in self._names], self._n_shards),
                columns,
            )

    def answers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serve lookup requests. Packets must be grouped by shard, with each shard's entries before its requests."""
        for _, shard_runs in groupby(
            _split_at_boundaries(batches), lambda run: run["shard"][0].as_py()
        ):
            entries = []
            for is_request, runs in groupby(
                shard_runs, lambda run: run["block"][0].is_valid
            ):
                if is_request:
                    for requests in _coalesce_batches(runs):
                        yield from self._look_up(
                            requests, pa.Table.from_batches(entries, requests.schema)
                        ).to_batches()
                else:
                    entries.extend(runs)

    def _look_up(self, requests: pa.Table, entries: pa.Table) -> pa.Table:
        ngrams, offsets = zip(*(unpack(requests[name]) for name in self._names))
        combined = [
            np.append(column, unpack(entries[name])[0])
            for column, name in zip(ngrams, self._names)
        ]
        request_keys, entry_keys = np.split(row_codes(combined), [len(ngrams[0])])
        responses = {"block": requests["block"], "shard": requests["shard"]}
        for name in ("count", "log_backoff"):
            values = unpack(entries[name])[0]
            rows = np.flatnonzero(values)
            rows = rows[np.argsort(entry_keys[rows])]
            sorted_keys = np.append(entry_keys[rows], -1)
            values = np.append(values[rows], 0)
            positions = np.searchsorted(sorted_keys[:-1], request_keys)
            responses[name] = pack(
                values[positions] * (sorted_keys[positions] == request_keys), offsets[0]
            )
        return pa.table(responses)

    def scores(self, blocks: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block.read(blocks, 0)
        ngrams, indices = self._wanted(block)
        inverse_order = np.empty_like(ngrams[0])
        inverse_order[shard_order(_assign_shards(ngrams, self._n_shards))] = np.arange(
            len(inverse_order)
        )
        responses = responses.sort_by("shard")
        ngram_counts, log_backoffs = (
            unpack(responses[name])[0][inverse_order]
            for name in ("count", "log_backoff")
        )
        word_counts = self._unigrams.words.of(block.words)
        counts = [word_counts[block.ranks], *(ngram_counts[idx] for idx in indices[1:])]

        def log_probability(length: int, positions: np.ndarray) -> np.ndarray:
            """Return the log10 probability of each token at ``positions`` given the previous ``length - 1`` tokens."""
            if length == 1:
                return np.log10(self._unigrams.probability(word_counts))[
                    block.ranks[positions]
                ]
            count = counts[length - 1][positions]
            seen, result = count > 0, np.empty(len(positions))
            discounted = _apply_discounts(count[seen], self._discounts[length])
            result[seen] = np.log10(
                discounted / counts[length - 2][positions[seen] - 1]
            )
            backoff = log_backoffs[indices[length - 2][positions[~seen] - 1]].view(
                float
            )
            result[~seen] = backoff + log_probability(length - 1, positions[~seen])
            return result

        tokens = np.flatnonzero(~block.is_start)
        starts = np.flatnonzero(block.is_start)
        per_token = {
            "n_tokens": np.ones(len(tokens), bool),
            "n_known": counts[0][tokens] > 0,
            "n_backed_off": counts[-1][tokens] == 0,
            "base_score": np.log10(self._unigrams.add_one_probability(word_counts))[
                block.ranks[tokens]
            ],
            "score": log_probability(self._order, tokens),
        }
        offsets = starts - np.arange(len(starts))
        return pa.table(
            {"doc_id": block.doc_ids}
            | {name: np.add.reduceat(x, offsets) for name, x in per_token.items()}
        )


def _split_at_boundaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the shard changes or the packets switch from model entries to lookup requests."""
    for batch in batches:
        run_keys = 2 * batch["shard"].to_numpy().astype(np.int64) + np.asarray(
            batch["block"].is_valid()
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(run_keys, prepend=-1)), len(batch)]
        ):
            yield batch[start:stop]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
