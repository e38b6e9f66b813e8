"""Data profiling for a labelled corpus: columns, labels, samples and text lengths.

Length statistics are computed from a frequency table with one row per group and length. A corpus with
``k`` distinct lengths contains at least about ``k^2/2`` characters, so that table stays small for any
corpus, and exact quantiles over it are cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    grouping,
    inline,
    least,
    length,
    lit,
    octet_length,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tonemill.config import DEFAULT_SEED, CorpusColumns
from tonemill.functions import text
from tonemill.functions.numbers import total
from tonemill.operators import distributions
from tonemill.operators.joins import GroupSummary
from tonemill.operators.ordering import with_row_number
from tonemill.session import checkpoint, spread

MEASURES = ("char_count", "word_count")
WHISKER_IQR_FACTOR = 1.5

_SMALL_ROW_LIMIT = 100
_FIXED_WIDTHS = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
    "bigint": 8,
    "double": 8,
    "timestamp": 8,
}


def _value_sizes(df: DataFrame) -> dict[str, Column]:
    """Build a byte-size expression for each column, keyed by a positional alias. Null values have a null size."""

    def get_byte_size(value: Column, data_type: str) -> Column:
        if data_type in _FIXED_WIDTHS:
            return when(value.isNotNull(), _FIXED_WIDTHS[data_type])
        return octet_length(value.cast("string"))

    return {
        f"_column{i}": get_byte_size(col(f"`{name}`"), data_type)
        for i, (name, data_type) in enumerate(df.dtypes)
    }


def _size_aggregates(size_columns: Iterable[str]) -> list[Column]:
    """Build aggregates for the row count (``weight``) and each size column's non-null ``values`` and ``bytes``."""
    aggregates = (
        struct(count(name).alias("values"), total(name).alias("bytes")).alias(name)
        for name in size_columns
    )
    return [count("*").alias("weight"), *aggregates]


def column_profile(df: DataFrame, size_stats: DataFrame | None = None) -> DataFrame:
    """Compute the type, null count and payload size of every column in a single scan.

    To skip the scan, pass one measure of :func:`length_frequencies` (``with_sizes=True``) as ``size_stats``.
    """
    sizes, n_rows = _value_sizes(df), total("weight")
    if size_stats is None:
        size_stats = df.withColumns(sizes).agg(*_size_aggregates(sizes))

    def build_profile(stats: Column, name: str, data_type: str) -> Column:
        null_count = n_rows - total(stats["values"])
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            n_rows.alias("row_count"),
            null_count.alias("null_count"),
            try_divide(null_count, n_rows).alias("null_share"),
            total(stats["bytes"]).alias("payload_bytes"),
        )

    profiles = array(
        *(
            build_profile(col(size_column), *column)
            for size_column, column in zip(sizes, df.dtypes)
        )
    )
    return size_stats.agg(profiles.alias("profiles")).select(inline("profiles"))


def label_distribution(
    corpus: DataFrame, label: str = "sentiment", weight: str | None = None
) -> DataFrame:
    """Return the count, share of all rows and rank (most frequent first) of each non-null label.

    Rows are weighted by the ``weight`` column if provided.
    """
    counts = checkpoint(
        corpus.groupBy(label).agg(
            (total(weight) if weight else count("*")).alias("n_reviews")
        )
    )
    n_labels, n_rows = counts.agg(count(label), total("n_reviews")).first()
    shares = counts.filter(col(label).isNotNull()).withColumn(
        "share", col("n_reviews") / n_rows
    )
    ranked = with_row_number(
        shares, [desc("n_reviews"), label], "place", first=n_labels
    )
    return ranked.withColumn("place", col("place").cast("int"))


def _first_rows(
    corpus: DataFrame, id_column: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows. For small ``n``, collect the ids first so the text scan can skip most row groups."""
    if n > _SMALL_ROW_LIMIT:
        return corpus.orderBy(*order_by).limit(n)
    id_rows = corpus.orderBy(*order_by).limit(n).select(id_column).collect()
    return corpus.filter(col(id_column).isin([row[0] for row in id_rows]))


def preview_rows(
    corpus: DataFrame, columns: CorpusColumns = CorpusColumns(), n: int = 3
) -> DataFrame:
    """Return the first ``n`` rows by id, with truncated texts."""
    first_n = _first_rows(corpus, columns.id, [col(columns.id)], n)
    return first_n.select(
        columns.id, columns.label, text.preview(col(columns.text)).alias("preview")
    )


def sample_rows(
    corpus: DataFrame,
    columns: CorpusColumns = CorpusColumns(),
    n: int = 5,
    label: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``n`` rows, optionally from one label. The sample is deterministic given the seed and ids."""
    if label is not None:
        corpus = corpus.filter(col(columns.label) == label)
    order_by = [xxhash64(lit(f"sample:{seed}:{label}"), columns.id), col(columns.id)]
    sampled = with_row_number(
        _first_rows(corpus, columns.id, order_by, n), order_by, "draw", first=n
    )
    return sampled.select("draw", *corpus.columns)


def with_lengths(corpus: DataFrame, text_column: str = "review") -> DataFrame:
    """Add ``char_count`` and ``word_count`` of the raw text; both are null for a null text."""
    raw_text = col(text_column)
    return spread(corpus).withColumns(
        {"char_count": length(raw_text), "word_count": text.word_count(raw_text)}
    )


def length_frequencies(
    corpus: DataFrame,
    text_column: str,
    by: Sequence[str],
    measures: Sequence[str] = MEASURES,
    with_sizes: bool = False,
) -> DataFrame:
    """Count texts (``weight``) per group, ``measure`` and length (``value``).

    ``with_sizes`` adds the per-column size statistics that :func:`column_profile` needs.
    """
    sizes = _value_sizes(corpus) if with_sizes else {}
    corpus_with_lengths = with_lengths(corpus.withColumns(sizes), text_column)
    lengths = corpus_with_lengths.unpivot(
        [*by, *sizes], list(measures), "measure", "value"
    )
    return lengths.groupBy(*by, "measure", "value").agg(*_size_aggregates(sizes))


def with_scopes(frequencies: DataFrame, label: str) -> DataFrame:
    """Aggregate length frequencies for the whole corpus (scope ``all``) and for each non-null label."""
    grouping_sets = [["measure", "value"], ["measure", "value", label]]
    scoped = frequencies.groupingSets(grouping_sets, "measure", "value", label).agg(
        when(grouping(label) == 1, "all").otherwise("label").alias("scope"),
        F.sum("weight").alias("weight"),
    )
    return scoped.filter((col("scope") == "all") | col(label).isNotNull())


def summarize_lengths(frequencies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's non-null count ``n``, null count ``n_null`` and ``mean, std, low, high, median``."""
    value = col("value").cast("double")
    weight = col("weight")
    n = F.sum(when(value.isNotNull(), weight).otherwise(0))
    group_window = Window.partitionBy(*by)
    with_mean = frequencies.withColumn(
        "mean",
        try_divide(F.sum(value * weight).over(group_window), n.over(group_window)),
    )
    return with_mean.groupBy(*by).agg(
        n.alias("n"),
        (F.sum(weight) - n).alias("n_null"),
        first("mean").alias("mean"),
        sqrt(try_divide(F.sum(weight * F.pow(value - col("mean"), 2)), n - 1)).alias(
            "std"
        ),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        percentile("value", 0.5, weight).alias("median"),
    )


def with_empty_measures(frequencies: DataFrame) -> DataFrame:
    """Add a zero-weight placeholder row per measure, so that an empty corpus still produces summary rows."""
    placeholders = frequencies.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(MEASURES))).alias("measure"), lit(0).alias("weight")
    )
    return frequencies.unionByName(placeholders, allowMissingColumns=True)


def length_stats(frequencies: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation, min, max and exact median of each measure."""
    return summarize_lengths(with_empty_measures(frequencies), ["measure"]).select(
        "measure",
        col("n").alias("n_texts"),
        col("mean").alias("mean_length"),
        col("std").alias("std_length"),
        col("low").alias("min_length"),
        col("high").alias("max_length"),
        col("median").alias("median_length"),
    )


def corpus_overview(frequencies: DataFrame, label: str) -> DataFrame:
    """Compute row counts and length statistics for the whole corpus and for each label."""
    frequencies = with_empty_measures(frequencies)
    n_rows = (
        frequencies.filter(col("measure") == "word_count").agg(F.sum("weight")).scalar()
    )

    def get_statistic(measure: str, statistic: str) -> Column:
        return F.max(when(col("measure") == measure, col(statistic)))

    n_reviews = F.max(col("n") + col("n_null"))
    summary = summarize_lengths(
        with_scopes(frequencies, label), ["scope", label, "measure"]
    )
    return summary.groupBy("scope", label).agg(
        n_reviews.alias("n_reviews"),
        try_divide(n_reviews, F.max(n_rows)).alias("share"),
        F.max("n_null").alias("null_texts"),
        get_statistic("char_count", "mean").alias("mean_chars"),
        get_statistic("char_count", "median").alias("median_chars"),
        get_statistic("word_count", "mean").alias("mean_words"),
        get_statistic("word_count", "std").alias("std_words"),
        get_statistic("word_count", "median").alias("median_words"),
        get_statistic("word_count", "low").alias("min_word_count"),
        get_statistic("word_count", "high").alias("max_word_count"),
    )


def _word_count_frequencies(frequencies: DataFrame) -> DataFrame:
    return frequencies.filter(
        (col("measure") == "word_count") & col("value").isNotNull()
    )


def length_histogram(frequencies: DataFrame, label: str, bins: int = 50) -> DataFrame:
    """Compute word count histograms for the whole corpus and for each label."""
    word_counts = with_scopes(_word_count_frequencies(frequencies), label)
    by = ["scope", label]
    bounds = word_counts.groupBy(*by).agg(
        F.sum("weight").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return distributions.histogram(
        word_counts, GroupSummary(bounds, by), bins
    ).withColumnRenamed("n_rows", "n_reviews")


def length_box_stats(frequencies: DataFrame, label: str) -> DataFrame:
    """Compute box plot statistics of word counts per label: quartiles, whiskers and outlier counts."""
    value, weight = col("value"), col("weight")
    quartiles = percentile(value, [0.25, 0.5, 0.75], weight).over(
        Window.partitionBy(label)
    )
    with_quartiles = (
        _word_count_frequencies(frequencies)
        .filter(col(label).isNotNull())
        .withColumn("quartiles", quartiles)
    )
    with_quartiles = with_quartiles.withColumns(
        {name: col("quartiles")[i] for i, name in enumerate(("q1", "median", "q3"))}
    )
    q1, q3 = col("q1"), col("q3")
    low_fence = q1 - WHISKER_IQR_FACTOR * (q3 - q1)
    high_fence = q3 + WHISKER_IQR_FACTOR * (q3 - q1)
    return with_quartiles.groupBy(label).agg(
        F.sum(weight).alias("n_texts"),
        *(first(name).alias(name) for name in ("q1", "median", "q3")),
        F.min(when(value >= low_fence, least(value, q1))).alias("whisker_low"),
        F.max(when(value <= high_fence, greatest(value, q3))).alias("whisker_high"),
        total(when(value < low_fence, weight)).alias("low_outliers"),
        total(when(value > high_fence, weight)).alias("high_outliers"),
    )


def length_density(
    frequencies: DataFrame,
    label: str,
    include_labels: Sequence[str] | None = None,
    n_points: int = 100,
) -> DataFrame:
    """Estimate the density of word counts per label, along with the mean and median."""
    label_filter = (
        col(label).isNotNull()
        if include_labels is None
        else col(label).isin(*include_labels)
    )
    word_counts = _word_count_frequencies(frequencies).filter(label_filter)
    summary = GroupSummary(summarize_lengths(word_counts, [label]), [label])
    curves = distributions.density(word_counts, summary, n_points)
    return summary.attach(curves).select(
        *curves.columns,
        col("mean").alias("mean_words"),
        col("median").alias("median_words"),
    )
