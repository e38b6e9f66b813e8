"""Exploration stage: profile a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonemill.config import CorpusColumns
from tonemill.operators import profile
from tonemill.session import checkpoint
from tonemill.sources.tables import require_columns
from tonemill.sources.versions import publish_tables, read_published


def explore_corpus(
    corpus: DataFrame, path: str, columns: CorpusColumns = CorpusColumns()
) -> DataFrame:
    """Replace the corpus reports at ``path`` and return the ``overview``.

    The texts are scanned once; every report except the preview is derived from the resulting frequency table.
    """
    require_columns(corpus, [columns.id, columns.text, columns.label], "corpus")
    label_column = columns.label
    frequencies = checkpoint(
        profile.length_frequencies(
            corpus, columns.text, [label_column], with_sizes=True
        )
    )
    lengths = frequencies.select(label_column, "measure", "value", "weight")
    word_count_frequencies = frequencies.filter(col("measure") == "word_count")
    reports = {
        "length_density": lambda: profile.length_density(lengths, label_column),
        "length_histogram": lambda: profile.length_histogram(lengths, label_column),
        "label_distribution": lambda: profile.label_distribution(
            word_count_frequencies, label_column, "weight"
        ),
        "overview": lambda: profile.corpus_overview(lengths, label_column),
        "length_stats": lambda: profile.length_stats(lengths),
        "length_box_stats": lambda: profile.length_box_stats(lengths, label_column),
        "column_profile": lambda: profile.column_profile(
            corpus, word_count_frequencies
        ),
        "preview": lambda: profile.preview_rows(corpus, columns),
    }
    publish_tables(corpus.sparkSession, path, reports)
    return read_published(corpus.sparkSession, path, "overview")
