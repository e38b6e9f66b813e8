"""Grid search over vocabulary size and maximum sequence length, using the validation split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tonemill.config import CorpusColumns, Preparation, Training
from tonemill.functions.sequences import cap_ids
from tonemill.operators.classification import with_ratio_metrics
from tonemill.operators.curves import roc_auc
from tonemill.operators.runs import flag_best
from tonemill.operators.word_counts import truncation_stats
from tonemill.plans.prepare import Dataset, prepare_dataset
from tonemill.plans.train import fit_classifier
from tonemill.session import checkpoint, run_concurrently

_CANDIDATE_COLUMNS = ("candidate", "max_words", "max_len")


def _score_candidate(
    widest: Dataset, candidate: int, max_words: int, max_len: int
) -> DataFrame:
    sequence = cap_ids(F.slice("sequence", 1, max_len), max_words)
    preparation = replace(widest.preparation, max_words=max_words, max_len=max_len)
    dataset = replace(
        widest,
        preparation=preparation,
        rows=widest.rows.withColumn("sequence", sequence),
    )
    classifier, _ = fit_classifier(
        dataset, "bag_of_words", Training(stop_on_convergence=True)
    )
    param_columns = [
        lit(value).alias(name)
        for name, value in zip(_CANDIDATE_COLUMNS, (candidate, max_words, max_len))
    ]
    return checkpoint(
        classifier.score(dataset.split("val", "test")).select(
            *param_columns, "split", "label", "probability"
        )
    )


def sweep_limits(
    corpus: DataFrame,
    path: str,
    word_caps: Sequence[int],
    length_limits: Sequence[int],
    preparation: Preparation = Preparation(),
    columns: CorpusColumns = CorpusColumns(),
) -> DataFrame:
    """Train a bag-of-words model for each ``(max_words, max_len)`` pair and flag the best validation F1.

    Ties go to the smaller limits. The corpus is prepared once, at ``path``, with the largest limits. The other
    datasets are derived from it by truncating sequences and mapping rarer token ids to the out-of-vocabulary id.
    """
    base_dataset = prepare_dataset(
        corpus,
        path,
        replace(preparation, max_words=max(word_caps), max_len=max(length_limits)),
        columns,
    )
    candidates = enumerate(product(sorted(set(word_caps)), sorted(set(length_limits))))
    jobs = [
        partial(_score_candidate, base_dataset, index, *limits)
        for index, limits in candidates
    ]
    scores = reduce(DataFrame.unionByName, run_concurrently(corpus.sparkSession, jobs))

    def get_split_metric(split: str, metric: str) -> Column:
        return F.max(when(col("split") == split, col(metric)))

    results = (
        with_ratio_metrics(roc_auc(scores, [*_CANDIDATE_COLUMNS, "split"]))
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(
            coalesce(get_split_metric("val", "f1_score"), lit(0.0)).alias("val_f1"),
            get_split_metric("test", "f1_score").alias("test_f1"),
            get_split_metric("test", "roc_auc").alias("test_roc_auc"),
        )
        .join(
            truncation_stats(base_dataset.rows, sorted(set(length_limits))), "max_len"
        )
    )
    return flag_best(checkpoint(results), [], "val_f1", "candidate").select(
        "max_words",
        "max_len",
        lit(base_dataset.sizes["val"]).cast("long").alias("val_samples"),
        lit(base_dataset.sizes["test"]).cast("long").alias("test_samples"),
        col("truncated_sequences").alias("truncated_texts"),
        "val_f1",
        "test_f1",
        "test_roc_auc",
        "is_best",
    )
