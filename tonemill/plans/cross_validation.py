"""K-fold cross-validation of the baseline model, to estimate how much metrics vary between splits."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp, when

from tonemill.config import CorpusColumns, Preparation
from tonemill.functions.numbers import total
from tonemill.functions.scores import prediction
from tonemill.functions.sequences import PADDING_ID, UNKNOWN_ID
from tonemill.models.naive_bayes import CLASS_COUNTS, NaiveBayes
from tonemill.operators.classification import RATIO_METRICS
from tonemill.operators.curves import all_metrics, operating_points
from tonemill.operators.split import stratified_folds
from tonemill.operators.vocabulary import Vocabulary
from tonemill.operators.word_counts import count_words
from tonemill.plans.prepare import labelled
from tonemill.session import checkpoint, materialize, run_concurrently, spread
from tonemill.sources.versions import Versions

N_FOLDS = 5


def cross_validate(
    corpus: DataFrame,
    path: str,
    n_folds: int = N_FOLDS,
    preparation: Preparation = Preparation(),
    columns: CorpusColumns = CorpusColumns(),
) -> DataFrame:
    """Score each fold with a vocabulary and naive Bayes model fitted on the other folds.

    Folds are seeded by ``preparation.seed``. Replaces three tables at ``path``: ``scores`` (each row's id,
    ``label, fold, probability`` and ``prediction``), ``folds`` (per-fold metrics) and ``summary`` (each
    metric's mean and sample standard deviation across folds). Returns ``summary``.

    Each text is cleaned, counted and scored once, regardless of the number of folds: word counts are
    pre-aggregated per fold, and each model is built by summing the counts of its training folds.
    """
    spark = corpus.sparkSession
    unfitted_vocab = Vocabulary.of(preparation)
    with_folds = stratified_folds(
        labelled(corpus, columns), columns.id, n_folds, preparation.seed
    )
    texts = materialize(unfitted_vocab.tokenize(spread(with_folds), "text"), ["fold"])
    word_counts = materialize(
        count_words(
            texts, columns.id, by=["fold", "label"], head_length=preparation.max_len
        )
    )
    class_sizes = checkpoint(texts.groupBy("fold", "label").count())

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        vocabulary, model = _fit(
            unfitted_vocab,
            word_counts.filter(~is_held_out),
            class_sizes.filter(~is_held_out),
        )
        scored = model.score(
            vocabulary.encode_tokens(texts.filter(is_held_out), col("tokens"))
        )
        return scored.select(columns.id, "label", "fold", "probability")

    fold_scores = run_concurrently(
        spark, [partial(score_fold, fold) for fold in range(1, n_folds + 1)]
    )
    scores = reduce(DataFrame.union, fold_scores).withColumn(
        "prediction", prediction(col("probability"))
    )
    with Versions(spark, path).publish() as folder:

        def write_and_reload(name: str, table: DataFrame) -> DataFrame:
            table.write.parquet(f"{folder}/{name}")
            return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

        points = operating_points(write_and_reload("scores", scores), ["fold"])
        return write_and_reload(
            "summary",
            _summarize_folds(write_and_reload("folds", all_metrics(points, ["fold"]))),
        )


def _sum_per_class(count_column: str) -> list[Column]:
    per_class = {
        name: when(col("label") == label, col(count_column))
        for label, name in enumerate(CLASS_COUNTS)
    }
    return [total(count_expr).alias(name) for name, count_expr in per_class.items()]


def _fit(
    unfitted_vocab: Vocabulary, word_counts: DataFrame, class_sizes: DataFrame
) -> tuple[Vocabulary, NaiveBayes]:
    ranking_aggs = F.sum("occurrences").alias("occurrences"), F.min("first_seen").alias(
        "first_seen"
    )
    merged_counts = checkpoint(
        word_counts.groupBy("word").agg(*ranking_aggs, *_sum_per_class("in_head"))
    )
    vocabulary = unfitted_vocab.fit_counts(merged_counts)
    by_id = (
        merged_counts.join(vocabulary.entries, "word", "left")
        .fillna(UNKNOWN_ID, "token_id")
        .groupBy("token_id")
    )
    token_counts = by_id.agg(*(F.sum(name).alias(name) for name in CLASS_COUNTS))
    text_counts = class_sizes.agg(
        lit(PADDING_ID).alias("token_id"), *_sum_per_class("count")
    )
    return vocabulary, NaiveBayes.from_counts(
        token_counts.union(text_counts), vocabulary
    )


def _summarize_folds(fold_metrics: DataFrame) -> DataFrame:
    """Aggregate each metric across folds, skipping folds where it is undefined (e.g. AUC with only one class)."""
    unpivoted = fold_metrics.unpivot(
        "fold", [*RATIO_METRICS, "roc_auc", "pr_auc"], "metric", "value"
    )
    stats = (
        count("value").alias("n_folds"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("deviation"),
    )
    return unpivoted.groupBy("metric").agg(*stats)
