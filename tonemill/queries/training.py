"""Queries that train classifiers on the reviews: single models, end-to-end experiments and comparisons."""

from functools import reduce
from itertools import islice

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tonemill.config import DEFAULT_SEED, Preparation, Training
from tonemill.functions.scores import cross_entropy, prediction
from tonemill.models.feature_models import SuppliedModel
from tonemill.models.features import FeatureSpace
from tonemill.models.records import (
    Epoch,
    best_epoch_by_accuracy,
    history_to_table,
    best_epoch_by_loss,
)
from tonemill.models.shapes import LOGISTIC, ModelShape
from tonemill.models.text_model import TextModel
from tonemill.models.word_vectors import WordVectors
from tonemill.operators.classification import CONFUSION_CELLS, RATIO_METRICS
from tonemill.operators.history import CURVES
from tonemill.operators.runs import COMPARED_METRICS
from tonemill.plans import experiment
from tonemill.plans.epochs import EpochTrainer
from tonemill.plans.prepare import Dataset, prepare_dataset
from tonemill.plans.sweep import sweep_limits
from tonemill.plans.train import FINAL, fit_classifier, train_model
from tonemill.session import new_temp_path, spread
from tonemill.sources.tables import read_table, table_path
from tonemill.sources.versions import read_published

# For jobs that need only the fitted model, not its learning curve.
_TRAIN_TO_CONVERGENCE = Training(stop_on_convergence=True)


def _load_word_vectors(spark: SparkSession, data_dir: str) -> WordVectors:
    vocab_df = read_table(spark, data_dir, "saved_vocabulary")
    vectors_df = read_table(spark, data_dir, "token_vectors")
    return WordVectors.from_tables(vocab_df, vectors_df)


def _source_paths(data_dir: str) -> dict[str, str]:
    return {"data_path": table_path(data_dir, "reviews")}


def _prepare_reviews(
    spark: SparkSession, data_dir: str, vectors: WordVectors | None = None
) -> Dataset:
    return prepare_dataset(
        read_table(spark, data_dir, "reviews"),
        new_temp_path(spark, "dataset"),
        vectors=vectors,
    )


def _select_score_columns(scored_df: DataFrame) -> DataFrame:
    prediction_col = prediction(col("probability")).alias("prediction")
    return scored_df.select(
        "review_id", "label", "split", "probability", prediction_col
    )


def _fit_and_score(dataset: Dataset, model_type: str) -> DataFrame:
    classifier, _ = fit_classifier(dataset, model_type, _TRAIN_TO_CONVERGENCE)
    return _select_score_columns(classifier.score(dataset.rows))


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on word counts, save it with its metadata and loss history, and score every review."""
    dataset = _prepare_reviews(spark, data_dir)
    model = train_model(
        dataset, "bag_of_words", new_temp_path(spark, "model"), _TRAIN_TO_CONVERGENCE
    )
    return _select_score_columns(model.classifier.score(dataset.rows))


def ngram_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every review using binary n-gram features (n = 1 to 5) to capture negation."""
    return _fit_and_score(_prepare_reviews(spark, data_dir), "ngram")


def sequence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every review with a perceptron on the saved word vectors, pooled over each half of the text."""
    return _fit_and_score(
        _prepare_reviews(spark, data_dir, _load_word_vectors(spark, data_dir)),
        "sequence",
    )


def ensemble_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every review with a single classifier that combines n-gram features and pooled word vectors."""
    return _fit_and_score(
        _prepare_reviews(spark, data_dir, _load_word_vectors(spark, data_dir)),
        "ensemble",
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's probability from the trained model and from a reloaded copy applied to the raw text."""
    dataset = _prepare_reviews(spark, data_dir)
    path = new_temp_path(spark, "model")
    trained_model = train_model(dataset, "bag_of_words", path, _TRAIN_TO_CONVERGENCE)
    loaded_model = TextModel.load(spark, f"{path}/{FINAL}")
    before_df = trained_model.classifier.score(dataset.rows).withColumnRenamed(
        "probability", "probability_before"
    )
    after_df = loaded_model.score_texts(
        spread(read_table(spark, data_dir, "reviews")), "review"
    )
    return before_df.join(after_df, "review_id").select(
        "review_id",
        "label",
        "split",
        "probability_before",
        col("probability").alias("probability_after"),
        *_sample_counts(loaded_model),
    )


def validated_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping, best-model checkpointing and learning rate halving; return the epoch history."""
    history = train_model(
        _prepare_reviews(spark, data_dir), LOGISTIC, new_temp_path(spark, "model")
    ).history
    best_epochs = {
        "is_restored": best_epoch_by_loss(history),
        "is_checkpoint": best_epoch_by_accuracy(history),
    }
    flag_cols = {
        name: col("epoch").eqNullSafe(best and best.epoch)
        for name, best in best_epochs.items()
    }
    return (
        spark.createDataFrame(history_to_table(history))
        .drop("attempt")
        .withColumns(flag_cols)
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run after three epochs, resume it from its saved state, and return the full history."""
    path = new_temp_path(spark, "run")
    dataset = prepare_dataset(read_table(spark, data_dir, "reviews"), f"{path}/dataset")
    list(islice(EpochTrainer(dataset, LOGISTIC, f"{path}/model").epochs(), 3))
    model = train_model(
        Dataset.load(spark, f"{path}/dataset"), LOGISTIC, f"{path}/model"
    )
    return spark.createDataFrame(history_to_table(model.history)).select(
        "epoch", "attempt", *CURVES
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main pipeline (explore, prepare, train, evaluate, save) and return the model's test metrics."""
    reviews_df = read_table(spark, data_dir, "reviews")
    path = new_temp_path(spark, "experiment")
    result_df = experiment.train_and_evaluate(
        reviews_df, path, sources=_source_paths(data_dir)
    )
    size_cols = ("train_samples", "val_samples", "test_samples", "test_positives")
    return result_df.select(
        "model_type",
        *size_cols,
        "threshold",
        *CONFUSION_CELLS,
        *RATIO_METRICS,
        "roc_auc",
        "pr_auc",
    )


def train_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train five classifier types on the same prepared dataset and flag the one with the best test F1."""
    reviews_df = read_table(spark, data_dir, "reviews")
    path = new_temp_path(spark, "experiment")
    options = {
        "vectors": _load_word_vectors(spark, data_dir),
        "sources": _source_paths(data_dir),
    }
    comparison_df = experiment.train_and_compare(
        reviews_df, path, training=_TRAIN_TO_CONVERGENCE, **options
    )
    columns = (
        "model_type",
        "ordinal",
        "test_samples",
        *COMPARED_METRICS,
        "val_f1",
        "is_best",
    )
    return comparison_df.fillna(0.0, list(COMPARED_METRICS)).select(*columns)


def _sample_counts(model: TextModel) -> list[Column]:
    return [
        lit(getattr(model.record, name)).cast("long").alias(name)
        for name in ("train_samples", "val_samples")
    ]


def compare_training_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four iterative classifiers and return their learning curves to compare convergence and overfitting."""
    reviews_df = read_table(spark, data_dir, "reviews")
    path = new_temp_path(spark, "experiment")
    options = {
        "vectors": _load_word_vectors(spark, data_dir),
        "sources": _source_paths(data_dir),
    }
    models = experiment.train_models(
        reviews_df, path, experiment.ITERATIVE_COMPARISON, **options
    )
    loss_gap = (col("val_loss") - col("loss")).alias("loss_gap")
    return read_published(spark, f"{path}/training", "learning_curves").select(
        col("run_id").alias("model_type"),
        "epoch",
        *_sample_counts(models[0]),
        *CURVES,
        loss_gap,
        "is_best_epoch",
    )


def train_supplied_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a custom classifier with two custom callbacks and return the history recorded by the first.

    The classifier is MLlib's multilayer perceptron on binary features for the 1,000 most frequent words. The
    second callback stops training after two consecutive epochs without improvement in validation accuracy.
    """
    feature_space = FeatureSpace(n_ids=1_000, widths=(1,))
    history = []

    def build_estimator(
        prev_model: MultilayerPerceptronClassificationModel | None,
    ) -> MultilayerPerceptronClassifier:
        perceptron = MultilayerPerceptronClassifier(
            layers=[feature_space.size, 8, 2], maxIter=10, seed=DEFAULT_SEED
        )
        return (
            perceptron
            if prev_model is None
            else perceptron.setInitialWeights(prev_model.weights)
        )

    def should_stop_early(epoch: Epoch) -> bool:
        best = best_epoch_by_accuracy(history)
        return best is not None and epoch.epoch - best.epoch >= 2

    path = new_temp_path(spark, "experiment")
    (model,) = experiment.train_models(
        read_table(spark, data_dir, "reviews"),
        path,
        [SuppliedModel("word_perceptron", feature_space, build_estimator)],
        training=Training(epochs=20, rules=None),
        sources=_source_paths(data_dir),
        callbacks=[history.append, should_stop_early],
    )
    model_name = model.record.model_type
    last_epoch = model.history[-1]
    saved_classifier = TextModel.load(
        spark, f"{path}/models/{model_name}/{FINAL}"
    ).classifier
    val_scores_df = saved_classifier.score(
        Dataset.load(spark, f"{path}/dataset").split("val")
    )
    saved_val_loss = val_scores_df.agg(
        avg(cross_entropy(col("label"), col("probability")))
    ).first()[0]
    return spark.createDataFrame(history_to_table(history)).select(
        "epoch",
        lit(model_name).alias("model_name"),
        *_sample_counts(model),
        *CURVES,
        ((col("epoch") == last_epoch.epoch) & lit(last_epoch.stop_requested)).alias(
            "stop_requested"
        ),
        lit(saved_val_loss).cast("double").alias("saved_val_loss"),
    )


def sweep_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search three vocabulary sizes and two length limits; select on validation data and report on test data."""
    reviews_df = read_table(spark, data_dir, "reviews")
    path = new_temp_path(spark, "dataset")
    return sweep_limits(
        reviews_df, path, word_caps=(1_000, 5_000, 10_000), length_limits=(100, 200)
    )


def train_model_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two n-gram and two perceptron configurations, and score every review with the saved models."""
    reviews_df = read_table(spark, data_dir, "reviews")
    path = new_temp_path(spark, "experiment")
    shapes = [
        ModelShape.of("ngram", "phrases_3", phrase_widths=[3]),
        ModelShape.of("ngram", "phrases_345", phrase_widths=[3, 4, 5]),
        ModelShape.of("sequence", "hidden_32", hidden_units=32, stretches=2),
        ModelShape.of("sequence", "hidden_128", hidden_units=128, stretches=4),
    ]
    options = {
        "vectors": _load_word_vectors(spark, data_dir),
        "sources": _source_paths(data_dir),
    }
    experiment.train_and_compare(
        reviews_df,
        path,
        shapes,
        training=_TRAIN_TO_CONVERGENCE,
        choose_on="val",
        **options,
    )

    def score_with_saved_model(model_name: str) -> DataFrame:
        model, scored_df = experiment.score_from_saved(spark, path, model_name)
        shape = model.classifier.shape
        return scored_df.select(
            lit(model_name).alias("model"),
            "review_id",
            "label",
            "split",
            lit(shape.phrase_widths and list(shape.phrase_widths))
            .cast("array<int>")
            .alias("phrase_widths"),
            lit(shape.hidden_units).cast("int").alias("hidden_units"),
            lit(shape.stretches).cast("int").alias("stretches"),
            "probability",
        )

    return reduce(
        DataFrame.union, (score_with_saved_model(shape.model_type) for shape in shapes)
    )


def train_with_own_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn small word embeddings from the training split, fit a perceptron on them, and score with the saved model."""
    reviews_df = read_table(spark, data_dir, "reviews")
    path = new_temp_path(spark, "experiment")
    shape = ModelShape.of("sequence", hidden_units=32)
    settings = Preparation(max_words=1_000, max_len=100), Training(
        embedding_dim=32, stop_on_convergence=True
    )
    experiment.train_and_compare(
        reviews_df, path, [shape], *settings, sources=_source_paths(data_dir)
    )
    model, scored_df = experiment.score_from_saved(spark, path, shape.model_type)
    dim_col = lit(model.classifier.vectors.tokens.dimensions).alias("embedding_dim")
    return _select_score_columns(scored_df).select(
        "review_id", "label", "split", dim_col, "probability", "prediction"
    )
