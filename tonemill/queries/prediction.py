"""Queries for training the naive Bayes baseline and scoring texts with it or the saved network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tonemill.config import CorpusColumns, Preparation
from tonemill.functions.scores import encode_label, prediction
from tonemill.models.text_model import TextModel
from tonemill.operators.curves import all_metrics, operating_points
from tonemill.plans import cross_validation
from tonemill.plans.classify import classify_corpus
from tonemill.plans.predict import load_external_network, write_predictions
from tonemill.plans.promotion import promote_best
from tonemill.plans.train import baseline_scores, fit_baseline
from tonemill.queries import sql
from tonemill.session import checkpoint, materialize, new_temp_path, spread
from tonemill.sources.tables import read_table, table_path
from tonemill.sources.uploads import get_latest_records, parse_uploads
from tonemill.sources.versions import read_published

_NAIVE_BAYES_CTE = f"""{sql.WORD_INDEX_CTE}, review_ids AS {sql.encode_texts("review_words", "word_index")},
class_counts AS (
    SELECT token_id, count(*) FILTER (sentiment = 'positive') AS positive, count(*) - positive AS negative
    FROM (SELECT sentiment, unnest(ids[:200]) AS token_id FROM review_ids JOIN review_words USING (id))
    GROUP BY token_id),
model AS (
    SELECT *, (count_negative + 1) / sum(count_negative + 1) OVER () AS likelihood_negative,
           (count_positive + 1) / sum(count_positive + 1) OVER () AS likelihood_positive,
           (SELECT (count(*) FILTER (sentiment = 'positive') + 1) / (count(*) + 2) FROM reviews) AS prior_positive
    FROM (SELECT token_id::INT AS token_id, word, coalesce(negative, 0) AS count_negative,
                 coalesce(positive, 0) AS count_positive
          FROM word_index LEFT JOIN class_counts USING (token_id) WHERE token_id < 10000))"""


def _posteriors_sql(encoded_relation: str) -> str:
    return f"""(
        SELECT id, 1 / (1 + exp(-least(greatest(prior_odds + evidence, -700), 700))) AS probability
        FROM (SELECT id, (SELECT first(ln(prior_positive / (1 - prior_positive))) FROM model) AS prior_odds,
                     coalesce(sum(ln(likelihood_positive / likelihood_negative)), 0) AS evidence
              FROM (SELECT id, unnest({sql.pad_sequence("ids")}) AS token_id FROM {encoded_relation})
              LEFT JOIN model USING (token_id) GROUP BY id))"""


def load_saved_network(spark: SparkSession, data_dir: str) -> TextModel:
    """Load the saved bidirectional LSTM from the standard tables."""
    artifact_paths = (
        table_path(data_dir, name)
        for name in ("network_weights", "token_vectors", "saved_vocabulary")
    )
    return load_external_network(spark, *artifact_paths)


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the baseline on all reviews; return its counts and likelihoods per word."""
    model = fit_baseline(read_table(spark, data_dir, "reviews"))
    model.save(new_temp_path(spark, "models"))
    return model.classifier.table


NAIVE_BAYES_SQL = f"WITH {_NAIVE_BAYES_CTE} SELECT * FROM model"


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's label with the baseline's probability and predicted class for evaluation."""
    scores = baseline_scores(read_table(spark, data_dir, "reviews"))
    return scores.withColumn("prediction", prediction(col("probability")))


SCORE_TABLE_SQL = f"""
WITH {_NAIVE_BAYES_CTE}
SELECT id AS review_id, if(sentiment = 'positive', 1, 0) AS label, probability, (probability >= 0.5)::INT AS prediction
FROM {_posteriors_sql("review_ids")} JOIN review_words USING (id)"""


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the baseline and return out-of-fold scores with per-fold metrics."""
    path = new_temp_path(spark, "cross-validation")
    cross_validation.cross_validate(read_table(spark, data_dir, "reviews"), path)
    scores, folds = (read_published(spark, path, name) for name in ("scores", "folds"))
    metric_cols = col("accuracy").alias("fold_accuracy"), col("f1_score").alias(
        "fold_f1"
    )
    return scores.join(broadcast(folds), "fold").select(*scores.columns, *metric_cols)


def predict_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline on the corpus and write the predicted sentiment and confidence for each incoming text."""
    model = fit_baseline(read_table(spark, data_dir, "reviews"))
    return write_predictions(
        model,
        read_table(spark, data_dir, "incoming_texts"),
        new_temp_path(spark, "predictions"),
    )


PREDICTIONS_SQL = f"""
WITH {_NAIVE_BAYES_CTE}, {sql.NEW_WORDS_CTE}
SELECT text_id, {sql.preview("body", 100)} AS preview, if(probability >= 0.5, 'positive', 'negative') AS sentiment,
       greatest(probability, 1 - probability) AS confidence, probability
FROM {_posteriors_sql(sql.encode_texts("new_words", "word_index"))} JOIN new_words USING (id)"""


def score_external_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved network's probability and sentiment for each incoming text."""
    texts = read_table(spark, data_dir, "incoming_texts")
    predictions = write_predictions(
        load_saved_network(spark, data_dir), texts, new_temp_path(spark, "predictions")
    )
    return predictions.select("text_id", "probability", "sentiment")


def evaluate_saved_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved network, trained on an older corpus, against the current labelled reviews."""
    corpus = spread(read_table(spark, data_dir, "reviews"))
    scored_reviews = load_saved_network(spark, data_dir).score_texts(corpus, "review")
    scores = checkpoint(
        scored_reviews.select(
            encode_label(col("sentiment")).alias("label"), "probability"
        )
    )
    return all_metrics(operating_points(scores, by=[]), by=[])


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the baseline, compare it with the saved network on uploaded reviews, and promote the better model."""
    uploaded_reviews = get_latest_records(
        materialize(parse_uploads(read_table(spark, data_dir, "review_files")))
    )
    retrained_model = fit_baseline(read_table(spark, data_dir, "reviews"))
    models = {
        "saved": load_saved_network(spark, data_dir),
        "retrained": retrained_model,
    }
    return promote_best(models, uploaded_reviews, new_temp_path(spark, "current-model"))


def classify_custom_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled subset of ``documents`` and classify every document as harmless or toxic."""
    return classify_corpus(
        spark,
        table_path(data_dir, "documents"),
        table_path(data_dir, "labels"),
        new_temp_path(spark, "experiment"),
        CorpusColumns(
            "doc_id", "text", "toxic", positive=1, class_names=("harmless", "toxic")
        ),
        preparation=Preparation(max_words=1_000, max_len=100),
    )
