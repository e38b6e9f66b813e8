import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from tests import brute_force
from tests.support import make_df, read_rows, collect_sorted_rows
from tonemill.models import network, text_model
from tonemill.models.network import BiLstm, ForeignModel
from tonemill.models.text_model import TextModel
from tonemill.operators.vocabulary import Vocabulary
from tonemill.plans.predict import load_external_network, predict, write_predictions
from tonemill.queries import prediction
from tonemill.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def expected_probability(small_dir):
    word_ids = {
        row["word"]: row["token_id"]
        for row in read_rows(small_dir, "saved_vocabulary")
        if row["token_id"] < 10_000
    }
    vectors = {
        row["token_id"]: row["vector"] for row in read_rows(small_dir, "token_vectors")
    }
    weight_rows = read_rows(small_dir, "network_weights")
    tensors = {
        row["tensor"]: np.reshape(row["weights"], row["shape"]) for row in weight_rows
    }

    def compute_probability(text):
        embedded = np.array(
            [vectors[i] for i in brute_force.sequence(text, word_ids, 200)]
        )
        return brute_force.bilstm_probability(embedded, tensors)

    return compute_probability


def test_saved_network_matches_reference_implementation(
    spark, small_dir, expected_probability
):
    expected = {
        row["text_id"]: expected_probability(row["body"])
        for row in read_rows(small_dir, "incoming_texts")
    }
    assert collect_sorted_rows(prediction.score_external_model(spark, small_dir)) == [
        (text_id, approx(p, abs=1e-12), "positive" if p >= 0.5 else "negative")
        for text_id, p in sorted(expected.items())
    ]


def test_evaluates_saved_network_on_labelled_reviews(
    spark, small_dir, expected_probability
):
    reviews = read_rows(small_dir, "reviews")
    labels = np.array([row["sentiment"] == "positive" for row in reviews])
    scores = np.array([expected_probability(row["review"]) for row in reviews])
    metrics = prediction.evaluate_saved_network(spark, small_dir).first()
    assert metrics.accuracy == approx(((scores >= 0.5) == labels).mean())
    assert metrics.roc_auc == approx(brute_force.roc_auc(labels, scores))


def test_write_predictions_deduplicates_within_and_across_runs(
    spark, small_dir, tmp_path, expected_probability
):
    model_path = prediction.load_saved_network(spark, small_dir).save(
        f"{tmp_path}/models"
    )
    schema = "text_id long, body string"
    model = TextModel.load(spark, model_path)
    write_predictions(
        model,
        make_df(spark, schema, [(1, None), (1, None), (2, "good")]),
        str(tmp_path),
    )
    predictions = write_predictions(
        model, make_df(spark, schema, [(2, "good"), (3, "bad " * 300)]), str(tmp_path)
    )
    expected = [
        (i, approx(expected_probability(text)))
        for i, text in [(1, None), (2, "good"), (3, "bad " * 300)]
    ]
    assert collect_sorted_rows(predictions, "text_id", "probability") == expected


def test_missing_artifacts_or_wrong_shapes_raise_clear_errors(
    spark, small_dir, tmp_path
):
    tensors = read_table(spark, small_dir, "network_weights")
    vectors = read_table(spark, small_dir, "token_vectors")
    with pytest.raises(ValueError, match="lacks the tensor dense/bias"):
        BiLstm.from_tables(
            tensors.filter(col("tensor") != "dense/bias"), vectors, 100, 128
        )
    with pytest.raises(ValueError, match="rnn1/forward/kernel has shape"):
        BiLstm.from_tables(tensors, vectors, 100, 64)
    with pytest.raises(FileNotFoundError, match="token vectors"):
        load_external_network(
            spark,
            table_path(small_dir, "network_weights"),
            str(tmp_path / "absent"),
            "",
        )
    with pytest.raises(FileNotFoundError, match="No complete model"):
        TextModel.load(spark, str(tmp_path))
    with pytest.raises(ValueError, match="No model is at hand"):
        predict(None, read_table(spark, small_dir, "incoming_texts"))


def test_foreign_model_scores_raw_texts(spark):
    def load_scorer():
        return lambda ids: (ids == 2).mean(axis=1)

    vocabulary = Vocabulary(max_len=4).with_entries(
        make_df(spark, "saved_vocabulary", [("good", 2)])
    )
    texts = make_df(
        spark, "text_id long, body string", [(1, "Good, GOOD good!"), (2, None)]
    )
    predictions = predict(
        TextModel(ForeignModel(load_scorer, max_len=4), vocabulary), texts
    )
    assert collect_sorted_rows(predictions, "text_id", "sentiment", "confidence") == [
        (1, "positive", 0.75),
        (2, "negative", 1.0),
    ]


@pytest.fixture
def random_weights():
    rng = np.random.default_rng(0)
    tensors = {
        name: rng.normal(scale=0.1, size=shape)
        for name, shape in network._tensor_shapes(3).items()
    }
    return rng.normal(size=(4, 3)) * [[1], [1], [1], [1e5]], tensors


@pytest.fixture
def rows_per_step(monkeypatch):
    row_counts, original_lstm = [], network._lstm

    def lstm_spy(projected_inputs, recurrent):
        outputs = original_lstm(projected_inputs, recurrent)
        row_counts.extend(map(len, outputs))
        return outputs

    monkeypatch.setattr(network, "_lstm", lstm_spy)
    return row_counts


def test_backward_lstm_computes_shared_padding_once_and_handles_saturated_gates(
    random_weights, rows_per_step
):
    ids, (embedding, tensors) = (
        np.array([[1, 0, 2, 0, 0], [3, 1, 0, 0, 0], [0, 0, 0, 0, 0]]),
        random_weights,
    )
    with np.errstate(over="ignore"):
        expected = [
            brute_force.bilstm_probability(embedding[row], tensors) for row in ids
        ]
    assert network._probabilities(ids, embedding, tensors) == approx(
        expected, abs=1e-12
    )
    assert sorted(rows_per_step) == [1] * 2 + [3] * 18


def test_network_scoring_limits_texts_per_task(spark, monkeypatch):
    def load_scorer():
        return lambda ids: np.full(len(ids), len(ids) / 2_000)

    monkeypatch.setattr(text_model, "_TEXTS_PER_NETWORK_TASK", 80)
    vocabulary = Vocabulary(max_len=4).with_entries(
        make_df(spark, "saved_vocabulary", [("good", 2)])
    )
    texts = make_df(
        spark, "text_id long, body string", [(i, "good") for i in range(2_000)] * 2
    )
    predictions = predict(
        TextModel(ForeignModel(load_scorer, max_len=4, batch_size=2_000), vocabulary),
        texts,
    ).collect()
    assert (
        len(predictions) == 2_000
        and max(row.probability for row in predictions) <= 100 / 2_000
    )


def test_length_batching_shares_padding_across_nonadjacent_short_texts(
    random_weights, rows_per_step, monkeypatch
):
    ids, (embedding, tensors) = (
        np.array([[1, 2, 1], [2, 0, 0], [2, 2, 1], [1, 0, 0]]),
        random_weights,
    )
    monkeypatch.setattr(network, "_TOKENS_PER_CHUNK", 6)
    expected = [brute_force.bilstm_probability(embedding[row], tensors) for row in ids]
    assert network._score_by_length(ids, embedding, tensors) == approx(
        expected, abs=1e-12
    )
    assert rows_per_step.count(1) == 2


def test_lstm_states_merge_after_converging_on_long_padding(
    random_weights, rows_per_step
):
    ids, (embedding, tensors) = (
        np.pad([[1, 2, 1], [2, 2, 0], [0, 0, 0]], [(0, 0), (0, 397)]),
        random_weights,
    )
    expected = [brute_force.bilstm_probability(embedding[row], tensors) for row in ids]
    assert network._probabilities(ids, embedding, tensors) == approx(
        expected, abs=1e-14
    )
    assert (
        len(rows_per_step) == 4 * 400
        and rows_per_step.count(3) < 400
        and len(set(expected)) == 3
    )


@pytest.mark.parametrize("layer", ["rnn1", "rnn2"])
def test_lstm_states_do_not_merge_when_forget_gate_stays_open(
    random_weights, rows_per_step, layer
):
    ids, (embedding, tensors) = (
        np.pad([[1, 2, 1], [2, 2, 0], [0, 0, 0]], [(0, 0), (0, 397)]),
        random_weights,
    )
    input_bias, forget_bias, _, _ = np.split(
        bias := tensors[f"{layer}/forward/bias"].copy(), 4
    )
    input_bias[:], forget_bias[:] = -6, 50
    tensors = tensors | {f"{layer}/forward/bias": bias}
    expected = [brute_force.bilstm_probability(embedding[row], tensors) for row in ids]
    assert network._probabilities(ids, embedding, tensors) == approx(
        expected, abs=1e-14
    )
    assert rows_per_step[800:1_200] == [3] * 400


def test_padding_only_batch_returns_one_probability_per_text(random_weights):
    ids, (embedding, tensors) = np.zeros((2, 5), int), random_weights
    expected = brute_force.bilstm_probability(embedding[ids[0]], tensors)
    assert network._probabilities(ids, embedding, tensors).tolist() == approx(
        [expected] * 2, abs=1e-14
    )
