"""Tests for ONNX network files, using random weights and some deliberately invalid files."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.support import append_parquet_file, make_df, collect_sorted_rows
from tonemill import (
    NetworkExport,
    Preparation,
    TextModel,
    Vocabulary,
    load_network,
    predict,
    score_with_networks,
)
from tonemill.cli import main
from tonemill.models import network_file
from tonemill.models import onnx_format as onnx
from tonemill.plans.predict import network_scores

WORD_IDS = {"<OOV>": 1, "good": 2, "bad": 3, "film": 4, "not": 5}
TEXTS = {1: "Not a GOOD film!", 2: None, 3: "bad " * 50, 4: "film good not"}
SHAPES = {
    "embedding": (6, 4),
    **{f"rnn/{direction}/kernel": (4, 12) for direction in ("forward", "backward")},
    **{f"rnn/{direction}/recurrent": (3, 12) for direction in ("forward", "backward")},
    **{f"rnn/{direction}/bias": (12,) for direction in ("forward", "backward")},
    **{
        "window/kernel": (4, 4, 2),
        "window/bias": (2,),
        "dense/kernel": (8, 5),
        "dense/bias": (5,),
    },
    **{"output/kernel": (5, 1), "output/bias": (1,)},
}
TENSORS = {
    name: np.random.default_rng(seed)
    .normal(size=shape)
    .astype(np.float32)
    .astype(float)
    for seed, (name, shape) in enumerate(SHAPES.items())
}


def weights(layer):
    return [tensor for name, tensor in TENSORS.items() if name.startswith(layer)]


def save(network, features, path):
    hidden = network.dense(
        features, TENSORS["dense/kernel"][: features.width], TENSORS["dense/bias"]
    )
    return network.save(network.dense(hidden, *weights("output"), "Sigmoid"), str(path))


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Save a vocabulary, a short-sequence backward LSTM, and a longer one with convolution and attention branches."""
    model_dir = tmp_path_factory.mktemp("networks")
    append_parquet_file(model_dir, "saved_vocabulary", [*WORD_IDS.items(), ("a", 6)])
    vocabulary = Vocabulary(6, 7).with_entries(
        spark.read.parquet(f"{model_dir}/saved_vocabulary.parquet")
    )

    short = NetworkExport(replace(vocabulary, max_len=3))
    final_state = short.lstm(
        short.embed(TENSORS["embedding"]), *weights("rnn/backward"), backward=True
    )[1]

    mixed = NetworkExport(vocabulary)
    vectors = mixed.embed(TENSORS["embedding"])
    states = [
        mixed.lstm(vectors, *weights(f"rnn/{direction}"), direction == "backward")[0]
        for direction in ("forward", "backward")
    ]
    attention_features = mixed.mean_pool(mixed.attend(mixed.concatenate(*states)))
    features = mixed.concatenate(
        attention_features, mixed.max_pool(mixed.convolve(vectors, *weights("window")))
    )
    paths = [
        save(short, final_state, model_dir / "short.onnx"),
        save(mixed, features, model_dir / "mixed.onnx"),
    ]
    return paths, f"{model_dir}/saved_vocabulary.parquet"


def expected(model_name, text):
    vectors = TENSORS["embedding"][
        brute_force.sequence(text, WORD_IDS, 3 if model_name == "short" else 7)
    ]
    forward, backward = brute_force.bidirectional_outputs(vectors, TENSORS, "rnn")
    attention_features = brute_force.attention_mean_pool(np.hstack([forward, backward]))
    features = np.append(
        attention_features, brute_force.conv_max_pool(vectors, *weights("window"))
    )
    return approx(
        brute_force.dense_probability(
            backward[0] if model_name == "short" else features, TENSORS
        ),
        abs=1e-12,
    )


def test_cli_scores_multiple_architectures_idempotently(spark, saved, tmp_path):
    paths, vocabulary_path = saved
    make_df(spark, "text_id long, body string", [*TEXTS.items()] * 2).write.parquet(
        f"{tmp_path}/texts"
    )
    score_with_networks(
        spark, paths[:1], vocabulary_path, f"{tmp_path}/texts", f"{tmp_path}/out"
    )
    main(
        [
            "score",
            "--network",
            *paths,
            f"--vocabulary={vocabulary_path}",
            f"--texts={tmp_path}/texts",
            f"-o{tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(
        network_scores(spark, f"{tmp_path}/out").read(),
        "model",
        "text_id",
        "probability",
    ) == [
        (model_name, text_id, expected(model_name, text))
        for model_name in ("mixed", "short")
        for text_id, text in TEXTS.items()
    ]


def test_network_round_trips_as_text_model(spark, saved, tmp_path):
    model = TextModel.load(
        spark, load_network(spark, saved[0][0], saved[1]).save(str(tmp_path))
    )
    scores = predict(model, make_df(spark, "text_id long, body string", TEXTS.items()))
    assert collect_sorted_rows(scores, "text_id", "probability") == [
        (i, expected("short", text)) for i, text in TEXTS.items()
    ]


def write_external_model(path, embedding):
    """Write an ONNX model mimicking a third-party export: float ids, dynamic length, two outputs per text, no metadata."""
    nodes = [
        onnx.node("Cast", ["input"], ["ids"], to=onnx.element_type("int64")),
        onnx.node("Gather", ["table", "ids"], ["rows"]),
        onnx.node("ReduceMean", ["rows"], ["output"], axes=[1], keepdims=0),
    ]
    io_specs = [onnx.ValueInfo("input", "float32", ["batch", "length"])], [
        onnx.ValueInfo("output", "float32", ["batch", 2])
    ]
    path.write_bytes(
        onnx.model(
            onnx.encode_graph(
                "mean", nodes, [onnx.tensor("table", np.float32(embedding))], *io_specs
            ),
            {},
        )
    )
    return str(path)


def test_external_model_uses_caller_supplied_limits(spark, saved, tmp_path):
    path = write_external_model(tmp_path / "theirs.onnx", [[1, 0], [1, 0], [0, 1]])
    model = load_network(spark, path, saved[1], Preparation(max_words=3, max_len=4))
    scores = predict(
        model,
        make_df(
            spark,
            "text_id long, body string",
            [(1, "good bad good good good"), (2, "")],
        ),
    )
    assert collect_sorted_rows(scores, "text_id", "probability") == [
        (1, 0.75),
        (2, 0.0),
    ]
    with pytest.raises(
        ValueError, match="does not fit the vocabulary: it fails on the id 6"
    ):
        load_network(spark, path, saved[1])


def test_missing_corrupt_or_incompatible_files_raise_clear_errors(
    spark, saved, tmp_path, monkeypatch
):
    (path, _), vocabulary_path = saved
    with pytest.raises(FileNotFoundError, match="model file"):
        load_network(spark, f"{tmp_path}/absent.onnx", vocabulary_path)
    (tmp_path / "cut.onnx").write_bytes(Path(path).read_bytes()[:500])
    with pytest.raises(ValueError, match="cut.onnx is unreadable"):
        load_network(spark, f"{tmp_path}/cut.onnx", vocabulary_path)
    with pytest.raises(ValueError, match="no probability"):
        load_network(
            spark,
            write_external_model(tmp_path / "logits.onnx", [[0, 3]] * 7),
            vocabulary_path,
        )
    append_parquet_file(
        tmp_path, "saved_vocabulary", (WORD_IDS | {"good": 3, "bad": 2}).items()
    )
    with pytest.raises(ValueError, match="saved with other words or ids"):
        load_network(spark, path, f"{tmp_path}/saved_vocabulary.parquet")
    with pytest.raises(ValueError, match="a name of its own"):
        score_with_networks(spark, [path, path], vocabulary_path, None, str(tmp_path))
    monkeypatch.setattr(network_file, "MAX_FILE_BYTES", 100)
    with pytest.raises(ValueError, match="over the limit"):
        load_network(spark, path, vocabulary_path)


def test_export_rejects_mismatched_layer_shapes():
    network = NetworkExport(Vocabulary(max_words=6))
    with pytest.raises(ValueError, match="too few for 6 ids"):
        network.embed(TENSORS["embedding"][:5])
    with pytest.raises(ValueError, match="dense kernel has the shape"):
        network.dense(network.embed(TENSORS["embedding"]), *weights("dense"))
