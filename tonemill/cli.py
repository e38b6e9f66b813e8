"""The command line. Each command runs one job, writes its outputs and shows the head of its result."""

from __future__ import annotations

import logging
from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
)
from collections.abc import Sequence
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tonemill.config import (
    DEFAULT_SEED,
    DEFAULT_THRESHOLD,
    Cleaning,
    CorpusColumns,
    Preparation,
    Training,
)
from tonemill.models.shapes import BUILT_IN_SHAPES, LOGISTIC, SHAPE_OPTIONS, ModelShape
from tonemill.models.text_model import MODEL_TYPES, ModelChoice, TextModel
from tonemill.models.word_vectors import WordVectors
from tonemill.plans.classify import classify_corpus
from tonemill.plans.cross_validation import N_FOLDS, cross_validate
from tonemill.plans.evaluate import evaluate_scores
from tonemill.plans.experiment import (
    DEFAULT_COMPARISON,
    train_and_compare,
    train_and_evaluate,
)
from tonemill.plans.explore import explore_corpus
from tonemill.plans.ingest import ingest_files, load_corpus
from tonemill.plans.predict import (
    load_external_network,
    score_with_networks,
    write_predictions,
)
from tonemill.plans.prepare import prepare_dataset
from tonemill.plans.promotion import load_current, promote_best
from tonemill.plans.sweep import sweep_limits
from tonemill.queries.catalog import find_queries
from tonemill.queries.prediction import load_saved_network
from tonemill.session import build_session
from tonemill.sources import files
from tonemill.sources.corpus_csv import export_csv
from tonemill.sources.tables import stream_table
from tonemill.sources.versions import publish_tables, read_published
from tonemill.streaming.corpus import LiveCorpus
from tonemill.streaming.monitors import RunningMetrics, TrainingMonitor
from tonemill.streaming.texts import DailySequenceStats, FilmSentiment, LivePredictions

# Each streaming job with the standard table that it follows.
STREAM_JOBS = {
    "corpus": (LiveCorpus, "review_files"),
    "predictions": (LivePredictions, "incoming_texts"),
    "film-sentiment": (FilmSentiment, "incoming_texts"),
    "sequence-stats": (DailySequenceStats, "incoming_texts"),
    "metrics": (RunningMetrics, "model_scores"),
    "training": (TrainingMonitor, "epoch_logs"),
}

Settings = TypeVar("Settings", Cleaning, Preparation, Training)


def _build_settings(kind: type[Settings], args: Namespace, **more: object) -> Settings:
    return kind(
        **{
            field.name: getattr(args, field.name)
            for field in fields(kind)
            if field.name in args
        },
        **more,
    )


def _build_preparation(args: Namespace) -> Preparation:
    return _build_settings(Preparation, args, cleaning=_build_settings(Cleaning, args))


def _build_corpus_columns(args: Namespace) -> CorpusColumns:
    names = tuple(args.class_names)
    return CorpusColumns(
        args.id_column, args.text_column, args.label_column, args.positive_label, names
    )


def _read_table(spark: SparkSession, path: str | None, what: str) -> DataFrame:
    return spark.read.parquet(files.require_path(spark, path, what))


def _read_corpus(spark: SparkSession, args: Namespace) -> DataFrame:
    return load_corpus(spark, args.data, _build_corpus_columns(args))


def _experiment_options(spark: SparkSession, args: Namespace) -> dict:
    options = {
        "preparation": _build_preparation(args),
        "training": _build_settings(Training, args),
        "columns": _build_corpus_columns(args),
    }
    options["sources"] = {
        "data_path": args.data,
        "vocabulary_path": args.vocabulary,
        "vectors_path": args.vectors,
    }
    if args.vectors or args.vocabulary:
        word_index = _read_table(spark, args.vocabulary, "vocabulary")
        vectors = _read_table(spark, args.vectors, "token vectors")
        options["vectors"] = WordVectors.from_tables(
            word_index, vectors, options["preparation"], args.embedding_dim
        )
    return options


def _build_model_choices(
    model_types: Sequence[str], args: Namespace
) -> list[ModelChoice]:
    """The models, each with those of the given shape options that apply to it."""
    chosen = {
        part: getattr(args, part)
        for part in SHAPE_OPTIONS
        if getattr(args, part) is not None
    }
    models, unused = [], set(chosen)
    for name in model_types:
        own = {
            part: value
            for part, value in chosen.items()
            if getattr(BUILT_IN_SHAPES.get(name), part, None)
        }
        models.append(ModelShape.of(name, **own) if own else name)
        unused -= set(own)
    if unused:
        raise ValueError(
            f"None of the models {list(model_types)} has {' or '.join(sorted(unused))}"
        )
    return models


def _read_texts(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.text:
        return spark.createDataFrame(
            list(enumerate(args.text, 1)), [args.id_column, args.text_column]
        )
    return _read_table(spark, args.texts, "texts")


def _write_predictions(
    spark: SparkSession, model: TextModel, args: Namespace
) -> DataFrame:
    return write_predictions(
        model,
        _read_texts(spark, args),
        args.out,
        args.id_column,
        args.text_column,
        args.threshold,
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate uploaded CSV files into a corpus table and a quarantine."""
    return ingest_files(spark, args.data, args.out, _build_corpus_columns(args)).read(
        "files"
    )


def explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile a corpus and write its label and length reports."""
    return explore_corpus(
        _read_corpus(spark, args), args.out, _build_corpus_columns(args)
    )


def prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean, split and encode a corpus."""
    return prepare_dataset(
        _read_corpus(spark, args),
        args.out,
        _build_preparation(args),
        _build_corpus_columns(args),
    ).report("split_summary")


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Explore and prepare a corpus, then train, evaluate and save one model."""
    (model,) = _build_model_choices([args.model], args)
    return train_and_evaluate(
        _read_corpus(spark, args), args.out, model, **_experiment_options(spark, args)
    )


def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train several models on one prepared dataset and name the best."""
    models = _build_model_choices(args.models, args)
    options = _experiment_options(spark, args)
    return train_and_compare(
        _read_corpus(spark, args), args.out, models, choose_on=args.choose_on, **options
    )


def sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Choose the vocabulary cap and the length limit on validation data."""
    return sweep_limits(
        _read_corpus(spark, args),
        args.out,
        args.word_caps,
        args.length_limits,
        columns=_build_corpus_columns(args),
    )


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cross-validate the baseline, and show how much its metrics vary from fold to fold."""
    return cross_validate(
        _read_corpus(spark, args),
        args.out,
        args.folds,
        _build_preparation(args),
        _build_corpus_columns(args),
    )


def classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on the labelled part of a table of texts and give a class to all of it."""
    settings = (
        _build_corpus_columns(args),
        *_build_model_choices([args.model], args),
        _build_preparation(args),
        _build_settings(Training, args),
    )
    return classify_corpus(spark, args.data, args.labels, args.out, *settings)


def promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Test saved models on fresh labelled texts and make the best one current."""
    models = {name: TextModel.load(spark, path) for name, path in args.candidate}
    return promote_best(
        models, _read_corpus(spark, args), args.out, _build_corpus_columns(args)
    )


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score raw texts with a model saved by train or compare, or chosen by promote."""
    model = (
        load_current(spark, args.current)
        if args.current
        else TextModel.load(spark, args.model)
    )
    return _write_predictions(spark, model, args)


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score raw texts with networks trained elsewhere: any ONNX files, or a bidirectional LSTM held in tables."""
    if args.network:
        settings = (
            _build_preparation(args),
            args.id_column,
            args.text_column,
            args.threshold,
        )
        return score_with_networks(
            spark,
            args.network,
            args.vocabulary,
            _read_texts(spark, args),
            args.out,
            *settings,
        )
    paths = (args.weights, args.vectors, args.vocabulary)
    model = load_external_network(
        spark, *paths, _build_preparation(args), args.embedding_dim
    )
    return _write_predictions(spark, model, args)


def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the evaluation reports for a table of run_id, split, label and probability."""
    return evaluate_scores(
        _read_table(spark, args.scores, "scores"), args.out, args.threshold
    ).read("metrics")


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a corpus as headed CSV files."""
    return spark.createDataFrame(
        [(export_csv(_read_corpus(spark, args), args.out),)], ["folder"]
    )


def follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job over a standard table, resuming where it last stopped."""
    job_type, table = STREAM_JOBS[args.job]
    needs = []
    if table == "incoming_texts":
        model = (
            TextModel.load(spark, args.model)
            if args.model
            else load_saved_network(spark, args.data_dir)
        )
        needs.append(model.vocabulary if job_type is DailySequenceStats else model)
    job = job_type(spark, args.out, *needs)
    stream = stream_table(spark, args.data_dir, table)
    if args.every is None:
        return job.catch_up(stream)
    job.start(stream, args.every)
    spark.streams.awaitAnyTermination()
    return job.table()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query over a folder of the standard tables and save its result."""
    publish_tables(
        spark, args.out, {args.name: find_queries()[args.name](spark, args.data_dir)}
    )
    return read_published(spark, args.out, args.name)


def _add_data_dir(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="folder of the standard tables"
    )


def _add_corpus(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", "-d", required=True, help="headed CSV files or a Parquet table"
    )
    parser.add_argument(
        "--id-column",
        default=CorpusColumns.id,
        help="unique integer key; made up if absent",
    )
    parser.add_argument("--text-column", default=CorpusColumns.text, help="raw text")
    parser.add_argument("--label-column", default=CorpusColumns.label, help="label")
    parser.add_argument(
        "--positive-label",
        default=CorpusColumns.positive,
        help="the label that is class 1",
    )
    parser.add_argument(
        "--class-names",
        nargs=2,
        default=CorpusColumns.class_names,
        help="names of class 0 and 1",
    )


def _add_encoding(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-words", type=int, default=Preparation.max_words, help="vocabulary cap"
    )
    parser.add_argument(
        "--max-len", type=int, default=Preparation.max_len, help="sequence length"
    )
    for step in fields(Cleaning):
        if isinstance(step.default, bool):
            flag = "--" + step.name.replace("_", "-")
            parser.add_argument(
                flag,
                action=BooleanOptionalAction,
                default=step.default,
                help="cleaning step",
            )


def _add_split(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--test-size",
        type=float,
        default=Preparation.test_size,
        help="share held out for testing",
    )
    parser.add_argument(
        "--val-size",
        type=float,
        default=Preparation.val_size,
        help="share held out for validation",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="seed of the split and of training",
    )


def _add_vectors(parser: ArgumentParser) -> None:
    parser.add_argument("--vocabulary", help="Parquet table of word and token_id")
    parser.add_argument(
        "--vectors",
        help="Parquet table of token_id and vector, for the ids of --vocabulary",
    )
    parser.add_argument(
        "--embedding-dim",
        type=int,
        default=Training.embedding_dim,
        help="values per word vector",
    )


def _add_training(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--epochs", "-e", type=int, default=Training.epochs, help="most epochs"
    )
    parser.add_argument(
        "--steps-per-epoch",
        type=int,
        default=Training.steps_per_epoch,
        help="most passes per epoch",
    )
    parser.add_argument(
        "--tolerance",
        type=float,
        default=Training.tolerance,
        help="gain that counts as converged",
    )
    parser.add_argument(
        "--stop-on-convergence",
        action="store_true",
        help="end with the first converged epoch",
    )
    parser.add_argument(
        "--batch-size",
        "-b",
        type=int,
        default=Training.batch_size,
        help="rows a perceptron stacks",
    )
    parser.add_argument(
        "--learning-rate",
        type=float,
        default=Training.learning_rate,
        help="share of a move taken",
    )
    parser.add_argument(
        "--penalty",
        type=float,
        default=Training.penalty,
        help="L2 penalty on the summed loss",
    )
    parser.add_argument(
        "--hash-bits",
        type=int,
        default=Training.hash_bits,
        help="log2 of the phrase features",
    )
    parser.add_argument(
        "--phrase-widths",
        nargs="+",
        type=int,
        help="lengths of the runs of words that a model sees",
    )
    parser.add_argument(
        "--hidden-units", type=int, help="size of a perceptron's hidden layer"
    )
    parser.add_argument(
        "--stretches",
        type=int,
        help="parts of a text over which word vectors are pooled",
    )


def _add_texts(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--texts", help="Parquet table of raw texts")
    source.add_argument("--text", nargs="+", help="texts to try out, given in place")
    parser.add_argument(
        "--id-column", default="text_id", help="key; rows that share it count once"
    )
    parser.add_argument("--text-column", default="body", help="raw text")


def _add_threshold(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="lowest probability of class 1",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tonemill",
        description="Sentiment analysis of labelled text on Apache Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *option_groups) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--out",
            "-o",
            required=True,
            help="output folder; a rerun there replaces or resumes",
        )
        for add_options in option_groups:
            add_options(sub)
        return sub

    preparing = (_add_corpus, _add_encoding, _add_split)
    command(ingest, _add_corpus)
    command(export, _add_corpus)
    command(explore, _add_corpus)
    command(prepare, *preparing)

    sub = command(train, *preparing, _add_vectors, _add_training)
    sub.add_argument(
        "--model", "-m", choices=MODEL_TYPES, default=LOGISTIC, help="model type"
    )

    sub = command(compare, *preparing, _add_vectors, _add_training)
    sub.add_argument(
        "--models",
        nargs="+",
        choices=MODEL_TYPES,
        default=DEFAULT_COMPARISON,
        help="model types",
    )
    sub.add_argument(
        "--choose-on",
        choices=("val", "test"),
        default="val",
        help="the split whose F1 decides",
    )

    sub = command(sweep, _add_corpus)
    sub.add_argument(
        "--word-caps",
        nargs="+",
        type=int,
        required=True,
        help="values of max_words to try",
    )
    sub.add_argument(
        "--length-limits",
        nargs="+",
        type=int,
        required=True,
        help="values of max_len to try",
    )

    sub = command(validate, _add_corpus, _add_encoding)
    sub.add_argument("--folds", type=int, default=N_FOLDS, help="number of folds")
    sub.add_argument("--seed", type=int, default=DEFAULT_SEED, help="seed of the folds")

    sub = command(classify, *preparing, _add_training)
    sub.add_argument(
        "--labels",
        required=True,
        help="Parquet table of the id and label columns, for part of --data",
    )
    sub.add_argument(
        "--model", "-m", choices=MODEL_TYPES, default=LOGISTIC, help="model type"
    )

    sub = command(promote, _add_corpus)
    candidates = {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "MODEL"),
        "required": True,
    }
    sub.add_argument(
        "--candidate", **candidates, help="a saved model; the first wins a tie"
    )

    source = command(predict, _add_texts, _add_threshold).add_mutually_exclusive_group(
        required=True
    )
    source.add_argument("--model", help="a saved model, such as OUT/models/TYPE/final")
    source.add_argument("--current", help="the output folder of promote")

    source = command(score, _add_texts, _add_threshold, _add_vectors, _add_encoding)
    source = source.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--network", nargs="+", help="ONNX files, each from padded ids to probabilities"
    )
    source.add_argument(
        "--weights", help="Parquet table of tensor, shape and weights; needs --vectors"
    )

    sub = command(evaluate, _add_threshold)
    sub.add_argument("--scores", required=True, help="Parquet table of scores")

    sub = command(follow, _add_data_dir)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "--model",
        help="a saved model for the jobs over texts, if not the data folder's network",
    )
    sub.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of catching up once",
    )

    command(query, _add_data_dir).add_argument(
        "name", choices=find_queries(), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tonemill").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except (ValueError, FileNotFoundError) as problem:
        parser.exit(1, f"tonemill: error: {problem}\n")
    result.show(truncate=False, vertical=len(result.columns) > 8)
