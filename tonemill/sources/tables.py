"""The standard input tables, each stored as ``<name>.parquet`` in one data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "reviews": "review_id bigint, film_id bigint, review string, sentiment string",
    "review_files": "file_id bigint, file_name string, arrived_at timestamp, csv_text string",
    "incoming_texts": "text_id bigint, film_id bigint, sent_at timestamp, received_at timestamp, body string",
    "model_scores": (
        "score_id bigint, run_id bigint, review_id bigint, split string, label int, probability double, "
        "scored_at timestamp"
    ),
    "training_runs": (
        "run_id bigint, experiment_id bigint, model_type string, config string, train_samples bigint, "
        "val_samples bigint, start_time string, end_time string, training_time_seconds double"
    ),
    "epoch_logs": (
        "entry_id bigint, run_id bigint, epoch int, loss double, accuracy double, val_loss double, "
        "val_accuracy double, lr double, logged_at timestamp"
    ),
    "metric_files": "save_id bigint, run_id bigint, saved_at timestamp, metrics_json string",
    "stop_words": "word string",
    "saved_vocabulary": "word string, token_id bigint",
    "token_vectors": "token_id bigint, vector array<float>",
    "network_weights": "tensor string, shape array<int>, weights array<float>",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}


def table_path(data_dir: str, name: str) -> str:
    if not data_dir:
        raise ValueError(f"No data folder was given to read {name} from")
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a standard table as a file stream, processing any backlog in size-limited micro-batches."""
    # The braces make the path a glob, which lets the streaming source read a single file as well as a folder.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(pattern)
    )


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(
            f"The {description} lacks the columns {missing}; it has {df.columns}"
        )
