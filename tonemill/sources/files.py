"""Small-file I/O and folder listings using the session's Hadoop file systems."""

from __future__ import annotations

import io
import json
from collections.abc import Mapping
from contextlib import closing
from typing import Any
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str | None, description: str) -> str:
    """Return ``path`` if it exists or matches as a glob; otherwise raise an error that includes ``description``."""
    if not path:
        raise ValueError(f"No path was given for the {description}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) and not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"Cannot find the {description} at {path}")
    return path


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names directly under ``folder`` that match a glob. Return an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Return the row group count from a Parquet footer, which caps read parallelism. Return 1 for other files."""
    if not uri.endswith(".parquet"):
        return 1
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_path = _get_fs_and_path(spark, unquote(uri))[1]
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return len(reader.getRowGroups())


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a temporary folder created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Fail if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray]
) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    write_bytes(spark, path, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(read_bytes(spark, path))))


def write_small_table(spark: SparkSession, folder: str, table: pa.Table) -> None:
    """Write a small in-memory table, such as model data, as Parquet without running a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, use_dictionary=False)
    write_bytes(spark, f"{folder}/part-00000.parquet", buffer.getvalue().to_pybytes())
