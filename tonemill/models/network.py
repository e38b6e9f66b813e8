"""Batch inference on Spark for externally trained neural networks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import DoubleType

from tonemill.functions.sequences import PADDING_ID
from tonemill.operators.batches import iter_chunks, sigmoid, to_lists, to_matrix
from tonemill.operators.joins import collect_if_small
from tonemill.operators.token_vectors import TokenVectors, vector_table
from tonemill.sources import files
from tonemill.sources.tables import read_table, require_columns, table_path

_TOKENS_PER_CHUNK = 25_600
# Treat states this close as equal: rounding error from a step or two can prevent exact convergence.
_ROUNDING_TOLERANCE = 16 * np.finfo(np.float64).eps


def _tensor_shapes(embedding_dim: int) -> dict[str, tuple[int, ...]]:
    shapes = {
        "dense/kernel": (64, 64),
        "dense/bias": (64,),
        "output/kernel": (64, 1),
        "output/bias": (1,),
    }
    for layer, input_dim, units in (("rnn1", embedding_dim, 64), ("rnn2", 128, 32)):
        cell_shapes = {
            "kernel": (input_dim, 4 * units),
            "recurrent": (units, 4 * units),
            "bias": (4 * units,),
        }
        shapes |= {
            f"{layer}/{direction}/{param}": shape
            for direction in ("forward", "backward")
            for param, shape in cell_shapes.items()
        }
    return shapes


def _get_cell_weights(tensors: Mapping[str, np.ndarray], name: str) -> list[np.ndarray]:
    """Return the kernel, recurrent kernel and bias by gate, prescaled to yield the sigmoid and tanh exponents."""
    scales = np.array([-1, -1, -2, -1])[:, None, None]
    weights = (
        np.atleast_2d(tensors[f"{name}/{param}"])
        for param in ("kernel", "recurrent", "bias")
    )
    return [scales * np.stack(np.hsplit(weight, 4)) for weight in weights]


def _lstm(driven: Iterable[np.ndarray], recurrent: np.ndarray) -> list[np.ndarray]:
    """Run an LSTM and return its ``(batch, units)`` output at each timestep.

    ``driven`` yields each timestep's prescaled input projection, with shape ``(gates, batch, units)``.
    The state stays a single row as long as the whole batch shares one input row. Differing states tend to
    converge under shared inputs, and collapse back to one row once they are equal up to rounding error.
    Each activation uses a single ``exp``, which is faster than NumPy's ``tanh`` in double precision.
    """
    h = c = np.zeros((1, recurrent.shape[1]))
    outputs = []
    with np.errstate(over="ignore"):
        for gates in driven:
            needs_broadcast = gates.shape[1] < len(h)
            if needs_broadcast and all(
                np.ptp(state, axis=0).max() <= _ROUNDING_TOLERANCE for state in (c, h)
            ):
                h, c, needs_broadcast = h[:1], c[:1], False
            recurrent_projection = h @ recurrent
            gates = np.add(
                gates,
                recurrent_projection,
                out=recurrent_projection if needs_broadcast else gates,
            )
            i, f, g, o = np.add(np.exp(gates, out=gates), 1, out=gates)
            c = c / f + (2 / g - 1) / i
            h = (2 / (1 + np.exp(-2 * c)) - 1) / o
            outputs.append(h)
    return outputs


def _run_first_layer(
    ids: np.ndarray, embedding: np.ndarray, tensors: Mapping[str, np.ndarray]
) -> list[tuple]:
    """Return the first LSTM layer's forward and backward outputs at each timestep.

    The kernel is applied once per distinct id, and trailing padding common to the batch uses a single input row.
    """
    unique_ids, inverse_indices = np.unique(ids.T, return_inverse=True)
    max_length = _lengths(ids).max()

    def run_direction(direction: str, steps: Iterable[np.ndarray]) -> list[np.ndarray]:
        kernel, recurrent, bias = _get_cell_weights(tensors, f"rnn1/{direction}")
        projections = embedding[unique_ids].astype(np.float64) @ kernel
        projections += bias
        return _lstm((projections.take(step, axis=1) for step in steps), recurrent)

    timesteps = [*inverse_indices[:max_length], *inverse_indices[max_length:, :1]]
    return list(
        zip(
            run_direction("forward", timesteps),
            reversed(run_direction("backward", reversed(timesteps))),
        )
    )


def _lengths(ids: np.ndarray) -> np.ndarray:
    """Return the length of each sequence, excluding trailing padding."""
    return ((ids != PADDING_ID) * np.arange(1, ids.shape[1] + 1, dtype=np.int32)).max(
        axis=1
    )


def _probabilities(
    ids: np.ndarray, embedding: np.ndarray, tensors: Mapping[str, np.ndarray]
) -> np.ndarray:
    def get_last_output(direction: str, steps: Iterable[tuple]) -> np.ndarray:
        kernel, recurrent, bias = _get_cell_weights(tensors, f"rnn2/{direction}")
        fwd_kernel, bwd_kernel = np.split(kernel, 2, axis=1)
        last_output = _lstm(
            (fwd @ fwd_kernel + (bwd @ bwd_kernel + bias) for fwd, bwd in steps),
            recurrent,
        )[-1]
        return np.broadcast_to(last_output, (len(ids), last_output.shape[1]))

    states = _run_first_layer(ids, embedding, tensors)
    encoded = np.hstack(
        [
            get_last_output("forward", states),
            get_last_output("backward", reversed(states)),
        ]
    )
    hidden = np.maximum(encoded @ tensors["dense/kernel"] + tensors["dense/bias"], 0)
    return sigmoid(hidden @ tensors["output/kernel"] + tensors["output/bias"])[:, 0]


def _score_by_length(
    ids: np.ndarray, embedding: np.ndarray, tensors: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Score sequences in chunks of similar length, so that most padding is processed once per chunk."""
    probabilities = np.empty(len(ids))
    for indices in iter_chunks(
        np.argsort(_lengths(ids), kind="stable"),
        max(1, _TOKENS_PER_CHUNK // ids.shape[1]),
    ):
        probabilities[indices] = _probabilities(ids[indices], embedding, tensors)
    return probabilities


@dataclass(frozen=True, eq=False)
class BiLstm:
    """Two bidirectional LSTM layers of 64 and 32 units over an embedding, then 64 ReLU units and one output."""

    embedding: np.ndarray
    tensors: Mapping[str, np.ndarray]
    model_type = "bilstm"

    @classmethod
    def from_tables(
        cls,
        weights_df: DataFrame,
        token_vectors: DataFrame,
        n_ids: int,
        embedding_dim: int,
    ) -> BiLstm:
        """Load ``tensor, shape, weights`` rows and the embedding, validating every shape."""
        require_columns(
            weights_df, ["tensor", "shape", "weights"], "table of network weights"
        )
        expected_shapes = _tensor_shapes(embedding_dim)
        tensors = {}
        table = collect_if_small(
            weights_df.filter(col("tensor").isin(*expected_shapes)),
            len(expected_shapes),
        )
        if table is None:
            raise ValueError(
                "The saved network holds a tensor more than once, or a far too large one"
            )
        saved_tensors = dict(
            zip(
                table["tensor"].to_pylist(),
                zip(table["shape"].to_pylist(), table["weights"]),
            )
        )
        for name, shape in expected_shapes.items():
            if name not in saved_tensors:
                raise ValueError(f"The saved network lacks the tensor {name}")
            saved_shape, values = saved_tensors[name]
            if tuple(saved_shape) != shape or len(values) != math.prod(shape):
                raise ValueError(
                    f"Tensor {name} has shape {saved_shape} and {len(values)} values, not {list(shape)}"
                )
            tensors[name] = values.values.to_numpy().reshape(shape).astype(np.float64)
        return cls(TokenVectors.of(token_vectors, n_ids, embedding_dim).matrix, tensors)

    @cached_property
    def _shared(self) -> Broadcast:
        return SparkContext.getOrCreate().broadcast((self.embedding, self.tensors))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1 to rows with a ``sequence``."""
        weights_bc = self._shared

        @arrow_udf("double")
        def probability_udf(sequences: pa.Array) -> pa.Array:
            return pa.array(_score_by_length(to_matrix(sequences), *weights_bc.value))

        return rows.withColumn("probability", probability_udf("sequence"))

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the weights and token vector tables in the format that :meth:`from_tables` expects."""
        arrays = self.tensors.values()
        columns = {
            "tensor": list(self.tensors),
            "shape": pa.array(
                [tensor.shape for tensor in arrays], pa.list_(pa.int32())
            ),
            "weights": pa.concat_arrays(
                [
                    to_lists(tensor.reshape(1, -1).astype(np.float32))
                    for tensor in arrays
                ]
            ),
        }
        files.write_small_table(
            spark, table_path(folder, "network_weights"), pa.table(columns)
        )
        files.write_small_table(
            spark, table_path(folder, "token_vectors"), vector_table(self.embedding)
        )
        files.write_json(spark, f"{folder}/shape.json", self.embedding.shape)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> BiLstm:
        tables = (
            read_table(spark, folder, name)
            for name in ("network_weights", "token_vectors")
        )
        return cls.from_tables(*tables, *files.read_json(spark, f"{folder}/shape.json"))


@dataclass(frozen=True)
class ForeignModel:
    """Wrapper for a model in an external runtime, such as ONNX Runtime.

    ``load`` runs once per Python worker. It returns a function that maps a matrix of padded ids to a
    vector of probabilities.
    """

    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    max_len: int
    batch_size: int = 256

    def score(self, rows: DataFrame) -> DataFrame:
        probability_udf = predict_batch_udf(
            self.load,
            return_type=DoubleType(),
            batch_size=self.batch_size,
            input_tensor_shapes=[[self.max_len]],
        )
        return rows.withColumn("probability", probability_udf("sequence"))
