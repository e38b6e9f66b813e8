"""Build a network layer by layer from NumPy weight arrays and export it as a single ONNX file.

This module only defines the graph; ONNX Runtime runs it on the executors.
It is not needed for frameworks with their own ONNX exporter.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

from tonemill.models import onnx_format as onnx
from tonemill.models.network_file import MAX_WORDS_KEY, VOCABULARY_KEY
from tonemill.operators.vocabulary import Vocabulary
from tonemill.sources import files


class LayerOutput(NamedTuple):
    """A layer's output tensor, with ``width`` features per timestep, or per sequence after pooling."""

    name: str
    width: int


class NetworkExport:
    """Builder for a double-precision network over the padded ids of ``vocabulary``. Padding is not masked.

    Each layer method adds a layer and returns its output; :meth:`save` finalizes the graph.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._numbers = count()
        self._nodes: list[bytes] = []
        self._constants: list[bytes] = []

    def embed(self, embedding: np.ndarray) -> LayerOutput:
        """Add an embedding lookup. From here on, sequences are time-major: ``(timesteps, batch, features)``."""
        if len(embedding) < self._vocabulary.max_words:
            raise ValueError(
                f"The embedding has {len(embedding)} rows, too few for {self._vocabulary.max_words} ids"
            )
        vectors = self._add(
            "Gather", embedding.astype(np.float32), self._add("Transpose", "ids")
        )
        return LayerOutput(
            self._add("Cast", vectors, to=onnx.element_type("float64")),
            embedding.shape[1],
        )

    def dense(
        self,
        inputs: LayerOutput,
        kernel: np.ndarray,
        bias: np.ndarray,
        activation: str = "Relu",
    ) -> LayerOutput:
        """Add a dense layer that applies the ONNX operator ``activation`` to ``inputs @ kernel + bias``."""
        _require_shape("dense kernel", kernel, (inputs.width, len(bias)))
        preactivation = self._add(
            "Add",
            self._add("MatMul", inputs.name, kernel.astype(float)),
            bias.astype(float),
        )
        return LayerOutput(self._add(activation, preactivation), len(bias))

    def convolve(
        self,
        inputs: LayerOutput,
        kernel: np.ndarray,
        bias: np.ndarray,
        activation: str = "Relu",
    ) -> LayerOutput:
        """Add a 1D convolution with "same" zero padding. ``kernel`` has one weight matrix per window offset."""
        kernel_size = len(kernel)
        seq_len = self._vocabulary.max_len
        padded = self._add(
            "Pad",
            inputs.name,
            np.array([(kernel_size - 1) // 2, 0, 0, kernel_size // 2, 0, 0]),
        )
        shifted = (
            self._add("Slice", padded, np.array([i]), np.array([i + seq_len]))
            for i in range(kernel_size)
        )
        windows = self.concatenate(
            *(LayerOutput(name, inputs.width) for name in shifted)
        )
        return self.dense(windows, np.vstack(kernel), bias, activation)

    def lstm(
        self,
        inputs: LayerOutput,
        kernel: np.ndarray,
        recurrent: np.ndarray,
        bias: np.ndarray,
        backward: bool = False,
    ) -> tuple[LayerOutput, LayerOutput]:
        """Add an LSTM layer and return its output sequence and final hidden state. Gate order is i, f, g, o."""
        units = len(recurrent)
        _require_shape("recurrent kernel", recurrent, (len(bias) // 4, len(bias)))
        projected = self.dense(inputs, kernel, bias, "Identity").name
        state_shape = self._add(
            "Concat", self._add("Shape", "ids", end=1), np.array([units]), axis=0
        )
        zeros, (h_n, c_n, outputs) = self._add(
            "Expand", np.zeros(1), state_shape
        ), self._names(3)
        directions = dict.fromkeys(
            ["scan_input_directions", "scan_output_directions"], [int(backward)]
        )
        scan_attrs = {"body": self._lstm_step(recurrent), "num_scan_inputs": 1}
        self._nodes.append(
            onnx.node(
                "Scan",
                [zeros, zeros, projected],
                [h_n, c_n, outputs],
                **scan_attrs,
                **directions,
            )
        )
        return LayerOutput(outputs, units), LayerOutput(h_n, units)

    def attend(self, inputs: LayerOutput) -> LayerOutput:
        """Add unscaled dot-product self-attention: ``softmax(x @ x.T) @ x`` for each sequence ``x``."""
        x, x_transposed = (
            self._add("Transpose", inputs.name, perm=perm)
            for perm in ([1, 0, 2], [1, 2, 0])
        )
        weights = self._add("Softmax", self._add("MatMul", x, x_transposed), axis=-1)
        return LayerOutput(
            self._add("Transpose", self._add("MatMul", weights, x), perm=[1, 0, 2]),
            inputs.width,
        )

    def mean_pool(self, inputs: LayerOutput) -> LayerOutput:
        return LayerOutput(
            self._add("ReduceMean", inputs.name, axes=[0], keepdims=0), inputs.width
        )

    def max_pool(self, inputs: LayerOutput) -> LayerOutput:
        return LayerOutput(
            self._add("ReduceMax", inputs.name, axes=[0], keepdims=0), inputs.width
        )

    def concatenate(self, *inputs: LayerOutput) -> LayerOutput:
        return LayerOutput(
            self._add("Concat", *(x.name for x in inputs), axis=-1),
            sum(x.width for x in inputs),
        )

    def save(self, probability: LayerOutput, path: str) -> str:
        """Write the model to a new file at ``path``, including its sequence length and vocabulary metadata."""
        vocabulary = self._vocabulary
        input_info = onnx.ValueInfo("ids", "int64", ["texts", vocabulary.max_len])
        output_info = onnx.ValueInfo(
            probability.name, "float64", ["texts", probability.width]
        )
        graph = onnx.encode_graph(
            "network", self._nodes, self._constants, [input_info], [output_info]
        )
        metadata = {
            MAX_WORDS_KEY: str(vocabulary.max_words),
            VOCABULARY_KEY: vocabulary.checksum,
        }
        files.write_bytes(
            vocabulary.entries.sparkSession, path, onnx.model(graph, metadata)
        )
        return path

    def _lstm_step(self, recurrent: np.ndarray) -> bytes:
        """Build one LSTM timestep as a subgraph, since ONNX Runtime's LSTM operator only supports single precision."""
        outer_nodes, self._nodes, units = self._nodes, [], len(recurrent)
        h, c, x, i, f, g, o = self._names(7)
        gates = self._add("Add", x, self._add("MatMul", h, recurrent.astype(float)))
        self._nodes.append(onnx.node("Split", [gates], [i, f, g, o], axis=1))
        cell_update = self._add("Mul", self._add("Sigmoid", i), self._add("Tanh", g))
        cell = self._add(
            "Add", self._add("Mul", self._add("Sigmoid", f), c), cell_update
        )
        output = self._add("Mul", self._add("Sigmoid", o), self._add("Tanh", cell))
        names = h, c, x, output, cell, self._add("Identity", output)
        value_infos = [
            onnx.ValueInfo(
                name, "float64", ["texts", 4 * units if name == x else units]
            )
            for name in names
        ]
        step_nodes, self._nodes = self._nodes, outer_nodes
        return onnx.encode_graph(
            f"step_{output}", step_nodes, [], value_infos[:3], value_infos[3:]
        )

    def _names(self, n_names: int) -> list[str]:
        return [f"value{next(self._numbers)}" for _ in range(n_names)]

    def _add(
        self, op_type: str, *inputs: str | np.ndarray, **attributes: int | list[int]
    ) -> str:
        """Add a single-output node and return its output name. Array inputs become graph initializers."""
        output, *generated_names = self._names(1 + len(inputs))
        names = [
            value if isinstance(value, str) else name
            for value, name in zip(inputs, generated_names)
        ]
        self._constants += [
            onnx.tensor(name, value)
            for value, name in zip(inputs, names)
            if value is not name
        ]
        self._nodes.append(onnx.node(op_type, names, [output], **attributes))
        return output


def _require_shape(
    name: str, weights: np.ndarray, expected_shape: tuple[int, ...]
) -> None:
    if weights.shape != expected_shape:
        raise ValueError(
            f"The {name} has the shape {weights.shape}, not {expected_shape}"
        )
