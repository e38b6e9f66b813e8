"""Load a network of any architecture from a single ONNX file and run it on the executors with ONNX Runtime."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import PurePosixPath
from typing import Any

import numpy as np
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.config import Preparation
from tonemill.functions.sequences import UNKNOWN_ID
from tonemill.models.network import ForeignModel
from tonemill.operators.vocabulary import Vocabulary
from tonemill.sources import files

# Limit the file size because each Python worker keeps its own copy of the model.
MAX_FILE_BYTES = 512 << 20
# Optional metadata keys: the maximum vocabulary size, and the checksum of the vocabulary truncated to that size.
MAX_WORDS_KEY = "max_words"
VOCABULARY_KEY = "vocabulary_checksum"

_ID_TYPES = {
    "tensor(int64)": np.int64,
    "tensor(int32)": np.int32,
    "tensor(float)": np.float32,
}
_TOKENS_PER_BATCH = 12_800


def _open_session(model_bytes: bytes) -> Any:
    """Create a single-threaded inference session, since Spark already runs one task per core.

    ``onnxruntime`` is imported lazily because only this module needs it.
    """
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads, options.log_severity_level = 1, 4
    return onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )


def _make_predictor(session: Any) -> Callable[[np.ndarray], np.ndarray]:
    """Return a predict function that reads the probability of class 1 from the last of one or two output columns."""
    (input_info,) = session.get_inputs()

    def predict(ids: np.ndarray) -> np.ndarray:
        output = session.run(
            None, {input_info.name: ids.astype(_ID_TYPES[input_info.type])}
        )[0]
        return output.reshape(len(ids), -1)[:, -1].astype(np.float64)

    return predict


@dataclass(frozen=True, eq=False)
class NetworkFile:
    """An ONNX model, serialized in ``content``, that maps a matrix of padded ids to one probability per row."""

    model_type: str
    content: bytes
    max_len: int
    metadata: Mapping[str, str]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, max_len: int = Preparation.max_len
    ) -> NetworkFile:
        """Load and validate a model, naming it after the file. ``max_len`` applies only to a dynamic input length."""
        if (
            size := files.size(spark, files.require_path(spark, path, "model file"))
        ) > MAX_FILE_BYTES:
            raise ValueError(
                f"The model file {path} has {size:,} bytes, over the limit of {MAX_FILE_BYTES:,}"
            )
        try:
            model_bytes = files.read_bytes(spark, path)
            session = _open_session(model_bytes)
        except ImportError:
            raise
        except Exception as exc:
            raise ValueError(
                f"The model file {path} is unreadable as an ONNX network: {exc}"
            ) from exc
        inputs = session.get_inputs()
        if (
            len(inputs) != 1
            or len(inputs[0].shape) != 2
            or inputs[0].type not in _ID_TYPES
        ):
            raise ValueError(
                f"The network in {path} must take one matrix of ids, not {[*map(str, inputs)]}"
            )
        seq_len = inputs[0].shape[1] if isinstance(inputs[0].shape[1], int) else max_len
        return cls(
            PurePosixPath(path).stem,
            model_bytes,
            seq_len,
            session.get_modelmeta().custom_metadata_map,
        )

    def vocabulary_from(
        self, word_index: DataFrame, preparation: Preparation = Preparation()
    ) -> Vocabulary:
        """Build a vocabulary from ``word, token_id`` rows using this model's limits, and validate compatibility."""
        max_words = int(self.metadata.get(MAX_WORDS_KEY, preparation.max_words))
        vocabulary = Vocabulary(
            max_words, self.max_len, preparation.cleaning
        ).with_entries(word_index)
        error_prefix = f"The network {self.model_type} does not fit the vocabulary"
        if (
            VOCABULARY_KEY in self.metadata
            and self.metadata[VOCABULARY_KEY] != vocabulary.checksum
        ):
            raise ValueError(f"{error_prefix}: it was saved with other words or ids")
        max_token_id = (
            vocabulary.entries.agg(F.max("token_id")).first()[0] or UNKNOWN_ID
        )
        try:
            (test_output,) = _make_predictor(_open_session(self.content))(
                np.full((1, self.max_len), max_token_id)
            )
        except Exception as exc:
            raise ValueError(
                f"{error_prefix}: it fails on the id {max_token_id}: {exc}"
            ) from exc
        if not 0 <= test_output <= 1:
            raise ValueError(
                f"The network {self.model_type} gives {test_output}, which is no probability"
            )
        return vocabulary

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1 to rows with a ``sequence``. Executors do not need access to the file."""
        model_bc = self._shared
        batch_size = max(1, _TOKENS_PER_BATCH // self.max_len)
        return ForeignModel(
            lambda: _make_predictor(_open_session(model_bc.value)),
            self.max_len,
            batch_size,
        ).score(rows)

    def write(self, spark: SparkSession, folder: str) -> None:
        files.write_bytes(spark, f"{folder}/{self.model_type}.onnx", self.content)
        files.write_json(
            spark,
            f"{folder}/network.json",
            {"name": self.model_type, "max_len": self.max_len},
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> NetworkFile:
        metadata = files.read_json(spark, f"{folder}/network.json")
        return cls.load(spark, f"{folder}/{metadata['name']}.onnx", metadata["max_len"])

    @cached_property
    def _shared(self) -> Broadcast:
        return SparkContext.getOrCreate().broadcast(self.content)
