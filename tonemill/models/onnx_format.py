"""Minimal Protocol Buffers encoder for the message types in an ONNX model file.

Field numbers follow the public ONNX specification.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

_IR_VERSION, _OPERATOR_SET = 8, 17
# Enum values from the ONNX specification for tensor element types and attribute types.
_ELEMENT_TYPES = {"float32": 1, "int64": 7, "float64": 11}
_INT, _GRAPH, _INTS = 2, 5, 7


class ValueInfo(NamedTuple):
    """A graph input or output. Dimensions given as strings are dynamic."""

    name: str
    dtype: str
    shape: Sequence[int | str]


def _encode_varint(value: int) -> bytes:
    value %= 1 << 64
    groups = [
        value >> shift & 0x7F for shift in range(0, max(value.bit_length(), 1), 7)
    ]
    return bytes([*(group | 0x80 for group in groups[:-1]), groups[-1]])


def _encode_field(field_number: int, value: int | str | bytes | list) -> bytes:
    if isinstance(value, list):
        return b"".join(_encode_field(field_number, item) for item in value)
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_message(fields: Mapping[int, int | str | bytes | list]) -> bytes:
    return b"".join(
        _encode_field(field_number, value) for field_number, value in fields.items()
    )


def element_type(dtype: str) -> int:
    return _ELEMENT_TYPES[dtype]


def tensor(name: str, values: np.ndarray) -> bytes:
    raw_data = values.astype(values.dtype.newbyteorder("<")).tobytes()
    return _encode_message(
        {
            1: list(values.shape),
            2: element_type(values.dtype.name),
            8: name,
            9: raw_data,
        }
    )


def node(
    op_type: str,
    inputs: Sequence[str],
    outputs: Sequence[str],
    **attributes: int | list[int] | bytes,
) -> bytes:
    """Encode a ``NodeProto``. Attributes passed as bytes are treated as serialized subgraphs."""

    def encode_attribute(name: str, value: int | list[int] | bytes) -> bytes:
        field_number, attribute_type = {
            int: (3, _INT),
            bytes: (6, _GRAPH),
            list: (8, _INTS),
        }[type(value)]
        return _encode_message({1: name, field_number: value, 20: attribute_type})

    encoded_attributes = [
        encode_attribute(name, value) for name, value in attributes.items()
    ]
    return _encode_message(
        {1: list(inputs), 2: list(outputs), 4: op_type, 5: encoded_attributes}
    )


def encode_graph(
    name: str,
    nodes: list[bytes],
    initializers: list[bytes],
    inputs: list[ValueInfo],
    outputs: list[ValueInfo],
) -> bytes:
    def encode_value_info(info: ValueInfo) -> bytes:
        dims = [
            _encode_message({1 if isinstance(dim, int) else 2: dim})
            for dim in info.shape
        ]
        tensor_type = _encode_message(
            {1: element_type(info.dtype), 2: _encode_message({1: dims})}
        )
        return _encode_message({1: info.name, 2: _encode_message({1: tensor_type})})

    return _encode_message(
        {
            1: nodes,
            2: name,
            5: initializers,
            11: [*map(encode_value_info, inputs)],
            12: [*map(encode_value_info, outputs)],
        }
    )


def model(main_graph: bytes, metadata: Mapping[str, str]) -> bytes:
    metadata_props = [
        _encode_message({1: key, 2: value}) for key, value in metadata.items()
    ]
    return _encode_message(
        {
            1: _IR_VERSION,
            7: main_graph,
            8: _encode_message({1: "", 2: _OPERATOR_SET}),
            14: metadata_props,
        }
    )
