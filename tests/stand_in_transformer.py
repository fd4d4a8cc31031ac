"""A stub ONNX model for tests: one untrained self-attention layer, simple enough to recompute in NumPy."""

import numpy as np
from tokenizers import models

FLOAT, INT64 = 1, 7


def _varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _varint(value >> 7)
    )


def _message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _varint(field_number << 3) + _varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += _varint(field_number << 3 | 2) + _varint(len(data)) + data
    return encoded


def _node(
    op_type: str, inputs: str, output: str, *attributes: bytes
) -> tuple[int, bytes]:
    input_fields = [(1, name) for name in inputs.split()]
    return 1, _message(
        *input_fields,
        (2, output),
        (4, op_type),
        *((5, attribute) for attribute in attributes)
    )


def _initializer(name: str, values: np.ndarray) -> tuple[int, bytes]:
    data_type = FLOAT if values.dtype == np.float32 else INT64
    return 5, _message(
        *((1, size) for size in values.shape),
        (2, data_type),
        (8, name),
        (9, values.tobytes())
    )


def _value_info(name: str, data_type: int, *axes: str) -> bytes:
    shape = _message(*((1, _message((2, axis))) for axis in axes))
    return _message((1, name), (2, _message((1, _message((1, data_type), (2, shape))))))


def build_attention_model(embeddings: np.ndarray) -> bytes:
    """Build an ONNX model that computes ``x + softmax(x x' / sqrt(d), masked) x`` for the token embeddings x."""
    graph = _message(
        _node("Gather", "vectors input_ids", "x"),
        _node(
            "Transpose",
            "x",
            "keys",
            _message((1, "perm"), (8, 0), (8, 2), (8, 1), (20, 7)),
        ),
        _node("Mul", "x scale", "queries"),
        _node("MatMul", "queries keys", "scores"),
        _node(
            "Cast", "attention_mask", "mask", _message((1, "to"), (3, FLOAT), (20, 2))
        ),
        _node("Log", "mask", "penalty"),
        _node("Unsqueeze", "penalty middle", "key_penalty"),
        _node("Add", "scores key_penalty", "masked"),
        _node("Softmax", "masked", "attention"),
        _node("MatMul", "attention x", "mixed"),
        _node("Add", "x mixed", "last_hidden_state"),
        (2, "stand_in"),
        _initializer("vectors", embeddings.astype(np.float32)),
        _initializer("scale", np.array([embeddings.shape[1] ** -0.5], np.float32)),
        _initializer("middle", np.array([1], np.int64)),
        (11, _value_info("input_ids", INT64, "texts", "tokens")),
        (11, _value_info("attention_mask", INT64, "texts", "tokens")),
        (12, _value_info("last_hidden_state", FLOAT, "texts", "tokens", "dimension")),
    )
    return _message((1, 8), (7, graph), (8, _message((2, 13))))
