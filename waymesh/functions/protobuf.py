"""Vectorized encoding and decoding of the protobuf wire format, with one array element per message."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VARINT_SHIFTS = np.arange(0, 70, 7, dtype=np.uint64)
_VARINT, _LENGTH_DELIMITED = 0, 2


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    return (values << 1) ^ (values >> 63)


def _encode_varints(values: Sequence[int] | np.ndarray) -> pa.Array:
    shifted = np.asarray(values, np.int64).view(np.uint64)[:, None] >> _VARINT_SHIFTS
    byte_mask = (shifted > 0) | (_VARINT_SHIFTS == 0)
    data = (
        (shifted & 0x7F).astype(np.uint8) | ((shifted > 0x7F).astype(np.uint8) << 7)
    )[byte_mask]
    offsets = np.r_[0, np.cumsum(byte_mask.sum(axis=1))].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(shifted), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def encode_messages(*fields: pa.Array | pa.Scalar) -> pa.Array:
    """Concatenate encoded fields element-wise, producing one message per element."""
    return pc.binary_join_element_wise(*fields, b"")


def single(*fields: pa.Array) -> bytes:
    """Concatenate all elements of all encoded fields into a single message."""
    return b"".join(element for field in fields for element in field.to_pylist())


def number(field_number: int, values: Sequence[int] | np.ndarray) -> pa.Array:
    return encode_messages(
        _encode_varints([field_number << 3 | _VARINT])[0], _encode_varints(values)
    )


def nested(field_number: int, payloads: pa.Array | bytes) -> pa.Array:
    payloads = pa.array([payloads]) if isinstance(payloads, bytes) else payloads
    return encode_messages(
        _encode_varints([field_number << 3 | _LENGTH_DELIMITED])[0],
        _encode_varints(pc.binary_length(payloads)),
        payloads,
    )


def packed(field_number: int, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode one packed repeated field per pair of consecutive offsets."""
    return nested(
        field_number,
        pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), _encode_varints(values)),
            b"",
        ),
    )


def packed_deltas(
    field_number: int, values: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Like `packed`, but delta- and zigzag-encode each list. Lists must be non-empty."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return packed(field_number, zigzag_encode(deltas), offsets)


def read_varint(data: bytes, offset: int) -> tuple[int, int]:
    """Decode the varint at `offset`, returning its value and the offset of the next byte."""
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def fields(message: bytes) -> defaultdict[int, list]:
    """Parse a message into varint values and length-delimited payloads, keyed by field number."""
    values_by_field, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = read_varint(message, offset)
        value, offset = read_varint(message, offset)
        if tag & 7 == _LENGTH_DELIMITED:
            value, offset = message[offset : offset + value], offset + value
        values_by_field[tag >> 3].append(value)
    return values_by_field


def unpack(payloads: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed repeated fields into flat values and list offsets."""
    data = np.frombuffer(b"".join(payloads), np.uint8)
    starts = np.flatnonzero(np.r_[True, data < 0x80])
    byte_index = np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))
    values = np.add.reduceat(
        (data & 0x7F).astype(np.uint64) << _VARINT_SHIFTS[byte_index], starts[:-1]
    )
    return values, np.searchsorted(starts, np.cumsum([0, *map(len, payloads)]))


def unpack_deltas(payloads: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    encoded, offsets = unpack(payloads)
    prefix_sums = np.r_[
        0, np.cumsum((encoded >> 1).view(np.int64) ^ -(encoded & 1).view(np.int64))
    ]
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
