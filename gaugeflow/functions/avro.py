"""Encode and decode headerless Avro records with flat schemas of optionally nullable ints and floats.

Spark's built-in Avro functions require an extra jar and ignore trailing bytes after a record,
which masks payloads written with the wrong schema. These functions are strict. They are
vectorized, processing one field of an entire Arrow batch at a time with no per-row Python.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_VARINT_BYTE_POSITIONS = np.arange(5)
_MAX_FIELD_BYTES = 6


@dataclass(frozen=True)
class AvroField:
    """A record field. ``null_branch`` is the index of ``"null"`` in its union, if nullable."""

    name: str
    kind: str
    null_branch: int | None = None


@dataclass(frozen=True)
class AvroSchema:
    """The fields of a record, in serialization order."""

    fields: tuple[AvroField, ...]

    @classmethod
    def from_json(cls, schema_json: str) -> AvroSchema:
        """Parse a record schema from its standard JSON representation."""
        fields = []
        for field in json.loads(schema_json)["fields"]:
            field_type, null_branch = field["type"], None
            if (
                isinstance(field_type, list)
                and len(field_type) == 2
                and "null" in field_type
            ):
                null_branch = field_type.index("null")
                field_type = field_type[1 - null_branch]
            if field_type not in ("int", "float"):
                raise ValueError(
                    f"field {field['name']} has unsupported type {field['type']}"
                )
            fields.append(AvroField(field["name"], field_type, null_branch))
        return cls(tuple(fields))

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.kind}" for field in self.fields)


def from_avro(payload: Column | str, schema: AvroSchema) -> Column:
    """Decode a payload to a struct; null unless it is exactly one record matching ``schema``."""

    def decode(payloads: pa.Array) -> pa.Array:
        return decode_batch(payloads, schema)

    return F.arrow_udf(decode, f"struct<{schema.ddl}>")(payload)


def to_avro(record: Column | str, schema: AvroSchema) -> Column:
    """Encode the struct fields listed in ``schema``; null if a required field is null."""

    def encode(records: pa.Array) -> pa.Array:
        return encode_batch(records, schema)

    return F.arrow_udf(encode, "binary")(record)


def decode_batch(payloads: pa.Array, schema: AvroSchema) -> pa.StructArray:
    """Decode an Arrow batch of payloads. See :func:`from_avro`."""
    payloads = payloads.fill_null(b"").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = payloads.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(payloads) + 1, 8 * payloads.offset
    )
    # A truncated payload overruns into the next payload or this padding, then fails the length check.
    padding = np.zeros(_MAX_FIELD_BYTES * len(schema.fields), np.uint8)
    data = np.concatenate([np.frombuffer(data_buffer or b"", np.uint8), padding])

    cursor = offsets[:-1].copy()
    is_valid = np.ones(len(payloads), bool)
    columns = []
    for field in schema.fields:
        is_null = np.zeros(len(payloads), bool)
        if field.null_branch is not None:
            branch = data[cursor]
            is_valid &= (branch == 0) | (branch == 2)
            is_null = branch == 2 * field.null_branch
            cursor += 1
        read_values = _read_ints if field.kind == "int" else _read_floats
        values, n_bytes, is_well_formed = read_values(data, cursor)
        is_valid &= is_null | is_well_formed
        cursor += np.where(is_null, 0, n_bytes)
        columns.append(pa.array(values, mask=is_null if is_null.any() else None))
    is_valid &= cursor == offsets[1:]
    return pa.StructArray.from_arrays(columns, schema.names, mask=pa.array(~is_valid))


def encode_batch(records: pa.StructArray, schema: AvroSchema) -> pa.Array:
    """Encode an Arrow batch of records. See :func:`to_avro`."""
    columns = dict(zip([field.name for field in records.type], records.flatten()))
    is_valid = records.is_valid().to_numpy(zero_copy_only=False)
    # Encode each field into a byte matrix of its maximum width, with a mask of the bytes in use.
    byte_blocks, byte_mask = [], []
    for field in schema.fields:
        is_not_null = columns[field.name].is_valid().to_numpy(zero_copy_only=False)
        if field.null_branch is None:
            is_valid = is_valid & is_not_null
        else:
            branch = np.where(is_not_null, 1 - field.null_branch, field.null_branch)
            byte_blocks.append((2 * branch[:, None]).astype(np.uint8))
            byte_mask.append(np.ones((len(records), 1), bool))
        write_values = _write_ints if field.kind == "int" else _write_floats
        field_bytes, field_mask = write_values(columns[field.name].fill_null(0))
        byte_blocks.append(field_bytes)
        byte_mask.append(field_mask & is_not_null[:, None])
    byte_mask = np.hstack(byte_mask)
    offsets = np.concatenate([[0], byte_mask.sum(axis=1).cumsum()]).astype(np.int32)
    buffers = [
        np.packbits(is_valid, bitorder="little"),
        offsets,
        np.hstack(byte_blocks)[byte_mask],
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(records), list(map(pa.py_buffer, buffers))
    )


def _read_ints(data: np.ndarray, cursor: np.ndarray):
    lookahead = data[cursor[:, None] + _VARINT_BYTE_POSITIONS].astype(np.int64)
    is_last_byte = lookahead < 0x80
    n_bytes = is_last_byte.argmax(axis=1) + 1
    digits = np.where(_VARINT_BYTE_POSITIONS < n_bytes[:, None], lookahead & 0x7F, 0)
    zigzag = (digits << (7 * _VARINT_BYTE_POSITIONS)).sum(axis=1)
    values = ((zigzag >> 1) ^ -(zigzag & 1)).astype(np.int32)
    return values, n_bytes, is_last_byte.any(axis=1) & (zigzag < 1 << 32)


def _read_floats(data: np.ndarray, cursor: np.ndarray):
    floats_by_offset = np.ndarray(len(data) - 3, "<f4", data, strides=1)
    return floats_by_offset[cursor], 4, True


def _write_ints(column: pa.Array):
    values = column.cast(pa.int32()).to_numpy().astype(np.int64)
    shifted_zigzag = ((values << 1) ^ (values >> 63))[:, None] >> (
        7 * _VARINT_BYTE_POSITIONS
    )
    encoded = np.where(
        shifted_zigzag > 0x7F, shifted_zigzag & 0x7F | 0x80, shifted_zigzag
    ).astype(np.uint8)
    return encoded, (shifted_zigzag > 0) | (_VARINT_BYTE_POSITIONS == 0)


def _write_floats(column: pa.Array):
    encoded = column.to_numpy().astype("<f4").view(np.uint8).reshape(-1, 4)
    return encoded, np.ones(encoded.shape, bool)
