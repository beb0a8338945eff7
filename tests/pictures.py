"""Test helpers that build image files and a minimal ONNX model as raw bytes."""

import struct
import zlib

import numpy as np


def make_random_image(height: int, width: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        256, size=(height, width, 3), dtype=np.uint8
    )


def bmp(
    pixels: np.ndarray,
    top_down: bool = False,
    header_bytes: int = 40,
    bits: int = 24,
    compression: int = 0,
):
    height, width, _ = pixels.shape
    scanlines = [
        row[:, ::-1].tobytes() + b"\xff" * (-3 * width % 4)
        for row in (pixels if top_down else pixels[::-1])
    ]
    if header_bytes == 12:
        header = struct.pack("<IHHHH", 12, width, height, 1, bits)
    else:
        fields = (
            header_bytes,
            width,
            -height if top_down else height,
            1,
            bits,
            compression,
        )
        header = struct.pack("<IiiHHI", *fields).ljust(header_bytes, b"\0")
    offset = 14 + header_bytes
    return (
        b"BM"
        + struct.pack("<III", offset + sum(map(len, scanlines)), 0, offset)
        + header
        + b"".join(scanlines)
    )


def png(pixels: np.ndarray) -> bytes:
    """Encode pixels as a greyscale, RGB or RGBA PNG, depending on the number of channels."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width, channels = pixels.shape
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    data = zlib.compress(b"".join(b"\0" + row.tobytes() for row in pixels))
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", header)
        + encode_chunk(b"IDAT", data)
        + encode_chunk(b"IEND", b"")
    )


def make_identity_onnx_model(*shape: int | str) -> bytes:
    """Build an ONNX model with outputs ``same`` and ``negated``. Strings in ``shape`` declare dynamic dimensions."""
    shape_proto = _encode_protobuf(
        *(
            (1, _encode_protobuf((2 if isinstance(dim, str) else 1, dim)))
            for dim in shape
        )
    )
    float_tensor_type = _encode_protobuf(
        (1, _encode_protobuf((1, 1), (2, shape_proto)))
    )
    graph = _encode_protobuf(
        (1, _encode_protobuf((1, "input"), (2, "same"), (4, "Identity"))),
        (1, _encode_protobuf((1, "input"), (2, "negated"), (4, "Neg"))),
        (2, "test"),
        (11, _encode_protobuf((1, "input"), (2, float_tensor_type))),
        *(
            (12, _encode_protobuf((1, name), (2, float_tensor_type)))
            for name in ("same", "negated")
        ),
    )
    return _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 13))))


def _encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode ``(field_number, value)`` pairs as a protobuf message."""
    parts = []
    for field_number, value in fields:
        value = value.encode() if isinstance(value, str) else value
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
