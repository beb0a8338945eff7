"""Shuffle integer columns between text blocks and model shards.

One row per n-gram would make the shuffle many times larger than the corpus. Instead, the data for each
(block, shard) pair is sent as a single row: sorted, delta-encoded and compressed one byte plane at a time.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import changes, lengths_to_offsets
from tallyframe.llm.texts import text_slices

MESSAGE_SCHEMA = "address long, sender long, payload binary"

Columns = Sequence[np.ndarray]

# Maps key columns to value columns.
Lookup = Callable[[Columns], Iterable[np.ndarray]]

# Payload header: row count and column count, followed by the width of each column in bytes.
_HEADER_FORMAT = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_COMPRESSION_THRESHOLD_ROWS = 32
_MERGE_THRESHOLD_ROWS = 2_000_000


def pack(columns: Columns, offsets: Sequence[int] | None = None) -> list[bytes]:
    """Serialise equal-length columns into one payload per row range in ``offsets``, or a single payload by default."""
    columns = [np.ascontiguousarray(column, np.int64).view("<u8") for column in columns]
    widths = bytes(
        (int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns
    )
    planes = np.empty((sum(widths), len(columns[0])), np.uint8)
    for column, (plane_start, plane_end) in zip(
        columns, pairwise(accumulate(widths, initial=0))
    ):
        planes[plane_start:plane_end] = (
            column.view(np.uint8).reshape(-1, 8).T[: plane_end - plane_start]
        )
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
    compressor = zstandard.ZstdCompressor(compression_params=params)

    def encode_payload(chunk: np.ndarray) -> bytes:
        header = struct.pack(_HEADER_FORMAT, chunk.shape[1], len(columns)) + widths
        if chunk.shape[1] < _COMPRESSION_THRESHOLD_ROWS:
            return header + chunk.tobytes()
        # Flush a zstd block after each byte plane so that every plane gets its own entropy coding table.
        stream = compressor.compressobj(size=chunk.size)
        blocks = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in chunk
        ]
        return b"".join([header, *blocks, stream.flush()])

    return [
        encode_payload(planes[:, start:end])
        for start, end in pairwise(offsets or [0, len(columns[0])])
    ]


def unpack(payloads: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise and concatenate one or more payloads. Return a (columns, rows) array and the payload row offsets."""
    headers = [struct.unpack_from(_HEADER_FORMAT, payload) for payload in payloads]
    offsets = lengths_to_offsets(np.array([num_rows for num_rows, _ in headers]))
    num_columns = headers[0][1]
    data = np.zeros((num_columns, offsets[-1], 8), np.uint8)
    decompressor = zstandard.ZstdDecompressor()
    for payload, (start, end) in zip(payloads, pairwise(offsets)):
        widths = payload[_HEADER_BYTES : _HEADER_BYTES + num_columns]
        body = payload[_HEADER_BYTES + num_columns :]
        if end - start >= _COMPRESSION_THRESHOLD_ROWS:
            body = decompressor.decompress(body)
        planes = iter(np.frombuffer(body, np.uint8).reshape(sum(widths), end - start))
        for column, width in zip(data, widths):
            for byte_index in range(width):
                column[start:end, byte_index] = next(planes)
    return data.view("<i8")[:, :, 0], offsets


def argsort_rows(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order for rows of non-negative integers, and a mask of first occurrences in that order.

    NumPy's sort is several times faster than its argsort, so this uses a radix sort with very wide digits and
    packs the row index into the low bits of each digit.
    """
    row_indices = np.arange(len(columns[0]), dtype=np.uint64)
    index_bits = len(row_indices).bit_length()
    mask, order, pass_keys = (1 << index_bits) - 1, None, []
    for digit in _iter_radix_digits(columns, index_bits):
        keys = digit if order is None else digit.take(order)
        keys |= row_indices
        keys.sort()
        pass_keys = [
            *(prev_keys.take((keys & mask).view(np.int64)) for prev_keys in pass_keys),
            keys,
        ]
        order = (pass_keys[0] & mask).view(np.int64)
    return order, np.logical_or.reduce(
        [changes(keys >> index_bits) for keys in pass_keys]
    )


def rank_rows(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, in sorted order, and the zero-based dense rank of every row."""
    order, is_new = argsort_rows(columns)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_new) - 1
    return order[is_new], ranks


def encode_messages(
    sender: int, addresses: np.ndarray, keys: Columns, values: Columns = ()
) -> pa.RecordBatch:
    """Build one message per address, delta-encoding ``keys``. Rows must be distinct and sorted by (address, keys)."""
    is_new = changes(addresses)
    starts, deltas = np.flatnonzero(is_new), []
    for key in keys:
        deltas.append(np.where(is_new, key, np.diff(key, prepend=0)))
        is_new = is_new | (deltas[-1] != 0)
    payloads = pack([*deltas, *values], [*starts.tolist(), len(addresses)])
    return _build_message_batch(addresses[starts], sender, payloads)


def decode_messages(
    messages: pa.RecordBatch, keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``unpack`` to the output of ``encode_messages`` and delta-decode the first ``keys`` columns."""
    columns, offsets = unpack(messages["payload"].to_pylist())
    is_new = np.zeros(offsets[-1] + 1, bool)
    is_new[offsets] = True
    is_new = is_new[:-1]
    for column in columns[:keys]:
        prefix_sums = np.cumsum(column)
        starts = np.flatnonzero(is_new)
        is_new |= column != 0
        column[:] = prefix_sums - np.repeat(
            prefix_sums[starts] - column[starts], np.diff(starts, append=len(column))
        )
    return columns, offsets


def sum_by_shard(
    messages: DataFrame,
    num_shards: int,
    keys: int,
    finalize: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Sum the message counts by key and call ``finalize`` once per shard, including empty shards.

    ``finalize`` receives the shard id and its sorted, aggregated data as a (columns, rows) array: the ``keys`` key
    columns followed by the counts.
    """

    def merge_counts(parts: list[np.ndarray]) -> np.ndarray:
        columns = np.hstack(parts)
        parts.clear()
        order, is_new = argsort_rows(columns[:keys])
        merged = columns.take(order[is_new], axis=1)
        merged[keys] = np.add.reduceat(
            columns[keys].take(order), np.flatnonzero(is_new)
        )
        return merged

    def aggregate_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts, pending_rows = [], 0
        for chunk in _split_batches(batches):
            parts.append(decode_messages(chunk, keys)[0])
            pending_rows += parts[-1].shape[1]
            if pending_rows > _MERGE_THRESHOLD_ROWS:
                parts, pending_rows = [merge_counts(parts)], 0
        yield finalize(group_key[0].as_py(), merge_counts(parts))

    [empty_payload] = pack(np.zeros((keys + 1, 0), np.int64))
    placeholders = messages.sparkSession.range(num_shards, numPartitions=1).select(
        "id", "id", F.lit(empty_payload)
    )
    return (
        messages.union(placeholders)
        .groupBy("address")
        .applyInArrow(aggregate_shard, schema)
    )


def look_up_by_shard(
    messages: DataFrame, num_salts: int, keys: int, open_shard: Callable[[int], Lookup]
) -> DataFrame:
    """Look up each message's keys in its shard and return the values as response messages.

    Requests are salted by sender, so up to ``num_salts`` tasks share the work for each shard.
    """

    def look_up_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        look_up = open_shard(group_key[0].as_py())
        for chunk in _split_batches(batches):
            columns, offsets = decode_messages(chunk, keys)
            yield _build_message_batch(
                chunk["sender"],
                group_key[0].as_py(),
                pack(list(look_up(columns)), offsets.tolist()),
            )

    salted = messages.withColumn("lane", F.pmod(F.hash("sender"), F.lit(num_salts)))
    return salted.groupBy("address", "lane").applyInArrow(look_up_group, MESSAGE_SCHEMA)


def _iter_radix_digits(columns: Columns, reserved_bits: int) -> Iterator[np.ndarray]:
    """Yield each row's 64-bit radix digits, last column first, with the lowest ``reserved_bits`` bits left zero."""
    digit = np.zeros(len(columns[0]), np.uint64)
    used_bits = reserved_bits
    for column in reversed(columns):
        remaining = column.view(np.uint64)
        width = int(column.max(initial=0)).bit_length()
        digit |= remaining << used_bits
        while used_bits + width > 64:
            yield digit
            remaining = remaining >> 64 - used_bits
            width = width - (64 - used_bits)
            digit = remaining << reserved_bits
            used_bits = reserved_bits
        used_bits += width
    yield digit


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["payload"], 1 << 17)
    )


def _build_message_batch(
    addresses: np.ndarray | pa.Array, sender: int, payloads: list[bytes]
) -> pa.RecordBatch:
    senders = np.full(len(payloads), sender, np.int64)
    return pa.record_batch(
        [addresses, senders, pa.array(payloads, pa.binary())],
        ["address", "sender", "payload"],
    )
