"""Count integer keys and serialize the counts compactly for a shuffle.

One Spark row per n-gram costs about twenty bytes. A payload (the ``parcel`` column) packs all of a task's
entries for one destination address into a single row, at two or three bytes per entry.

Keys are 64-bit integers. Wider, composite keys are passed as a matrix with one row per 32-bit field.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from sidewise.llm.kernels.arrays import run_offsets, segment_sums

PAYLOAD_SCHEMA = "address long, parcel binary"
MIN_MERGE_ENTRIES = 1 << 20

# A column header holds the column's length and byte width. A byte plane header holds the plane's compressed size.
COLUMN_HEADER_FORMAT = "<IB"
PLANE_HEADER_FORMAT = "<I"


def pack_arrays(*columns: np.ndarray) -> bytes:
    """Compress integer arrays. Each byte plane is compressed separately because the high bytes are mostly zero."""
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=6)
    compress = zstandard.ZstdCompressor(compression_params=params).compress
    parts = []
    for column in columns:
        column = column.astype(np.uint64, copy=False)
        width = (int(column.max(initial=0)).bit_length() + 7) // 8
        parts.append(struct.pack(COLUMN_HEADER_FORMAT, len(column), width))
        for byte in range(width):
            plane = compress((column >> 8 * byte).astype(np.uint8))
            parts += [struct.pack(PLANE_HEADER_FORMAT, len(plane)), plane]
    return b"".join(parts)


def unpack_arrays(parcel: bytes) -> list[np.ndarray]:
    """Decompress the output of ``pack_arrays`` into unsigned 64-bit integer arrays."""
    decompress = zstandard.ZstdDecompressor().decompress
    columns, offset = [], 0
    while offset < len(parcel):
        length, width = struct.unpack_from(COLUMN_HEADER_FORMAT, parcel, offset)
        offset += struct.calcsize(COLUMN_HEADER_FORMAT)
        planes = np.zeros((length, 8), np.uint8)
        for byte in range(width):
            start = offset + struct.calcsize(PLANE_HEADER_FORMAT)
            offset = start + struct.unpack_from(PLANE_HEADER_FORMAT, parcel, offset)[0]
            planes[:, byte] = np.frombuffer(decompress(parcel[start:offset]), np.uint8)
        columns.append(planes.view("<u8").ravel())
    return columns


def gaps(values: np.ndarray) -> np.ndarray:
    """Delta-encode the values; ``np.cumsum`` decodes them. The deltas are small if the values are sorted."""
    return np.diff(values.astype(np.uint64, copy=False), prepend=np.uint64(0))


def delta_encode_keys(keys: np.ndarray) -> np.ndarray:
    """Delta-encode sorted composite keys. A field keeps its absolute value wherever an earlier field changes."""
    deltas = np.diff(keys, prepend=np.uint32(0))
    np.copyto(deltas[1:], keys[1:], where=np.logical_or.accumulate(deltas[:-1] != 0))
    return deltas


def delta_decode_keys(deltas: Sequence[np.ndarray]) -> np.ndarray:
    """Decode the output of ``delta_encode_keys`` into composite keys."""
    keys = np.empty((len(deltas), len(deltas[0])), np.uint32)
    prefix_changed = np.zeros(len(deltas[0]), bool)
    for field, delta in zip(keys, deltas):
        sums = np.cumsum(delta)
        field[:] = sums - np.maximum.accumulate((sums - delta) * prefix_changed)
        prefix_changed |= delta != 0
    return keys


def group_by_address(addresses: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct address with the indices where it occurs, in their original order."""
    addresses = addresses.astype(np.min_scalar_type(int(addresses.max(initial=0))))
    order = np.argsort(addresses, kind="stable")
    for start, stop in pairwise(run_offsets(addresses[order])):
        yield int(addresses[order[start]]), order[start:stop]


def payloads_to_batch(payloads: Sequence[tuple[int, bytes]]) -> pa.RecordBatch:
    """Convert (address, payload) pairs to a record batch."""
    addresses = pa.array([address for address, _ in payloads], pa.int64())
    return pa.record_batch(
        {
            "address": addresses,
            "parcel": pa.array([payload for _, payload in payloads], pa.binary()),
        }
    )


def pack_counts_by_address(
    keys: np.ndarray, counts: np.ndarray, addresses: np.ndarray
) -> pa.RecordBatch:
    """Pack keys and counts into one payload per address."""
    return payloads_to_batch(
        [
            (address, pack_counts(keys[..., indices], counts[indices]))
            for address, indices in group_by_address(addresses)
        ]
    )


def pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted keys and their counts into a payload."""
    return (
        pack_arrays(gaps(keys), counts)
        if keys.ndim == 1
        else pack_arrays(*delta_encode_keys(keys), counts)
    )


def read_counts(parcel: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack_counts`` into keys and counts."""
    *deltas, counts = unpack_arrays(parcel)
    return (
        np.cumsum(deltas[0]) if len(deltas) == 1 else delta_decode_keys(deltas)
    ), counts.view(np.int64)


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    if keys.ndim == 1:
        return np.unique(keys, return_counts=True)
    order, offsets = argsort_with_run_offsets(keys, stable=False)
    return keys.take(order[offsets[:-1]], axis=-1), np.diff(offsets)


class CountAccumulator:
    """Sum counts by key, using memory proportional to the number of distinct keys."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting = 0
        self.distinct = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._parts.append((keys, counts))
        self._waiting += len(counts)
        if self._waiting > max(self.distinct, MIN_MERGE_ENTRIES):
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge the buffered counts and return the sorted distinct keys with their sums."""
        if not self._parts:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        keys, counts = (np.concatenate(column, axis=-1) for column in zip(*self._parts))
        self._parts.clear()
        order, offsets = argsort_with_run_offsets(keys, stable=True)
        self._parts = [
            (
                keys.take(order[offsets[:-1]], axis=-1),
                segment_sums(counts[order], offsets),
            )
        ]
        self._waiting, self.distinct = 0, len(offsets) - 1
        return self._parts[0]


def argsort_with_run_offsets(
    keys: np.ndarray, stable: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the offsets of the runs of equal keys in that order.

    Fields are packed into one integer. If it would overflow, the fields packed so far are replaced by their dense rank.
    """
    sort_key, *fields = np.atleast_2d(keys)
    for field in fields:
        width = int(field.max(initial=0)).bit_length()
        if int(sort_key.max(initial=0)).bit_length() + width > 64:
            sort_key = np.unique(sort_key, return_inverse=True)[1]
        sort_key = sort_key.astype(np.uint64, copy=False) << width | field
    order = np.argsort(sort_key, stable=stable)
    return order, run_offsets(sort_key[order])
