"""Exact integer inner products using the method of Four Russians (Arlazarov et al., 1970).

Each vector is shifted to be non-negative and split into bit planes, packed as one byte per eight
dimensions. A byte selects a subset of eight anchor components, whose sum is read from a 256-entry
lookup table. Summing the lookups per plane and bit-shifting the planes requires no multiplication.
"""

from __future__ import annotations

import numpy as np

COMPONENTS_PER_GROUP = 8


def pack_planes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's base (its minimum, at most 0), its packed bytes by plane and group, and its bit depth."""
    bases = vectors.min(axis=1, initial=0)
    shifted = vectors - bases[:, None]
    bit_depths = np.frexp(shifted.max(axis=1, initial=0))[1]
    planes = np.empty(
        (len(vectors), bit_depths.max(initial=0), group_count(vectors.shape[1])),
        np.uint8,
    )
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            (shifted >> bit & 1).astype(np.uint8), axis=1, bitorder="little"
        )
    return bases, planes, bit_depths


def unpack_planes(bases: np.ndarray, planes: np.ndarray, dimension: int) -> np.ndarray:
    """Reconstruct the vectors packed by ``pack_planes``."""
    bits = np.unpackbits(planes, axis=2, bitorder="little")[:, :, :dimension].astype(
        np.int64
    )
    return bases[:, None] + (bits << np.arange(planes.shape[1])[:, None]).sum(axis=1)


def group_count(dimension: int) -> int:
    """Return the number of bytes in one bit plane of a vector."""
    return -(-dimension // COMPONENTS_PER_GROUP)


class SubsetSumTables:
    """Subset-sum lookup tables for a set of anchors. Each row holds every anchor's sum, so one lookup covers them all."""

    def __init__(self, anchors: np.ndarray):
        num_anchors, dimension = anchors.shape
        self._totals = anchors.sum(axis=1)
        self._reach = int(np.abs(anchors).sum(axis=1).max(initial=0))
        dtype = np.min_scalar_type(-self._reach - 1)
        padded = np.pad(
            anchors, ((0, 0), (0, -dimension % COMPONENTS_PER_GROUP))
        ).astype(dtype)
        components = padded.T.reshape(
            group_count(dimension), COMPONENTS_PER_GROUP, num_anchors
        )
        self._tables = np.zeros(
            (len(components), 1 << COMPONENTS_PER_GROUP, num_anchors), dtype
        )
        for bit in range(COMPONENTS_PER_GROUP):
            self._tables[:, 1 << bit : 2 << bit] = (
                self._tables[:, : 1 << bit] + components[:, bit, None]
            )

    def scores(self, bases: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """Return the inner products, indexed by anchor and candidate. Each is exact if it fits in 64 bits."""
        num_candidates, bit_depth, _ = planes.shape
        sums = np.zeros(
            (num_candidates, len(self._totals)),
            np.int32 if self._reach << bit_depth < 1 << 31 else np.int64,
        )
        plane_sums, group_sums = np.empty((2, *sums.shape), self._tables.dtype)
        for plane in planes.transpose(1, 2, 0)[::-1]:
            plane_sums[:] = 0
            for table, subsets in zip(self._tables, plane):
                plane_sums += table.take(subsets, axis=0, out=group_sums, mode="wrap")
            sums <<= 1
            sums += plane_sums
        products = np.multiply.outer(self._totals, bases)
        products += sums.T
        return products
