"""Elias-Fano encoding of sorted integers with random access.

For n values up to u, the low ``log2(u / n)`` bits of each value are bit-packed. The high parts are
unary-encoded in a single bit vector, where value i sets bit ``high + i``. This takes at most
2 + ceil(log2(u / n)) bits per value. Value i is decoded with a *select* query (the position of the i-th
set bit), using a rank directory that stores the number of set bits before each 512-bit block.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_BLOCK_BYTES = 64
# Header fields: value count, high-bit block count, low bits per value.
_HEADER = struct.Struct("<IIB")
# Lookup table from byte value to the positions of its set bits, followed by those of its unset bits.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    length: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    """Bit vector of the high parts, stored as one row of bytes per block."""
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing array of fewer than 2^32 unsigned 64-bit ``values``."""
        values = np.asarray(values, dtype=np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must be in ascending order")
        length = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(length, 1)).bit_length() - 1, 0)
        low_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        n_blocks = ((max_value >> low_width) + length) // (8 * _BLOCK_BYTES) + 1
        high_bits = np.zeros(n_blocks * 8 * _BLOCK_BYTES, dtype=np.uint8)
        high_bits[(values >> low_width).astype(np.int64) + np.arange(length)] = 1
        high = np.packbits(high_bits, bitorder="little").reshape(n_blocks, _BLOCK_BYTES)
        popcounts = np.bitwise_count(high).sum(axis=1)
        low = np.packbits(low_bits[:, :low_width], bitorder="little")
        return cls(
            length,
            low_width,
            low,
            high,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    def select(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the values at ``positions``, reading one block of high bits for each."""
        positions = np.asarray(positions, dtype=np.int64)
        if ((positions < 0) | (positions >= self.length)).any():
            raise IndexError(f"positions must be from 0 to {self.length - 1}")
        block = (
            np.searchsorted(self.ones_before, positions.astype(np.uint32), side="right")
            - 1
        )
        rank = positions - self.ones_before[block]
        block_bytes = self.high[block]
        popcounts = np.bitwise_count(block_bytes).astype(np.int16)
        prefix_mask = np.cumsum(popcounts, axis=1, dtype=np.int16) <= rank[:, None]
        byte = prefix_mask.sum(axis=1)
        bit = _SET_BIT_POSITIONS[
            block_bytes[np.arange(len(byte)), byte],
            rank - (popcounts * prefix_mask).sum(axis=1),
        ]
        values = ((block * _BLOCK_BYTES + byte) * 8 + bit - positions).astype(
            np.uint64
        ) << self.low_width
        for shift in range(self.low_width):
            bit_offset = positions * self.low_width + shift
            values |= (self.low[bit_offset >> 3] >> (bit_offset & 7) & 1).astype(
                np.uint64
            ) << shift
        return values

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.length, len(self.high), self.low_width)
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.ones_before.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialise the output of ``to_bytes``, leaving the stream positioned just after it."""
        length, n_blocks, low_width = _HEADER.unpack(stream.read(_HEADER.size))
        low = np.frombuffer(stream.read((length * low_width + 7) // 8), np.uint8)
        high = np.frombuffer(stream.read(n_blocks * _BLOCK_BYTES), np.uint8).reshape(
            n_blocks, _BLOCK_BYTES
        )
        return cls(
            length,
            low_width,
            low,
            high,
            np.frombuffer(stream.read(4 * n_blocks), "<u4", n_blocks),
        )
