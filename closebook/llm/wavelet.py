"""Wavelet matrix: a sequence of symbols that can be searched without decoding it.

There is one bit plane per symbol bit, most significant first. Each level stably partitions the symbols by that bit,
zeros before ones, so equal symbols are contiguous at the bottom level.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from closebook.llm.arrays import lengths_to_offsets

WORD_DTYPE = np.dtype("<u8")
WORD_BITS = 64
BLOCK_BITS = 512

# Rank and select copy one block per queried position, so large queries are batched to limit memory use.
POSITIONS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class BitPlane:
    """A bit vector stored in ``blocks`` of eight words, with a rank directory counting the ones before each block."""

    blocks: np.ndarray
    length: int

    @classmethod
    def pack(cls, bits: np.ndarray) -> BitPlane:
        blocks = np.zeros(
            (len(bits) // BLOCK_BITS + 1, BLOCK_BITS // WORD_BITS), WORD_DTYPE
        )
        packed = np.packbits(bits, bitorder="little")
        blocks.reshape(-1).view(np.uint8)[: len(packed)] = packed
        return cls(blocks, len(bits))

    def unpack(self) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.blocks).sum(axis=1))

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks.reshape(-1).view(np.uint8)[positions // 8] >> (positions % 8)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the ones before each position."""
        block, bit_offsets = np.divmod(positions, BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - np.arange(0, BLOCK_BITS, WORD_BITS), 0, WORD_BITS
        ).astype(WORD_DTYPE)
        masks = ~(~WORD_DTYPE.type(0) << mask_widths)
        return self._ones_before[block] + np.bitwise_count(
            self.blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * BLOCK_BITS - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        matches = (
            np.unpackbits(self.blocks[block].view(np.uint8), axis=1, bitorder="little")
            == bit
        )
        is_before_target = (
            matches.cumsum(axis=1, dtype=np.int16)
            <= (ranks - block_ranks[block]).astype(np.int16)[:, None]
        )
        return block * BLOCK_BITS + is_before_target.sum(axis=1)

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map the positions of symbols with the given bits to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of unsigned symbols; every operation takes one rank or select per plane and position."""

    planes: tuple[BitPlane, ...]

    @classmethod
    def build(cls, symbols: np.ndarray) -> WaveletMatrix:
        planes = []
        for level in reversed(range(int(symbols.max(initial=1)).bit_length())):
            bits = (symbols & (1 << level)) != 0
            planes.append(BitPlane.pack(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(tuple(planes))

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting each plane's partitioning, from the bottom up."""
        current = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        buffer = np.empty_like(current)
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack()
            buffer[np.flatnonzero(~bits)] = current[: plane.zeros]
            buffer[np.flatnonzero(bits)] = current[plane.zeros :] | (1 << level)
            buffer, current = current, buffer
        return current

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        return np.concatenate(
            [self._read_down(batch) for batch in _split_into_batches(positions)]
        )

    def count(self, symbol: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a symbol in ``[start, end)``, by default the whole sequence."""
        return len(self._bottom_range(symbol, start, len(self) if end is None else end))

    def occurrences(self, symbol: int) -> np.ndarray:
        """Return the positions of a symbol in ascending order."""
        bottom = self._bottom_range(symbol, 0, len(self))
        return np.concatenate(
            [
                self._climb(symbol, batch)
                for batch in _split_into_batches(np.arange(bottom.start, bottom.stop))
            ]
        )

    def _read_down(self, positions: np.ndarray) -> np.ndarray:
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            symbols = 2 * symbols + bits
            positions = plane.descend(bits, positions)
        return symbols

    def _bottom_range(self, symbol: int, start: int, end: int) -> range:
        if symbol >> len(self.planes):
            return range(0)
        bounds = np.array([start, end])
        for level, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            bounds = plane.descend((symbol >> level) & 1, bounds)
        return range(*bounds)

    def _climb(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for level, plane in enumerate(reversed(self.planes)):
            bit = (symbol >> level) & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions


def _split_into_batches(positions: np.ndarray) -> list[np.ndarray]:
    return np.split(
        positions, range(POSITIONS_PER_BATCH, len(positions), POSITIONS_PER_BATCH)
    )
