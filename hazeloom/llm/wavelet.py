"""A wavelet matrix over the symbols of one shard.

Plane 0 holds the most significant bit of every symbol. Each subsequent plane holds the next bit, after a stable
sort of the symbols by the previous bit. Rank and select on the planes map a position down and up these levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of bits in a plane covered by each rank directory entry.
BLOCK_BITS = 512
_BLOCK_WORDS = BLOCK_BITS // 64
# Full planes are processed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class WaveletMatrix:
    """``planes[level, block]`` holds a block's 64-bit words; ``ranks[level, block]`` counts the set bits before it."""

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> WaveletMatrix:
        max_symbol = int(symbols.max(initial=1))
        n_levels = max_symbol.bit_length()
        n_blocks = len(symbols) // BLOCK_BITS + 1
        packed = np.zeros((n_levels, n_blocks * BLOCK_BITS // 8), np.uint8)
        current = symbols.astype(np.min_scalar_type(max_symbol))
        buffer = np.empty_like(current)
        for level in range(n_levels):
            bits = current & (1 << n_levels - 1 - level) != 0
            packed[level, : (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
            for chunk, indices, target in _iter_stable_partition(bits):
                buffer[target] = current[chunk].take(indices)
            current, buffer = buffer, current
        planes = packed.view("<u8").reshape(n_levels, n_blocks, _BLOCK_WORDS)
        ranks = np.zeros((n_levels, n_blocks + 1), "<u4")
        ranks[:, 1:] = np.bitwise_count(planes).sum(axis=2).cumsum(axis=1)
        return cls(len(symbols), planes, ranks)

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> WaveletMatrix:
        n_blocks = length // BLOCK_BITS + 1
        words = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, _BLOCK_WORDS)
        return cls(length, words, np.frombuffer(ranks, "<u4").reshape(-1, n_blocks + 1))

    @property
    def levels(self) -> int:
        return len(self.planes)

    def decode(self) -> np.ndarray:
        """Decode all symbols by inverting the stable sorts, starting from the last plane."""
        current = np.zeros(self.length, np.min_scalar_type((1 << self.levels) - 1))
        buffer = np.empty_like(current)
        for level in reversed(range(self.levels)):
            bits = np.unpackbits(
                self.planes[level].view(np.uint8), count=self.length, bitorder="little"
            )
            current[self._zeros(level) :] |= 1 << self.levels - 1 - level
            for chunk, indices, source in _iter_stable_partition(bits.view(bool)):
                buffer[chunk][indices] = current[source]
            current, buffer = buffer, current
        return current

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for level in range(self.levels):
            bits = (
                self.planes[level].view(np.uint8).ravel()[positions >> 3]
                >> (positions & 7)
                & 1
            )
            symbols = symbols << 1 | bits
            positions = self._down(level, positions, bits)
        return symbols

    def rank(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbol`` before each of the given positions."""
        ends = self._to_bottom(symbol, np.concatenate([[0], positions]))
        return ends[1:] - ends[0]

    def select(self, symbol: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of ``symbol``."""
        positions = self._to_bottom(symbol, np.zeros(1, np.int64)) + occurrences
        for level in reversed(range(self.levels)):
            bit = symbol >> self.levels - 1 - level & 1
            positions = self._select_bit(
                level, bit, positions - bit * self._zeros(level)
            )
        return positions

    def _zeros(self, level: int) -> int:
        return self.length - int(self.ranks[level, -1])

    def _to_bottom(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for level in range(self.levels):
            positions = self._down(
                level, positions, symbol >> self.levels - 1 - level & 1
            )
        return positions

    def _down(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self.planes[level, block] << (64 - prefix_lengths)
        ones = self.ranks[level, block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _select_bit(self, level: int, bit: int, occurrences: np.ndarray) -> np.ndarray:
        ones = self.ranks[level].astype(np.int64)
        block_ranks = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        block = np.searchsorted(block_ranks, occurrences, side="right") - 1
        bits = np.unpackbits(
            self.planes[level, block].view(np.uint8), axis=1, bitorder="little"
        )
        prefix_counts = (bits == bit).cumsum(axis=1, dtype=np.int16)
        return block * BLOCK_BITS + (
            prefix_counts <= (occurrences - block_ranks[block])[:, None]
        ).sum(axis=1)


def _iter_stable_partition(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield a stable partition by ``bits`` as (input chunk, indices within the chunk, output slice) tuples."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            indices = np.flatnonzero(mask)
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
