"""Vectorized 64-bit hashing of words and n-grams. Hashes are deterministic across machines."""

import numpy as np

from radiolog.llm.arrays import prefix_sums

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the top bits of each hash as an index into a table of `2 ** n_bits` entries."""
    return (hashes >> (64 - n_bits)).view(np.int64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span `data[start:end]`, reading eight bytes at a time."""
    starts, sizes = starts * data.itemsize, (ends - starts) * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(data.nbytes + 1, "<u8", padded, strides=1)

    n_chunks = (sizes + 7) >> 3
    chunk_offsets = prefix_sums(n_chunks)
    span_indices = np.repeat(np.arange(len(starts)), n_chunks)
    byte_offsets = (np.arange(len(span_indices)) - chunk_offsets[span_indices]) << 3
    remaining = sizes[span_indices] - byte_offsets
    chunks = (
        byte_windows[starts[span_indices] + byte_offsets]
        & _LOW_BYTES[np.minimum(remaining, 8)]
    )
    return np.diff(
        prefix_sums(mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64))[
            chunk_offsets
        ]
    )


class RollingHash:
    """Karp-Rabin rolling hash that fingerprints any span of `symbols` in constant time.

    The symbols must already be hashed.
    """

    def __init__(self, symbols: np.ndarray):
        self._sums = prefix_sums(
            symbols * np.cumprod(np.full(len(symbols), GOLDEN_RATIO_64))
        )
        self._inverses = np.cumprod(np.full(len(symbols) + 1, _GOLDEN_RATIO_64_INVERSE))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[
            starts
        ]
