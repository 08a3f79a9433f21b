"""Word shingling, MinHash signatures and signature-based pruning of candidate pairs."""

import math
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa

from radiolog.llm.arrays import Ragged, concat_ranges
from radiolog.llm.hashing import RollingHash, mix64
from radiolog.llm.words import Words

VALUES_PER_STEP = 32
_MAX_PAIRS_IN_MEMORY = 1 << 14


def hash_shingles(texts: pa.Array, size: int) -> Ragged:
    """Hash each text's shingles of `size` words. A shorter text yields one shingle, or none if it has no words."""
    words = Words.between_spaces(texts)
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    lengths = np.repeat(words.counts.clip(max=size), counts)
    fingerprints = RollingHash(words.hashes.values).of(
        concat_ranges(words.offsets[:-1], counts), lengths
    )
    return Ragged.of_lengths(mix64(fingerprints), counts)


def compute_signatures(sets: Ragged, n_values: int) -> np.ndarray:
    """Compute a MinHash signature of `n_values` 16-bit values for each set."""
    elements = sets.values.astype(np.uint32) | 1
    non_empty = sets.lengths > 0
    factors = mix64(np.arange(1, n_values + 1, dtype=np.uint64)).astype(np.uint32) | 1
    min_hashes = np.zeros((len(sets), n_values), np.uint64)
    starts = sets.starts[non_empty]
    min_hashes[non_empty] = np.column_stack(
        [np.minimum.reduceat(elements * factor, starts) for factor in factors]
    )
    return mix64(min_hashes).astype("<u2")


@dataclass(frozen=True)
class BayesianPruning:
    """Prunes a candidate pair once P(similarity >= `threshold`) falls below `tolerance`.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity. They
    are compared incrementally so that clearly dissimilar pairs are pruned early (Satuluri and
    Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search").
    """

    threshold: float
    tolerance: float

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that pass every pruning step, as row indices into `signatures`."""
        match_counts = np.zeros(len(left), np.int16)
        for n_compared in range(
            VALUES_PER_STEP, signatures.shape[1] + 1, VALUES_PER_STEP
        ):
            chunk = np.ascontiguousarray(
                signatures[:, n_compared - VALUES_PER_STEP : n_compared]
            )
            for start in range(0, len(left), _MAX_PAIRS_IN_MEMORY):
                batch = slice(start, start + _MAX_PAIRS_IN_MEMORY)
                is_match = np.take(chunk, left[batch], axis=0) == np.take(
                    chunk, right[batch], axis=0
                )
                match_counts[batch] += np.bitwise_count(
                    np.packbits(is_match).view(np.uint32)
                )
            keep_mask = match_counts >= min_matches(
                n_compared, self.threshold, self.tolerance
            )
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
        return left, right


@cache
def min_matches(n_values: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches out of `n_values` for P(similarity >= `threshold`) to reach `tolerance`.

    Under a uniform prior, m matches give the posterior Beta(m + 1, n - m + 1). Its mass above the
    threshold equals the CDF of Binomial(n + 1, threshold) at m.
    """
    n_trials = n_values + 1
    pmf = (
        math.comb(n_trials, m) * threshold**m * (1 - threshold) ** (n_trials - m)
        for m in range(n_values)
    )
    return sum(posterior < tolerance for posterior in accumulate(pmf))
