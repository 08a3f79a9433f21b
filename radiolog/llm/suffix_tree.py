"""An in-memory suffix tree for a group of suffixes, stored as a suffix array and an LCP array."""

from dataclasses import dataclass

import numpy as np

from radiolog.llm.arrays import prefix_sums


@dataclass(frozen=True)
class SuffixTree:
    """A suffix array (`leaves`) and its longest common prefix (LCP) array (`parting_depths`).

    A maximal run of leaves whose LCPs are all at least a given depth is the subtree of one internal node
    (Abouelhoda et al., "Replacing suffix trees with enhanced suffix arrays").
    """

    leaves: np.ndarray
    parting_depths: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int = 1
    ) -> "SuffixTree":
        """Build a tree whose leaf `i` is the `lengths[i]` symbols from `starts[i]`, backwards if `step` is -1."""
        depths = np.arange(lengths.max(initial=0) + 1)
        suffixes = np.take(symbols, starts[:, None] + step * depths, mode="clip")
        suffixes *= depths < lengths[:, None]
        leaves = np.argsort(
            suffixes.view(f"S{suffixes.itemsize * len(depths)}").ravel()
        )
        suffixes = suffixes[leaves]
        lengths = lengths[leaves]
        mismatches = suffixes[1:] != suffixes[:-1]
        mismatches[:, -1] = True
        return cls(
            leaves,
            np.minimum(
                mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
            ),
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each leaf, an id for the shallowest node on its path that is at least `depth` deep."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = prefix_sums(self.parting_depths < depth)
        return node_ids

    def leaves_of_deep_nodes(self, depth: int) -> np.ndarray:
        """Return the leaves that share their first `depth` symbols with at least one other leaf."""
        node_ids = self.nodes_at(depth)
        return np.flatnonzero(np.bincount(node_ids)[node_ids] > 1)
