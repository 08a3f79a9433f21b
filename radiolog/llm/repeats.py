"""Exact substring deduplication of a corpus, using prefix-partitioned suffix trees.

The full suffix tree is too large for one machine, but each prefix's subtree can be built independently.
Prefixes are extended word by word until their subtrees fit in memory, and small subtrees share a group
(Mansour et al., "ERA: efficient serial and parallel suffix tree construction for very long strings").

Shuffling every suffix would replicate each word `window` times, so the tree is sparse. In each window,
the suffix whose first few words have the lowest hash (the minimizer) is the *anchor*. Identical windows
have the same anchor offset, so no repeat is missed, and adjacent windows usually share an anchor. A
*passage* spans all windows with the same anchor. Shuffling passages moves each word only about 3 times.

A deep internal node is a right-maximal repeat. Its leaves are extended to the left using a tree of the
words before their anchors, and matches that are at least one window long are removed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.llm.arrays import (
    Ragged,
    find_sorted_indices,
    concat_ranges,
    run_offsets,
    prefix_sums,
)
from radiolog.llm.counting import most_frequent
from radiolog.llm.dictionaries import sample_short_texts, train_dictionary
from radiolog.llm.hashing import GOLDEN_RATIO_64, RollingHash, mix64
from radiolog.llm.suffix_tree import SuffixTree
from radiolog.llm.tasks import (
    Columns,
    rebatch_by_bytes,
    select_texts_with_id,
    map_batches,
    map_groups,
)
from radiolog.llm.words import Words, filter_list_elements, split_words
from radiolog.plans.scratch import checkpoint_and_release_shuffles, staged
from radiolog.session import get_shuffle_partitions

GROUP_SUFFIXES = 40_000
MAX_PREFIX_WORDS = 8
# Sample one in this many suffixes to detect hot prefixes. They affect partitioning only, not the results.
SAMPLING_INTERVAL = 128
MAX_HOT_PREFIXES = 4_000_000

_PACKING_BLOCK_BYTES = 4 << 20
_PASSAGE_BATCH_SCHEMA = "group long, doc_id array<long>, start array<int>, size array<int>, lead array<int>, packed binary"
_SPAN_SCHEMA = "struct<start: long, end: long>"


def remove_repeats(
    docs: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared by 64-bit hash. All occurrences are removed, including
    repeats within one text. Each output row contains `doc_id`, `n_words`, `n_removed`, the maximal
    removed `spans` as word positions, and the remaining `text` joined with single spaces.

    Null texts have no words. Rows with a null id are skipped. Rows that share an id count as separate
    occurrences, and spans found in any of them are removed from all. Empty input produces no rows.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts = select_texts_with_id(docs, id_col, text_col)
    router = docs.sparkSession.sparkContext.broadcast(
        _Router.plan(texts, window, group_suffixes)
    )

    def pack_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, _PACKING_BLOCK_BYTES):
            yield from router.value.parcels(batch)

    passage_batches = map_batches(texts, pack_passages, _PASSAGE_BATCH_SCHEMA)
    repeats = map_groups(
        passage_batches,
        ["group"],
        lambda group: _find_repeated_spans(group, router.value),
        "doc_id long, start long, end long",
    )
    spans = repeats.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    spans = checkpoint_and_release_shuffles(
        spans
    )  # Free the passage shuffle files before shuffling the texts.
    schema = f"doc_id long, n_words long, n_removed long, spans array<{_SPAN_SCHEMA}>, text string"
    return map_batches(
        texts.join(spans, "doc_id", "left"),
        lambda batches: map(_remove_spans, rebatch_by_bytes(batches)),
        schema,
    )


def _prefix_words(window: int) -> int:
    """Return the number of words hashed to select an anchor, which is also the maximum prefix length.

    Every window has at least this many words from its anchor onwards.
    """
    return min(MAX_PREFIX_WORDS, window // 2)


class _WordBlock:
    """A batch of texts split into words. Passages are (start, anchor, end) rows of word positions in it."""

    def __init__(self, rows: pa.RecordBatch, window: int):
        self.words = Words.between_spaces(rows["text"])
        self.window = window
        self.fingerprints = RollingHash(self.words.hashes.values)
        self._doc_ids = rows["doc_id"].to_numpy()

    def passages(self) -> np.ndarray:
        prefix_length = _prefix_words(self.window)
        positions = np.arange(len(self.words.starts) - prefix_length + 1)
        priorities = (
            mix64(self.fingerprints.of(positions, prefix_length)).view(np.int64) << 32
            | positions
        )
        windows = self.words.windows(self.window).values
        anchors = (
            _sliding_minimum(priorities, self.window - prefix_length + 1)[windows]
            & 0xFFFFFFFF
        )
        runs = run_offsets(anchors)
        return np.column_stack(
            [
                windows[runs[:-1]],
                anchors[runs[:-1]],
                windows[runs[1:] - 1] + self.window,
            ]
        )

    def single_windows(self, passages: np.ndarray) -> np.ndarray:
        start, anchor, end = passages.T
        window_counts = end - start - self.window + 1
        starts = concat_ranges(start, window_counts)
        return np.column_stack(
            [starts, np.repeat(anchor, window_counts), starts + self.window]
        )

    def contents(self, passages: np.ndarray) -> np.ndarray:
        return self.fingerprints.of(passages[:, 0], passages[:, 2] - passages[:, 0])

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map word positions in the block to document ids and positions within those documents."""
        doc_indices = np.searchsorted(self.words.offsets, positions, "right") - 1
        return self._doc_ids[doc_indices], positions - self.words.offsets[doc_indices]

    def texts(self, passages: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """Yield the space-joined text of each range of passages delimited by `offsets`."""
        data = self.words.data.tobytes()
        starts = self.words.starts[passages[:, 0]].tolist()
        ends = self.words.ends[passages[:, 2] - 1].tolist()
        texts = [data[start:end] for start, end in zip(starts, ends, strict=True)]
        return (b" ".join(texts[first:last]) for first, last in pairwise(offsets))


@dataclass(frozen=True)
class _Router:
    """Partitions suffixes into groups by their shortest prefix that is not hot (listed in `crowded`).

    More groups means less text per group in each block, so a shared `dictionary` improves compression.
    """

    window: int
    n_groups: int
    crowded: np.ndarray
    dictionary: bytes

    @classmethod
    def plan(cls, texts: DataFrame, window: int, group_suffixes: int) -> "_Router":
        def sample_prefixes(rows: pa.RecordBatch) -> Columns:
            block = _WordBlock(rows, window)
            passages = block.passages()
            doc_ids, positions = block.locate(passages[:, 1])
            sampled_passages = passages[
                mix64(
                    doc_ids.view(np.uint64) * GOLDEN_RATIO_64
                    + positions.view(np.uint64)
                )
                % SAMPLING_INTERVAL
                == 0
            ]
            prefixes = [
                block.fingerprints.of(sampled_passages[:, 1], depth)
                for depth in range(_prefix_words(window) + 1)
            ]
            prefixes.append(block.contents(block.single_windows(sampled_passages)))
            return [np.concatenate(prefixes).view(np.int64)]

        sample = map_batches(
            texts,
            lambda batches: map(sample_prefixes, rebatch_by_bytes(batches)),
            "prefix long",
        )
        prefix_counts = staged(sample.groupBy("prefix").count().where("count > 1"))
        # Every suffix has the empty prefix, so the maximum count is the number of sampled suffixes.
        n_suffixes = SAMPLING_INTERVAL * (
            prefix_counts.agg(F.max("count")).first()[0] or 0
        )
        n_groups = max(
            math.ceil(n_suffixes / group_suffixes),
            2 * get_shuffle_partitions(texts.sparkSession),
        )
        hot_counts = prefix_counts.where(
            F.col("count") * SAMPLING_INTERVAL > n_suffixes / n_groups / 4
        )
        hot_prefixes = (
            most_frequent(hot_counts, MAX_HOT_PREFIXES)["prefix"]
            .to_numpy()
            .view(np.uint64)
        )
        return cls(
            window,
            n_groups,
            np.sort(hot_prefixes),
            train_dictionary(Ragged.of_bytes(sample_short_texts(texts))),
        )

    def parcels(self, rows: pa.RecordBatch) -> Iterator[Columns]:
        """Yield passage batches with one row per group. Known duplicates are shuffled without their text."""
        block = _WordBlock(rows, self.window)
        passages, prefixes, hot_windows = self._route(block)
        _, first_indices, inverse, counts = np.unique(
            block.contents(passages),
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        yield self._by_group(
            block, passages[first_indices], prefixes[first_indices], with_text=True
        )
        duplicates = _merge_overlapping_passages(
            np.concatenate([passages[counts[inverse] > 1], hot_windows])
        )
        yield self._by_group(
            block,
            duplicates,
            block.locate(duplicates[:, 0])[0].view(np.uint64),
            with_text=False,
        )

    def _route(self, block: _WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passages to shuffle, their prefix hashes, and the windows that are themselves hot.

        If even the longest prefix is hot, the passage is split into windows, each keyed by its full
        content. If that key is also hot, the window was sampled at least twice and needs no suffix tree.
        """
        passages = block.passages()
        prefixes = np.zeros(len(passages), np.uint64)
        hot_indices = np.arange(len(passages))
        for depth in range(1, _prefix_words(self.window) + 1):
            prefixes[hot_indices] = block.fingerprints.of(
                passages[hot_indices, 1], depth
            )
            hot_indices = hot_indices[
                find_sorted_indices(self.crowded, prefixes[hot_indices]) >= 0
            ]

        windows = block.single_windows(passages[hot_indices])
        hashes = block.contents(windows)
        not_hot = find_sorted_indices(self.crowded, hashes) < 0
        passages = np.concatenate(
            [np.delete(passages, hot_indices, axis=0), windows[not_hot]]
        )
        return (
            passages,
            np.concatenate([np.delete(prefixes, hot_indices), hashes[not_hot]]),
            windows[~not_hot],
        )

    def _by_group(
        self, block: _WordBlock, passages: np.ndarray, keys: np.ndarray, with_text: bool
    ) -> Columns:
        groups = (mix64(keys) % self.n_groups).view(np.int64)
        order = np.argsort(groups, kind="stable")
        groups, passages = groups[order], passages[order]
        offsets, (start, anchor, end) = run_offsets(groups), passages.T
        list_columns = (
            Ragged(values, offsets).to_lists()
            for values in (*block.locate(start), end - start, anchor - start)
        )
        compressed = pa.nulls(len(offsets) - 1)
        if with_text:
            compressor = zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(self.dictionary)
            )
            compressed = [
                compressor.compress(text) for text in block.texts(passages, offsets)
            ]
        return groups[offsets[:-1]], *list_columns, compressed


def _find_repeated_spans(group: pa.RecordBatch, router: _Router) -> Columns:
    """Return the repeated spans (doc_id, start, end) among the passages of one group."""
    doc_ids, starts, sizes, anchor_offsets = (
        Ragged.of_lists(group[name]) for name in ("doc_id", "start", "size", "lead")
    )
    has_text = np.repeat(
        group["packed"].is_valid().to_numpy(zero_copy_only=False), sizes.lengths
    )
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(router.dictionary)
    )
    texts = pa.array(
        map(decompressor.decompress, group["packed"].drop_null().to_pylist()),
        pa.binary(),
    )
    word_hashes = [
        Words.between_spaces(batch["text"]).hashes.values
        for batch in rebatch_by_bytes([pa.record_batch({"text": texts})])
    ]

    repeat_starts = np.zeros_like(sizes.values)
    repeat_ends = sizes.values.copy()
    if word_hashes:
        bounds = _find_repeat_bounds(
            np.concatenate(word_hashes),
            sizes.values[has_text],
            anchor_offsets.values[has_text],
            router.window,
        )
        repeat_starts[has_text], repeat_ends[has_text] = bounds
    has_repeat = repeat_starts < repeat_ends
    return (
        doc_ids.values[has_repeat],
        (starts.values + repeat_starts)[has_repeat],
        (starts.values + repeat_ends)[has_repeat],
    )


def _find_repeat_bounds(
    word_hashes: np.ndarray, sizes: np.ndarray, anchor_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each passage's repeated windows, which overlap as they share its anchor.

    Two windows with `offset` words before their anchors are equal if their leaves share a node at that
    depth in the backward tree, and share a node at depth `window - offset` in the forward tree.
    """
    anchors = prefix_sums(sizes)[:-1] + anchor_offsets
    suffix_lengths = sizes - anchor_offsets
    forward = SuffixTree.build(word_hashes, anchors, suffix_lengths)
    candidates = forward.leaves_of_deep_nodes(_prefix_words(window))
    backward = SuffixTree.build(
        word_hashes, anchors[candidates] - 1, anchor_offsets[candidates], step=-1
    )

    starts, ends = sizes.copy(), np.zeros_like(sizes)
    for offset in range(anchor_offsets[candidates].max(initial=-1) + 1):
        has_window = (anchor_offsets[candidates] >= offset) & (
            suffix_lengths[candidates] >= window - offset
        )
        nodes = (
            forward.nodes_at(window - offset)[candidates] * len(candidates)
            + backward.nodes_at(offset)
        )[has_window]
        _, inverse, n_leaves = np.unique(nodes, return_inverse=True, return_counts=True)
        repeated = candidates[has_window][n_leaves[inverse] > 1]
        starts[repeated] = anchor_offsets[repeated] - offset
        ends[repeated] = np.maximum(ends[repeated], starts[repeated] + window)
    return starts, ends


def _remove_spans(rows: pa.RecordBatch) -> Columns:
    words = split_words(rows["text"])
    offsets = words.offsets.to_numpy()
    spans = rows["spans"].flatten()
    doc_indices = pc.list_parent_indices(rows["spans"]).to_numpy()
    start, end = (
        np.minimum(offsets[doc_indices] + edge.to_numpy(), offsets[doc_indices + 1])
        for edge in spans.flatten()
    )
    coverage_deltas = np.bincount(start, minlength=offsets[-1] + 1) - np.bincount(
        end, minlength=offsets[-1] + 1
    )
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0

    # Insert a False sentinel before each text and after the last so that spans never cross text boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    edges = np.flatnonzero(np.diff(np.insert(is_removed, offsets, False)))
    edges_by_doc = Ragged(edges, np.searchsorted(edges, padded_offsets))
    edges = edges - padded_offsets[edges_by_doc.owners]
    merged_spans = pa.StructArray.from_arrays(
        [edges[0::2], edges[1::2]], ["start", "end"]
    )
    return (
        rows["doc_id"],
        np.diff(offsets),
        Ragged(is_removed, offsets).sums(np.int64),
        pa.ListArray.from_arrays(
            pa.array(edges_by_doc.offsets // 2, pa.int32()), merged_spans
        ),
        pc.binary_join(filter_list_elements(words, ~is_removed), " "),
    )


def _merge_overlapping_passages(passages: np.ndarray) -> np.ndarray:
    """Merge each run of overlapping passages into a single passage."""
    start, _, end = passages[np.argsort(passages[:, 0])].T
    runs = run_offsets(np.cumsum(start >= np.roll(end, 1)))
    return np.column_stack([start[runs[:-1]], start[runs[:-1]], end[runs[1:] - 1]])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
