"""Byte-level byte-pair encoding (BPE) and decoding from a ranks file, matching tiktoken's output.

Pieces of similar length are batched into a padded matrix. Each iteration merges the leftmost
lowest-ranked pair in every row, shifts the remaining tokens left, and drops rows with no merges left.
"""

import base64
import heapq
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.llm.arrays import Ragged, distinct, batch_slices, concat_ranges
from radiolog.llm.chunks import ENCODING_BLOCK_BYTES, ChunkCache, id_type
from radiolog.llm.hashing import GOLDEN_RATIO_64, top_bits
from radiolog.llm.tasks import BLOCK_BYTES, Columns, map_rows, map_texts

# GPT-2 pre-tokenization pattern, which splits a text into pieces before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MATRIX_CELLS = 1 << 17
# Matrix merging is quadratic in the row width, so longer pieces use an equivalent heap-based merge.
MAX_MATRIX_WIDTH = 512

_NO_RANK = np.iinfo(np.int32).max
_PADDING = _FREE_SLOT = -1


def encode_texts(
    docs: DataFrame,
    ranks_file: str | Path,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    pattern: str = SPLIT_PATTERN,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each text in full, returning the `keep` columns, the token `ids` and their count `n_tokens`.

    Null or empty texts produce no ids. There are no special tokens; their strings are encoded as plain
    text. Duplicate rows are preserved, and there is no shuffle. `with_decoded` adds the `decode_ids` output,
    computed in the same Python worker, for round-trip checks. An empty input produces no rows.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        BytePairCodec.read(ranks_file, pattern)
    )

    def encode(texts: pa.Array) -> Columns:
        ids = codec.value.encode(texts)
        id_lists = ids.astype(np.int32).to_lists()
        return (
            [id_lists, ids.lengths, codec.value.decode(id_lists)]
            if with_decoded
            else [id_lists, ids.lengths]
        )

    schema = "ids array<int>, n_tokens long" + (
        ", decoded binary" if with_decoded else ""
    )
    return map_texts(docs, text_col, encode, schema, keep, ENCODING_BLOCK_BYTES)


def decode_ids(
    df: DataFrame,
    ranks_file: str | Path,
    ids_col: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token ids, returning the `keep` columns and the `decoded` bytes.

    A null array decodes to empty bytes. An array with a null or unknown id decodes to null.
    """
    codec = df.sparkSession.sparkContext.broadcast(BytePairCodec.read(ranks_file))

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["ids"].value_lengths().fill_null(0).to_numpy()
            yield from (
                batch[row_slice] for row_slice in batch_slices(sizes, BLOCK_BYTES)
            )

    ids = F.col(ids_col).cast("array<int>").alias("ids")
    return map_rows(
        df,
        ids,
        lambda id_lists: [codec.value.decode(id_lists)],
        "decoded binary",
        keep,
        split_batches,
    )


class BytePairCodec:
    """A BPE encoder and decoder in which a token's id is its rank. Lookup tables are built lazily."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = regex.compile(pattern)

    @classmethod
    def read(
        cls, ranks_file: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a codec from a file with one base64-encoded token and its rank per line."""
        lines = (
            line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> Ragged:
        # Custom patterns bypass the chunk cache, as they might match across the space before a word.
        splits_at_words = self._pattern.pattern == SPLIT_PATTERN
        return (
            self._cache.encode(texts)
            if splits_at_words
            else self._split_and_merge(texts)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = Ragged.of_lists(id_lists)
        in_range = (ids.values >= 0) & (ids.values < len(self._tokens))
        tokens = self._tokens.take(
            pa.array(np.where(in_range, ids.values, 0), pa.int32(), mask=~in_range)
        )
        n_unknown = Ragged(
            tokens.is_null().to_numpy(zero_copy_only=False), ids.offsets
        ).sums(np.int64)
        decoded = Ragged.of_bytes(tokens.fill_null(b"")).joined(ids.offsets).to_binary()
        return pc.if_else(n_unknown == 0, decoded, None)

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(self._split_and_merge, id_type(len(self._tokens)))

    @cached_property
    def _pairs(self) -> "_PairTable":
        return _PairTable(self._tokens.to_pylist())

    def _split_and_merge(self, texts: pa.Array) -> Ragged:
        matches = pa.array(
            map(self._pattern.findall, texts.to_pylist()), pa.list_(pa.string())
        )
        pieces = matches.values.cast(pa.binary()).dictionary_encode()
        ids = self._merge_pieces(pieces.dictionary)
        return ids.take(pieces.indices.to_numpy()).joined(matches.offsets.to_numpy())

    def _merge_pieces(self, pieces: pa.Array) -> Ragged:
        """Return each piece's token ids. Merges overwrite its byte ids in place and pad the unused positions."""
        raw = Ragged.of_bytes(pieces)
        ids = self._byte_ids[raw.values]
        starts = raw.starts
        lengths = raw.lengths

        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_PADDING).to_numpy()
        in_vocab = vocab_ids != _PADDING
        ids[np.repeat(in_vocab, lengths)] = _PADDING
        ids[starts[in_vocab]] = vocab_ids[in_vocab]

        widths = np.where(in_vocab, 0, _bucket_width(lengths))
        for width in distinct(widths[widths > 0]):
            bucket = np.flatnonzero(widths == width)
            for row_slice in batch_slices(widths[bucket], MATRIX_CELLS):
                rows = bucket[row_slice]
                indices = concat_ranges(starts[rows], lengths[rows])
                mask = np.arange(width) < lengths[rows, None]
                matrix = np.full(mask.shape, _PADDING, np.int32)
                matrix[mask] = ids[indices]
                merge = _merge_rows if width <= MAX_MATRIX_WIDTH else _merge_long_rows
                ids[indices] = merge(matrix, self._pairs)[mask]
        return Ragged(ids, raw.offsets).where(ids != _PADDING)


class _PairTable:
    """A linear-probing hash table that maps each mergeable token pair to the rank of the merged token."""

    def __init__(self, tokens: list[bytes | None]):
        ids = {token: rank for rank, token in enumerate(tokens) if token is not None}
        self.by_key = {
            ids[token[:split]] << 32 | ids[token[split:]]: rank
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        }
        self._bits = len(self.by_key).bit_length() + 2
        self._keys = np.full(1 << self._bits, _FREE_SLOT, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)

        keys = np.fromiter(self.by_key, np.int64)
        ranks = np.fromiter(self.by_key.values(), np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_free = self._keys[slots] == _FREE_SLOT
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair. Pairs with padding have negative keys and so get `_NO_RANK`."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _FREE_SLOT)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return top_bits(keys.view(np.uint64) * GOLDEN_RATIO_64, self._bits)


def _bucket_width(lengths: np.ndarray) -> np.ndarray:
    """Round each length up to a bucket width: 4, 8, 12, 16, 24, 32, 48 and so on."""
    step = 1 << (np.frexp(lengths - 1)[1] - 2).clip(2)
    return -(-lengths // step) * step


def _merge_rows(ids: np.ndarray, pairs: _PairTable) -> np.ndarray:
    """Apply all BPE merges to each row of a right-padded matrix."""
    merged = np.full_like(ids, _PADDING)
    source_rows = np.arange(len(ids))
    # Pad both sides so every token has two neighbours. ranks[:, c] is the merge rank of columns c and c + 1.
    ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_PADDING)
    ranks = pairs.ranks(ids[:, :-1], ids[:, 1:])
    while len(ids):
        column = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(ids)), column]
        active = min_rank != _NO_RANK
        merged[source_rows[~active], : ids.shape[1] - 2] = ids[~active, 1:-1]
        ids, ranks, source_rows, column, min_rank = (
            values[active] for values in (ids, ranks, source_rows, column, min_rank)
        )

        prefix_mask = np.arange(ranks.shape[1]) <= column[:, None]
        ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        row = np.arange(len(ids))
        ids[row, column] = min_rank
        ranks[row, column - 1] = pairs.ranks(ids[row, column - 1], min_rank)
        ranks[row, column] = pairs.ranks(min_rank, ids[row, column + 1])
    return merged


def _merge_long_rows(ids: np.ndarray, pairs: _PairTable) -> np.ndarray:
    """Apply the same merges as `_merge_rows` using a heap, leaving padding in the gaps."""
    return np.array(
        [_merge_with_heap(row, pairs.by_key) for row in ids.tolist()], np.int32
    )


def _merge_with_heap(row: list[int], pair_ranks: dict[int, int]) -> list[int]:
    ids = [_PADDING, *row, _PADDING]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))

    def get_rank(pos: int) -> int | None:
        return pair_ranks.get(ids[pos] << 32 | ids[next_pos[pos]])

    heap = [
        (rank, pos) for pos in range(1, len(row)) if (rank := get_rank(pos)) is not None
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_rank(pos) != rank:
            continue
        ids[pos], ids[next_pos[pos]] = rank, _PADDING
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for changed_pos in (prev_pos[pos], pos):
            if (rank := get_rank(changed_pos)) is not None:
                heapq.heappush(heap, (rank, changed_pos))
    return ids[1:-1]
