"""Word-level encoding cache for tokenizers that start a new piece at the space before a word.

A *chunk* spans from one such space to the next. A text's token ids are the concatenation of its
chunks' ids, and most chunks in a corpus are duplicates that need not be encoded again.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from radiolog.llm.arrays import Ragged, batch_slices
from radiolog.llm.words import SPACE

ENCODING_BLOCK_BYTES = 4 << 20
CACHE_BYTES = 40 << 20
_ENTRY_OVERHEAD = 16

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_BEGINS_WORD = (np.arange(256) > SPACE) & ~np.isin(np.arange(256), _SPACE_LEAD_BYTES)


def vocabulary_file(name: str, vocab_dir: str | None = None) -> Path:
    """Return the path of `name` in `vocab_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    vocab_dir = vocab_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return Path(vocab_dir) / name


def id_type(vocab_size: int) -> np.dtype:
    return np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")


def begins_with_word(chunks: Ragged) -> np.ndarray:
    """Flag chunks that start with a space and a word. Their encoding is independent of preceding text."""
    second_bytes = np.take(chunks.values, chunks.starts + 1, mode="clip")
    return (
        (chunks.lengths > 1)
        & (chunks.values[chunks.starts] == SPACE)
        & _BEGINS_WORD[second_bytes]
    )


class ChunkCache:
    """Encodes texts with `encode_chunks`, caching the token ids of the most frequently used chunks."""

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], Ragged],
        dtype: np.dtype,
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_chunks = encode_chunks
        self._dtype = dtype
        self._max_bytes = max_bytes
        self._chunks = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> Ragged:
        chunks, text_offsets = _split_into_chunks(Ragged.of_bytes(texts))
        dict_encoded = chunks.to_binary().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        self._forget_rare_chunks()
        return Ragged.of_bytes(ids).joined(text_offsets).view(self._dtype)

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        chunk_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(chunk_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            self._learn(chunks.take(misses))
        self._uses[cache_indices] += 1
        return self._ids.take(cache_indices)

    def _learn(self, chunks: pa.Array) -> None:
        ids = self._encode_chunks(chunks.cast(pa.string())).astype(self._dtype)
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._ids = pa.concat_arrays([self._ids, ids.to_binary()])
        self._uses = np.concatenate([self._uses, np.zeros(len(chunks), np.int64)])

    def _forget_rare_chunks(self) -> None:
        if (
            self._chunks.nbytes + self._ids.nbytes + self._uses.nbytes
            <= self._max_bytes
        ):
            return
        frequency_order = np.argsort(-self._uses, kind="stable")
        sizes = (
            Ragged.of_bytes(self._chunks).lengths
            + Ragged.of_bytes(self._ids).lengths
            + _ENTRY_OVERHEAD
        )
        retained_indices = frequency_order[
            next(batch_slices(sizes[frequency_order], self._max_bytes * 3 // 4))
        ]
        # Halve the usage counts so that words from a new language or source can evict older entries.
        self._chunks = self._chunks.take(retained_indices)
        self._ids = self._ids.take(retained_indices)
        self._uses = self._uses[retained_indices] // 2


def _split_into_chunks(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the chunks of all texts and the offsets of each text's chunks."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == SPACE) & np.take(_BEGINS_WORD, data[1:])
    is_boundary[texts.offsets[1:] - 1] = (
        False  # The lookahead from a text's last byte reads the next text.
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries), np.searchsorted(boundaries, texts.offsets)
