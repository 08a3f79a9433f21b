"""Token ids of blocks of text, from a tokenizer file of the `tokenizers` library."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from radiolog.llm.arrays import Ragged, prefix_sums
from radiolog.llm.chunks import ChunkCache, begins_with_word, id_type

CHUNKS_PER_CALL = 64


class TextEncoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`, never truncated or padded."""

    def __init__(self, tokenizer_file: str | Path):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._splits_at_words = _splits_at_words(json.loads(self._definition))

    def __getstate__(self) -> dict:
        return {
            "_definition": self._definition,
            "_splits_at_words": self._splits_at_words,
        }

    @cached_property
    def n_ids(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> Ragged:
        return (
            self._cache.encode(texts)
            if self._splits_at_words
            else self._encode_each(texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks, id_type(self.n_ids))

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """How many bytes each id stands for. A byte-level token has a character for each."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(self.n_ids, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes

    def _encode_each(self, texts: pa.Array) -> Ragged:
        encode = self._tokenizer.encode_batch_fast
        ids = (
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        )
        serialized = pa.array(
            [np.array(row, np.uint32).tobytes() for row in ids], pa.binary()
        )
        return Ragged.of_bytes(serialized).view(np.uint32)

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        """A call costs as much as a word does, so chunks go in together and are told apart by size."""
        raw = Ragged.of_bytes(chunks)
        opens_call = ~begins_with_word(raw) | (
            np.arange(len(raw)) % CHUNKS_PER_CALL == 0
        )
        calls = raw.joined(np.append(np.flatnonzero(opens_call), len(raw)))
        ids = self._encode_each(calls.to_binary().cast(pa.string())).values
        return Ragged(
            ids, np.searchsorted(prefix_sums(self._token_sizes[ids]), raw.offsets)
        )


def _splits_at_words(definition: dict) -> bool:
    """Whether the tokenizer keeps every byte and always starts a piece at the space before a word."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and all(_stays_inside_word(token) for token in definition["added_tokens"])
    )


def _stays_inside_word(token: dict) -> bool:
    content = token["content"]
    return (
        content.isascii()
        and " " not in content
        and not (token["lstrip"] or token["rstrip"])
    )
