"""Vectorized word tokenization for batches of texts, with no per-word Python overhead."""

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from radiolog.llm.arrays import Ragged, concat_ranges, prefix_sums
from radiolog.llm.hashing import span_hashes

SPACE = ord(" ")
LETTERS = r"[\pL\pM]"
LETTERS_AND_DIGITS = r"[\pL\pM\pN]"
_SURROGATES = slice(0xD800, 0xE000)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as word spans over a flat buffer.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` contains words `offsets[t]:offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, keeping each word's raw bytes."""
        raw = Ragged.of_bytes(_pad_with_spaces(texts))
        return cls._runs(
            raw, (raw.values != SPACE) & ((raw.values < 9) | (raw.values > 13))
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric words, stored as code points."""
        chars = code_points(texts)
        folded = np.take(folding(LETTERS_AND_DIGITS), chars.values)
        return cls._runs(Ragged(folded, chars.offsets), folded != SPACE)

    @classmethod
    def _runs(cls, padded: Ragged, word_mask: np.ndarray) -> "Words":
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(padded.values, starts, ends, np.searchsorted(starts, padded.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> Ragged:
        """The word hashes, grouped by text."""
        return Ragged(span_hashes(self.data, self.starts, self.ends), self.offsets)

    def windows(self, size: int) -> Ragged:
        """Return the starting word index of every n-gram of `size` words, grouped by text."""
        counts = (self.counts - size + 1).clip(0)
        return Ragged.of_lengths(concat_ranges(self.offsets[:-1], counts), counts)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace into a list of non-empty Arrow strings."""
    tokens = pc.ascii_split_whitespace(texts)
    return filter_list_elements(tokens, pc.binary_length(tokens.values).to_numpy() > 0)


def filter_list_elements(lists: pa.ListArray, wanted: np.ndarray) -> pa.ListArray:
    offsets = prefix_sums(wanted)[lists.offsets.to_numpy()]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), lists.values.filter(wanted)
    )


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text, padded with a leading and trailing space."""
    padded = _pad_with_spaces(texts)
    utf32_bytes = str(Ragged.of_bytes(padded).values, "utf-8").encode("utf-32-le")
    return Ragged.of_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(padded).to_numpy()
    )


@cache
def folding(wanted: str) -> np.ndarray:
    """Build a lookup table that lowercases code points matching the regex `wanted`.

    All other code points map to a space.
    """
    all_code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_code_points[0] = all_code_points[_SURROGATES] = SPACE
    chars = pa.array(all_code_points.view("U1"))
    is_match = pc.match_substring_regex(chars, wanted).to_numpy(zero_copy_only=False)
    lowercased = str(Ragged.of_bytes(pc.utf8_lower(chars)).values, "utf-8").encode(
        "utf-32-le"
    )
    return np.where(is_match, np.frombuffer(lowercased, "<u4"), np.uint32(SPACE))


def _pad_with_spaces(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("", texts, "", " ")
