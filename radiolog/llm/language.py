"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are bit-sliced, with one bit
per language in every table entry, so ANDing a few entries yields all languages that contain an n-gram.
The predicted language is the one with the highest hit rate after correcting for false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiolog.llm.arrays import Ragged, concat_ranges
from radiolog.llm.counting import count_keys
from radiolog.llm.hashing import GOLDEN_RATIO_64, mix64, top_bits
from radiolog.llm.tasks import Columns, map_batches, map_texts, text_or_empty
from radiolog.llm.words import LETTERS, SPACE, code_points, folding
from radiolog.plans.projections import array_literal
from radiolog.plans.scratch import staged
from radiolog.schemas import LONG

UNDETERMINED = "und"
ORDERS = (3, 5)
N_HASHES = 3
MIN_FILTER_BITS = 21
# This many bits per n-gram gives a false positive rate of about 3%.
BITS_PER_GRAM = 8

# Count keys hold the language index in their low bits and the n-gram hash in the rest.
_LANGUAGE_BITS = 9
MAX_LANGUAGES = 1 << _LANGUAGE_BITS
_MULTIPLIERS = mix64(np.arange(1, N_HASHES + 1, dtype=np.uint64)) | 1
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_SCORING_BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, ordered by descending document count.

    The filter for language `l` is stored in bit `l % 8` of `slices[l // 8]`.
    """

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        filter_bits: int | None = None,
        min_dominance: float = 0.25,
    ) -> "LanguageFilters":
        """Train filters of `2 ** filter_bits` bits on all rows with a non-null language.

        An n-gram, however rare, is added to a language's filter if its relative frequency there is at least
        `min_dominance` times its maximum across languages. This filters out foreign-language quotations.
        If `filter_bits` is omitted, the filters are sized for the language with the most n-grams.
        """
        labelled_docs = docs.select(
            text_or_empty(text_col), F.col(lang_col).cast("string").alias("lang")
        ).dropna()
        language_counts = (
            labelled_docs.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        )
        languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"{lang_col} has more than {MAX_LANGUAGES} different values"
            )

        ngrams = staged(
            _select_dominant_ngrams(labelled_docs, languages, min_dominance)
        )
        if filter_bits is None:
            max_ngrams = max(
                (n for _, n in ngrams.groupBy("language").count().collect()), default=0
            )
            filter_bits = max(
                (max_ngrams * BITS_PER_GRAM).bit_length(), MIN_FILTER_BITS
            )
        slices = np.zeros((-(-len(languages) // 8), 1 << filter_bits), np.uint8)
        false_positive_rates = np.zeros(len(languages))
        for lang_idx, packed in enumerate(
            _build_bloom_filters(ngrams, len(languages), filter_bits)
        ):
            bits = np.unpackbits(packed, bitorder="little")
            slices[lang_idx // 8] |= bits << lang_idx % 8
            false_positive_rates[lang_idx] = bits.mean() ** N_HASHES
        return cls(languages, slices, false_positive_rates)

    def identify(
        self, docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Predict each row's language from its full text, returning `keep` columns, `lang_pred` and `score`.

        The score estimates the fraction of the text's n-grams that belong to the predicted language. Ties
        go to the more common language. Null texts and texts without letters get `und` with score 0, as do
        all texts if the model has no languages. Duplicate rows are preserved, empty input produces no
        rows, and no shuffle is required.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double"
        return map_texts(
            docs,
            text_col,
            lambda texts: broadcast_model.value.decide(texts),
            schema,
            keep,
            _SCORING_BLOCK_BYTES,
        )

    def decide(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        scores = self.shares(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(scores.argmax(axis=1))
        return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, scores.max(axis=1), 0.0
        )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the n-gram hit rate for each text and language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.slices), 8))
        ngram_counts = np.zeros(len(texts))
        for ngrams in _hash_ngrams(texts):
            ngram_counts += ngrams.lengths
            bit_positions = _places(
                ngrams.values, self.slices.shape[1].bit_length() - 1
            )
            histogram_offsets = ngrams.owners << 8
            for slice_idx, entries in enumerate(self.slices):
                masks = np.bitwise_and.reduce(
                    [np.take(entries, positions) for positions in bit_positions]
                )
                histograms = np.bincount(
                    histogram_offsets + masks, minlength=len(texts) << 8
                )
                hits[:, slice_idx] += histograms.reshape(-1, 256) @ _BITS_OF_BYTE
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / ngram_counts.clip(1)[:, None]
        )
        false_positive_rates = self.false_positive_rates
        return (
            (hit_rates - false_positive_rates) / (1 - false_positive_rates).clip(1e-9)
        ).clip(0, 1)


def _select_dominant_ngrams(
    labelled_docs: DataFrame, languages: list[str], min_dominance: float
) -> DataFrame:
    def build_keys(batch: pa.RecordBatch) -> np.ndarray:
        lang_indices = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.uint64)
        )
        keys = [
            ngrams.values << _LANGUAGE_BITS | np.repeat(lang_indices, ngrams.lengths)
            for ngrams in _hash_ngrams(batch["text"])
        ]
        return np.concatenate(keys)

    ngram_counts = count_keys(labelled_docs, build_keys).select(
        F.shiftrightunsigned("key", _LANGUAGE_BITS).alias("gram"),
        F.pmod("key", MAX_LANGUAGES).cast("int").alias("language"),
        "count",
    )
    totals_by_language = dict(ngram_counts.groupBy("language").sum("count").collect())
    totals = array_literal(
        [totals_by_language.get(lang_idx) for lang_idx in range(len(languages))], LONG
    )
    frequency = F.col("count") / F.get(totals, F.col("language"))
    return (
        ngram_counts.withColumn(
            "highest", F.max(frequency).over(Window.partitionBy("gram"))
        )
        .where(frequency >= min_dominance * F.col("highest"))
        .select("language", "gram")
    )


def _build_bloom_filters(
    ngrams: DataFrame, n_languages: int, filter_bits: int
) -> np.ndarray:
    """Build each language's filter as packed bytes, aggregating 64-bit words in Spark with bitwise OR."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            filter_offsets = (
                batch["language"].to_numpy().astype(np.int64) << filter_bits
            )
            for positions in _places(
                batch["gram"].to_numpy().view(np.uint64), filter_bits
            ):
                yield (filter_offsets + positions) // 64, 1 << positions % 64

    word_masks = (
        map_batches(ngrams, set_bits, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits"))
    )
    word_indices, bits = (column.to_numpy() for column in word_masks.toArrow().columns)
    filters = np.zeros((n_languages, (1 << filter_bits) // 64), "<i8")
    filters.flat[word_indices] = bits
    return filters.view(np.uint8)


def _hash_ngrams(texts: pa.Array) -> Iterator[Ragged]:
    """Yield n-gram hashes for each order, after normalizing texts to lowercase letters and single spaces."""
    chars = code_points(texts)
    letters = np.take(folding(LETTERS), chars.values)
    keep_mask = letters != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[chars.starts] = True
    normalized = Ragged(letters, chars.offsets).where(keep_mask)

    hashes = np.zeros(len(normalized.values), np.uint64)
    for order in range(1, max(ORDERS) + 1):
        last_chars = normalized.values[order - 1 :]
        hashes[: len(last_chars)] += last_chars
        hashes *= GOLDEN_RATIO_64
        if order in ORDERS:
            n_incomplete = normalized.lengths.clip(max=order - 1)
            in_bounds = np.ones(len(hashes), bool)
            in_bounds[
                concat_ranges(normalized.offsets[1:] - n_incomplete, n_incomplete)
            ] = False
            yield Ragged.of_lengths(
                hashes[in_bounds] >> _LANGUAGE_BITS, normalized.lengths - n_incomplete
            )


def _places(ngram_hashes: np.ndarray, filter_bits: int) -> list[np.ndarray]:
    return [
        top_bits(ngram_hashes * multiplier, filter_bits) for multiplier in _MULTIPLIERS
    ]
