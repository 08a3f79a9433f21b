"""Toxicity scoring with averaged subword embeddings and a linear softmax classifier.

Each text is represented as a bag of words and character n-grams, each hashed to an embedding. An
out-of-vocabulary word, such as a misspelt insult, still shares most of its n-grams with a known word
(Joulin et al., "Bag of tricks for efficient text classification").
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.llm.arrays import Ragged, distinct, concat_ranges
from radiolog.llm.hashing import GOLDEN_RATIO_64, top_bits
from radiolog.llm.tasks import (
    Columns,
    rebatch_by_bytes,
    select_texts_with_id,
    hash_fraction,
    map_texts,
)
from radiolog.llm.words import Words
from radiolog.plans.scratch import staged

SUBWORD_SIZES = range(3, 6)
MINIBATCH_BYTES = 1 << 17
MIN_UPDATES = 300
# Minimum size counted per text against the sample's byte budget, which also bounds the row count.
_MIN_SAMPLED_BYTES = 64
_LEVELS_PER_HALVING = 32
_PRIOR_COUNT, _TELLING_LOG_RATIO = 10, 3
_EPSILON = 1e-9
# A two-class softmax depends only on the logit difference (toxic minus clean).
_SIGNS = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_sample_bytes` caps the training sample and is split evenly between classes."""

    max_sample_bytes: int = 32 << 20
    bucket_bits: int = 19
    dimensions: int = 8
    epochs: int = 5
    embedding_rate: float = 10.0
    output_rate: float = 1.0
    bias_rate: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class _Bags:
    """Bag-of-subwords features: texts map to dictionary-encoded words, and words map to embedding rows."""

    words: Ragged
    subwords: Ragged
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_bits: int) -> "_Bags":
        tokens = Words.folded(texts)
        encoded = pa.array(tokens.hashes.values).dictionary_encode()
        words = Ragged(encoded.indices.to_numpy(), tokens.offsets)
        word_positions = np.zeros(len(encoded.dictionary), np.int64)
        word_positions[words.values] = np.arange(len(words.values))

        # Include the space on either side of each distinct word as a boundary marker.
        lengths = (tokens.ends - tokens.starts)[word_positions] + 2
        padded_words = Ragged.of_lengths(
            tokens.data[concat_ranges(tokens.starts[word_positions] - 1, lengths)],
            lengths,
        )
        hashes = _subword_hashes(padded_words, encoded.dictionary.to_numpy())
        subwords = Ragged(top_bits(hashes.values, bucket_bits), hashes.offsets)
        return cls(
            words,
            subwords,
            Ragged(subwords.lengths[words.values], words.offsets).sums(np.int64),
        )

    def average(self, per_row: np.ndarray) -> np.ndarray:
        """Mean-pool `per_row`, which holds one value per embedding row, over each text's bag."""
        per_word = Ragged(
            np.take(per_row, self.subwords.values), self.subwords.offsets
        ).sums(np.float32)
        per_text = Ragged(
            np.take(per_word, self.words.values), self.words.offsets
        ).sums(float)
        return per_text / self.sizes.clip(1)

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Backpropagate each text's value to the embedding rows in its bag (the transpose of `average`)."""
        weights = np.repeat(per_text / self.sizes.clip(1), self.words.lengths)
        return self._to_rows(np.bincount(self.words.values, weights))

    def holders(self, text_mask: np.ndarray) -> np.ndarray:
        """Count words per embedding row in the texts selected by `text_mask`, deduplicating words per text."""
        text_indices, words = np.divmod(
            distinct(self.words.owners << 32 | self.words.values), 1 << 32
        )
        return self._to_rows(np.bincount(words, text_mask[text_indices]))

    def _to_rows(self, per_word: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.subwords.values, np.repeat(per_word, self.subwords.lengths)
        )


class _Minibatch(NamedTuple):
    """A training batch whose bags are reindexed to only the embedding `rows` they use."""

    bags: _Bags
    rows: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, examples: pa.RecordBatch, bucket_bits: int) -> "_Minibatch":
        bags = _Bags.of(examples["text"], bucket_bits)
        encoded = pa.array(bags.subwords.values).dictionary_encode()
        rows = encoded.dictionary.to_numpy().astype(np.int32)
        subwords = Ragged(encoded.indices.to_numpy(), bags.subwords.offsets).astype(
            np.min_scalar_type(len(rows))
        )
        return cls(replace(bags, subwords=subwords), rows, examples["label"].to_numpy())


@dataclass(frozen=True)
class ToxicityModel:
    """Binary classifier whose (clean, toxic) logits are `mean(embeddings[bag]) @ output + bias`."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on a size-bounded sample of the documents labelled 0 or 1 in `labels`.

        Other labels and null ids are ignored, and a document with both labels counts as toxic. If either
        class is missing from the sample, the model predicts the toxic class prior, or 0 without any labels.
        """
        label = F.col(label_col).cast("int")
        valid_labels = labels.where(label.isin(0, 1)).select(
            F.col(id_col).cast("long").alias("doc_id"), label.alias("label")
        )
        sample, class_counts = _stratified_sample(
            select_texts_with_id(docs, id_col, text_col),
            valid_labels,
            config.max_sample_bytes,
        )
        return cls.fit(sample, class_counts, config)

    @classmethod
    def fit(
        cls,
        sample: pa.Table,
        class_counts: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Jointly train all weights on shuffled (text, label) rows, reweighted to match `class_counts`."""
        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
        output = rng.normal(size=(config.dimensions, 2)).astype(np.float32)
        model = cls(embeddings, output, np.log(class_counts + [1e-6, 1e-12]))
        sample_counts = np.bincount(sample["label"].to_numpy(), minlength=2)
        if sample_counts.all():
            batches = rebatch_by_bytes(sample.to_batches(), MINIBATCH_BYTES)
            class_weights = class_counts / sample_counts
            minibatches = [
                _Minibatch.of(batch, config.bucket_bits) for batch in batches
            ]
            model._descend(minibatches, class_weights / class_weights.mean(), config)
        return model

    def score(
        self,
        docs: DataFrame,
        text_col: str = "text",
        keep: Sequence[str] = ("doc_id",),
        threshold: float = 0.3,
    ) -> DataFrame:
        """Return the `keep` columns, the toxicity probability `score` and the `predicted` label for each row.

        `predicted` is 1 when `score >= threshold`. Null or empty texts are scored from the bias alone.
        Duplicate rows are preserved, empty input returns no rows, and no shuffle is required.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            scores = model_bc.value.probabilities(texts)
            return scores, (scores >= threshold).astype(np.int32)

        return map_texts(
            docs, text_col, score_batch, "score double, predicted int", keep
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self._softmax(
            _Bags.of(texts, len(self.embeddings).bit_length() - 1), self.embeddings
        )

    def _softmax(self, bags: _Bags, embeddings: np.ndarray) -> np.ndarray:
        """Return P(toxic) per text. The output layer is linear, so it is applied first and only scalars are pooled."""
        margins = bags.average(embeddings @ (self.output @ _SIGNS)) + self.bias @ _SIGNS
        return np.exp(-np.logaddexp(0, -margins))

    def _descend(
        self,
        minibatches: list[_Minibatch],
        class_weights: np.ndarray,
        config: TrainingConfig,
    ) -> None:
        """Minimize the cross-entropy with AdaGrad updates to each embedding, the output layer and the bias."""
        rng = np.random.default_rng(config.seed)
        learning_rates = config.embedding_rate * _learning_rate_scales(
            minibatches, len(self.embeddings)
        )
        row_sq_sum = np.full(len(learning_rates), _EPSILON, np.float32)
        output_sq_sum = _EPSILON
        bias_sq_sum = _EPSILON
        for _ in range(max(config.epochs, MIN_UPDATES // len(minibatches))):
            for bags, rows, labels in (
                minibatches[i] for i in rng.permutation(len(minibatches))
            ):
                batch_embeddings = np.take(self.embeddings, rows, axis=0)
                errors = (
                    self._softmax(bags, batch_embeddings) - labels
                ) * class_weights[labels]
                row_grad = bags.spread(errors).astype(np.float32)
                direction = self.output @ _SIGNS
                output_grad = row_grad @ batch_embeddings
                bias_grad = errors.sum()

                row_sq_sum[rows] += row_grad**2 * (direction @ direction)
                output_sq_sum += output_grad @ output_grad
                bias_sq_sum += bias_grad**2
                steps = learning_rates[rows] * row_grad / row_sq_sum[rows] ** 0.5
                self.embeddings[rows] = batch_embeddings - np.outer(steps, direction)
                self.output[:] -= config.output_rate * np.outer(
                    output_grad / output_sq_sum**0.5, _SIGNS
                )
                self.bias[:] -= config.bias_rate * bias_grad / bias_sq_sum**0.5 * _SIGNS


def _learning_rate_scales(minibatches: list[_Minibatch], n_rows: int) -> np.ndarray:
    """Return a learning rate multiplier per embedding, which is larger for more discriminative subwords.

    A few words determine a text's label, while thousands of others could overfit the sample. The
    multiplier is based on the log-count ratio of Wang and Manning, "Baselines and bigrams".
    """
    counts = np.zeros((2, n_rows))
    for bags, rows, labels in minibatches:
        for label in range(2):
            counts[label, rows] += bags.holders(labels == label)
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_clean, log_toxic = np.log(counts / class_fractions + _PRIOR_COUNT)
    return (((log_toxic - log_clean) / _TELLING_LOG_RATIO) ** 4).astype(np.float32)


def _subword_hashes(padded_words: Ragged, word_hashes: np.ndarray) -> Ragged:
    """Return the character n-gram hashes and the whole-word hash of each word."""
    remaining = np.repeat(padded_words.offsets[1:], padded_words.lengths) - np.arange(
        len(padded_words.values)
    )
    ngrams = np.zeros((len(remaining), len(SUBWORD_SIZES)), np.uint64)
    is_valid = np.zeros(ngrams.shape, bool)
    hashes = np.zeros(len(remaining), np.uint64)
    for size in range(1, SUBWORD_SIZES.stop):
        last_bytes = padded_words.values[size - 1 :]
        hashes[: len(last_bytes)] += last_bytes
        hashes *= GOLDEN_RATIO_64
        if size in SUBWORD_SIZES:
            ngrams[:, SUBWORD_SIZES.index(size)] = hashes
            is_valid[:, SUBWORD_SIZES.index(size)] = remaining >= size
    # No n-gram starts at a word's trailing space, so use that slot for the whole-word hash.
    (
        ngrams[padded_words.offsets[1:] - 1, 0],
        is_valid[padded_words.offsets[1:] - 1, 0],
    ) = (word_hashes, True)
    return Ragged(ngrams.ravel(), padded_words.offsets * len(SUBWORD_SIZES)).where(
        is_valid.ravel()
    )


def _stratified_sample(
    texts: DataFrame, labels: DataFrame, max_bytes: int
) -> tuple[pa.Table, np.ndarray]:
    """Return up to `max_bytes` of distinct (text, label) rows, and the document count per class.

    Each class takes the documents with the lowest id hashes that fit its byte budget. Sampling uses ids and
    sizes, so only sampled texts are shuffled. Documents over a quarter of the class budget are excluded.
    """
    doc_sizes = texts.groupBy("doc_id").agg(
        F.sum(F.greatest(F.octet_length("text"), F.lit(_MIN_SAMPLED_BYTES))).alias(
            "size"
        )
    )
    level_col = F.floor(
        F.log2(hash_fraction("doc_id") + 2.0**-53) * _LEVELS_PER_HALVING
    )
    labelled_df = (
        labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(doc_sizes, "doc_id")
    )
    labelled_df = staged(
        labelled_df.where(F.col("size") <= max_bytes // 8).withColumn(
            "level", level_col
        )
    )

    level_stats = (
        labelled_df.groupBy("label", "level").agg(F.count("*"), F.sum("size")).collect()
    )
    class_counts = np.zeros(2)
    cumulative_bytes = [0, 0]
    max_levels = [-np.inf, -np.inf]
    for label, level, n_docs, n_bytes in sorted(level_stats):
        class_counts[label] += n_docs
        cumulative_bytes[label] += n_bytes
        if cumulative_bytes[label] <= max_bytes // 2:
            max_levels[label] = float(level)
    sampled_ids = labelled_df.where(
        F.col("level") <= F.get(F.lit(max_levels), F.col("label"))
    ).select("doc_id", "label")
    sample = (
        texts.join(F.broadcast(sampled_ids), "doc_id")
        .select("text", "label")
        .distinct()
    )
    return (
        sample.withColumn("order", F.xxhash64("text", "label"))
        .toArrow()
        .sort_by("order"),
        class_counts,
    )
