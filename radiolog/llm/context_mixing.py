"""Score texts by their code length in bits under a context-mixing compression model.

Each bit is predicted from several hashed contexts (the preceding few bytes), using the counts of 0s and
1s that followed them in the training corpus. A logistic mixer combines the predictions, with weights
gated on which contexts are known, and a final stage rescales the result by confidence level. Both are
trained online while a text is scored (Mahoney, "Adaptive weighing of context models for lossless data
compression"). Every text starts from the same weights, so texts are scored independently.

Texts are normalized by lowercasing ASCII letters, collapsing whitespace and appending a line feed. The
four bits of each nibble (half byte) share one table lookup.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from radiolog.llm.arrays import Ragged, distinct, find_sorted_indices, concat_ranges
from radiolog.llm.counting import count_keys, most_frequent
from radiolog.llm.hashing import GOLDEN_RATIO_64, top_bits
from radiolog.llm.tasks import (
    Columns,
    rebatch_by_bytes,
    map_batches,
    map_texts,
    text_or_empty,
)
from radiolog.llm.words import split_words
from radiolog.plans.joins import salted_join
from radiolog.plans.scratch import staged

ORDERS = (1, 2, 3, 5)
PSEUDO_COUNT = 0.4
LEARNING_RATE = 0.5
# Initial example count for learning rate decay, which damps early weight updates.
INERTIA = 200
# Bytes of text between weight updates. The interval starts at FIRST_STEP and doubles up to LONGEST_STEP.
FIRST_STEP, LONGEST_STEP = 64, 4096

MAX_ORDER = 5
# Maximum number of contexts to broadcast, at about 110 bytes each. The rest are fetched with a join.
MAX_CONTEXTS = 2_000_000
# Each slot packs a context's row index into its low bits, with the low bits of the context hash above.
_ROW_BITS = 24
_MIN_SLOT_BITS = 12
# Up to this order, the key space is small enough for a direct-address table, with no hashing.
_SHORT_ORDER = 2
_NODES = 15
_LOGIT_UNIT = 0.1
_CERTAINTY_LEVELS = 8
_END_OF_TEXT = "\n"
_SCORING_BLOCK_BYTES = 1 << 18
_SCORES_SCHEMA = "score double, bits_per_byte double"


@dataclass(frozen=True)
class _ContextTable:
    """Hash table from context to a `log_odds` row: the log odds of a 1 at each node of a nibble's binary tree.

    On a collision, the first context keeps the slot. The other hashes are stored sorted in `displaced`.
    """

    slots: np.ndarray
    displaced: np.ndarray
    displaced_rows: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(cls, contexts: np.ndarray, log_odds: pa.Array) -> "_ContextTable":
        hashes = contexts.view(np.uint64) * GOLDEN_RATIO_64
        unknown_row = len(contexts)
        slot_bits = max(len(hashes).bit_length() + 1, _MIN_SLOT_BITS)
        occupied_slots, rows = np.unique(top_bits(hashes, slot_bits), return_index=True)
        slots = np.full(1 << slot_bits, unknown_row, np.uint64)
        slots[occupied_slots] = hashes[rows] << _ROW_BITS | rows.view(np.uint64)
        overflow_rows = np.delete(np.arange(len(hashes)), rows)
        overflow_rows = overflow_rows[np.argsort(hashes[overflow_rows])]
        # Append a sentinel row of neutral (zero) log odds for unknown contexts.
        padded = np.pad(Ragged.of_bytes(log_odds).values.view(np.int8), (0, _NODES))
        return cls(
            slots,
            hashes[overflow_rows],
            np.append(overflow_rows, unknown_row),
            padded.reshape(-1, _NODES),
        )

    def look_up(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index of each context and a mask of the known contexts."""
        hashes = contexts * GOLDEN_RATIO_64
        unknown_row = len(self.log_odds) - 1
        entries = np.take(
            self.slots, top_bits(hashes, len(self.slots).bit_length() - 1), mode="wrap"
        )
        rows = np.minimum(
            entries ^ hashes << _ROW_BITS, unknown_row
        )  # A hash mismatch leaves high bits set.
        misses = np.flatnonzero(rows == unknown_row)
        collisions = misses[entries[misses] != unknown_row]
        rows[collisions] = self.displaced_rows[
            find_sorted_indices(self.displaced, hashes[collisions])
        ]
        return rows.view(np.int64), rows != unknown_row

    def look_up_order(
        self, contexts: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up contexts of a single order. Faster than `look_up` when the table is reused many times."""
        if order > _SHORT_ORDER:
            return self.look_up(contexts)
        rows = np.take(self._short_rows, contexts.view(np.int64), mode="wrap")
        return rows, rows != len(self.log_odds) - 1

    @cached_property
    def _short_rows(self) -> np.ndarray:
        chunks = np.arange(2 * _sentinel_bit(_SHORT_ORDER, 1), dtype=np.uint64).reshape(
            32, -1
        )
        return np.concatenate(
            [self.look_up(chunk)[0].astype(np.int32) for chunk in chunks]
        )

    @cached_property
    def paths(self) -> np.ndarray:
        """Log odds of a nibble's four bits, packed in order into four bytes, for each row and nibble."""
        path_nodes = (16 + np.arange(16)[:, None]) >> np.arange(3, -1, -1)
        paths = np.take(self.log_odds, (path_nodes >> 1) - 1, axis=1)
        paths *= (2 * (path_nodes & 1) - 1).astype(np.int8)
        return paths.view(np.uint32)


@dataclass(frozen=True)
class ContextMixer:
    """Context-mixing model with `common` contexts in memory and any `rare` ones in a DataFrame of any size."""

    orders: tuple[int, ...]
    common: _ContextTable
    rare: DataFrame | None = None

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        orders: Sequence[int] = ORDERS,
        max_contexts: int = MAX_CONTEXTS,
    ) -> "ContextMixer":
        """Train a model by counting the nibbles that follow each context in the corpus.

        `max_contexts` limits how many of the most frequent contexts are held in memory and does not affect
        scores. Contexts not seen in training back off to shorter ones.
        """
        if max_contexts >= 1 << _ROW_BITS:
            raise ValueError(f"max_contexts must be below {1 << _ROW_BITS}")
        orders = tuple(sorted(set(orders)))
        if not orders or not 0 <= orders[0] <= orders[-1] <= MAX_ORDER:
            raise ValueError(f"orders must lie between 0 and {MAX_ORDER}")
        ngram_mask = (1 << 8 * orders[-1] + 8) - 1
        ngram_counts = count_keys(
            docs.select(text_or_empty(text_col)),
            lambda batch: _byte_histories(batch["text"]).values & ngram_mask,
        )
        predictors = map_batches(
            _nibble_counts(ngram_counts, orders),
            lambda batches: map(_with_log_odds, batches),
            "context long, count long, log_odds binary",
        )
        predictors = staged(predictors)
        top_contexts = most_frequent(predictors, max_contexts)
        top_contexts = top_contexts.sort_by(
            [("count", "descending"), ("context", "ascending")]
        )
        common = _ContextTable.of(
            top_contexts["context"].to_numpy(),
            top_contexts["log_odds"].combine_chunks(),
        )
        if len(top_contexts) == predictors.count():
            return cls(orders, common)
        if len(top_contexts):
            predictors = predictors.where(
                F.col("count") < top_contexts["count"][-1].as_py()
            )
        return cls(orders, common, predictors.drop("count"))

    def score(
        self, docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the `keep` columns, the text's log10 probability `score` and `bits_per_byte` for each row.

        Null or empty texts are scored as just the end-of-text marker. Duplicate rows are preserved, and
        empty input returns no rows. A model trained on no data costs eight bits per byte. Rare contexts are
        joined to the texts that contain them; if the model has none, there is no shuffle.
        """
        model = docs.sparkSession.sparkContext.broadcast(replace(self, rare=None))
        if self.rare is not None:
            return _score_with_rare_contexts(docs, text_col, keep, model, self.rare)

        def score_texts(texts: pa.Array) -> Columns:
            return _bits_to_scores(*model.value.code_lengths(texts))

        return map_texts(
            docs, text_col, score_texts, _SCORES_SCHEMA, keep, _SCORING_BLOCK_BYTES
        )

    def uncommon_contexts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, context) pairs for contexts missing from the in-memory table."""
        histories = _byte_histories(texts)
        byte_to_text = histories.owners
        text_indices = []
        missing_contexts = []
        for half in range(2):
            before = histories.values >> 4 * (2 - half)
            for order in self.orders:
                contexts = _context_keys(before, order, half)
                misses = np.flatnonzero(~self.common.look_up_order(contexts, order)[1])
                text_indices.append(byte_to_text[misses])
                missing_contexts.append(contexts[misses])
        contexts, context_indices = np.unique(
            np.concatenate(missing_contexts).view(np.int64), return_inverse=True
        )
        pairs = distinct(np.concatenate(text_indices) << 32 | context_indices)
        return pairs >> 32, contexts[pairs & (1 << 32) - 1]

    def code_lengths(
        self, texts: pa.Array, rare_tables: Sequence[_ContextTable] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its size in bytes. Texts are processed in lockstep."""
        if self.rare is not None:
            raise ValueError(
                "only score() can reach the contexts that are not in memory"
            )
        histories = _byte_histories(texts)
        mixers = [_Mixer(len(texts), len(self.orders)) for _ in range(2)]
        nats = np.zeros(len(texts))
        offset = 0
        step = FIRST_STEP
        while len(active := np.flatnonzero(histories.lengths > offset)):
            sizes = (histories.lengths[active] - offset).clip(max=step)
            chunk = histories.values[
                concat_ranges(histories.starts[active] + offset, sizes)
            ]
            text_indices = np.repeat(active, sizes)
            for half, mixer in enumerate(mixers):
                costs = mixer.code(
                    *self._predict(chunk >> 4 * (1 - half), half, rare_tables),
                    text_indices,
                )
                nats[active] += Ragged.of_lengths(costs, sizes).sums(float)
            offset = offset + step
            step = min(2 * step, LONGEST_STEP)
        return nats / math.log(2), histories.lengths

    def _predict(
        self,
        histories: np.ndarray,
        half: int,
        rare_tables: Sequence[_ContextTable] = (),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return logits [order, bit, nibble] for each history's last nibble and a bitmask of matched orders."""
        nibbles = (histories & 15).view(np.int64)
        before = histories >> 4
        logits = np.empty((len(self.orders), 4, len(histories)), np.float32)
        gates = np.zeros(len(histories), np.uint8)
        for order_idx, order in enumerate(self.orders):
            contexts = _context_keys(before, order, half)
            rows, is_known = self.common.look_up_order(contexts, order)
            packed = np.take(self.common.paths, rows << 4 | nibbles, mode="wrap")
            for table in rare_tables:
                misses = np.flatnonzero(~is_known)
                rows, is_known[misses] = table.look_up(contexts[misses])
                packed[misses] = np.take(table.paths, rows << 4 | nibbles[misses])
            gates += is_known.view(np.uint8) * np.uint8(1 << order_idx)
            logits[order_idx] = packed.view(np.int8).reshape(-1, 4).T
        logits *= _LOGIT_UNIT
        return logits, gates


class _Mixer:
    """Online logistic mixer. Each text in a batch has a weight set per gate and a gain per confidence level."""

    def __init__(self, n_texts: int, n_orders: int):
        self._n_gates = 1 << n_orders
        self._weights = np.tile(_initial_weights(n_orders), n_texts)
        self._gains = np.ones((1, n_texts * _CERTAINTY_LEVELS), np.float32)
        self._weight_ages, self._gain_ages = (
            np.full(params.shape[1], INERTIA) for params in (self._weights, self._gains)
        )

    def code(
        self, logits: np.ndarray, gates: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Compute each nibble's cost in nats under the current weights, then apply one batch update."""
        weight_indices = text_indices * self._n_gates + gates
        # All indices are in range; "wrap" is used only because it is faster than the default mode.
        mixed_logits = np.einsum(
            "on,obn->bn",
            np.take(self._weights, weight_indices, axis=1, mode="wrap"),
            logits,
        )
        # These arrays are large, so reuse their buffers in place.
        confidence = np.abs(mixed_logits)
        gain_indices = np.minimum(
            confidence, _CERTAINTY_LEVELS - 1, out=confidence
        ).astype(np.int64)
        gain_indices += text_indices * _CERTAINTY_LEVELS
        neg_logits = np.take(-self._gains, gain_indices, out=confidence, mode="wrap")
        neg_logits *= mixed_logits
        odds_against = np.exp(neg_logits.clip(-20, 20, out=neg_logits), out=neg_logits)
        inverse_probs = 1 + odds_against

        errors = np.divide(odds_against, inverse_probs, out=odds_against)
        _learn(
            self._weights,
            self._weight_ages,
            weight_indices,
            np.einsum("bn,obn->on", errors, logits),
        )
        errors *= mixed_logits
        _learn(
            self._gains, self._gain_ages, gain_indices.ravel(), errors.reshape(1, -1)
        )
        return np.log(inverse_probs.prod(axis=0))


def _score_with_rare_contexts(
    docs: DataFrame,
    text_col: str,
    keep: Sequence[str],
    model: Broadcast,
    rare: DataFrame,
) -> DataFrame:
    """Score in two passes: join to `rare` for the contexts missing from `model`, then score using both."""
    scores_schema = StructType.fromDDL(_SCORES_SCHEMA)
    passthrough_schema = docs.select(
        *(name for name in keep if name.lower() not in scores_schema.names)
    ).schema
    passthrough_cols = [f"kept_{i}" for i in range(len(passthrough_schema))]
    rows = docs.select(*passthrough_schema.names, text_or_empty(text_col)).toDF(
        *passthrough_cols, "text"
    )
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()))

    def find_missing_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, _SCORING_BLOCK_BYTES):
            text_indices, contexts = model.value.uncommon_contexts(batch["text"])
            yield batch["row"].take(text_indices), contexts

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, _SCORING_BLOCK_BYTES):
            lengths = model.value.code_lengths(
                batch["text"], _build_context_tables(batch["fetched"].flatten())
            )
            yield *(batch[name] for name in passthrough_cols), *_bits_to_scores(
                *lengths
            )

    missing_contexts = staged(
        map_batches(
            rows.select("row", "text"), find_missing_contexts, "row long, context long"
        )
    )
    fetched_contexts = (
        salted_join(missing_contexts, rare.hint("merge"), "context", spread_by="row")
        .repartition("row")
        .groupBy("row")
        .agg(F.collect_list(F.struct("context", "log_odds")).alias("fetched"))
    )
    joined = rows.join(fetched_contexts.hint("merge"), "row", "left")
    return map_batches(
        joined, score_batches, StructType([*passthrough_schema, *scores_schema])
    )


def _build_context_tables(predictors: pa.StructArray) -> list[_ContextTable]:
    """Deduplicate contexts and split them into tables small enough for row indices to fit in `_ROW_BITS`."""
    contexts, first_indices = np.unique(
        predictors.field("context").to_numpy(), return_index=True
    )
    log_odds = predictors.field("log_odds").take(first_indices)
    max_rows = (1 << _ROW_BITS) - 1
    chunks = (
        slice(start, start + max_rows) for start in range(0, len(contexts), max_rows)
    )
    return [_ContextTable.of(contexts[chunk], log_odds[chunk]) for chunk in chunks]


def _bits_to_scores(bits: np.ndarray, n_bytes: np.ndarray) -> Columns:
    return -bits * math.log10(2), bits / n_bytes


def _learn(
    params: np.ndarray,
    n_examples: np.ndarray,
    columns: np.ndarray,
    gradients: np.ndarray,
) -> None:
    """Apply a gradient descent step to each used column, decaying the learning rate by its example count."""
    n_examples += np.bincount(columns, minlength=len(n_examples))
    for values, gradient in zip(params, gradients, strict=True):
        values += (
            LEARNING_RATE * np.bincount(columns, gradient, len(n_examples)) / n_examples
        ).clip(-0.25, 0.25)


def _initial_weights(n_orders: int) -> np.ndarray:
    """Return weights [order, gate], giving each known context a third of the weight of the next longer one."""
    is_known = (np.arange(1 << n_orders) >> np.arange(n_orders)[:, None]) & 1
    weights = is_known * 3.0 ** np.cumsum(is_known, axis=0)
    return (weights / weights.sum(axis=0).clip(1)).astype(np.float32)


def _byte_histories(texts: pa.Array) -> Ragged:
    """Pack each byte of each normalized text into the low end of a uint64, with the previous seven above."""
    normalized = pc.binary_join(split_words(pc.ascii_lower(texts)), " ")
    padded = Ragged.of_bytes(
        pc.binary_join_element_wise(_END_OF_TEXT * 7, normalized, _END_OF_TEXT, "")
    )
    byte_windows = np.ndarray(
        len(padded.values) - 7, ">u8", padded.values, strides=1
    ).astype(np.uint64)
    return Ragged.of_lengths(
        byte_windows[concat_ranges(padded.starts, padded.lengths - 7)],
        padded.lengths - 7,
    )


def _sentinel_bit(order: int, half: int) -> int:
    """Return the bit just above a context, which distinguishes contexts of different lengths."""
    return 1 << 8 * order + 4 * half


def _context_keys(before: np.ndarray, order: int, half: int) -> np.ndarray:
    sentinel = _sentinel_bit(order, half)
    return before & sentinel - 1 | sentinel


def _nibble_counts(ngram_counts: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count how often each of the 16 nibbles follows each `context`, for every order."""
    observations = []
    for half in range(2):
        history = F.shiftright("key", 4 * (1 - half))
        for sentinel in (_sentinel_bit(order, half) for order in orders):
            context = F.shiftright(history, 4) % sentinel + sentinel
            observations.append(
                F.struct(context.alias("context"), (history % 16).alias("nibble"))
            )
    counts = (
        F.sum(F.when(F.col("nibble") == nibble, F.col("count")).otherwise(0))
        for nibble in range(16)
    )
    return (
        ngram_counts.select("count", F.inline(F.array(*observations)))
        .groupBy("context")
        .agg(F.array(*counts).alias("counts"))
    )


def _with_log_odds(rows: pa.RecordBatch) -> Columns:
    counts = Ragged.of_lists(rows["counts"]).values.reshape(-1, 16)
    level_counts = (
        counts.reshape(len(counts), 1 << bit, 2, -1).sum(axis=3) for bit in range(4)
    )
    zero_counts, one_counts = (
        np.concatenate(list(level_counts), axis=1).transpose(2, 0, 1) + PSEUDO_COUNT
    )
    log_odds = (
        np.rint(np.log(one_counts / zero_counts) / _LOGIT_UNIT)
        .clip(-127, 127)
        .astype(np.int8)
    )
    return rows["context"], counts.sum(axis=1), Ragged.of_matrix(log_odds).to_binary()
