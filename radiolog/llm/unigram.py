"""A unigram language model with add-one smoothing, used as the baseline for `context_mixing`.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
Tokens are represented by 64-bit hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.llm.arrays import Ragged, find_sorted_indices
from radiolog.llm.counting import count_keys, most_frequent
from radiolog.llm.tasks import Columns, map_texts, text_or_empty
from radiolog.llm.words import Words
from radiolog.plans.joins import BROADCAST_ROWS, salted_join
from radiolog.plans.scratch import staged

_END_TOKEN = 0


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model that keeps its token `counts` in a DataFrame, so the vocabulary need not fit in memory."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def learn(cls, docs: DataFrame, text_col: str = "text") -> "UnigramModel":
        counts = count_keys(
            docs.select(text_or_empty(text_col)),
            lambda block: _tokens(block["text"]).values,
        )
        n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, n_tokens or 0, n_distinct)

    def score(
        self,
        docs: DataFrame,
        text_col: str = "text",
        keep: Sequence[str] = ("doc_id",),
        n_broadcast: int = BROADCAST_ROWS,
    ) -> DataFrame:
        """Return each row's `keep` columns, `n_tokens`, in-vocabulary count `n_known` and log10 `base_score`.

        Counts for the `n_broadcast` most frequent tokens are broadcast, so those tokens are never shuffled.
        The rest are looked up with a join. Null or empty texts contain only the end token.
        Duplicate rows are preserved, and empty input returns no rows.
        """
        top_counts = most_frequent(self.counts, n_broadcast).sort_by("key")
        counts_bc = docs.sparkSession.sparkContext.broadcast(
            (top_counts["key"].to_numpy(), np.append(top_counts["count"], 0))
        )

        def score_frequent_tokens(texts: pa.Array) -> Columns:
            tokens, (keys, counts) = _tokens(texts), counts_bc.value
            encoded = pa.array(tokens.values).dictionary_encode()
            token_counts = counts[
                find_sorted_indices(keys, encoded.dictionary.to_numpy())
            ]
            log_counts = Ragged(
                np.log10(token_counts + 1.0)[encoded.indices.to_numpy()], tokens.offsets
            )
            return (
                tokens.lengths,
                log_counts.sums(float),
                tokens.where(log_counts.values == 0).to_lists(),
            )

        keep = [
            name
            for name in keep
            if name.lower() not in ("n_tokens", "n_known", "base_score")
        ]
        df = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).alias("text"))
        df = map_texts(
            df,
            "text",
            score_frequent_tokens,
            "n_tokens long, logs double, rare array<long>",
            ["kept"],
        )
        df = staged(df.withColumn("row", F.monotonically_increasing_id()))
        rare_scores = (
            salted_join(
                df.select("row", F.explode("rare").alias("key")),
                self.counts,
                "key",
                spread_by="row",
            )
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
            )
        )
        log_denominator = F.log10(F.lit(self.n_tokens + self.n_distinct + 1))
        return (
            df.join(rare_scores, "row", "left")
            .fillna(0, ["n_rare", "rare_logs"])
            .select(
                "kept.*",
                "n_tokens",
                (F.col("n_tokens") - F.size("rare") + F.col("n_rare")).alias("n_known"),
                (
                    F.col("logs")
                    + F.col("rare_logs")
                    - F.col("n_tokens") * log_denominator
                ).alias("base_score"),
            )
        )


def _tokens(texts: pa.Array) -> Ragged:
    words = Words.between_spaces(pc.ascii_lower(texts)).hashes
    return Ragged.of_lengths(
        np.insert(words.values.view(np.int64), words.offsets[1:], _END_TOKEN),
        words.lengths + 1,
    )
