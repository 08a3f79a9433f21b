"""Train Zstandard dictionaries to improve the compression of short frames."""

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.llm.arrays import Ragged
from radiolog.llm.tasks import hash_fraction

DICTIONARY_BYTES = 110 << 10
SAMPLE_TEXTS = 1000
SHORT_TEXT_BYTES = 8 << 10


def sample_short_texts(texts: DataFrame, n_texts: int = SAMPLE_TEXTS) -> pa.Array:
    """Uniformly sample up to `n_texts` short texts from (doc_id, text) rows."""
    candidates = texts.where(
        hash_fraction("doc_id") < 2 * n_texts / max(texts.count(), 1)
    )
    short_texts = candidates.where(F.octet_length("text").between(1, SHORT_TEXT_BYTES))
    sample = (
        short_texts.orderBy(hash_fraction("doc_id"), "text").limit(n_texts).toArrow()
    )
    return sample["text"].combine_chunks().cast(pa.string())


def train_dictionary(samples: Ragged) -> bytes:
    serialized = [row.tobytes() for row in samples]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, serialized, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little training data, so fall back to the samples. The zero prefix marks them as raw content.
        return bytes(8) + b"".join(serialized)[:DICTIONARY_BYTES]
