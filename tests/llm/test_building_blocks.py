import itertools
import unicodedata

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from radiolog.llm.arrays import batch_slices
from radiolog.llm.tasks import map_groups, map_texts
from radiolog.llm.words import Words, split_words
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("aAb1 \t\x0b\n\x00\x1c .é́日😀", max_size=40), max_size=6)


def assert_hashes_match_words(hashes: list[list[int]], words: list[list[str]]) -> None:
    assert list(map(len, hashes)) == list(map(len, words))
    pairs = set(zip(itertools.chain(*hashes), itertools.chain(*words), strict=True))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_whitespace_split_words_map_one_to_one_to_hashes(texts):
    batch = pa.array(["sliced off", *texts])[1:]
    expected = list(map(words_of, texts))
    assert split_words(batch).to_pylist() == expected
    assert_hashes_match_words(
        [row.tolist() for row in Words.between_spaces(batch).hashes], expected
    )


@settings(deadline=None)
@given(TEXTS)
def test_normalized_words_ignore_case_and_punctuation(texts):
    def normalize_and_split(text: str) -> list[str]:
        return (
            "".join(
                char if unicodedata.category(char)[0] in "LMN" else " " for char in text
            )
            .lower()
            .split()
        )

    hashes = Words.folded(pa.array(texts, pa.string())).hashes
    assert_hashes_match_words(
        [row.tolist() for row in hashes], list(map(normalize_and_split, texts))
    )


def test_batch_slices_respect_limit_except_for_oversized_rows():
    sizes = np.array([3, 2, 0, 9, 0, 4, 2])
    assert [sizes[batch].tolist() for batch in batch_slices(sizes, 5)] == [
        [3, 2, 0],
        [9],
        [0, 4],
        [2],
    ]


def test_map_groups_preserves_groups_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(900).withColumn("key", F.floor(F.sqrt("id")))
    sizes = map_groups(
        df, ["key"], lambda group: (group["key"][:1], [len(group)]), "key long, n long"
    )
    assert sorted(sizes.collect()) == [(key, 2 * key + 1) for key in range(30)]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    docs = spark.sql(
        "SELECT 1 AS doc_id, string(X'61FF62') AS text"
    )  # Intentionally invalid UTF-8.
    assert (
        map_texts(docs, "text", lambda texts: [texts], "seen string", []).first().seen
        == "a�b"
    )
