import base64
import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from radiolog.llm import queries
from radiolog.llm.arrays import Ragged
from radiolog.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from radiolog.llm.chunks import ChunkCache, id_type, vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    table,
)

RANKS_FILE = vocabulary_file(queries.RANKS_FILE)
LONG_PIECES = [
    "a" * 511,
    "a" * 513,
    "ab" * 20_000,
    " " * 3000 + "x",
    "日本" * 2000,
    "-=" * 300,
    "9" * 5000,
]


def library(ranks_file=RANKS_FILE, pattern=SPLIT_PATTERN) -> tiktoken.Encoding:
    lines = map(bytes.split, ranks_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


LIBRARY = library()
CODEC = BytePairCodec.read(RANKS_FILE)


def encoded(codec, texts) -> list[list[int]]:
    return [row.tolist() for row in codec.encode(pa.array(texts, pa.string()))]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(" \n\t\u00a0\u2003\u3000\x1c'slate1.é日😀", max_size=30), max_size=8
    )
)
def test_token_ids_match_tiktoken(texts):
    assert encoded(CODEC, texts) == [LIBRARY.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"[^\n]+|\n"])
def test_long_pieces_match_tiktoken_across_vocabularies_and_patterns(name, pattern):
    texts = [*LONG_PIECES, *filter(None, EDGE_CASE_TEXTS), "<|endoftext|>"]
    expected = library(vocabulary_file(name), pattern).encode_ordinary_batch(texts)
    assert (
        encoded(BytePairCodec.read(vocabulary_file(name), pattern), texts) == expected
    )


def test_equal_ranks_merge_left_to_right():
    codec = BytePairCodec({bytes([byte]): byte for byte in range(256)} | {b"aa": 256})
    assert encoded(codec, ["aaa", "a" * 1001]) == [[256, 97], [256] * 500 + [97]]


def test_cache_eviction_does_not_change_token_ids():
    rng = random.Random(0)
    cache = ChunkCache(Ragged.of_bytes, id_type(256), max_bytes=2000)
    for text in (random_text(rng, 200) for _ in range(20)):
        assert encoded(cache, [text]) == [list(text.encode())]


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(1), 200_000)]
    rows = [*enumerate(texts), (4, "x"), (None, "no id")]
    encoded_df = encode_texts(
        table(spark, rows), RANKS_FILE, keep=["doc_id", "text", "ids"]
    )
    result = decode_ids(encoded_df, RANKS_FILE, keep=encoded_df.columns).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    for row in result:
        assert row.ids == LIBRARY.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (len(row.ids), (row.text or "").encode())


def test_invalid_token_ids_decode_to_null(spark):
    df = table(
        spark,
        list(enumerate([[64], None, [64, None], [-1], [60_000]])),
        "doc_id long, ids array<int>",
    )
    assert [row.decoded for row in decode_ids(df, RANKS_FILE).collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
    ]


def test_empty_table(spark):
    assert (
        decode_ids(encode_texts(documents(spark, []), RANKS_FILE), RANKS_FILE).count()
        == 0
    )


def test_query_digests_match_reference_on_sample_data(spark, sample_tables):
    result = collect_by_id(
        queries.byte_pair_round_trip(spark, str(sample_tables / "sf0.01"))
    )
    docs = pq.read_table(sample_tables / "sf0.01" / "documents.parquet").to_pylist()
    assert len(result) == len(docs)
    for doc in docs:
        ids = LIBRARY.encode_ordinary(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        assert result[doc["doc_id"]] == (doc["doc_id"], len(ids), *digests)
