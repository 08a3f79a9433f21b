import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from radiolog.llm import queries
from radiolog.llm.chunks import vocabulary_file
from radiolog.llm.token_files import MAGIC, TokenFiles, write_token_files
from radiolog.llm.tokenizer import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, table

TOKENIZER_FILE = vocabulary_file(queries.TOKENIZER_FILE)
LIBRARY = Tokenizer.from_file(str(TOKENIZER_FILE))
ENCODER = TextEncoder(TOKENIZER_FILE)
PARTS = [*" \n\t\u00a0\u2003\u3000\x1c'slate1.é日😀", "<|endoftext|>"]


def ids_of(text: str | None, library: Tokenizer = LIBRARY) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=30).map("".join), max_size=8))
def test_chunked_encoding_matches_full_text_encoding(texts):
    assert [
        row.tolist() for row in ENCODER.encode(pa.array(texts, pa.string()))
    ] == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_file = vocabulary_file("word_bpe_49k.json")
    texts = list(filter(None, EDGE_CASE_TEXTS))
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file))
    assert [
        row.tolist() for row in TextEncoder(tokenizer_file).encode(pa.array(texts))
    ] == [ids_of(text, reference_tokenizer) for text in texts]


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(1), 100_000)]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    files = write_token_files(
        table(spark, rows[::-1]), str(tmp_path / "a b%"), TOKENIZER_FILE, 70_000
    )

    offset = 0
    for row, (doc_id, text) in zip(
        files.read().orderBy("start").collect(), rows, strict=True
    ):
        ids = [*ids_of(text), 70_000]
        assert row == (doc_id, offset, len(ids), ids)
        offset += len(ids)
    assert files.index.select("shard").distinct().count() > 1


@pytest.fixture(scope="module")
def short_documents(spark, tmp_path_factory):
    rng = random.Random(2)
    output_dir = tmp_path_factory.mktemp("tokens")
    sentences = [random_text(rng, 6) for _ in range(100)]
    texts = [". ".join(rng.sample(sentences, 4)) for _ in range(500)]
    write_token_files(
        documents(spark, texts), str(output_dir), TOKENIZER_FILE, end_id=0
    )
    return texts, output_dir


def test_reads_individual_documents_via_index(spark, short_documents):
    texts, output_dir = short_documents
    files = TokenFiles(spark, str(output_dir))
    assert files.document(123).tolist() == [*ids_of(texts[123]), 0]
    selected_rows = files.read(files.index.where("doc_id IN (3, 4, 400)")).collect()
    assert {row.doc_id: row.ids for row in selected_rows} == {
        n: [*ids_of(texts[n]), 0] for n in (3, 4, 400)
    }
    with pytest.raises(KeyError):
        files.document(500)


def test_dictionary_improves_compression_of_short_documents(spark, short_documents):
    texts, output_dir = short_documents
    baseline_bytes = sum(
        len(zstandard.compress(np.array(ids_of(text), "<u2").tobytes()))
        for text in texts
    )
    assert (
        TokenFiles(spark, str(output_dir)).index.groupBy().sum("length").first()[0]
        < 0.5 * baseline_bytes
    )


def test_refuses_to_overwrite_existing_files(spark, short_documents):
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["x"]), str(short_documents[1]), TOKENIZER_FILE, end_id=0
        )


def test_rejects_shard_with_mismatched_dictionary(spark, tmp_path):
    files = write_token_files(
        documents(spark, ["some text"]), str(tmp_path), TOKENIZER_FILE, end_id=0
    )
    (shard,) = (tmp_path / "shards").iterdir()
    shard.write_bytes(
        MAGIC + bytes(32) + shard.read_bytes()[len(MAGIC) + 32 :]
    )  # Corrupt the header on purpose.
    with pytest.raises(ValueError, match="dictionary"):
        files.document(0)


def test_empty_table(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), TOKENIZER_FILE, 0)
        .read()
        .count()
        == 0
    )


def test_query_checksums_match_reference_on_sample_data(spark, sample_tables):
    result = (
        queries.token_files(spark, str(sample_tables / "sf0.001"))
        .orderBy("doc_id")
        .collect()
    )
    docs = (
        pq.read_table(sample_tables / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    offset = 0
    for row, doc in zip(result, docs, strict=True):
        ids = np.array([*ids_of(doc["text"]), 0], "<u4")
        assert row == (doc["doc_id"], offset, len(ids), zlib.crc32(ids))
        offset += len(ids)
