import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from radiolog.llm import context_mixing, counting, queries
from radiolog.llm.context_mixing import ContextMixer
from radiolog.llm.unigram import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    load_sample_texts,
    table,
    words_of,
)


def tokens(text: str | None) -> list[bytes]:
    return [*(word.encode().lower() for word in words_of(text)), b""]


def reference_unigram_score(counts: Counter, text: str | None) -> tuple:
    token_counts = [counts[token] for token in tokens(text)]
    denominator = counts.total() + len(counts) + 1
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        pytest.approx(sum(math.log10((n + 1) / denominator) for n in token_counts)),
    )


@pytest.mark.parametrize("n_broadcast", [0, 20, 10**6])
def test_unigram_scores_match_reference(spark, n_broadcast):
    rng = random.Random(0)
    train_texts = [
        *EDGE_CASE_TEXTS[::2],
        "É é STRASSE",
        *(random_text(rng, 50) for _ in range(40)),
    ]
    rows = [
        *enumerate([*train_texts, *EDGE_CASE_TEXTS, random_text(rng, 100_000)]),
        (None, "x"),
        (None, "x"),
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))
    model = UnigramModel.learn(documents(spark, train_texts))
    result = model.score(
        table(spark, rows), keep=["text", "n_tokens", "row"], n_broadcast=n_broadcast
    ).collect()
    assert Counter(row.text for row in result) == Counter(text for _, text in rows)
    assert all(row[2:] == reference_unigram_score(counts, row.text) for row in result)


def test_counts_are_exact_when_keys_exceed_memory_limit(monkeypatch):
    monkeypatch.setattr(counting, "KEYS_IN_MEMORY", 50)
    key_blocks = np.random.default_rng(0).zipf(1.3, (40, 30))
    totals = Counter()
    for keys, counts in counting._aggregate_key_blocks(key_blocks):
        totals.update(dict(zip(keys, counts, strict=True)))
    assert totals == Counter(key_blocks.ravel())


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(1)
    return [random_text(rng, 8) for _ in range(50)]


@pytest.fixture(scope="module")
def mixer(spark, sentences):
    rng = random.Random(2)
    return ContextMixer.learn(
        documents(
            spark, [None, *(" ".join(rng.sample(sentences, 10)) for _ in range(100))]
        )
    )


def bits_per_byte(mixer: ContextMixer, *texts: str) -> np.ndarray:
    bits, n_bytes = mixer.code_lengths(pa.array(texts))
    return bits / n_bytes


def test_bits_per_byte_increases_from_in_domain_to_shuffled_to_noise(mixer, sentences):
    rng, text = random.Random(3), " ".join(sentences)
    in_domain_bpb, shuffled_bpb, noise_bpb = bits_per_byte(
        mixer, text, " ".join(sorted(text.split())[::-1]), rng.randbytes(999).hex()
    )
    assert in_domain_bpb < 0.9 * shuffled_bpb
    assert shuffled_bpb < 4 < noise_bpb


def test_online_weight_updates_reduce_bits_per_byte(mixer, monkeypatch):
    text = random_text(random.Random(4), 2000)
    adaptive_bpb = bits_per_byte(mixer, text)
    monkeypatch.setattr(context_mixing, "LEARNING_RATE", 0)
    assert adaptive_bpb < 0.8 * bits_per_byte(mixer, text)


@pytest.mark.parametrize("half", [0, 1])
def test_nibble_probabilities_sum_to_one(mixer, half):
    state = context_mixing._Mixer(1, len(mixer.orders))
    for context in (b"ka lomi", b"su tari", b"unknown"):
        histories = np.uint64(
            int.from_bytes(context) >> 4 * (2 - half) << 4
        ) + np.arange(16, dtype=np.uint64)
        neg_log_probs = state.code(
            *mixer._predict(histories, half), np.zeros(16, np.int64)
        )
        assert np.exp(-neg_log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_model_contains_all_training_contexts(spark):
    text = random.Random(6).randbytes(3000).hex()
    model = ContextMixer.learn(documents(spark, [text]))
    histories = context_mixing._byte_histories(pa.array([text]))
    for half in range(2):
        _, gates = model._predict(histories.values >> 4 * (1 - half), half)
        assert (gates == (1 << len(model.orders)) - 1).all()


@pytest.mark.parametrize("max_contexts", [0, 300])
def test_scores_are_independent_of_max_contexts(spark, sentences, max_contexts):
    train_df = documents(spark, [*sentences, "редкий язык"])
    rows = [
        *enumerate(
            [
                *sentences,
                *EDGE_CASE_TEXTS,
                "редкий язык",
                random_text(random.Random(7), 3000),
            ]
        )
    ]
    docs = table(spark, [*rows, (None, "x"), (None, "x")])
    keep_cols = ["doc_id", "text", "score"]
    expected_rows, actual_rows = (
        sorted(
            model.score(docs, keep=keep_cols).collect(), key=lambda row: str(row.doc_id)
        )
        for model in (
            ContextMixer.learn(train_df),
            ContextMixer.learn(train_df, max_contexts=max_contexts),
        )
    )
    for row, expected in zip(actual_rows, expected_rows, strict=True):
        assert row[:2] == expected[:2] and row[2:] == pytest.approx(expected[2:])


def test_batch_scores_match_individual_scores_for_edge_case_rows(spark, mixer):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, random_text(random.Random(5), 100_000), "a" * 50_000]
        ),
        (4, "x"),
        (None, " X\n"),
    ]
    result = mixer.score(table(spark, rows), keep=["doc_id", "score"]).collect()
    for row, (doc_id, text) in zip(result, rows, strict=True):
        assert row.doc_id == doc_id and -math.inf < row.score < 0
        assert row.bits_per_byte == pytest.approx(
            bits_per_byte(mixer, text or "")[0], rel=1e-4
        )
    assert result[-1].score == pytest.approx(result[-2].score)


@pytest.mark.parametrize(
    "rows",
    [[], [(next(n for n in range(99) if zlib.crc32(b"%d" % n) % 7 == 2), "a b")]],
)
def test_query_without_training_rows(spark, tmp_path, rows):
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    uniform_scores = (pytest.approx(32 * math.log10(0.5)), pytest.approx(8))
    expected = [(doc_id, True, 3, 0, 0, 0.0, *uniform_scores) for doc_id, _ in rows]
    assert (
        list(map(tuple, queries.language_model_scores(spark, str(tmp_path)).collect()))
        == expected
    )


def test_query_scores_sample_data(spark, sample_tables):
    texts = load_sample_texts(sample_tables / "sf0.001")
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    result = collect_by_id(
        queries.language_model_scores(spark, str(sample_tables / "sf0.001"))
    )
    for doc_id, text in texts.items():
        row = result[doc_id]
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == reference_unigram_score(
            counts, text
        )
    assert np.median([result[doc_id].bits_per_byte for doc_id in held_out_ids]) < 2.6
