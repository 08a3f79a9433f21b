import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from radiolog.llm import contamination, queries
from radiolog.llm.contamination import (
    find_leaks,
    flag_contaminated_docs,
    drop_contaminated_docs,
)
from radiolog.llm.hashing import mix64
from radiolog.llm.tiling import greedy_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    random_words,
    load_sample_texts,
    table,
)


def reference_greedy_tiling(
    text: list, item: list, min_length: int
) -> list[tuple[int, int, int]]:
    text, item, tiles = [*text, "marked text"], [*item, "marked item"], []

    def match_length(i: int, t: int) -> int:
        return next(n for n in range(len(item)) if item[i + n] != text[t + n])

    while True:
        matches = (
            (t, i, match_length(i, t))
            for i in range(len(item))
            for t in range(len(text))
        )
        t, i, length = max(matches, key=lambda match: match[2])
        if length < min_length:
            return tiles
        text[t : t + length], item[i : i + length] = ["marked text"] * length, [
            "marked item"
        ] * length
        tiles.append((t, i, length))


def benchmark(spark, rows):
    return table(spark, list(rows), "item_id long, text string")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.lists(st.integers(1, 3), max_size=25),
    st.integers(1, 4),
)
def test_greedy_tiles_match_reference(text, item, min_length):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (text, item))
    assert greedy_tiles(*hashed, min_length) == reference_greedy_tiling(
        text, item, min_length
    )


@pytest.mark.parametrize(("index_bytes", "common_seed"), [(1 << 20, 2), (500, 32)])
def test_seed_join_finds_all_matching_pairs(
    spark, monkeypatch, index_bytes, common_seed
):
    monkeypatch.setattr(contamination, "INDEX_BYTES", index_bytes)
    monkeypatch.setattr(contamination, "COMMON_SEED", common_seed)
    rng = random.Random(0)
    texts, items = (
        [rng.choices("abcd", k=rng.randint(1, size)) for _ in range(40)]
        for size in (60, 20)
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if 2 * sum(tile[2] for tile in reference_greedy_tiling(text, item, 4))
        >= len(item)
    }
    leaks = find_leaks(
        documents(spark, list(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    assert sorted(leaks.select("doc_id", "item_id").collect()) == sorted(expected)


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    rng = random.Random(1)
    item = random_words(rng, 40)
    shuffled = " — and — ".join(
        ", ".join(item[n : n + 5]).upper() for n in range(35, -1, -5)
    )
    contaminated = [
        shuffled,
        f"{random_text(rng, 200_000)} “{' '.join(item)}”",
        " ".join(item[:20]),
    ]
    docs = table(
        spark,
        [
            *enumerate([*contaminated, " ".join(item[:19]), *EDGE_CASE_TEXTS]),
            (0, shuffled),
            (None, shuffled),
        ],
    )
    items = benchmark(
        spark,
        [(None, " ".join(item)), (None, " ".join(item)), (1, None), (2, ""), (3, "x")],
    )

    leaks = find_leaks(docs, items)
    flagged = (
        flag_contaminated_docs(docs, leaks)
        .where("contaminated")
        .select("doc_id", "n_items", "coverage")
    )
    assert sorted(flagged.collect()) == [
        (0, 1, 1.0),
        (0, 1, 1.0),
        (1, 1, 1.0),
        (2, 1, 0.5),
    ]
    assert drop_contaminated_docs(docs, leaks).count() == docs.count() - 4


def test_empty_tables(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "a b c d")])).count()
        == 0
    )
    assert find_leaks(documents(spark, ["a b c d"]), benchmark(spark, [])).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, sample_tables):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    data_dir = sample_tables / "sf0.01"
    items = [
        normalize(text)
        for text in pq.read_table(data_dir / "benchmark.parquet")["text"].to_pylist()
    ]
    texts = {
        doc_id: normalize(text) for doc_id, text in load_sample_texts(data_dir).items()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = collect_by_id(queries.benchmark_leaks(spark, str(data_dir)))
    flagged_ids = {doc_id for doc_id, row in result.items() if row.contaminated}
    assert result.keys() == texts.keys()
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )
