import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from radiolog.llm import jaccard, queries
from radiolog.llm.jaccard import JaccardJoin
from radiolog.llm.minhash import (
    BayesianPruning,
    min_matches,
    hash_shingles,
    compute_signatures,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_components,
    documents,
    random_text,
    random_words,
    load_sample_texts,
    table,
    words_of,
)


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    words = {doc_id: words_of(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {hash(tuple(row[i : i + 5])) for i in range(max(len(row) - 4, 1))}
        for doc_id, row in words.items()
        if row
    }
    candidates = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0.79 < len(shingles[a]) / len(shingles[b]) < 1.26
    )
    return reference_components(
        texts,
        (
            (a, b)
            for a, b in candidates
            if 9 * len(shingles[a] & shingles[b])
            >= 4 * (len(shingles[a]) + len(shingles[b]))
        ),
    )


def found(df) -> dict[int, tuple[int, int]]:
    return {
        doc_id: (row.class_id, row.n_links) for doc_id, row in collect_by_id(df).items()
    }


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def test_matches_brute_force_on_large_cluster_chains_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CELL_TEXTS", 60)
    rng = random.Random(0)
    original = random_words(rng, 150)
    long_text = random_text(rng, 100_000)
    cluster = [
        " ".join(
            word if rng.random() > 0.012 else f"x{rng.random()}" for word in original
        )
        for _ in range(400)
    ]
    chain = [numbered_words(start, start + 100) for start in range(1000, 1200, 8)]
    at_threshold = [
        numbered_words(0, 104),
        numbered_words(0, 84),
        numbered_words(21, 104),
    ]
    texts = [
        *cluster,
        *chain,
        *at_threshold,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " more",
    ]
    rng.shuffle(texts)
    assert found(
        JaccardJoin().classes(documents(spark, texts))
    ) == brute_force_clusters(dict(enumerate(texts)))


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def count_retained_pairs(n_shared: int) -> int:
        spans = [
            (1000 * pair, 1000 * pair + size + 4)
            for pair in range(500)
            for size in (100, n_shared)
        ]
        signatures = compute_signatures(
            hash_shingles(pa.array([numbered_words(*span) for span in spans]), 5), 160
        )
        return len(
            BayesianPruning(0.8, 1e-7).survivors(
                signatures, np.arange(0, 1000, 2), np.arange(1, 1000, 2)
            )[0]
        )

    assert (count_retained_pairs(40), count_retained_pairs(80)) == (0, 500)


@pytest.mark.parametrize("n_values", [32, 160])
def test_min_matches_is_where_posterior_crosses_tolerance(n_values):
    def posterior(n_matches: int) -> float:
        similarity = np.linspace(0, 1, 100_001)
        likelihood = similarity**n_matches * (1 - similarity) ** (n_values - n_matches)
        return likelihood[similarity >= 0.8].sum() / likelihood.sum()

    bound = min_matches(n_values, 0.8, 1e-4)
    assert posterior(bound - 1) < 1e-4 <= posterior(bound)


def test_deduplicate_keeps_one_row_per_cluster(spark):
    rows = [
        (3, "same"),
        (-2, "same"),
        (-2, "same"),
        (None, "no id"),
        (5, None),
        (6, None),
        (7, "a"),
        (7, "b"),
    ]
    docs = table(spark, rows)
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_by_id(deduplicated_df)) == [-2, 5, 6, 7]


def test_empty_table(spark):
    assert JaccardJoin().deduplicate(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, sample_tables):
    result = queries.similar_documents(spark, str(sample_tables / "sf0.01"))
    assert found(result) == brute_force_clusters(
        load_sample_texts(sample_tables / "sf0.01")
    )
