import math

import numpy as np

from radiolog.llm import queries, vector_duplicates
from radiolog.llm.vector_duplicates import StableHashes, near_duplicate_vectors
from tests.llm.corpus import collect_by_id, reference_components, table

SCHEMA = "vec_id long, embedding array<double>"


def found(spark, rows, **options) -> dict[int, tuple[int, int]]:
    result = collect_by_id(
        near_duplicate_vectors(table(spark, rows, SCHEMA), **options), "vec_id"
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in result.values())
    return {vec_id: (row.component_id, row.n_links) for vec_id, row in result.items()}


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(0)
    anchors = l2_normalize(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = l2_normalize(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9 + 1e-9, 0.9 - 1e-9], 1000)[:, None]
    neighbours = 7 * (cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal)
    result = found(spark, list(enumerate(np.vstack([anchors, neighbours]).tolist())))
    assert sum(result[2000 + n] == (n, 1) for n in range(1000)) >= 985
    assert all(result[n] == (n, 0) for n in range(1000, 2000))


def test_sliced_cluster_with_exact_duplicates_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "SLICE_VECTORS", 40)
    monkeypatch.setattr(vector_duplicates, "BROADCAST_ROWS", 0)
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + 0.3 * rng.normal(size=(300, 16))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:5].repeat(40, axis=0), rng.normal(size=(200, 16))])
    )
    edges = np.argwhere(
        np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9, 1)
    ).tolist()
    assert found(
        spark, list(enumerate(vectors.tolist())), recall=1 - 1e-9
    ) == reference_components(range(700), edges)


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid = {
        20: [1.0, 1.0],
        21: [1e300, 1e300],
        22: [1e-300, 1e-300],
        23: [1.0, 1.0, 0.0],
        24: [-1.0, -1.0],
    }
    rows = [*enumerate(invalid), *valid.items(), (20, [1.0, 1.0]), (None, [1.0, 1.0])]
    assert found(spark, rows) == reference_components(
        [*range(12), *valid], [(20, 21), (20, 22), (21, 22)]
    )


def test_lsh_projections_and_tables_increase_with_vector_count():
    small, large = (
        StableHashes.tuned(n_vectors, 0.9, 0.99) for n_vectors in (10**4, 10**8)
    )
    assert small.n_projections < large.n_projections
    assert small.n_tables < large.n_tables


def test_empty_table(spark):
    assert found(spark, []) == {}


def test_query_returns_one_row_per_vector(spark, sample_tables):
    result = queries.embedding_duplicates(spark, str(sample_tables / "sf0.001"))
    assert result.dtypes == [
        ("vec_id", "bigint"),
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert (
        result.count()
        == spark.read.parquet(
            str(sample_tables / "sf0.001" / "embeddings.parquet")
        ).count()
    )
