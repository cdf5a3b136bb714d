from itertools import product

import numpy as np
import pytest

from assaylake.llm.curve_search import nearest_neighbours
from assaylake.llm.hilbert import hilbert_keys
from assaylake.llm.queries import embedding_neighbours
from tests.comparison import assert_same_rows, read_stored_rows
from tests.conftest import configured
from tests.llm.texts import SMALL_LIMITS_CONF, documents

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def brute_force_knn(
    vectors: dict[int, list], query_ids: list[int], k: int = 10
) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    hits = []
    for query_id in query_ids:
        distances = np.linalg.norm(
            matrix - matrix[ids.index(query_id)], axis=1
        ).tolist()
        nearest = sorted(
            (distance, vec_id)
            for distance, vec_id in zip(distances, ids)
            if vec_id != query_id
        )[:k]
        hits += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return hits


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert len(actual) == len(expected)
    distances = {
        (query_id, vec_id): distance for query_id, _, vec_id, distance in expected
    }
    return sum(
        distances.get((query_id, vec_id)) == pytest.approx(score, rel=1e-12)
        for query_id, _, vec_id, score in actual
    ) / len(expected)


def test_recall_on_input_embeddings(spark, data_root):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(f"{data_root}/sf0.1", "embeddings")
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert (
        recall(embedding_neighbours(spark, f"{data_root}/sf0.1").collect(), expected)
        >= 0.95
    )


def test_narrow_windows_meet_recall_target_on_low_rank_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate((rng.normal(size=(6000, 3)) @ rng.normal(size=(3, 32))).tolist())
    )
    df = documents(spark, vectors.items(), VECTOR_SCHEMA)
    actual = nearest_neighbours(df.filter("vec_id < 40"), df, reach=20, cell_rows=64)
    assert recall(actual.collect(), brute_force_knn(vectors, list(range(40)))) >= 0.95


def test_window_size_tuned_on_sample_generalizes_to_other_queries(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(1500, 12)).tolist()))
    df = documents(spark, vectors.items(), VECTOR_SCHEMA)
    actual = nearest_neighbours(
        df.filter("vec_id < 200"), df, curves=4, cell_rows=32, sample_queries=40
    )
    assert recall(actual.collect(), brute_force_knn(vectors, list(range(200)))) >= 0.9


def test_full_window_search_is_exact_far_from_origin(spark):
    vectors = dict(
        enumerate(
            (np.random.default_rng(2).normal(size=(400, 8)) + [1e9, *[0] * 7]).tolist()
        )
    )
    df = documents(spark, vectors.items(), VECTOR_SCHEMA)
    actual = nearest_neighbours(
        df.filter("vec_id < 20"), df, curves=2, reach=400, cell_rows=1
    )
    assert_same_rows(actual, brute_force_knn(vectors, list(range(20))))


@pytest.mark.parametrize("limits", [{}, SMALL_LIMITS_CONF])
def test_handles_ties_duplicates_and_invalid_rows(spark, limits):
    vectors = {
        **dict.fromkeys(range(40), [1.0, 1.0]),
        40: [1.0, 3.0],
        41: [3.0, 1.0],
        42: [3.0, 3.0],
        43: [3e38, -3e38],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    edge_cases = [
        *enumerate(invalid_vectors, 100),
        (None, [3.0, 3.0]),
        (42, [3.0, 3.0]),
        (41, [9.0, 9.0]),
    ]
    df = documents(spark, [*vectors.items(), *edge_cases], VECTOR_SCHEMA)
    with configured(spark, limits):
        assert_same_rows(
            nearest_neighbours(df, df, curves=2),
            brute_force_knn(vectors, list(vectors)),
        )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, n_rows):
    vectors = {vec_id: [vec_id + 1.0] for vec_id in range(n_rows)}
    df = documents(spark, vectors.items(), VECTOR_SCHEMA)
    assert_same_rows(
        nearest_neighbours(df, df), brute_force_knn(vectors, list(vectors))
    )
