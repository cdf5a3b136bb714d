import numpy as np

from assaylake.operators.search.neighbours import find_vector_neighbours
from tests.growth.measuring import run_and_measure_shuffle
from tests.rows import make_df


def test_random_vectors_meet_recall_target_with_bounded_shuffle(spark):
    points = np.random.default_rng(0).normal(size=(5000, 64)).astype(np.float32)
    vectors = make_df(
        spark, "id bigint, vector array<float>", enumerate(points.tolist())
    )
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda: find_vector_neighbours(vectors, 64)
    )
    exact_neighbours = np.argpartition(
        np.square(points).sum(axis=1) - 2 * points @ points.T, 5, axis=1
    )[:, :6]
    assert len(rows) == 5 * len(points)
    assert (
        np.mean([row.neighbour_id in exact_neighbours[row.id] for row in rows]) >= 0.9
    )
    assert shuffle_bytes < 40 * points.nbytes
