import random
from collections import defaultdict

import numpy as np
import pytest

from assaylake import settings
from assaylake.operators.chemistry.fingerprint import CircularFingerprint
from assaylake.operators.chemistry.graph import with_graph
from assaylake.operators.search import analogs, exact
from assaylake.operators.search.neighbours import find_vector_neighbours
from assaylake.plans import search
from tests.comparison import assert_same_rows, read_stored_rows
from tests.conftest import NO_BROADCAST_CONF, SPLIT_GROUPS_CONF, configured
from tests.models.fingerprints import (
    make_edge_case_catalog,
    filter_comparable,
    tanimoto_matrix,
)
from tests.rows import bitstring, make_compound, make_df, make_structures_df

CATALOG = make_edge_case_catalog()
COMPARABLE_COMPOUNDS = filter_comparable(CATALOG)
IDS = [c["zinc_id"] for c in COMPARABLE_COMPOUNDS]
SCORES = tanimoto_matrix(COMPARABLE_COMPOUNDS)


@pytest.fixture(scope="module")
def catalog(spark):
    return make_df(spark, "compounds", CATALOG)


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"spark.sql.execution.arrow.maxRecordsPerBatch": 9},
        {**SPLIT_GROUPS_CONF, **NO_BROADCAST_CONF},
    ],
)
def test_exact_search_handles_ties_and_edge_case_queries(spark, catalog, limits):
    bits_by_id = {
        c["zinc_id"]: set(np.flatnonzero(c["ecfp"]))
        for c in CATALOG
        if c["zinc_id"][0] == "Z" and c["ecfp"]
    }
    cases = [
        (bits_by_id[zinc_id], k)
        for zinc_id, k in zip(IDS, [None, 1, 0, -1, 120, 5000] * 4, strict=False)
    ] + [(set(), 3)]
    queries = [
        {"query_id": i, "bitstring": bitstring(query_bits), "num_results": k}
        for i, (query_bits, k) in enumerate(cases)
    ]
    queries += [
        {"query_id": 100, "bitstring": "01é", "num_results": 0},
        {"query_id": 101},
    ]
    expected = [
        (
            100,
            0,
            None,
            None,
            "Invalid bitstring: expected 1024 chars of 0/1, got 3 chars",
        )
    ] + [
        (i, rank, zinc_id, distance, None)
        for i, (query_bits, k) in enumerate(cases)
        for rank, (distance, zinc_id) in enumerate(
            sorted(
                (len(query_bits ^ bits), zinc_id)
                for zinc_id, bits in bits_by_id.items()
            ),
            1,
        )
        if rank <= (5 if k is None else k)
    ]
    with configured(spark, limits):
        hits = exact.search_by_bitstring(
            make_df(spark, "search_queries", queries), catalog
        )
        assert_same_rows(
            hits.select("query_id", "rank", "zinc_id", "distance", "error"), expected
        )


@pytest.mark.parametrize(
    ("score", "best"),
    [("distance", ("a", 3)), ("tanimoto", ("b", 0.5)), ("cosine", ("b", 0.5**0.5))],
)
def test_single_bitstring_query_returns_best_match_for_each_metric(spark, score, best):
    compounds = make_df(
        spark, "compounds", [make_compound("a", [0]), make_compound("b", range(8))]
    )
    assert_same_rows(
        exact.search_by_bitstring(bitstring(range(4)), compounds, 1, score).select(
            "zinc_id", score
        ),
        [best],
    )


def test_single_structure_query_ranks_equivalent_smiles_first(spark):
    smiles_by_id = {
        "d": "OC(=O)c1ccccc1OC(C)=O",
        "c": "CC(=O)Oc2ccccc2C(=O)O",
        "b": "OC(=O)c1ccccc1O",
        "a": "CCCC",
        "bad": "C1CC",
    }
    compounds = make_df(
        spark,
        "compounds",
        [
            make_compound(zinc_id, [1], smiles=smiles)
            for zinc_id, smiles in smiles_by_id.items()
        ],
    )
    hits = exact.search_by_structure("CC(=O)Oc1ccccc1C(=O)O", compounds).selectExpr(
        "rank", "zinc_id", "distance = 0"
    )
    assert_same_rows(
        hits, [(1, "c", True), (2, "d", True), (3, "b", False), (4, "a", False)]
    )
    assert_same_rows(
        exact.search_by_structure("it's {x}", compounds).select("error"),
        [("Error: Invalid SMILES string: it's {x}",)],
    )


def test_structure_search_matches_brute_force(spark, small_data):
    queries = [
        q
        for q in read_stored_rows(small_data, "search_queries")
        if q["smiles"] is not None
    ]
    compounds = read_stored_rows(small_data, "compounds")
    fingerprints = CircularFingerprint().apply(
        with_graph(
            make_structures_df(spark, [r["smiles"] for r in queries + compounds]),
            "record_id",
        )
    )
    bitmasks = {
        row.smiles: int(row.bitstring, 2)
        for row in fingerprints.filter("valid").collect()
    }
    expected = [
        (q["query_id"], 0, None, None) for q in queries if q["smiles"] not in bitmasks
    ]
    for q in (q for q in queries if q["smiles"] in bitmasks):
        ranked = sorted(
            ((bitmasks[q["smiles"]] ^ bitmasks[c["smiles"]]).bit_count(), c["zinc_id"])
            for c in compounds
            if c["smiles"] in bitmasks
        )
        k = 5 if q["num_results"] is None else max(q["num_results"], 0)
        expected += [
            (q["query_id"], rank, zinc_id, distance)
            for rank, (distance, zinc_id) in enumerate(ranked[:k], 1)
        ]
    assert_same_rows(
        search.search_by_structure(spark, small_data).select(
            "query_id", "rank", "zinc_id", "distance"
        ),
        expected,
    )


@pytest.mark.usefixtures("either_limits")
class TestAgainstComparingAllPairs:
    @pytest.mark.parametrize("threshold", [0.8, 0.5, 1.0])
    def test_similar_pairs(self, catalog, threshold):
        group_sizes = (SCORES == 1).sum(axis=1)
        representatives = [i for i in range(len(IDS)) if SCORES[i].argmax() == i]
        expected = [
            (IDS[i], IDS[j], int(group_sizes[i]), int(group_sizes[j]), SCORES[i, j])
            for i in representatives
            for j in representatives
            if i < j and SCORES[i, j] >= threshold
        ]
        assert_same_rows(analogs.similar_pairs(catalog, threshold), expected)

    def test_families(self, catalog):
        reachable = SCORES >= 0.8
        for _ in range(10):
            reachable = reachable.astype(float) @ reachable > 0
        expected = [
            (zinc_id, IDS[row.argmax()], int(row.sum()))
            for zinc_id, row in zip(IDS, reachable, strict=True)
        ]
        assert_same_rows(analogs.compound_families(catalog), expected)

    def test_purchasable_analogs(self, catalog):
        for_sale_scores = np.where(
            [c["purchasable"] == "for-sale" for c in COMPARABLE_COMPOUNDS], SCORES, 0
        )
        expected = [
            (
                c["zinc_id"],
                *(
                    (
                        IDS[row.argmax()],
                        COMPARABLE_COMPOUNDS[row.argmax()]["smiles"],
                        row.max(),
                    )
                    if row.max() >= 0.8
                    else [None] * 3
                ),
            )
            for c, row in zip(COMPARABLE_COMPOUNDS, for_sale_scores, strict=True)
            if c["purchasable"] == "withdrawn"
        ]
        assert_same_rows(analogs.purchasable_analogs(catalog), expected)

    def test_neighbours(self, catalog):
        assert_compound_recall(
            analogs.compound_neighbours(catalog).collect(), COMPARABLE_COMPOUNDS
        )

    def test_diverse_picks(self, catalog):
        assert_same_rows(
            analogs.diverse_compounds(catalog, 40),
            reference_maxmin_picks(COMPARABLE_COMPOUNDS, 40),
        )


def reference_maxmin_picks(compounds: list[dict], n: int) -> list[tuple]:
    scores = tanimoto_matrix(compounds)
    picks = []
    rows = []
    while len(picks) < min(n, len(compounds)):
        max_similarity, i = min(
            (max(scores[i, picks], default=0), i)
            for i in range(len(compounds))
            if i not in picks
        )
        rows.append(
            (
                len(picks) + 1,
                compounds[i]["zinc_id"],
                compounds[i].get("smiles"),
                max_similarity if picks else None,
            )
        )
        picks.append(i)
    return rows


def assert_compound_recall(rows: list, compounds: list[dict]) -> None:
    scores = tanimoto_matrix(compounds)
    index_by_id = {c["zinc_id"]: i for i, c in enumerate(compounds)}
    np.fill_diagonal(scores, 0)
    top_scores = [
        [score for score in sorted(row)[-5:] if score >= 0.6] for row in scores
    ]
    hits_by_id = defaultdict(list)
    for row in rows:
        assert (
            row.tanimoto
            == scores[index_by_id[row.zinc_id], index_by_id[row.neighbour_id]]
            >= 0.6
        )
        hits_by_id[row.zinc_id].append((-row.tanimoto, row.neighbour_id, row.rank))
    for hits in hits_by_id.values():
        assert [rank for *_, rank in sorted(hits)] == list(range(1, 6))[
            : len({neighbour_id for _, neighbour_id, _ in hits})
        ]
    assert sum(
        row.tanimoto >= top_scores[index_by_id[row.zinc_id]][0] for row in rows
    ) >= 0.95 * sum(map(len, top_scores))


def test_compound_neighbour_recall_on_medium_dataset(spark, medium_data):
    assert_compound_recall(
        search.compound_neighbours(spark, medium_data).collect(),
        filter_comparable(read_stored_rows(medium_data, "compounds")),
    )


def test_diverse_picks_match_reference_on_medium_dataset(spark, medium_data):
    for_sale = filter_comparable(
        [
            c
            for c in read_stored_rows(medium_data, "compounds")
            if c["purchasable"] == "for-sale"
        ]
    )
    with configured(spark, {settings.TILE_ROWS.key: 100}):
        assert_same_rows(
            search.diverse_compounds(spark, medium_data),
            reference_maxmin_picks(for_sale, 20),
        )


def test_diverse_picks_rank_duplicates_last_and_stop_when_exhausted(spark):
    compounds = [
        make_compound("a", [1]),
        make_compound("b", [1]),
        make_compound("c", [2]),
    ]
    assert_same_rows(
        analogs.diverse_compounds(make_df(spark, "compounds", compounds)),
        reference_maxmin_picks(compounds, 20),
    )


def assert_vector_recall(
    rows: list, vectors: dict[int, list], min_recall: float
) -> None:
    points = {
        vec_id: np.array(values, np.float32).astype(float)
        for vec_id, values in vectors.items()
    }
    matrix = np.array(list(points.values()))
    k = min(5, len(points) - 1)
    hits_by_id = defaultdict(list)
    n_true_positives = 0
    for vec_id, neighbour_id, rank, distance in rows:
        assert vec_id != neighbour_id and distance == pytest.approx(
            np.square(points[vec_id] - points[neighbour_id]).sum(), rel=1e-12
        )
        n_true_positives += (
            distance
            <= np.sort(np.square(matrix - points[vec_id]).sum(axis=1))[k] + 1e-12
        )
        hits_by_id[vec_id].append((distance, neighbour_id, rank))
    assert hits_by_id.keys() == points.keys()
    assert all(
        [rank for *_, rank in sorted(set(hits))] == list(range(1, k + 1))
        for hits in hits_by_id.values()
    )
    assert n_true_positives >= min_recall * len(rows)


def test_embedding_neighbour_recall_on_medium_dataset(spark, medium_data):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(medium_data, "embeddings")
    }
    assert_vector_recall(
        search.similarity_join(spark, medium_data).collect(), vectors, 0.85
    )


@pytest.mark.usefixtures("either_limits")
@pytest.mark.parametrize("n_points", [1, 600])
def test_vector_neighbour_recall_with_clusters_duplicates_and_outliers(spark, n_points):
    rng = random.Random(0)
    points = [[rng.gauss(i % 7 * 5, 1) for _ in range(4)] for i in range(n_points)]
    points += [points[0]] * (n_points // 2) + [[1e4 * i, 0, 0, 0] for i in range(1, 3)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 3,
        [0.0, 0.0, 0.0, float("nan")],
        [0.0, 0.0, 0.0, None],
        [float("-inf")] * 4,
    ]
    df = make_df(
        spark, "id bigint, vector array<float>", enumerate(points + invalid_vectors)
    )
    assert_vector_recall(
        find_vector_neighbours(df, 4).collect(), dict(enumerate(points)), 0.9
    )
