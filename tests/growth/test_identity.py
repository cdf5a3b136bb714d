import random

import pytest

from assaylake.operators.chemistry.identity import identify_molecules
from tests.comparison import assert_same_rows
from tests.growth.measuring import run_and_measure_shuffle
from tests.rows import make_df, make_structures_df


def test_identify_molecules_does_not_shuffle_graphs(spark):
    rng = random.Random(0)
    # Synthetic chains. The terminal fluorine ensures that no chain is the reverse of another.
    chains = ["F" + "".join(rng.choices("CNOS", k=40)) for _ in range(1000)]
    records = make_structures_df(spark, [*chains, chains[0][::-1]])
    empty_catalog = make_df(spark, "compounds", [])
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda: identify_molecules(records, empty_catalog).drop("smiles")
    )
    assert_same_rows(
        rows,
        [
            (0, 0, 2, None),
            (1000, 0, 2, None),
            *((n, n, 1, None) for n in range(1, 1000)),
        ],
    )
    assert shuffle_bytes < 500 * len(chains)


@pytest.mark.usefixtures("either_limits")
def test_handles_null_ids_duplicate_rows_and_skewed_structures(spark):
    skewed_rows = [(record_id, "CCO") for record_id in range(10, 40)]
    edge_cases = [
        (1, "OCC"),
        (1, "OCC"),
        (None, "C(C)O"),
        (None, "N"),
        (2, "C"),
        (2, "C"),
        (3, None),
        (4, ""),
        (5, "C("),
    ]
    catalog = [
        ("b", "CCO"),
        ("a", "[H]OCC"),
        (None, "OCC"),
        (None, "N"),
        ("d", "C"),
        ("c", "C"),
        ("e", None),
        ("f", "S"),
    ]
    actual = identify_molecules(
        make_df(spark, "record_id bigint, smiles string", skewed_rows + edge_cases),
        make_df(spark, "zinc_id string, smiles string", catalog),
    )
    ethanol_rows = [
        (smiles, record_id, 1, 32, "a")
        for record_id, smiles in skewed_rows + edge_cases[:3]
    ]
    assert_same_rows(
        actual, [*ethanol_rows, ("N", None, None, 0, None), *[("C", 2, 2, 2, "c")] * 2]
    )
