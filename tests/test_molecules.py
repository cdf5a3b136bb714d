import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from assaylake.operators.chemistry import graph
from assaylake.operators.chemistry.descriptors import AtomTypes, with_descriptors
from assaylake.operators.chemistry.fingerprint import CircularFingerprint
from assaylake.plans import chemistry
from assaylake.sources.inputs import read_table
from tests.comparison import assert_same_rows, read_stored_rows
from tests.models import molecules as model
from tests.rows import make_df, make_structures_df

# (SMILES, heavy atom count, bond count, ring count, hydrogen count, molecular weight)
KNOWN_MOLECULES = [
    ("CC(=O)Oc1ccccc1C(=O)O", 13, 13, 1, 8, 180.16),
    ("CC(C)Cc1ccc(cc1)C(C)C(=O)O", 15, 15, 1, 18, 206.29),
    ("CN1C=NC2=C1C(=O)N(C(=O)N2C)C", 14, 15, 2, 10, 194.19),
    ("C12C3C4C1C5C2C3C45", 8, 12, 5, 8, 104.15),
    ("N[C@@H](CS)C(=O)O", 7, 6, 0, 7, 121.16),
    ("c1ccc2[nH]ccc2c1", 9, 10, 2, 7, 117.15),
    ("[Na+].[Cl-]", 2, 0, 0, 0, 58.44),
    ("O", 1, 0, 0, 2, 18.02),
]
VALID_SMILES = [
    "C",
    "c",
    "[H][H]",
    "[2H]O[2H]",
    "C%10CC%10",
    "C%01CC1",
    "C0CC0",
    "C1CC1C1CC1",
    "C=1CCC1",
    "C=1CCC=1",
    "C/1CCC-1",
    "C(C)(C)(C)C",
    "C(C)1CC1",
    "C(=O)",
    "C(C(C(C)))C",
    "F/C=C\\F",
    "c1:c:c:c:s:1",
    "[C](C)(C)(C)(C)C",
    "[Zn+2]",
    "[Fe++]",
    "[13CH3:7][O-]",
    "c1cc[se]c1",
    "S(=O)(=O)(O)O",
    "c1ccccc1c1ccccc1",
    "C(CC1)C1",
    "C1(CC2)CC2C1",
    "C" * 2000,
]
# Deliberately invalid SMILES, each covering a different failure mode.
INVALID_SMILES = [
    None,
    "",
    " C",
    "C ",
    "C\n",
    "Ç",
    "xyz",
    "*",
    "[*]",
    "[Xq]",
    "[]",
    "[C",
    "C]",
    "H",
    "Na",
    "cl",
    "C1CC",
    "C(C",
    "C)C(C",
    "C()",
    "C((C))",
    "(C)",
    "C(=)",
    "C(1)CC1",
    "=C",
    "C=",
    "C==C",
    "C=(C)",
    "C$C",
    "C11",
    "C1C1",
    "C12CC12",
    "C=1CCC#1",
    "C1.C1",
    "C(C.C)",
    "C(.C)",
    ".C",
    "C.",
    "C..C",
    "C.=C",
    "1C1",
    "C%1CC%1",
    "C(C)(C)(C)(C)C",
    "CN(=O)=O",
    "O=O=O",
    "FF=C",
]


def make_mutated_structures(n: int) -> list[str]:
    """Generate `n` fuzz inputs by applying random edits to valid SMILES. Many remain valid."""
    rng = random.Random(1)
    tokens = [
        *"CCCcNnOSP()()112=#:/.",
        "%11",
        "Cl",
        "[nH]",
        "[O-]",
        "(C)",
        "C3",
        "3",
        "",
    ]
    seeds = [row[0] for row in KNOWN_MOLECULES] + VALID_SMILES[:-1]
    results = []
    for _ in range(n):
        smiles = rng.choice(seeds) + rng.choice(["", "", rng.choice(seeds)])
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(smiles))
            smiles = (
                smiles[:position]
                + rng.choice(tokens)
                + smiles[position + rng.randint(0, 1) :]
            )
        results.append(smiles)
    return results


@pytest.fixture(scope="module")
def corpus(medium_data) -> list[str | None]:
    source_smiles = [
        row["smiles"] for row in read_stored_rows(medium_data, "raw_structures")
    ]
    return VALID_SMILES + INVALID_SMILES + make_mutated_structures(4000) + source_smiles


@pytest.fixture(scope="module")
def expected(corpus) -> dict[int, model.Molecule]:
    return {
        i: molecule
        for i, smiles in enumerate(corpus)
        if (molecule := model.read(smiles))
    }


@pytest.fixture(scope="module")
def parsed(spark, corpus):
    molecules_df = graph.with_graph(
        make_structures_df(spark, corpus), "record_id"
    ).cache()
    yield molecules_df
    molecules_df.unpersist()


def test_validity_of_smiles_edge_cases(parsed):
    validity_by_smiles = dict(
        parsed.filter(f"record_id < {len(VALID_SMILES + INVALID_SMILES)}")
        .select("smiles", "valid")
        .collect()
    )
    assert validity_by_smiles == {
        **dict.fromkeys(VALID_SMILES, True),
        **dict.fromkeys(INVALID_SMILES, False),
    }


def test_validity_matches_reference_parser(parsed, corpus, expected):
    assert_same_rows(
        parsed.select("smiles", "valid"),
        [(smiles, i in expected) for i, smiles in enumerate(corpus)],
    )


def test_atoms_match_reference_parser(parsed, expected):
    expected_rows = [
        (i, n, *atom.values())
        for i, molecule in expected.items()
        for n, atom in enumerate(molecule.atoms)
    ]
    assert_same_rows(graph.atom_table(parsed, "record_id"), expected_rows)


def test_bonds_match_reference_parser(parsed, expected):
    expected_rows = [
        (i, *pair, *bond.values())
        for i, molecule in expected.items()
        for pair, bond in molecule.bonds.items()
    ]
    assert_same_rows(graph.bond_table(parsed, "record_id"), expected_rows)


def test_with_graph_preserves_duplicate_keys_and_extra_columns(spark):
    input_df = make_df(
        spark,
        "id string, smiles string, note map<string, int>",
        [("a", "CC", {"x": 1}), ("a", "CCO", None)],
    )
    result_df = graph.with_graph(input_df, "id").selectExpr(
        "id", "size(atoms)", "note['x']"
    )
    assert_same_rows(result_df, [("a", 2, 1), ("a", 3, None)])


def test_known_molecules(spark, small_data):
    atom_types = AtomTypes.load(read_table(spark, small_data, "atom_types"))
    descriptors_df = with_descriptors(
        graph.with_graph(
            make_structures_df(spark, [row[0] for row in KNOWN_MOLECULES]), "record_id"
        ),
        atom_types,
    )
    hydrogen_count_expr = "aggregate(atoms.n_h, 0, (a, b) -> a + b)"
    assert_same_rows(
        descriptors_df.selectExpr(
            "smiles",
            "size(atoms)",
            "size(flatten(atoms.links)) div 2",
            "ring_count",
            hydrogen_count_expr,
            "mwt",
        ),
        KNOWN_MOLECULES,
    )


def test_descriptors_are_exact_decimal_sums(spark, parsed, expected, small_data):
    atom_type_rows = read_stored_rows(small_data, "atom_types")
    masses = {row["symbol"]: row["mass"] for row in atom_type_rows}
    logp_increments = {
        (row["symbol"], row["aromatic"], row["n_h"]): row["logp_increment"]
        for row in atom_type_rows
    }

    def sum_and_round(values: list) -> float | None:
        return (
            None
            if None in values
            else float(
                sum(map(Decimal, map(str, values))).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
            )
        )

    expected_rows = [
        (
            i,
            sum_and_round(
                [masses.get(a["symbol"]) for a in m.atoms]
                + [1.008] * sum(a["n_h"] for a in m.atoms)
            ),
            sum_and_round(
                [
                    logp_increments.get((a["symbol"], a["aromatic"], a["n_h"]))
                    for a in m.atoms
                ]
            ),
            sum(bond["is_closure"] for bond in m.bonds.values()),
        )
        for i, m in expected.items()
    ]
    descriptors_df = with_descriptors(
        parsed.filter("valid"),
        AtomTypes.load(read_table(spark, small_data, "atom_types")),
    )
    assert_same_rows(
        descriptors_df.select("record_id", "mwt", "logp", "ring_count"), expected_rows
    )


def test_mwt_and_logp_are_null_without_atom_types(spark):
    atom_types = AtomTypes.load(make_df(spark, "atom_types", []))
    descriptors_df = with_descriptors(
        graph.with_graph(make_structures_df(spark, ["C1CC1"]), "record_id"), atom_types
    )
    assert_same_rows(
        descriptors_df.select("mwt", "logp", "ring_count"), [(None, None, 1)]
    )


@pytest.mark.parametrize(("radius", "n_bits"), [(2, 1024), (0, 100), (3, 2048)])
def test_fingerprints_are_consistent_with_reference_features(
    parsed, expected, radius, n_bits
):
    features = {
        i: frozenset(model.atom_environments(molecule, radius))
        for i, molecule in expected.items()
    }
    bitstring_by_features, n_set_bits = {}, 0
    for row in CircularFingerprint(radius, n_bits).apply(parsed).collect():
        if row.record_id not in features:
            assert row.n_features is None and row.bitstring is None
            continue
        assert row.n_features == len(features[row.record_id]), row.smiles
        assert (
            len(row.bitstring) == n_bits
            and 1 <= row.bitstring.count("1") <= row.n_features
        )
        assert (
            bitstring_by_features.setdefault(features[row.record_id], row.bitstring)
            == row.bitstring
        )
        n_set_bits += row.bitstring.count("1")
    assert n_set_bits >= 0.9 * sum(map(len, features.values()))


def test_fingerprint_ignores_atom_order_and_ring_labels(spark):
    smiles_variants = [
        "CC(=O)Oc1ccccc1C(=O)O",
        "OC(=O)c%12ccccc%12OC(C)=O",
        "c1c(C(O)=O)c(OC(=O)C)ccc1",
    ]
    fingerprints_df = CircularFingerprint().apply(
        graph.with_graph(make_structures_df(spark, smiles_variants), "record_id")
    )
    assert fingerprints_df.select("bitstring").distinct().count() == 1


def test_structure_jobs_process_all_valid_records(spark, small_data):
    molecules = {
        row["record_id"]: model.read(row["smiles"])
        for row in read_stored_rows(small_data, "raw_structures")
    }
    valid_molecules = {
        record_id: molecule for record_id, molecule in molecules.items() if molecule
    }
    screened_df = chemistry.screen_structures(spark, small_data).selectExpr(
        "record_id", "valid", "isnull(kept_smiles)"
    )
    assert_same_rows(
        screened_df,
        [
            (record_id, record_id in valid_molecules, record_id not in valid_molecules)
            for record_id in molecules
        ],
    )
    assert chemistry.structure_atoms(spark, small_data).count() == sum(
        len(m.atoms) for m in valid_molecules.values()
    )
    assert chemistry.structure_bonds(spark, small_data).count() == sum(
        len(m.bonds) for m in valid_molecules.values()
    )
    for job in (
        chemistry.molecular_descriptors,
        chemistry.normalize_aromaticity,
        chemistry.atom_typed_logp,
    ):
        assert_same_rows(
            job(spark, small_data).select("record_id"),
            [(record_id,) for record_id in valid_molecules],
        )
    for job in (chemistry.circular_fingerprint, chemistry.toolkit_fingerprint):
        lengths_df = job(spark, small_data).selectExpr("record_id", "length(bitstring)")
        assert_same_rows(
            lengths_df,
            [
                (record_id, 1024 if record_id in valid_molecules else None)
                for record_id in molecules
            ],
        )
