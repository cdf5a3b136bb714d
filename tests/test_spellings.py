"""Tests that jobs return the same results for equivalent SMILES representations of a molecule."""

import random
from pathlib import Path

import pytest
from assaylake.operators.chemistry.identity import identify_molecules
from assaylake.operators.search.exact import compare_structures
from assaylake.sources.inputs import read_table
from tests.comparison import assert_same_rows
from tests.rows import make_compound, make_df, make_structures_df

EQUIVALENT_SMILES = {
    "caffeine": ("CN1C=NC2=C1C(=O)N(C(=O)N2C)C", "Cn1c(=O)c2c(ncn2C)n(C)c1=O"),
    "phenol": ("OC1=CC=CC=C1", "c1ccccc1O[H]"),
    "paracetamol": ("CC(=O)NC1=CC=C(O)C=C1", "Oc1ccc(NC(C)=O)cc1"),
}

# Equivalent SMILES grouped by distinct molecule. Most molecules have a fingerprint collision with the previous one.
MOLECULES = [
    ["C1CCC2CCCCC2C1", "C12CCCCC1CCCC2"],
    ["C1CCCC1C1CCCC1"],
    ["C1CCCCC1"],
    ["C1CC1.C1CC1"],
    ["CCCCCCCCO", "[H]OCCCCCCC[CH3]"],
    ["CCCCCCCCCO"],
    ["[2H]OCCCCCCCC"],
    ["[Na+].[O-]c1ccccc1", "C1=CC=C([O-])C=C1.[Na+]"],
    ["N[C@@H](C)C(=O)O", "OC(=O)C(N)C"],
    ["C" * 10 + "O" + "C" * 20, "C" * 20 + "O" + "C" * 10],
    ["C" * 15 + "O" + "C" * 15],
    ["[H][H]"],
    ["[HH]"],
]


def test_identify_molecules_groups_equivalent_smiles_and_matches_catalog(spark):
    all_smiles = [smiles for variants in MOLECULES for smiles in variants]
    smiles_by_id = {"b": "C1CC2CCCCC2CC1", "a": "C1CCCC2C1CCCC2", "bad": "C1CC"}
    catalog = make_df(
        spark,
        "compounds",
        [
            make_compound(zinc_id, None, smiles=smiles)
            for zinc_id, smiles in smiles_by_id.items()
        ],
    )
    expected = [
        (
            smiles,
            all_smiles.index(smiles),
            all_smiles.index(variants[0]),
            len(variants),
            "a" if variants is MOLECULES[0] else None,
        )
        for variants in MOLECULES
        for smiles in variants
    ]
    assert_same_rows(
        identify_molecules(
            make_structures_df(spark, [*all_smiles, None, "C1CC"]), catalog
        ),
        expected,
    )


def test_compare_structures_scores_pairs_and_reports_invalid_smiles(spark):
    # Ethanol has six fingerprint features and methanol has three. They share two: the terminal carbon and oxygen.
    cases = [
        (*EQUIVALENT_SMILES["caffeine"], 0, 1.0, None),
        ("CCO", "CO", 5, 2 / 7, None),
        ("CO", "CCO", 5, 2 / 7, None),
        ("C", " C", None, None, "Error: Invalid SMILES string:  C"),
        (None, "C(", None, None, "Error: Invalid SMILES string: "),
    ]
    pairs = make_df(
        spark,
        "drawn_structures",
        [(pair_id, *case[:2]) for pair_id, case in enumerate(cases)],
    )
    assert_same_rows(
        compare_structures(spark, pairs),
        [(pair_id, *case[2:]) for pair_id, case in enumerate(cases)],
    )
    assert_same_rows(
        compare_structures(spark, EQUIVALENT_SMILES["phenol"]), [(0, 0, 1.0, None)]
    )
