"""Test aromaticity, Morgan identifiers and Wildman-Crippen logP against textbook cases and widely quoted values."""

import pytest

from assaylake.operators.chemistry import graph
from assaylake.operators.chemistry.descriptors import AtomTypes
from assaylake.operators.chemistry.druglikeness import with_drug_likeness
from assaylake.operators.chemistry.elements import (
    SYMBOLS,
    ATOMIC_WEIGHTS,
    isotope_mass_sql,
)
from assaylake.operators.chemistry.logp import with_atom_typed_logp
from assaylake.sources.inputs import read_table
from tests.comparison import assert_same_rows
from tests.rows import bitstring, make_structures_df

# Molecule name -> (aromatic atom count, *equivalent SMILES strings)
SMILES_VARIANTS = {
    "benzene": (6, "C1=CC=CC=C1", "c1ccccc1", "C=1C=CC=CC1", "c1:c:c:c:c:c:1"),
    "o-xylene": (6, "CC1=CC=CC=C1C", "CC1=C(C)C=CC=C1", "Cc1ccccc1C"),
    "pyridine": (6, "C1=CC=NC=C1", "n1ccccc1"),
    "pyrrole": (5, "N1C=CC=C1", "c1cc[nH]c1"),
    "furan": (5, "O1C=CC=C1", "c1ccoc1"),
    "thiazole": (5, "S1C=NC=C1", "c1cscn1"),
    "indole": (9, "C1=CC=C2NC=CC2=C1", "c1ccc2[nH]ccc2c1"),
    "naphthalene": (
        10,
        "C1=CC=C2C=CC=CC2=C1",
        "C1=CC2=C(C=C1)C=CC=C2",
        "c1ccc2ccccc2c1",
    ),
    "azulene": (10, "C1=CC2=CC=CC=CC2=C1", "c1cc2cccccc2c1"),
    "indolizine": (9, "C1=CC2=CC=CN2C=C1", "c1ccn2cccc2c1"),
    "biphenylene": (12, "C1=CC=C2C(=C1)C1=CC=CC=C21", "c1ccc2c(c1)c1ccccc21"),
    "caffeine": (9, "CN1C=NC2=C1C(=O)N(C(=O)N2C)C", "Cn1c(=O)c2c(ncn2C)n(C)c1=O"),
    "2-pyridone": (6, "O=C1NC=CC=C1", "O=c1cccc[nH]1"),
    "pyridinium": (6, "C[N+]1=CC=CC=C1", "C[n+]1ccccc1"),
    "tropylium": (7, "[CH+]1C=CC=CC=C1", "[cH+]1cccccc1"),
    "cyclopentadienide": (5, "[CH-]1C=CC=C1", "[cH-]1cccc1"),
    "benzoquinone": (0, "O=C1C=CC(=O)C=C1", "O=c1ccc(=O)cc1"),
    "cyclohexadiene": (0, "C1C=CC=CC1", "C1ccccC1"),
    "cyclopentadiene": (0, "C1C=CC=C1", "C1cccc1"),
    "cyclooctatetraene": (0, "C1=CC=CC=CC=C1", "c1ccccccc1"),
    "dimethylcyclooctatetraene": (
        0,
        "CC1=C(C)C=CC=CC=C1",
        "CC=1C(C)=CC=CC=CC=1",
        "c1cccc(C)c(C)cc1",
        "c1(C)ccccccc1C",
    ),
    "pentalene": (0, "C1=CC2=CC=CC2=C1", "c1cc2cccc2c1", "c12cccc1ccc2"),
    "methylpentalene": (
        0,
        "CC1=CC=C2C=CC=C12",
        "CC=1C=CC2=CC=CC=12",
        "c1cc2c(C)ccc2c1",
    ),
    "[14]annulene": (14, "C1=C" + "C=C" * 6 + "1", "c1" + "c" * 13 + "1"),
    "[16]annulene": (0, "C1=C" + "C=C" * 7 + "1", "c1" + "c" * 15 + "1"),
    "[18]annulene": (18, "C1=C" + "C=C" * 8 + "1", "c1" + "c" * 17 + "1"),
    "[102]annulene": (102, "C1=C" + "C=C" * 50 + "1", "c1" + "c" * 101 + "1"),
    "porphine": (
        20,
        "C1=CC2=CC3=CC=C(N3)C=C4C=CC(=N4)C=C5C=CC(N5)=CC1=N2",
        "c1cc2cc3ccc(cc4ccc(cc5ccc(cc1n2)[nH]5)n4)[nH]3",
        "C1=Cc2cc3ccc(cc4nc(cc5ccc(cc1n2)[nH]5)C=C4)[nH]3",
    ),
    "acenaphthylene": (
        10,
        "C1=CC2=CC=CC3=CC=CC1=C23",
        "c1cc2cccc3cccc1c23",
        "C1=Cc2cccc3cccc1c23",
    ),
    "isoindene": (6, "C1C=C2C=CC=CC2=C1", "C1cc2ccccc2c1"),
    "coronene": (
        24,
        "C1=CC2=C3C4=C1C=CC5=C4C6=C(C=C5)C=CC7=C6C3=C(C=C2)C=C7",
        "c1cc2ccc3ccc4ccc5ccc6ccc1c1c2c3c4c5c61",
    ),
    "fulvene": (0, "C=C1C=CC=C1", "C=c1cccc1"),
    "thiophene oxide": (0, "O=S1C=CC=C1", "O=s1cccc1"),
}

EXPECTED_LOGP = {
    "C": 0.6361,
    "O": -0.8247,
    "CCO": -0.0014,
    "CCCC": 1.8064,
    "CC(=O)O": 0.0909,
    "CC(=O)C": 0.5953,
    "CC#N": 0.52988,
    "ClC(Cl)Cl": 1.9864,
    "c1ccccc1": 1.6866,
    "Cc1ccccc1": 1.99502,
    "c1ccncc1": 1.0816,
    "Nc1ccccc1": 1.2688,
    "OC1=CC=CC=C1": 1.3922,
    "[O-][N+](=O)c1ccccc1": 1.5948,
    "CS(C)=O": -0.0053,
    "CC(=O)Oc1ccccc1C(=O)O": 1.3101,
    "CC(=O)Nc1ccc(O)cc1": 1.3506,
    "CC(C)Cc1ccc(cc1)C(C)C(=O)O": 3.0732,
    "CN1C=NC2=C1C(=O)N(C(=O)N2C)C": -1.0293,
    "[Na+].[Cl-]": -5.992,
    "[2H]OC([H])C": -0.0014,
}


def make_molecules_df(spark, smiles):
    return graph.with_graph(make_structures_df(spark, list(smiles)), "record_id")


def test_estimated_isotope_masses_are_within_tolerance(spark):
    measured = {
        (16, 33): 32.9715,
        (31, 68): 67.928,
        (35, 82): 81.9168,
        (43, 99): 98.9063,
        (71, 177): 176.9438,
    }
    estimated = spark.sql(
        f"SELECT {', '.join(isotope_mass_sql(*isotope) for isotope in measured)}"
    ).first()
    assert list(estimated) == pytest.approx(list(measured.values()), abs=0.01) and len(
        ATOMIC_WEIGHTS
    ) == len(SYMBOLS)


def test_logp_of_common_molecules(spark):
    assert_same_rows(
        with_atom_typed_logp(make_molecules_df(spark, EXPECTED_LOGP)).select(
            "smiles", "logp"
        ),
        EXPECTED_LOGP.items(),
    )


def test_drug_likeness(spark, small_data):
    atom_types = AtomTypes.load(read_table(spark, small_data, "atom_types"))
    result_df = with_drug_likeness(
        make_molecules_df(spark, ["CC(=O)Oc1ccccc1C(=O)O[H]", "C" * 40, "O", "[Pt]"]),
        atom_types,
    )
    assert_same_rows(
        result_df.select(
            "record_id",
            "n_donors",
            "n_acceptors",
            "n_violations",
            "drug_like",
            "fraction_csp3",
        ),
        [
            (0, 1, 4, 0, True, 1 / 9),
            (1, 0, 0, 2, False, 1.0),
            (2, 2, 1, 0, True, 0.0),
            (3, 0, 0, None, None, 0.0),
        ],
    )
