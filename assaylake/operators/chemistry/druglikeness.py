"""Oral drug-likeness descriptors (Lipinski et al., 1997; Lovering, Bikker and Humblet, 2009)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.chemistry.aromaticity import fold_hydrogens
from assaylake.operators.chemistry.descriptors import AtomTypes, with_descriptors
from assaylake.operators.chemistry.logp import with_atom_typed_logp

# Lipinski's rule of five: a well-absorbed drug exceeds at most one of these limits.
RULE_OF_FIVE = {"mwt": 500, "logp": 5, "n_donors": 5, "n_acceptors": 10}


def with_drug_likeness(molecules: DataFrame, atom_types: AtomTypes) -> DataFrame:
    """Add the four rule-of-five descriptors, `n_violations`, `drug_like` and `fraction_csp3`.

    Hydrogen bond donors are the hydrogens on nitrogen and oxygen; acceptors are the nitrogen and oxygen atoms.
    `fraction_csp3` is the fraction of carbons with four single bonds. `drug_like` is null if `mwt` is unknown.
    """

    def count_atoms(condition: str) -> Column:
        return F.expr(f"array_size(filter(atoms, a -> {condition}))")

    is_polar = "a.symbol IN ('N', 'O')"
    n_sp3_carbons = count_atoms("a.symbol = 'C' AND size(a.links) + a.n_h = 4")
    base_descriptors = with_atom_typed_logp(with_descriptors(molecules, atom_types))
    descriptors = fold_hydrogens(base_descriptors, keep_isotopes=False).withColumns(
        {
            "n_donors": F.expr(
                f"aggregate(filter(atoms, a -> {is_polar}), 0, (sum, a) -> sum + a.n_h)"
            ),
            "n_acceptors": count_atoms(is_polar),
            "fraction_csp3": n_sp3_carbons
            / F.greatest(count_atoms("a.symbol = 'C'"), F.lit(1)),
        }
    )
    n_violations = F.expr(
        " + ".join(f"int({name} > {limit})" for name, limit in RULE_OF_FIVE.items())
    )
    return descriptors.withColumns(
        {"n_violations": n_violations, "drug_like": n_violations <= 1}
    )
