"""Identify SMILES strings that represent the same molecule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.binding import bind_columns
from assaylake.operators.chemistry.aromaticity import fold_hydrogens
from assaylake.operators.chemistry.graph import with_graph
from assaylake.operators.chemistry.symmetry import (
    ATOM_KINDS_SQL,
    canonical_form,
    widened_sql,
)
from assaylake.operators.scaling.joins import salted_join
from assaylake.sources.workspace import materialize

# Structures are first grouped by a hash of their atom environments at this radius. It only affects performance.
_INVARIANT_RADIUS = 3


def molecule_keys(structures: DataFrame, *aggs: Column) -> DataFrame:
    """Return `(smiles, molecule)` for each distinct valid SMILES, where equivalent structures share a `molecule` key.

    Structures are equivalent if their graphs are isomorphic, preserving element, charge, isotope, hydrogen count and
    connectivity. Only structures that share a graph hash (`outline`) are canonicalized, so keys are comparable only
    within one call; for the rest, `molecule.form` is null. `aggs` are extra aggregates over the rows of each SMILES.
    """
    distinct_smiles = (
        structures.groupBy("smiles").agg(*aggs)
        if aggs
        else structures.select("smiles").distinct()
    )
    labelled = _with_atom_kinds(distinct_smiles).withColumn("labels", F.col("kinds"))
    for _ in range(_INVARIANT_RADIUS):
        labelled = bind_columns(labelled, labels=widened_sql("labels"))
    graph_hash = F.xxhash64(F.sort_array("labels")).alias("outline")
    hashed = materialize(
        labelled.filter("valid").select(*distinct_smiles.columns, graph_hash)
    )
    duplicate_hashes = (
        hashed.groupBy("outline")
        .agg(F.count("*").alias("_sharers"))
        .filter("_sharers > 1")
    )
    with_counts = materialize(
        salted_join(hashed, duplicate_hashes, ["outline"], ["smiles"], "left")
    )

    # A graph is many times larger than its SMILES, so reparse the candidate duplicates instead of shuffling all graphs.
    candidates = _with_atom_kinds(with_counts.filter("_sharers IS NOT NULL"))
    canonicalized = candidates.withColumn(
        "neighbours", F.expr("transform(atoms, a -> a.links.other)")
    ).select(*with_counts.columns, canonical_form("kinds", "neighbours").alias("form"))
    keyed = canonicalized.unionByName(
        with_counts.filter("_sharers IS NULL"), allowMissingColumns=True
    )
    return keyed.select(
        *distinct_smiles.columns, F.struct("outline", "form").alias("molecule")
    )


def identify_molecules(records: DataFrame, compounds: DataFrame) -> DataFrame:
    """Return records with valid `smiles`, adding their molecule's `first_record_id`, `n_records` and min `zinc_id`."""
    combined = records.select(
        "smiles", "record_id", F.lit(True).alias("submitted")
    ).unionByName(compounds.select("smiles", "zinc_id"), allowMissingColumns=True)
    min_zinc_id = F.min("zinc_id").alias("zinc_id")
    per_smiles = materialize(
        molecule_keys(
            combined,
            F.bool_or("submitted").alias("submitted"),
            F.min("record_id").alias("first_record_id"),
            F.count("record_id").alias("n_records"),
            min_zinc_id,
        )
    )
    # A SMILES with a unique graph hash is the only one for its molecule, so its aggregates are already final.
    singletons = per_smiles.filter("molecule.form IS NULL")
    candidates = per_smiles.filter("molecule.form IS NOT NULL")
    per_molecule = candidates.groupBy("molecule").agg(
        F.min("first_record_id").alias("first_record_id"),
        F.sum("n_records").alias("n_records"),
        min_zinc_id,
    )
    resolved = salted_join(
        candidates.select("smiles", "submitted", "molecule"),
        per_molecule,
        ["molecule"],
        ["smiles"],
    )
    lookup = (
        resolved.unionByName(singletons)
        .filter("submitted")
        .drop("molecule", "submitted")
    )
    return salted_join(records, lookup, ["smiles"], ["record_id"])


def _with_atom_kinds(structures: DataFrame) -> DataFrame:
    """Add `valid`, `atoms` with explicit hydrogens folded into counts, and the atom invariants (`kinds`)."""
    return bind_columns(
        fold_hydrogens(with_graph(structures, "smiles")), kinds=ATOM_KINDS_SQL
    )
