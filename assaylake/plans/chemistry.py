"""Jobs that validate supplier structures and compute their atoms, bonds, descriptors and fingerprints."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions import models
from assaylake.operators.chemistry import aromaticity, graph, identity, screening
from assaylake.operators.chemistry.descriptors import AtomTypes, with_descriptors
from assaylake.operators.chemistry.druglikeness import RULE_OF_FIVE, with_drug_likeness
from assaylake.operators.chemistry.fingerprint import CircularFingerprint
from assaylake.operators.chemistry.logp import with_atom_typed_logp
from assaylake.operators.chemistry.morgan import MorganFingerprint
from assaylake.sources.inputs import read_table


def _read_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_structures").select("record_id", "smiles")


def _read_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.with_graph(_read_structures(spark, data_dir), "record_id")


def _describe_structures(
    spark: SparkSession, data_dir: str, describe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return graph.map_distinct_structures(
        _read_structures(spark, data_dir), "record_id", describe
    )


def screen_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record's structure and include an error message for invalid ones."""
    screened = screening.screen_structures(
        _read_structures(spark, data_dir), "record_id", on_invalid="message"
    )
    return screened.selectExpr(
        "record_id", "valid", "if(valid, smiles, NULL) AS kept_smiles", "error"
    )


def structure_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the atoms of each valid structure."""
    return graph.atom_table(_read_molecules(spark, data_dir), "record_id")


def structure_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bonds of each valid structure, with ring bonds flagged."""
    return graph.bond_table(_read_molecules(spark, data_dir), "record_id")


def molecular_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute molecular weight, additive logP and ring count for each valid structure."""
    atom_types = AtomTypes.load(read_table(spark, data_dir, "atom_types"))
    descriptors = _describe_structures(
        spark, data_dir, lambda molecules: with_descriptors(molecules, atom_types)
    )
    return descriptors.filter("valid").select("record_id", "mwt", "logp", "ring_count")


def circular_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 1,024-bit, radius-2 circular fingerprint per record, or null for invalid structures."""
    return _describe_structures(spark, data_dir, CircularFingerprint().apply).select(
        "record_id", "n_features", "bitstring"
    )


def normalize_aromaticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply aromaticity perception to valid structures so that equivalent SMILES get the same fingerprint."""
    aromatic_bond_count = graph.count_bonds(f"link.bond_code = {graph.AROMATIC}")
    aromatic_atom_count = F.array_size(F.filter("atoms", lambda atom: atom["aromatic"]))

    def normalize_and_fingerprint(molecules: DataFrame) -> DataFrame:
        normalized = aromaticity.normalize(
            molecules.withColumn("n_written_aromatic_bonds", aromatic_bond_count)
        )
        counted = normalized.withColumns(
            {
                "n_aromatic_bonds": aromatic_bond_count,
                "n_aromatic_atoms": aromatic_atom_count,
            }
        )
        return CircularFingerprint().apply(counted)

    return (
        _describe_structures(spark, data_dir, normalize_and_fingerprint)
        .filter("valid")
        .drop("valid")
    )


def toolkit_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Morgan fingerprint per record using RDKit's bit positions, or null for invalid structures."""
    return _describe_structures(spark, data_dir, MorganFingerprint().apply).select(
        "record_id", "n_features", "bitstring"
    )


def atom_typed_logp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wildman-Crippen logP for each valid structure."""
    return (
        _describe_structures(spark, data_dir, with_atom_typed_logp)
        .filter("valid")
        .select("record_id", "smiles", "logp")
    )


def drug_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each valid structure against Lipinski's rule of five and compute its fraction of sp3 carbons."""
    atom_types = AtomTypes.load(read_table(spark, data_dir, "atom_types"))
    scored = _describe_structures(
        spark, data_dir, lambda df: with_drug_likeness(df, atom_types)
    ).filter("valid")
    return scored.select(
        "record_id", *RULE_OF_FIVE, "n_violations", "drug_like", "fraction_csp3"
    )


def identify_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match supplier and drawn structures that represent the same molecule and look up its existing catalog ID."""
    raw, drawn = (
        read_table(spark, data_dir, table).select(
            F.lit(table).alias("source_table"), "record_id", "smiles"
        )
        for table in ("raw_structures", "drawn_structures")
    )
    return identity.identify_molecules(
        raw.union(drawn), read_table(spark, data_dir, "compounds")
    ).drop("smiles")


def character_counts(smiles: str | None) -> list[float] | None:
    """Compute minimal SMILES features: string length, number of `C` or `c` characters, and branch count."""
    if smiles is None or smiles.count("(") != smiles.count(")"):
        raise ValueError(f"not a structure: {smiles!r}")
    return (
        [len(smiles), smiles.count("C") + smiles.count("c"), smiles.count("(")]
        if smiles
        else None
    )


def featurize(
    spark: SparkSession,
    data_dir: str,
    *,
    featurizer: models.Featurizer = character_counts,
) -> DataFrame:
    """Compute `features` for each record with the given Python function, or null if it fails."""
    features = models.featurize("smiles", lambda: featurizer)
    return _read_structures(spark, data_dir).select(
        "record_id", features.alias("features")
    )
