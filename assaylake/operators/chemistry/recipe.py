"""Compute a catalog's molecular descriptors and fingerprints in a single pass."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from assaylake.functions import bits
from assaylake.operators.chemistry.descriptors import AtomTypes, with_descriptors
from assaylake.operators.chemistry.fingerprint import (
    DEFAULT_FINGERPRINT,
    CircularFingerprint,
)
from assaylake.operators.chemistry.graph import map_distinct_structures
from assaylake.operators.chemistry.logp import with_atom_typed_logp


@dataclass(frozen=True)
class FeaturizationConfig:
    """Featurization settings. If `published_logp` is set, logP uses Wildman-Crippen values instead of `atom_types`."""

    atom_types: DataFrame
    featurizer: CircularFingerprint = DEFAULT_FINGERPRINT
    published_logp: bool = False

    def describe(self, df: DataFrame, key_col: str, packed: bool = False) -> DataFrame:
        """Add `valid`, `mwt`, `logp`, `ring_count`, `n_features` and `bitstring`, computed from the `smiles` column.

        If `packed` is set, `bitstring` is replaced with `words` before the shuffle that joins fingerprints to rows.
        """
        return map_distinct_structures(
            df, key_col, self._describe_packed if packed else self._describe_molecules
        )

    def _describe_packed(self, molecules: DataFrame) -> DataFrame:
        words = bits.bitstring_to_words("bitstring", self.featurizer.n_bits)
        return (
            self._describe_molecules(molecules)
            .withColumn("words", words)
            .drop("bitstring")
        )

    def _describe_molecules(self, molecules: DataFrame) -> DataFrame:
        molecules = with_descriptors(molecules, AtomTypes.load(self.atom_types))
        if self.published_logp:
            molecules = with_atom_typed_logp(molecules).drop("atom_types")
        return self.featurizer.apply(molecules)
