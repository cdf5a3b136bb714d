"""A catalog table for structure search that is independent of a molecule's SMILES representation."""

from pyspark.sql import DataFrame

from assaylake.functions import bits
from assaylake.operators.catalog.index import IndexSettings
from assaylake.operators.chemistry.aromaticity import with_perception
from assaylake.operators.chemistry.fingerprint import CircularFingerprint
from assaylake.operators.chemistry.graph import map_distinct_structures
from assaylake.operators.chemistry.logp import with_atom_typed_logp
from assaylake.operators.chemistry.morgan import MORGAN_FINGERPRINT
from assaylake.operators.search import exact
from assaylake.sources.tables import Table, Warehouse


class StructureCatalog(Table):
    """Table of compounds with valid structures, storing a packed fingerprint and `published_logp` alongside `logp`."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        featurizer: CircularFingerprint = MORGAN_FINGERPRINT,
    ):
        super().__init__(warehouse, name)
        self.featurizer = featurizer

    def create(self, compounds: DataFrame) -> bool:
        """Featurize and write `compounds` if the catalog does not exist. Return whether it was created."""
        is_missing = not self.exists()
        if is_missing:
            featurized = map_distinct_structures(
                compounds.select(*exact.HIT_COLUMNS), "zinc_id", self._describe
            )
            self.replace(
                featurized.filter("valid")
                .drop("valid")
                .withMetadata("words", self.featurizer.origin)
            )
        return is_missing

    def search(
        self,
        queries: DataFrame | str,
        num_results: int = exact.DEFAULT_NUM_RESULTS,
        score: str = "distance",
    ) -> DataFrame:
        """Like `exact.search_by_structure`. A catalog that another featurizer stored is refused."""
        catalog = self.read()
        IndexSettings.describing(catalog).require(self.featurizer)
        parsed_queries = exact.parse_structure_queries(
            self.spark, queries, num_results, self.featurizer
        )
        return exact.append_rejected_queries(
            exact.find_nearest_compounds(
                parsed_queries, catalog, score, self.featurizer.n_bits
            ),
            parsed_queries,
        )

    def _describe(self, molecules: DataFrame) -> DataFrame:
        with_logp = with_atom_typed_logp(with_perception(molecules)).withColumnRenamed(
            "logp", "published_logp"
        )
        words = bits.bitstring_to_words("bitstring", self.featurizer.n_bits).alias(
            "words"
        )
        return self.featurizer.apply(with_logp).select(
            "smiles", "valid", "published_logp", words
        )
