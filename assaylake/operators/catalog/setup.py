"""End-to-end pipeline that builds and verifies a search index from structure records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions import bits
from assaylake.operators.catalog.index import SearchIndex
from assaylake.operators.catalog.store import (
    Catalog,
    backfill_fingerprints,
    setup_action,
)
from assaylake.operators.chemistry.recipe import FeaturizationConfig
from assaylake.sources.tables import Warehouse
from assaylake.sources.workspace import materialize

logger = logging.getLogger(__name__)

ASPIRIN_SMILES = "CC(=O)Oc1ccccc1C(=O)O"


def setup_and_verify(
    warehouse: Warehouse,
    source: str,
    config: FeaturizationConfig,
    table_name: str,
    index_name: str,
    file_format: str = "parquet",
    test_smiles: str = ASPIRIN_SMILES,
) -> DataFrame:
    """Build or backfill the catalog, index it, and search the index for `test_smiles`.

    Each stage checks the stored state and skips completed work, so a rerun resumes at the first incomplete stage.
    The returned hits include the row counts of both tables and `ready`, whether the index is in sync with the catalog.
    """
    catalog = Catalog(warehouse, table_name)
    action = setup_action(catalog)
    logger.info("table %s: %s", table_name, action)
    if action == "build":
        catalog.build(source, config, file_format)
    elif action == "backfill":
        backfill_fingerprints(catalog, "zinc_id", config.featurizer)
    catalog.enable_change_feed()

    compounds = catalog.read()
    index = SearchIndex(warehouse, index_name)
    # The vectors are by far the widest column, so read and pack them once for all downstream steps.
    ecfp_metadata = compounds.schema["ecfp"].metadata
    words = bits.vector_to_words(
        "ecfp", ecfp_metadata.get("n_bits", bits.N_BITS)
    ).alias("words", metadata=ecfp_metadata)
    compounds = materialize(compounds.select("*", words).drop("ecfp"))
    logger.info(
        "index %s: %s", index_name, "build" if index.create(compounds) else "keep"
    )
    status = index.status(compounds).first()
    if not status.ready:
        logger.warning(
            "index %s is behind its catalog: %s", index_name, status.asDict()
        )

    hits = index.search_structures(
        test_smiles, exhaustive=True, featurizer=config.featurizer
    )
    return hits.drop("query_id", "error").withColumns(
        {
            "catalog_rows": F.lit(compounds.count()).cast("long"),
            "index_rows": F.lit(status.index_rows).cast("long"),
            "ready": F.lit(status.ready),
        }
    )
