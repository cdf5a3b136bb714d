"""Streaming jobs for structure records and catalog changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions import bits
from assaylake.operators.catalog.index import SearchIndex
from assaylake.operators.catalog.store import Catalog
from assaylake.operators.chemistry.recipe import FeaturizationConfig
from assaylake.operators.chemistry.screening import invalid_smiles_message
from assaylake.operators.search.exact import pack_compounds
from assaylake.operators.search.matching import Matcher
from assaylake.operators.search.metrics import Tanimoto
from assaylake.sources.tables import Table
from assaylake.sources.workspace import materialize
from assaylake.streaming.runner import for_each_batch, for_each_stateful_batch


def sync_index(
    changes: DataFrame,
    index: SearchIndex,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply a stream of compound changes to an existing index."""
    return for_each_batch(changes, index.apply, checkpoint, trigger_interval)


def sync_index_from_catalog(
    catalog: Catalog,
    index: SearchIndex,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply a catalog's change feed to an existing index as each merge commits."""

    def process_batch(commits: DataFrame, tag: str) -> None:
        index.apply(catalog.feed([commit.path for commit in commits.collect()]), tag)

    return for_each_batch(
        catalog.stream_appends(), process_batch, checkpoint, trigger_interval
    )


def ingest_structures(
    records: DataFrame,
    config: FeaturizationConfig,
    accepted: Table,
    quarantine: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid records with their descriptors and fingerprints to `accepted`, and invalid ones to `quarantine`."""

    def process_batch(batch: DataFrame, tag: str) -> None:
        featurized = materialize(config.describe(batch, "record_id"))
        accepted.append(featurized.filter("valid").drop("valid"), tag)
        error = invalid_smiles_message("smiles").alias("error")
        quarantine.append(
            featurized.filter("NOT valid").select(*batch.columns, error), tag
        )

    return for_each_batch(records, process_batch, checkpoint, trigger_interval)


def monitor_similar_compounds(
    changes: DataFrame,
    searches: DataFrame,
    matches: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
    threshold: float = 0.6,
) -> StreamingQuery:
    """Append new or updated compounds to `matches` if their Tanimoto similarity to a saved search meets `threshold`."""
    queries = searches.select(
        "query_id", bits.bitstring_to_words("bitstring").alias("query")
    ).filter("query IS NOT NULL")
    matcher = Matcher(Tanimoto(at_least=threshold), "query_id", "change_id")
    upserts = pack_compounds(
        changes.filter("change_type != 'delete'"),
        "change_id",
        "zinc_id",
        "commit_version",
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        hits = matcher.all(queries, batch.withColumnRenamed("words", "item"))
        matches.append(hits.withColumn("tanimoto", F.col("score")).drop("score"), tag)

    return for_each_stateful_batch(
        upserts.dropDuplicates(["change_id"]),
        process_batch,
        checkpoint,
        trigger_interval,
    )
