"""Search jobs over compounds, vectors and literature."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators.catalog import drugs
from assaylake.operators.catalog.structures import StructureCatalog
from assaylake.operators.search import analogs, exact, neighbours, passages
from assaylake.plans.catalog import compound_index
from assaylake.sources.inputs import (
    read_table,
    read_tables,
    repartition_small_scan,
    stream_table,
)
from assaylake.sources.tables import Warehouse
from assaylake.streaming.compounds import monitor_similar_compounds

EMBEDDING_DIMENSIONS = 64


def search_by_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each query structure and find its nearest compounds."""
    return exact.search_by_structure(
        *read_tables(spark, data_dir, "search_queries", "compounds")
    )


def search_any_spelling(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Find the nearest compounds for each analog question, treating equivalent SMILES as the same structure."""
    catalog = StructureCatalog(Warehouse(spark, warehouse), "structures")
    catalog.create(read_table(spark, data_dir, "compounds"))
    questions = read_table(spark, data_dir, "research_questions").filter(
        "measure = 'analogs'"
    )
    queries = questions.selectExpr(
        "question_id AS query_id",
        "coalesce(smiles, '') AS smiles",
        "top_n AS num_results",
    )
    return catalog.search(queries).withColumnRenamed("query_id", "question_id")


def search_by_drug_name(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Resolve each drug name in `trials` to a compound and find its near neighbours."""
    trials = read_table(spark, data_dir, "trials")
    return drugs.search_by_drug_name(
        trials, trials, compound_index(Warehouse(spark, warehouse), data_dir)
    )


def compare_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity of each pair of drawn structures."""
    return exact.compare_structures(
        spark, read_table(spark, data_dir, "drawn_structures")
    )


def search_by_bitstring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest compounds by Hamming distance for each query fingerprint."""
    return exact.search_by_bitstring(
        *read_tables(spark, data_dir, "search_queries", "compounds")
    )


def tanimoto_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-k compounds by Tanimoto similarity for each valid query fingerprint."""
    queries, compounds = read_tables(spark, data_dir, "search_queries", "compounds")
    return (
        exact.search_by_bitstring(queries, compounds, score="tanimoto")
        .filter("rank > 0")
        .drop("error")
    )


def indexed_search(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Look up each query fingerprint's near neighbours in the stored index."""
    index = compound_index(Warehouse(spark, warehouse), data_dir)
    return (
        index.search_bitstrings(read_table(spark, data_dir, "search_queries"))
        .filter("rank > 0")
        .drop("error")
    )


def index_recall(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Measure index recall on the saved search queries, grouped by neighbour distance."""
    return compound_index(Warehouse(spark, warehouse), data_dir).recall(
        read_table(spark, data_dir, "search_queries")
    )


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity between each trial's drug and its comparator."""
    pair_cols = ["zinc_id", "comparator_zinc_id"]
    trials = (
        read_table(spark, data_dir, "trials")
        .select("trial_id", *pair_cols)
        .dropna(subset=pair_cols)
    )
    return exact.pair_similarity(
        trials, read_table(spark, data_dir, "compounds"), "trial_id", *pair_cols
    )


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of near-duplicate fingerprints in the catalog."""
    return analogs.similar_pairs(read_table(spark, data_dir, "compounds"))


def purchasable_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest purchasable analog of each withdrawn compound."""
    return analogs.purchasable_analogs(read_table(spark, data_dir, "compounds"))


def compound_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster compounds into families, defined as connected components of the analog similarity graph."""
    return analogs.compound_families(read_table(spark, data_dir, "compounds"))


def compound_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each compound."""
    return analogs.compound_neighbours(read_table(spark, data_dir, "compounds"))


def diverse_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 purchasable compounds to maximize diversity."""
    return analogs.diverse_compounds(
        read_table(spark, data_dir, "compounds").filter("purchasable = 'for-sale'")
    )


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five near neighbours for each vector in the `embeddings` table."""
    vectors = read_table(spark, data_dir, "embeddings").toDF("id", "vector")
    return neighbours.find_vector_neighbours(
        vectors, EMBEDDING_DIMENSIONS
    ).withColumnRenamed("id", "vec_id")


def passage_index(tables: Warehouse, data_dir: str) -> passages.PassageIndex:
    """Return the passage index for the `documents` input table, building it on first use."""
    index = passages.PassageIndex(tables, "passages")
    index.create(
        repartition_small_scan(
            read_table(tables.spark, data_dir, "documents"), "doc_id"
        )
    )
    return index


def passage_search(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Retrieve the five most relevant documents and their sources for each literature question."""
    return passage_index(Warehouse(spark, warehouse), data_dir).search(
        read_table(spark, data_dir, "benchmark")
    )


def stream_similarity_watch(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Match new or updated compounds against the saved search queries and return all matches to date."""
    tables = Warehouse(spark, warehouse)
    matches = tables.table("similarity_matches")
    changes = stream_table(spark, data_dir, "compound_changes")
    queries = read_table(spark, data_dir, "search_queries")
    monitor_similar_compounds(
        changes, queries, matches, tables.stream_checkpoint(matches.name)
    ).awaitTermination()
    return matches.read()
