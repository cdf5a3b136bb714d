"""Compound similarity search by drug name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.catalog.index import SearchIndex
from assaylake.operators.clinical.trials import with_drug_names
from assaylake.operators.scaling.groups import top_k
from assaylake.operators.scaling.joins import salted_join
from assaylake.operators.search.exact import DEFAULT_NUM_RESULTS, HIT_COLUMNS
from assaylake.sources.workspace import materialize


def search_by_drug_name(
    names: DataFrame | str,
    trials: DataFrame,
    index: SearchIndex,
    num_results: int = DEFAULT_NUM_RESULTS,
) -> DataFrame:
    """Return the nearest neighbours in the index for a single drug name, or for each `drug` in a DataFrame.

    Each name resolves to `drug_zinc_id`, the indexed compound tested most often in its trials. An unresolved name
    produces a single row with rank 0.
    """
    if isinstance(names, str):
        names = trials.sparkSession.sql("SELECT :name AS drug", {"name": names})
    names = with_drug_names(names.select("drug").dropna()).distinct()
    trial_counts = materialize(
        with_drug_names(trials)
        .groupBy("drug", "zinc_id")
        .count()
        .dropna()
        .join(names, "drug")
    )
    candidates = salted_join(
        trial_counts,
        index.look_up(trial_counts).select("zinc_id", "words"),
        ["zinc_id"],
        ["drug"],
    )
    queries = top_k(candidates, ["drug"], [-F.col("count"), "zinc_id"], 1)
    queries = materialize(
        queries.select("drug", F.col("zinc_id").alias("query_id"), "words")
    )
    hits = index.search_packed(
        queries.select("query_id", "words", F.lit(num_results).alias("k")).distinct()
    )
    drug_hits = salted_join(queries.drop("words"), hits, ["query_id"], ["drug"])
    return (
        names.join(drug_hits, "drug", "left")
        .fillna({"rank": 0})
        .select(
            "drug",
            "rank",
            F.col("query_id").alias("drug_zinc_id"),
            *HIT_COLUMNS,
            "distance"
        )
    )
