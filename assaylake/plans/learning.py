"""Jobs that train a model on a table's labelled rows and generate predictions for the full table."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators.learning import predictions
from assaylake.sources.inputs import read_table, read_tables


def predict_logp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on measured logP values and predict logP for each valid structure."""
    return predictions.predict_logp(read_table(spark, data_dir, "raw_structures"))


def predict_reactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled compounds and predict a reactivity class for each compound with a fingerprint."""
    return predictions.predict_reactivity(read_table(spark, data_dir, "compounds"))


def learn_tool_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on routing history and return the actual and predicted first tool for each question."""
    return predictions.learn_tool_routing(
        *read_tables(spark, data_dir, "agent_requests", "agent_events")
    )
