"""Three supervised learning tasks. Each fits a model on the `train` split and generates predictions for all splits."""

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    CountVectorizerModel,
    HashingTF,
    IndexToString,
    StringIndexer,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions import bits
from assaylake.functions.text import extract_terms
from assaylake.operators.chemistry.graph import map_distinct_structures
from assaylake.operators.conversations.requests import questions
from assaylake.operators.search.exact import pack_compounds
from assaylake.sources.workspace import materialize

NO_TOOL = "none"

# Far exceeds the number of atom types that SMILES can express, so the vocabulary is never truncated.
_MAX_VOCAB_SIZE = 2**31 - 1


def _split(label_col: str, is_holdout: Column) -> Column:
    return (
        F.when(F.col(label_col).isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
        .alias("split")
    )


def predict_logp(records: DataFrame) -> DataFrame:
    """Predict `logp_measured` as a sum of atom type contributions, using ridge regression on atom type counts."""
    atom_types = F.expr(
        "transform(atoms, a -> concat_ws(' ', a.symbol, int(a.aromatic), a.n_h, a.charge))"
    )
    split = _split("logp_measured", F.col("record_id") % 5 == 0)
    labelled = records.select(
        "record_id", "smiles", split, F.col("logp_measured").alias("label")
    )
    atom_typed = map_distinct_structures(
        labelled,
        "record_id",
        lambda molecules: molecules.withColumn("types", atom_types),
    )
    dataset = materialize(atom_typed.filter("valid"))
    train = dataset.filter("split = 'train'")
    if train.isEmpty():
        return dataset.select(
            "record_id", "split", F.lit(None).cast("double").alias("predicted")
        )
    vectorizer = CountVectorizer(
        inputCol="types", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
    model = Pipeline(stages=[vectorizer, LinearRegression(regParam=1e-3)]).fit(train)
    return model.transform(dataset).select(
        "record_id", "split", F.round("prediction", 6).alias("predicted")
    )


def predict_reactivity(compounds: DataFrame) -> DataFrame:
    """Predict the `reactive` class from fingerprint bits using logistic regression."""
    dataset = materialize(
        pack_compounds(compounds, "zinc_id", "reactive").select(
            "zinc_id",
            _split("reactive", F.col("zinc_id").rlike(r"[05]\z")),
            F.col("reactive").alias("label"),
            bits.set_bit_positions("words").cast("array<string>").alias("ones"),
        )
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, range(bits.N_BITS))), "ones", "features"
    )
    # Only a few of the roughly 1,000 bits are informative, so use L1 (lasso) regularization to select them.
    classifier = LogisticRegression(regParam=0.01, elasticNetParam=1.0, maxIter=20)
    return _classify(vectorizer.transform(dataset), classifier).select(
        "zinc_id", "split", "predicted"
    )


def learn_tool_routing(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Predict which tool the assistant calls first from a question's terms using naive Bayes."""
    first_tools = (
        events.filter("kind = 'final' AND size(calls) > 0")
        .groupBy("request_id")
        .agg(F.min_by(F.col("calls")[0]["name"], "seq").alias("label"))
    )
    labelled = (
        questions(requests)
        .join(first_tools, "request_id", "left")
        .fillna({"label": NO_TOOL})
    )
    split = _split("label", F.col("request_id") % 5 == 0)
    dataset = materialize(
        labelled.select(
            "request_id", "label", split, extract_terms("question").alias("terms")
        )
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=1 << 12, binary=True
    )
    predictions = _classify(hashing_tf.transform(dataset), NaiveBayes(smoothing=0.3))
    return predictions.select("request_id", "label", "split", "predicted")


def _classify(dataset: DataFrame, classifier: Estimator) -> DataFrame:
    """Fit `classifier` on the training split and add `predicted`, the `label` inferred from each row's `features`."""
    train = dataset.filter("split = 'train'")
    label_indexer = StringIndexer(
        inputCol="label", outputCol="target", stringOrderType="alphabetAsc"
    ).fit(train)
    if len(label_indexer.labels) < 2:
        return dataset.withColumn(
            "predicted", F.lit(next(iter(label_indexer.labels), None)).cast("string")
        )
    model = classifier.setLabelCol("target").fit(label_indexer.transform(train))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    return label_converter.transform(model.transform(dataset))
