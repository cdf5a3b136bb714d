"""Apply a user-supplied featurizer or embedding model to a column."""

import logging
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from assaylake.functions.arrays import from_matrix

Featurizer = Callable[[object], Sequence[float] | None]
Encoder = Callable[[list[str]], np.ndarray]


def featurize(
    column: Column | str, make_featurizer: Callable[[], Featurizer]
) -> Column:
    """Map each value to a float vector, or to null if the featurizer returns None or raises.

    `make_featurizer` is called once per task. Its errors are not row-specific, so they fail the job.
    """

    def featurize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        featurizer = make_featurizer()

        def try_featurize(value: object) -> np.ndarray | None:
            try:
                features = featurizer(value)
                return None if features is None else np.fromiter(features, np.float32)
            except Exception:
                logging.getLogger("assaylake.featurize").debug(
                    "could not featurize %r", value, exc_info=True
                )
                return None

        for batch in batches:
            yield pa.array(
                [try_featurize(value) for value in batch.to_pylist()],
                pa.list_(pa.float32()),
            )

    return F.arrow_udf(featurize_batches, ArrayType(FloatType())).asNondeterministic()(
        column
    )


def embed(
    text: Column | str,
    load_encoder: Callable[[], Encoder],
    dimensions: int = 1024,
    batch_size: int = 256,
) -> Column:
    """Embed a text column with a model that maps a list of texts to a matrix. Null text yields null.

    `load_encoder` is called once per task. Texts are deduplicated within each Arrow batch and encoded `batch_size` at
    a time. Model errors fail the task, so that Spark retries instead of storing null embeddings.
    """

    def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder()
        for texts in batches:
            dict_encoded = texts.dictionary_encode()
            distinct_texts = dict_encoded.dictionary.to_pylist()
            embeddings = np.empty((len(distinct_texts), dimensions), np.float32)
            for start in range(0, len(distinct_texts), batch_size):
                chunk = distinct_texts[start : start + batch_size]
                encoded = np.asarray(encode(chunk))
                if encoded.shape != (len(chunk), dimensions):
                    raise ValueError(
                        f"the model returned shape {encoded.shape}, expected {(len(chunk), dimensions)}"
                    )
                embeddings[start : start + batch_size] = encoded
            yield from_matrix(embeddings).take(dict_encoded.indices)

    return F.arrow_udf(embed_batches, ArrayType(FloatType())).asNondeterministic()(text)
