"""Request type from request text, to route tickets whose type is missing or unknown.

A multinomial Naive Bayes model over hashed word and word-pair counts. Training
is one aggregation pass over the labelled tickets (per-class term counts), so
it scales like a group-by rather than an iterative optimiser. A fixed 20% of
labelled ticket ids (by hash, all records of an id together) is held out of
training so the model's accuracy can be measured on tickets it never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.model import REQUEST_TYPES

HOLDOUT_PERCENT = 20


def holdout_flag(ticket_id: F.Column, percent: int = HOLDOUT_PERCENT) -> F.Column:
    """True for the ``percent`` of ticket ids held out of training (stable per id)."""
    return F.pmod(F.xxhash64(ticket_id, F.lit("holdout")), F.lit(100)) < F.lit(percent)


def labelled(parsed: DataFrame) -> DataFrame:
    """Records whose type is one of the five and whose request is not empty."""
    return parsed.where(F.col("request_type").isin(*REQUEST_TYPES) & (F.col("request") != ""))


def _stages(num_features: int, smoothing: float) -> list:
    label_index = SQLTransformer(statement=(
        "SELECT *, CAST(array_position(array("
        + ", ".join(f"'{t}'" for t in REQUEST_TYPES)
        + "), request_type) - 1 AS DOUBLE) AS label FROM __THIS__"
    ))
    return [
        label_index,
        RegexTokenizer(inputCol="request", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="word_tf", numFeatures=num_features),
        HashingTF(inputCol="pairs", outputCol="pair_tf", numFeatures=num_features),
        VectorAssembler(inputCols=["word_tf", "pair_tf"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing),
    ]


def train(parsed: DataFrame, num_features: int = 1 << 18, smoothing: float = 0.5) -> PipelineModel:
    """Fit the text model on labelled records outside the hold-out."""
    training = labelled(parsed).where(~holdout_flag(F.col("ticket_id")))
    return Pipeline(stages=_stages(num_features, smoothing)).fit(training)


def predict(model: PipelineModel, records: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``predicted_type`` and ``confidence`` for every record with a non-empty request."""
    scored_input = records.where(F.col("request").isNotNull() & (F.col("request") != "")).withColumn(
        "request_type", F.lit(None).cast("string")
    )
    scored = model.transform(scored_input)
    types = F.array(*[F.lit(t) for t in REQUEST_TYPES])
    probs = vector_to_array(F.col("probability"))
    return scored.select(
        *keys,
        F.element_at(types, F.col("prediction").cast("int") + 1).alias("predicted_type"),
        F.array_max(probs).alias("confidence"),
    )
