"""User type classification using naive Bayes on each client's queried sites and active hours."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.learning.holdout import is_held_out
from dnsrollup.operators.address_plan import (
    UNKNOWN_USER_TYPE,
    AddressPlan,
    with_province,
)

# Feature hashing bounds both the model size and the row size of busy clients such as gateways.
NUM_HASH_FEATURES = 2**18

_CLIENT_COLUMNS = ["province", "client", "known_type", "held_out"]


def build_client_features(site_lookups: DataFrame, plan: AddressPlan) -> DataFrame:
    """Return one row per province and client with ``known_type``, ``held_out`` and ``habits``.

    ``habits`` holds hashed site and hour-of-day features, each counted once regardless of
    frequency. The client address is only used to derive the known type and is not a feature.
    """
    features = (
        with_province(site_lookups, plan.feeds)
        .filter("province IS NOT NULL")
        .selectExpr(
            "*", "explode(array(xxhash64(site), xxhash64(hour(event_time)))) AS habit"
        )
        .selectExpr("province", "client", f"pmod(habit, {NUM_HASH_FEATURES}) AS habit")
        .distinct()
        .groupBy("province", "client")
        .agg(F.expr("CAST(collect_list(habit) AS ARRAY<STRING>) AS habits"))
    )
    return (
        plan.with_user_type(features, F.col("client"))
        .withColumn("known_type", F.nullif("user_type", F.lit(UNKNOWN_USER_TYPE)))
        .withColumn("held_out", is_held_out("client"))
        .select(*_CLIENT_COLUMNS, "habits")
    )


def train(features: DataFrame) -> PipelineModel | None:
    """Fit a model on labelled clients outside the holdout set; return None if there are none."""
    train_df = features.filter("known_type IS NOT NULL AND NOT held_out")
    indexer = StringIndexer(inputCol="known_type", outputCol="label").fit(train_df)
    if not indexer.labels:
        return None
    stages = [
        CountVectorizer(
            inputCol="habits", outputCol="features", vocabSize=NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=0.1),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(train_df))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    return PipelineModel([*model.stages, decoder])


def predict(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each client's ``predicted_type``, which is null only when there is no model."""
    if model is None:
        return features.selectExpr(*_CLIENT_COLUMNS, "string(NULL) AS predicted_type")
    return model.transform(features).select(*_CLIENT_COLUMNS, "predicted_type")


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout client count, accuracy and majority-class baseline."""
    return (
        predictions.filter("held_out AND known_type IS NOT NULL")
        .groupBy("known_type")
        .agg(
            F.expr("count(*) AS tested"),
            F.expr("count_if(predicted_type = known_type) AS hits"),
        )
        .selectExpr(
            "coalesce(sum(tested), 0) AS clients",
            "sum(hits) / sum(tested) AS accuracy",
            "max(tested) / sum(tested) AS majority_share",
        )
    )
