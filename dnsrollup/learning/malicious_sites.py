"""Malicious site scoring using logistic regression on lexical and DNS lookup features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.learning.holdout import is_held_out

NEUTRAL_SCORE = 0.5

# ``name`` is the site's leftmost DNS label. Algorithmically generated names are long and hard to
# pronounce, are queried by few clients, and often fail to resolve or resolve to many addresses.
_FEATURE_EXPRESSIONS = {
    "name_length": "ln(1 + length(name))",
    "digit_share": "regexp_count(name, '[0-9]') / (1 + length(name))",
    "vowel_share": "regexp_count(name, '[aeiou]') / (1 + length(name))",
    "consonant_clusters": "ln(1 + regexp_count(name, '[^aeiou]{3}'))",
    "letter_variety": "size(array_distinct(split(name, ''))) / (1 + length(name))",
    "volume": "ln(lookups)",
    "audience": "ln(clients)",
    "names_per_lookup": "domains / lookups",
    "failure_rate": "unanswered / lookups",
    "answer_variety": "ln(1 + first_answers)",
}


def build_site_features(site_lookups: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per site with its ``label`` (if any), ``held_out`` flag and features."""
    site_stats = site_lookups.groupBy("site").agg(
        F.expr("count(*) AS lookups"),
        F.expr("count_if(is_unanswered) AS unanswered"),
        F.expr("approx_count_distinct(client, 0.15) AS clients"),
        F.expr("approx_count_distinct(domain, 0.15) AS domains"),
        F.expr("approx_count_distinct(get(addresses, 0), 0.15) AS first_answers"),
    )
    return (
        site_stats.join(labels, "site", "left")
        .withColumns(
            {"held_out": is_held_out("site"), "name": F.substring_index("site", ".", 1)}
        )
        .selectExpr(
            "site",
            "label",
            "held_out",
            "regexp_extract_all(site, '(?=(..))') AS letter_pairs",
            *(f"{expr} AS {feature}" for feature, expr in _FEATURE_EXPRESSIONS.items()),
        )
    )


def train(features: DataFrame) -> PipelineModel | None:
    """Fit a model on labelled sites outside the holdout set; return None if a class is missing."""
    train_df = features.filter("label IS NOT NULL AND NOT held_out")
    if train_df.select("label").distinct().count() < 2:
        return None
    stages = [
        HashingTF(
            inputCol="letter_pairs", outputCol="spelling", numFeatures=2048, binary=True
        ),
        VectorAssembler(
            inputCols=[*_FEATURE_EXPRESSIONS, "spelling"], outputCol="features"
        ),
        # All features are already near unit scale. Standardizing would inflate rare bigrams.
        LogisticRegression(
            labelCol="target", regParam=0.01, standardization=False, maxIter=25
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.selectExpr("*", "double(label) AS target")
    )


def score(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each site's probability of being malicious as ``score``, or 0.5 without a model."""
    scored = model.transform(features) if model else features
    probability = (
        vector_to_array(F.col("probability"))[1] if model else F.lit(NEUTRAL_SCORE)
    )
    return scored.select("site", "label", "held_out", probability.alias("score"))


def quality(scores: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC AUC for the labelled holdout sites."""
    holdout_df = scores.filter("held_out AND label IS NOT NULL")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(holdout_df.selectExpr("score", "double(label) AS label"))
    counts = holdout_df.selectExpr(
        "count_if(label) AS malicious", "count_if(NOT label) AS benign"
    )
    return counts.withColumn(
        "roc_area", F.when(F.expr("malicious > 0 AND benign > 0"), auc)
    )
