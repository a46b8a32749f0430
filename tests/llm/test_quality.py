"""Tests for the quality classifier against reference formulas and held-out labels."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from dnsrollup.llm import jobs
from dnsrollup.llm.quality import (
    STATISTICS,
    QualityModel,
    document_statistics,
    with_statistics,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text_df, generate_prose, words


def make_labelled_df(spark, statistics, labels):
    rows = list(zip(statistics.tolist(), labels))
    return spark.createDataFrame(rows, "statistics ARRAY<DOUBLE>, label INT")


def predict_quality_scores(spark, model, statistics):
    scored = model.score(make_labelled_df(spark, statistics, [None] * len(statistics)))
    return [row.quality for row in scored.collect()]


def test_document_statistics_match_hand_computed_values():
    def arcsine_ratio(count, total):
        return math.asin(math.sqrt(count / (total + 1)))

    null_stats, actual, _ = document_statistics(
        pa.array([None, "Hello, 42# go go go go", "go go"])
    )
    assert dict(zip(STATISTICS, actual)) == pytest.approx(
        {
            "log_words": math.log(7),
            "brevity": 7**-0.5,
            "word_length": math.log(1 + 17 / 6),
            "short_words": arcsine_ratio(5, 6),
            "doubled_words": arcsine_ratio(3, 6),
            "repeated_trigrams": arcsine_ratio(1, 6),
            "capitals": arcsine_ratio(1, 17),
            "digits": arcsine_ratio(2, 17),
            "symbols": arcsine_ratio(1, 17),
            "punctuation": arcsine_ratio(1, 17),
        }
    )
    assert np.isfinite(null_stats).all()


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(1)
    n_features = len(STATISTICS)
    classes = [
        rng.normal(0.2, 1.3, (40, n_features)),
        rng.normal(0, 1, (120, n_features)),
    ]
    rows = np.concatenate(classes)
    ignored = make_labelled_df(spark, rows[:2] + 50, [None, 2])
    model = QualityModel.fit(
        make_labelled_df(spark, rows, [0] * 40 + [1] * 120).union(ignored), 0.3, 0.2
    )

    covariances = [np.cov(samples.T, bias=True) for samples in classes]
    densities = []
    for samples, covariance in zip(classes, covariances):
        blended = 0.7 * covariance + 0.3 * (covariances[0] + 3 * covariances[1]) / 4
        shrunk = 0.8 * blended + np.diag(0.2 * rows.var(axis=0) + 1e-3)
        centred = rows - samples.mean(axis=0)
        distance = (centred @ np.linalg.inv(shrunk) * centred).sum(axis=1)
        densities.append(
            (len(samples) + 1) * np.exp(-distance / 2) / np.linalg.det(shrunk) ** 0.5
        )
    assert predict_quality_scores(spark, model, rows) == pytest.approx(
        densities[1] / sum(densities)
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1, 1], 0.75), ([0, 0], 0.25)])
def test_missing_class_falls_back_to_smoothed_prior(spark, labels, score):
    rows = np.eye(len(STATISTICS))
    model = QualityModel.fit(make_labelled_df(spark, rows, labels))
    assert predict_quality_scores(spark, model, rows) == pytest.approx(
        [score] * len(rows)
    )


def test_handles_edge_cases_duplicate_rows_and_column_collisions(spark):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, 1 + n) if n % 2 else "$$$ ".join(words(rng, 1 + n))
        for n in range(200)
    ]
    training = with_statistics(make_text_df(spark, enumerate(texts))).selectExpr(
        "*", "doc_id % 2 label"
    )
    trailing_spam = texts[41] + " buy$$$" * 5000

    docs = make_text_df(
        spark,
        [
            (None, text)
            for text in [texts[41], texts[41], trailing_spam, *EDGE_CASE_TEXTS]
        ],
    )
    features = with_statistics(
        docs.selectExpr("*", "'x' AS statistics", "'y' AS quality")
    )
    scores = [
        row.quality for row in QualityModel.fit(training).score(features).collect()
    ]
    assert scores[0] == scores[1] > 0.5 > scores[2]
    assert scores[3] == scores[4]
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)


def test_held_out_accuracy(spark, medium_tables):
    scored = jobs.quality_scores(spark, medium_tables).filter("held_out")
    rows = scored.join(jobs.read(spark, medium_tables, "labels"), "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.98
