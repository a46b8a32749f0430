"""Tests for the toxicity classifier: kernel against brute force, SVM solver and held-out texts."""

import math
import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dnsrollup.llm import jobs
from dnsrollup.llm.toxicity.classifier import fit_toxicity_model
from dnsrollup.llm.toxicity.kernel import (
    DEGREE,
    GAP_DECAY,
    PLACES_PER_GAP,
    LandmarkKernel,
)
from dnsrollup.llm.toxicity.sentences import Sentences
from dnsrollup.llm.toxicity.training import solve_svm
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text_df, generate_prose, words

# Mild insults inserted into synthetic prose to create toxic examples.
INSULTS = ["nitwit", "blockhead", "dimwitted"]


def compute_subsequence_weights(word):
    symbols = [32, *(byte for byte, _ in groupby(word.encode())), 32]
    weights = Counter()
    for i, j, k in combinations(range(len(symbols)), 3):
        if k - i <= 4:
            weights[symbols[i], symbols[j], symbols[k]] += GAP_DECAY ** (
                k - i - 2 + i / PLACES_PER_GAP
            )
    return {
        key: weight / math.hypot(*weights.values()) for key, weight in weights.items()
    }


def kernel(a, b):
    weights_a = compute_subsequence_weights(a)
    weights_b = compute_subsequence_weights(b)
    return (
        sum(weight * weights_b.get(key, 0) for key, weight in weights_a.items())
        ** DEGREE
    )


def insert_words(rng, text, new_words):
    parts = text.split(" ")
    for word in new_words:
        parts.insert(rng.randrange(len(parts)), word)
    return " ".join(parts)


def fit(spark, rows, **options):
    docs = make_text_df(spark, [(doc_id, text) for doc_id, text, _ in rows])
    labels = spark.createDataFrame(
        [row[::2] for row in rows], "doc_id BIGINT, label INT"
    )
    return fit_toxicity_model(docs.selectExpr("*", "1 AS label"), labels, **options)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(n, generate_prose(rng), 0) for n in range(400)]
    for n in range(400, 700):
        rows.append(
            (
                n,
                insert_words(
                    rng, generate_prose(rng), rng.choices(INSULTS, k=1 + n % 3)
                ),
                1,
            )
        )
    rows += [(700 + n, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS)]
    return fit(spark, [*rows, rows[0], (None, "no id", 1), (800, "no label", None)])


@settings(max_examples=25, deadline=None)
@given(*[st.lists(st.text("abcé", max_size=12), min_size=1, max_size=6)] * 2)
def test_kernel_matches_brute_force_gapped_subsequences(tokens, landmarks):
    actual = LandmarkKernel(pa.array(landmarks)).similarities(pa.array(tokens))
    expected = [[kernel(word, landmark) for landmark in landmarks] for word in tokens]
    assert actual == pytest.approx(np.array(expected), abs=1e-4)


def test_nystroem_features_reconstruct_landmark_gram_matrix():
    landmark_kernel = LandmarkKernel(pa.array([*INSULTS, "nitwits", "nitwit"]))
    gram_matrix = landmark_kernel.similarities(landmark_kernel.landmarks)
    features = gram_matrix @ landmark_kernel.nystroem_map()
    assert features @ features.T == pytest.approx(gram_matrix, abs=1e-4)


def test_svm_solver_converges_to_optimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 5))
    signs = np.sign(features[:, 0] + rng.normal(0.5, 0.5, 300))
    weights = solve_svm(features, signs, cost=2.0)

    dual_coefs = (
        2
        * 2.0
        * signs
        * (1 - signs * (features @ weights[:-1] + weights[-1])).clip(min=0)
    )
    assert dual_coefs @ features == pytest.approx(weights[:-1], abs=0.05)
    assert dual_coefs.sum() == pytest.approx(0, abs=0.05)


def test_splits_sentences_and_normalizes_obfuscated_words():
    parsed = Sentences.of(
        pa.array(["A D.o.L.t! Él, a d o l t\nyes", None, "x", "go " * 17])
    )
    tokens = parsed.vocabulary.take(parsed.words).to_pylist()
    sentences = [
        " ".join(tokens[start:stop]) for start, stop in pairwise(parsed.word_offsets)
    ]
    assert sentences == ["a dolt", "él adolt", "yes", "x", " ".join(["go"] * 16), "go"]
    assert parsed.sentence_offsets.tolist() == [0, 3, 3, 4, 6]


@pytest.mark.parametrize(
    "spelling",
    [
        "nitwit",
        "BLOCKHEAD",
        "n.i.t.w.i.t",
        "n i t w i t",
        "niiitwiiit",
        "blockxhead",
        "dimwyitted",
    ],
)
def test_flags_obfuscated_insults_but_not_clean_texts(model, spelling):
    rng = random.Random(2)
    clean = [generate_prose(rng) for _ in range(50)]
    toxic = [insert_words(rng, text, [spelling] * 2) for text in clean]
    assert model.probabilities(pa.array(clean)).max() < 0.3
    assert model.probabilities(pa.array(toxic)).min() >= 0.3


def test_handles_edge_cases_duplicate_rows_and_column_collisions(spark, model):
    long_toxic_text = (
        generate_prose(random.Random(3), 5000)
        + " You nitwit. A blockhead! So dimwitted."
    )
    docs = make_text_df(
        spark,
        [(None, text) for text in [long_toxic_text, long_toxic_text, *EDGE_CASE_TEXTS]],
    )
    scores = [
        row.toxicity
        for row in model.score(docs.selectExpr("*", "'x' toxicity")).collect()
    ]
    assert scores[0] == pytest.approx(scores[1]) and scores[0] >= 0.3
    assert len(scores) == docs.count() and all(0 <= score < 0.3 for score in scores[2:])


@pytest.mark.parametrize(
    "rows, score",
    [
        ([], 0),
        ([(1, "fine", 0)], 0),
        ([(1, "nitwit", 1)], 0.5),
        ([(1, "a", 0), (2, "a", 1)], 0.5),
    ],
)
def test_insufficient_training_data_returns_constant_score(spark, rows, score):
    actual = fit(spark, rows).probabilities(pa.array(["nitwit", "fine", None]))
    assert actual == pytest.approx(score, abs=0.01)


def test_duplicates_do_not_dominate_training_sample(spark):
    rng = random.Random(4)
    duplicate_text = f"{generate_prose(rng)} You nitwit."
    texts = [(generate_prose(rng), 0) for _ in range(100)] + [(duplicate_text, 1)] * 480
    texts += [
        (insert_words(rng, generate_prose(rng), ["blockhead"] * 2), 1)
        for _ in range(20)
    ]
    model = fit(spark, [(n, *row) for n, row in enumerate(texts)], sample_texts=100)

    held_out = [
        insert_words(rng, generate_prose(rng), ["blockhead"] * 2) for _ in range(20)
    ]
    assert model.probabilities(pa.array(held_out)).min() >= 0.3


def test_generalizes_from_unique_insult_variants(spark):
    rng = random.Random(5)
    variants = [f"nitwit{suffix}" for suffix in dict.fromkeys(words(rng, 200))]
    toxic = [insert_words(rng, generate_prose(rng), [variant]) for variant in variants]
    texts = [(generate_prose(rng), 0) for _ in range(200)] + [
        (text, 1) for text in toxic[:60]
    ]
    model = fit(spark, [(n, *row) for n, row in enumerate(texts)], n_landmarks=24)

    assert model.probabilities(pa.array(toxic[60:])).min() >= 0.3
    assert (
        model.probabilities(pa.array([generate_prose(rng) for _ in range(50)])).max()
        < 0.3
    )


def test_held_out_recall_and_false_positive_rate(spark, large_tables):
    scored = jobs.toxicity_scores(spark, large_tables).filter("held_out")
    rows = scored.join(jobs.read(spark, large_tables, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.92
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.015
