"""Tests for behaviour common to all jobs, and for the pipeline with a synthetic case per stage."""

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from dnsrollup.llm import jobs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_df,
    generate_prose,
    words,
    write_tables,
)

JOBS = [
    jobs.near_duplicate_groups,
    jobs.benchmark_contamination,
    jobs.token_length_histogram,
    jobs.document_licenses,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.url_verdicts,
    jobs.document_shards,
    jobs.packed_pieces,
    jobs.nearest_vectors,
]
CLEAN = range(200)
JUNK = range(200, 260)
TOXIC = range(260, 320)
COPIES, LEAKED = (320, 321), (322,)


def make_corpus():
    rng = random.Random(1)
    benchmark_text = generate_prose(rng, 3)
    texts = [generate_prose(rng, rng.randint(8, 20)) for _ in CLEAN]
    texts += ["!! ".join(words(rng, rng.randint(3, 200))).upper() for _ in JUNK]
    texts += [
        f"{generate_prose(rng, 5)} You nitwit. {generate_prose(rng, 5)} A blockhead."
        for _ in TOXIC
    ]
    texts += [
        texts[0],
        f"{texts[1]} Tuva.",
        f"{generate_prose(rng, 10)} {benchmark_text}",
    ]
    return {
        "documents": [(n, text, None, len(text)) for n, text in enumerate(texts)],
        "labels": [(n, int(n not in JUNK), int(n in TOXIC)) for n in range(320)],
        "benchmark": [(1, benchmark_text)],
    }


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("corpus"), **make_corpus())


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JOBS[:-1])
def test_jobs_tolerate_invalid_utf8(spark, tmp_path, job):
    labels = [(n, n % 2, n % 2) for n in range(8)]
    data_dir = write_tables(tmp_path, labels=labels, benchmark=[(1, "a")])
    # The text deliberately contains invalid UTF-8 bytes.
    malformed = spark.range(8).selectExpr(
        "id", "string(X'6120FFC328206162') || id % 4 AS text"
    )
    for name, columns in [
        ("documents", ("doc_id", "text")),
        ("pages", ("page_id", "url")),
    ]:
        malformed.toDF(*columns).write.mode("overwrite").parquet(
            f"{data_dir}/{name}.parquet"
        )
    assert job(spark, data_dir).collect()


@pytest.mark.parametrize(
    "job, folds, fold", [(jobs.quality_scores, 3, 1), (jobs.toxicity_scores, 4, 2)]
)
def test_held_out_labels_do_not_affect_scores(
    spark, tables, tmp_path, job, folds, fold
):
    held_out = {n for n in range(323) if zlib.crc32(str(n).encode()) % folds == fold}
    corpus = make_corpus()
    corpus["labels"] = [
        (n, *(v ^ (n in held_out) for v in labels)) for n, *labels in corpus["labels"]
    ]
    baseline = sorted(job(spark, tables).collect())
    flipped = sorted(job(spark, write_tables(tmp_path, **corpus)).collect())

    assert {row.doc_id for row in baseline if row.held_out} == held_out
    assert [row.score for row in flipped] == pytest.approx(
        [row.score for row in baseline]
    )


def test_each_stage_drops_expected_documents(spark, tables):
    docs = jobs.read(spark, tables, "documents")
    remaining_ids = set(range(323))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [JUNK, TOXIC, COPIES, LEAKED]
    ):
        actual = stage(spark, docs, tables).collect()
        remaining_ids -= set(dropped_ids)
        docs = docs.filter(docs.doc_id.isin(remaining_ids))
        assert sorted(actual) == sorted(docs.collect())


def test_pipeline_packs_only_clean_documents(spark, tables, library_ids):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert sorted((row.doc_id, row.length) for row in pieces) == [
        (doc_id, len(library_ids(text)) + 1)
        for doc_id, text, *_ in make_corpus()["documents"][:200]
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_column_collisions(spark, tables, name, stage):
    clean_text = make_corpus()["documents"][5][1]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, clean_text),
        (50, clean_text),
        (None, clean_text),
    ]
    colliding_columns = "quality toxicity statistics document contaminated n_hit component_id ids".split()
    docs = make_text_df(spark, rows).selectExpr(
        "*", *(f"'own' AS {column}" for column in colliding_columns)
    )
    result = stage(spark, docs, tables)
    actual = result.collect()

    assert Counter(row.doc_id for row in actual) >= Counter([50, 50, None])
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert Counter(actual) <= Counter(docs.collect())
