"""Tests for license detection on held-out notices and on license lines in the sample data."""

import random

import pytest

from dnsrollup.llm import jobs
from dnsrollup.llm.licenses.scan import fit_license_model, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text_df, generate_prose

# Synthetic license notices and negative examples.
HELD_OUT_NOTICES = {
    "Our code falls under the Apache License 2.0, see the file NOTICE.": "Apache",
    "Copyright 2020 Example Ltd. The MIT License applies to all files.": "MIT",
    "It is free software under version 2 of the GNU General Public License.": "GPL",
    "The library comes under the GNU Lesser General Public License v2.1": "LGPL",
    "Servers must honour the GNU Affero General Public License.": "AGPL",
    "Provided to you under a BSD license.": "BSD",
    "PHOTOS: CC BY-SA 3.0": "CC-BY-SA",
    "Shared as CC BY-NC-SA 2.5 by the author": "CC-BY-NC",
    "The figures are open access (CC BY 4.0).": "CC-BY",
    "© 2021 Beispiel GmbH. Alle Rechte vorbehalten.": "proprietary",
    "Permission is hereby granted, free of charge,\nto any person obtaining a copy\nof this"
    " software and associated documentation files": "MIT",
    "Licensed under the Wombat Community License, Version 1.1.": "unknown",
    "The pub lost its license, to the dismay of the general public.": "unknown",
    "Wir fahren mit dem Rad.": "unknown",
}
SAMPLE_LINES = {
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "GNU General Public License": "GPL",
    "MIT License": "MIT",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [generate_prose(rng, 3) for _ in range(300)] + [
        "Released under the MIT License."
    ] * 150
    return fit_license_model(make_text_df(spark, enumerate(texts + EDGE_CASE_TEXTS)))


def run_license_scan(spark, model, texts):
    return (
        scan_licenses(make_text_df(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )


def test_classifies_held_out_notices_between_paragraphs(spark, model):
    rng = random.Random(2)
    texts = [
        f"{generate_prose(rng)}\n{notice}\n{generate_prose(rng)}"
        for notice in HELD_OUT_NOTICES
    ]
    for row, (notice, family) in zip(
        run_license_scan(spark, model, texts), HELD_OUT_NOTICES.items()
    ):
        assert row.license == family, notice
        for finding in row.findings:
            assert row.text.encode()[finding.start : finding.end].decode() == notice


def test_finding_without_template_match_is_unconfirmed(spark, model):
    (row,) = run_license_scan(spark, model, ["Released under the GNU Affero licence."])
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("AGPL", False)
    ]
    assert (row.license, row.licenses) == ("unknown", [])


def test_detects_multiple_licenses_at_end_of_long_text(spark, model):
    text = f"{generate_prose(random.Random(3), 20_000)} ISC License\nAll rights reserved.\nISC License"
    assert run_license_scan(spark, model, [text])[0].licenses == ["ISC", "proprietary"]


def test_handles_edge_cases_duplicate_rows_and_column_collisions(spark, model):
    docs = make_text_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    rows = scan_licenses(
        docs.selectExpr("*", "1 AS license", "2 AS findings"), model
    ).collect()
    assert [(row.license, row.findings) for row in rows] == [("unknown", [])] * 2 * len(
        EDGE_CASE_TEXTS
    )


def test_job_detects_license_lines_in_sample_data(spark, medium_tables):
    result = jobs.document_licenses(spark, medium_tables)
    for row in result.join(
        jobs.read(spark, medium_tables, "documents"), "doc_id"
    ).collect():
        expected = [family for line, family in SAMPLE_LINES.items() if line in row.text]
        assert row.licenses == ",".join(expected)
