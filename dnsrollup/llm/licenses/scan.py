"""Fit the licence classifier on a corpus and scan every paragraph for licence notices."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.llm.arrays import list_array, struct_array
from dnsrollup.llm.frames import broadcast_with_code, sanitize_utf8, with_arrow_columns
from dnsrollup.llm.licenses.model import MIN_SIMILARITY, UNKNOWN, LicenseModel
from dnsrollup.llm.licenses.notices import FAMILIES, LicenseFamily
from dnsrollup.llm.words import LETTER_OR_DIGIT, TextBlock

SAMPLE_PARAGRAPHS = 2000
SAMPLE_PARAGRAPH_BYTES = 4000

_FINDINGS_SCHEMA = (
    "findings ARRAY<STRUCT<family: STRING, probability: DOUBLE, similarity: DOUBLE,"
    " confirmed: BOOLEAN, start: BIGINT, end: BIGINT>>"
)


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    sample_paragraphs: int = SAMPLE_PARAGRAPHS,
    sample_paragraph_bytes: int = SAMPLE_PARAGRAPH_BYTES,
) -> LicenseModel:
    """Train on the families' notices, using a sample of the corpus as the ``unknown`` class.

    The sample takes one line, selected by hash, from each of up to ``sample_paragraphs`` documents
    and skips lines longer than ``sample_paragraph_bytes``. If the corpus is empty, only the
    built-in examples are used.
    """
    lines = F.split(sanitize_utf8(), "\n")
    line = F.get(lines, F.pmod(F.xxhash64("doc_id"), F.size(lines)).cast("int"))
    # Downsample first so that each partition does not send a full sample's worth of candidates.
    is_sampled = (
        F.pmod(F.hash("doc_id"), F.lit(docs.count() // sample_paragraphs + 1)) == 0
    )
    sample = (
        docs.filter(is_sampled)
        .select("doc_id", line.alias("line"))
        .filter(F.octet_length("line") <= sample_paragraph_bytes)
        .orderBy(F.xxhash64("line", "doc_id"))
        .take(sample_paragraphs)
    )
    return LicenseModel(families, [row.line for row in sample])


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Scan ``text`` and add its ``findings``, confirmed ``licenses`` and primary ``license``.

    A paragraph is a line plus any continuation lines, which start with a lowercase a to z. It
    produces a finding if its predicted class is a licence family. A finding has the family's
    ``probability``, the paragraph's ``start`` and ``end`` as UTF-8 byte offsets, and its
    ``similarity`` to the family's closest template, which determines whether it is ``confirmed``.
    The primary licence comes from the most probable confirmed finding, with ties going to the
    family name that sorts last.

    Texts with no confirmed finding, including null or empty ones, get the licence ``unknown``.
    Each input row produces one output row regardless of its other columns, and existing columns
    with the same names as the added ones are overwritten.
    """
    broadcast_model = broadcast_with_code(docs, model)

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        return struct_array(
            findings=_detect_licenses(broadcast_model.value, TextBlock.of(texts))
        )

    confirmed = "filter(findings, found -> found.confirmed)"
    sort_key = "struct(found.probability AS probability, found.family AS family)"
    top_finding = f"array_max(transform({confirmed}, found -> {sort_key}))"
    return with_arrow_columns(docs, scan_batch, _FINDINGS_SCHEMA, "text").withColumns(
        {
            "licenses": F.expr(f"array_sort(array_distinct({confirmed}.family))"),
            "license": F.coalesce(F.expr(f"{top_finding}.family"), F.lit(UNKNOWN)),
        }
    )


def _detect_licenses(model: LicenseModel, block: TextBlock) -> pa.ListArray:
    bounds = _paragraph_offsets(block)
    features = model.features(
        replace(block, offsets=bounds).lower().words(LETTER_OR_DIGIT)
    )
    probabilities = model.probabilities(features)
    predictions = probabilities.argmax(axis=1)
    match_indices = np.flatnonzero(predictions)
    similarity = model.similarities(
        features.rows(predictions > 0), predictions[match_indices]
    )

    finding_offsets = np.searchsorted(bounds[match_indices], block.offsets)
    text_starts = np.repeat(block.offsets[:-1], np.diff(finding_offsets))
    findings = struct_array(
        family=pa.array(model.classes).take(predictions[match_indices]),
        probability=probabilities[match_indices, predictions[match_indices]].astype(
            float
        ),
        similarity=similarity,
        confirmed=similarity >= MIN_SIMILARITY,
        start=bounds[match_indices] - text_starts,
        end=bounds[match_indices + 1] - 1 - text_starts,
    )
    return list_array(finding_offsets, findings)


def _paragraph_offsets(block: TextBlock) -> np.ndarray:
    data = np.frombuffer(block.data, np.uint8)
    line_starts = np.flatnonzero(data[:-1] == ord("\n")) + 1
    is_continuation = (data[line_starts] >= ord("a")) & (data[line_starts] <= ord("z"))
    return np.union1d(line_starts[~is_continuation], block.offsets)
