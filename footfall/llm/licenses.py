"""Licence detection: a classifier predicts each paragraph's licence family, and template matching verifies it."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import map_texts
from footfall.llm.documents import sample_documents
from footfall.llm.license_model import LicenseModel, fit_license_model
from footfall.llm.license_texts import FAMILY_PATTERNS, NO_LICENSE, UNKNOWN
from footfall.plans.shapes import require_columns

# Documents that match may contain a notice, so they are excluded from the negative training examples.
_LEGAL_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|©|rights|rechte|droits|derechos|permission|redistribut|public domain|confiden"
_MAX_EXAMPLE_CHARS = 2000
_LICENSE_NAME_PATTERN = re.compile(
    rf"\b(?:{'|'.join(f'({pattern})' for pattern in FAMILY_PATTERNS.values())})\b",
    re.IGNORECASE,
)
_SENTENCE_BOUNDARY = re.compile(r"(?<=[.!?])\s+(?=[A-Z])")
_PROHIBITION_PATTERN = re.compile("confidential|prohibited|reproduced", re.IGNORECASE)
_LICENSE_DECLARATION_PATTERN = re.compile(
    r"(?i:(?:ed|available)\s+under\s+(?:(?:the|terms|of)\s+)*+)(?!Licen|Sect)[A-Z]|Identifier:"
)
# A copyright line within this many characters of an open licence notice is treated as part of that notice.
_NOTICE_WINDOW_CHARS = 600
_FINDINGS_SCHEMA = (
    "array<struct<start: int, length: int, family: string, predicted: string, "
    "probability: double, template_match: double>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "length": pa.int32(),
        "family": pa.string(),
        "predicted": pa.string(),
    }
    | {"probability": pa.float64(), "template_match": pa.float64()}
)


class _Finding(NamedTuple):
    start: int
    length: int
    family: str
    predicted: str
    probability: float
    template_match: float


def train_license_model(
    docs: DataFrame, max_examples: int = 1_000, seed: int = 0
) -> LicenseModel:
    """Train the classifier on the built-in notices, with negative examples sampled from `docs`.

    The negatives are at most `max_examples` snippets of up to 2,000 characters, from at most as many documents, all
    sampled by hash. If no document is usable, built-in sentences are used instead.
    """
    require_columns(docs, "doc_id", "text")
    sample = sample_documents(docs, docs.select("doc_id").dropna(), max_examples).hint(
        "rebalance"
    )
    snippets = F.regexp_extract_all(
        "text", F.lit(rf"[^\n]{{1,{_MAX_EXAMPLE_CHARS}}}"), 0
    )
    candidates = sample.select(
        F.explode(F.when(~F.col("text").rlike(_LEGAL_KEYWORD_PATTERN), snippets)).alias(
            "prose"
        )
    ).distinct()
    negatives = (
        candidates.orderBy(F.xxhash64("prose"), "prose").limit(max_examples).toArrow()
    )
    return fit_license_model(negatives["prose"].to_pylist(), seed)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_template_match: float = 0.6,
) -> DataFrame:
    """Add `license_findings`, and their sorted, distinct families as `licenses`, to every row of `docs`.

    Every paragraph of the full text is classified. A paragraph is reported if its template match score reaches
    `min_template_match` and it is more likely than not a notice. Each finding has a zero-based `start` and a `length`
    in code points, the `predicted` class with its `probability` and `template_match`, and a `family`: the predicted
    class if both scores meet their thresholds, otherwise `unknown`. A paragraph with several licences yields one
    finding per licence. "All rights reserved" near an open licence notice is not reported separately, nor is a generic
    clause that names no licence in the same text as such a notice.

    Null and empty texts get empty lists, and empty input gives empty output. Identical texts get identical results.
    Existing columns with either output name are overwritten.
    """
    require_columns(docs, "text")
    detect = partial(
        _detect_licenses,
        model=model,
        min_probability=min_probability,
        min_match=min_template_match,
    )
    scanned = docs.withColumn(
        "license_findings", map_texts(detect, _FINDINGS_SCHEMA, "text")
    )
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct("license_findings.family"))
    )


def paragraph_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) offsets of each paragraph. A paragraph spans lines only where a sentence wraps."""
    start, offset = None, 0
    for line in [*text.split("\n"), ""]:
        content = line.rstrip()
        if content and start is None:
            start = offset
        if start is not None and (not content or content[-1] in ".!?"):
            yield start, offset + len(line) if content else offset - 1
            start = None
        offset += len(line) + 1


def paragraph_variants(paragraph: str) -> list[str]:
    """Split a paragraph into sentences to classify separately, so that one licence cannot mask another.

    A sentence that names several families yields one variant per family, with every licence name replaced by that
    family's name.
    """
    variants = []
    for sentence in _SENTENCE_BOUNDARY.split(paragraph):
        names = {
            match.lastindex: match.group()
            for match in _LICENSE_NAME_PATTERN.finditer(sentence)
        }
        variants += [
            name.join(
                _LICENSE_NAME_PATTERN.split(sentence)[:: len(FAMILY_PATTERNS) + 1]
            )
            for name in names.values()
        ] or [sentence]
    return variants


def _detect_licenses(
    texts: pa.Array, model: LicenseModel, min_probability: float, min_match: float
) -> pa.Array:
    texts, classify = texts.to_pylist(), partial(
        _classify_notices,
        model=model,
        min_probability=min_probability,
        min_match=min_match,
    )
    spans = [
        (row, start, stop)
        for row, text in enumerate(texts)
        for start, stop in paragraph_spans(text)
    ]
    paragraphs = [texts[row][start:stop] for row, start, stop in spans]
    results = classify(paragraphs)
    variants = [
        (paragraph_idx, variant)
        for paragraph_idx in results
        for variant in paragraph_variants(paragraphs[paragraph_idx])
    ]
    results_by_paragraph = {
        paragraph_idx: {result[0]: result} if result else {}
        for paragraph_idx, result in results.items()
    }
    for variant_idx, result in classify([variant for _, variant in variants]).items():
        if result and result[0] != UNKNOWN:
            results_by_paragraph[variants[variant_idx][0]].setdefault(result[0], result)

    findings = [[] for _ in texts]
    for paragraph_idx, results_by_family in results_by_paragraph.items():
        row, start, stop = spans[paragraph_idx]
        # Drop an `unknown` result that only arose because several families competed within the paragraph.
        resolved = (
            result
            for result in results_by_family.values()
            if len(results_by_family) == 1 or result[0] == result[1]
        )
        findings[row] += (_Finding(start, stop - start, *result) for result in resolved)
    return pa.array(
        map(_drop_notice_fragments, findings, texts), pa.list_(_FINDING_ARROW_TYPE)
    )


def _classify_notices(
    texts: list[str], model: LicenseModel, min_probability: float, min_match: float
) -> dict[int, tuple | None]:
    """Map each likely notice's index to (family, predicted, probability, match), or None if no template matches."""
    probabilities = model.probabilities(texts)
    no_license_idx = model.classes.index(NO_LICENSE)
    notice_indices = np.flatnonzero(probabilities[:, no_license_idx] < 0.5).tolist()
    probabilities[:, no_license_idx] = 0

    notices = [texts[idx] for idx in notice_indices]
    predictions = [
        model.classes[class_idx]
        for class_idx in probabilities[notice_indices].argmax(axis=1)
    ]
    family_matches = model.template_matches(notices, predictions)
    generic_matches = model.template_matches(notices, [UNKNOWN] * len(notices))
    results = dict.fromkeys(notice_indices)
    for idx, predicted, match, generic_match in zip(
        notice_indices, predictions, family_matches, generic_matches
    ):
        if max(match, generic_match) >= min_match:
            probability = probabilities[idx].max()
            family = (
                predicted
                if probability >= min_probability and match >= min_match
                else UNKNOWN
            )
            results[idx] = family, predicted, probability, match
    return results


def _drop_notice_fragments(findings: list[_Finding], text: str) -> list[tuple]:
    open_notices = [
        finding
        for finding in findings
        if finding.family not in (UNKNOWN, "proprietary")
    ]

    def is_standalone(finding: _Finding) -> bool:
        end = finding.start + finding.length
        if finding.family == UNKNOWN:
            return not open_notices or bool(
                _LICENSE_DECLARATION_PATTERN.search(text, finding.start, end)
            )
        if finding.family != "proprietary" or _PROHIBITION_PATTERN.search(
            text, finding.start, end
        ):
            return True
        idx = bisect_left(
            open_notices,
            finding.start - _NOTICE_WINDOW_CHARS,
            key=lambda notice: notice.start + notice.length,
        )
        return (
            idx == len(open_notices)
            or open_notices[idx].start > end + _NOTICE_WINDOW_CHARS
        )

    return [tuple(finding) for finding in findings if is_standalone(finding)]
