"""Tests for license detection on held-out wordings. The notices and copyright holders are fictional."""

from __future__ import annotations

import textwrap

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import license_model, licenses, queries
from footfall.llm.license_texts import LICENSE_NAMES, LICENSE_PASSAGES
from tests.llm.texts import EDGE_CASE_ROWS, prose

HELD_OUT_EXAMPLES = {
    "Copyright 2019 Acme. This library is licensed under the Apache License 2.0.": [
        "apache"
    ],
    "The code in this repository is released under the MIT licence.": ["mit"],
    "Source is distributed under the BSD 3-Clause License. See the LICENSE file.": [
        "bsd"
    ],
    "Widget is licensed under the GNU General Public License, version 2.": ["gpl"],
    "Widget is licensed under the GNU Lesser General Public License, version 3.": [
        "lgpl"
    ],
    "// SPDX-License-Identifier: AGPL-3.0-only": ["agpl"],
    "Photo by A. Person, licensed under CC BY-SA 2.0": ["cc-by-sa"],
    "Photo by A. Person, licensed under CC BY 4.0": ["cc-by"],
    "These slides are licensed under CC BY-NC-ND 4.0.": ["cc-by-nc"],
    "© 2020 Example Press Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "Licensed under the Frobnitz Community License, Version 2.0.": ["unknown"],
    "This work is licensed under the GNU Free Documentation License.": ["unknown"],
    "My uncle lost his fishing license in the river last year.": [],
    "Researchers at MIT released a study of the general public.": [],
    "The Apache were granted no rights under the terms of the treaty.": [],
    "/* SPDX-License-Identifier: GPL-2.0 */": ["gpl"],
    "SPDX-License-Identifier: GPL-2.0-only": ["gpl"],
    "SPDX-License-Identifier: MIT OR GPL-3.0-or-later": ["gpl", "mit"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": [
        "apache",
        "mit",
    ],
    "Released under the MIT License.\nThe icons are licensed under the Frobnitz License.": [
        "mit",
        "unknown",
    ],
    "MIT licensed.": ["mit"],
    "This code is GPLv3.": ["gpl"],
    "This work is not in the public domain.": [],
    "This project is not licensed under the MIT License.": [],
    "\n\n".join(
        [
            "Copyright (c) Acme.\nAll rights reserved.",
            *LICENSE_PASSAGES["bsd"],
            *LICENSE_PASSAGES["unknown"],
        ]
    ): ["bsd"],
    f"{'A long first line ' * 8}and it is licensed under the GNU Lesser\nGeneral Public License.": [
        "lgpl"
    ],
}
# These templates and the licenses below, which belong to no known family, are held out from training and calibration.
HELD_OUT_TEMPLATES = (
    "Our plugin is released under the terms of the {}.",
    "Everything in this folder is made available under the {}.",
    "Copyright 2021 Jane Doe. Licensed under the {}, see COPYING.",
    "The dataset is distributed under the {} and comes with no warranty.",
    "Reuse is permitted under the {}.",
)
HELD_OUT_LICENSES = (
    "Python Software Foundation License",
    "PostgreSQL License",
    "Microsoft Public License",
    "WTFPL",
)


@pytest.fixture(scope="module")
def model(documents):
    return licenses.train_license_model(
        documents([*EDGE_CASE_ROWS, *((seed, prose(seed, 50)) for seed in range(50))])
    )


def detect_license_families(documents, texts, model, **thresholds) -> dict:
    scanned_df = licenses.scan_licenses(
        documents(enumerate(texts)), model, **thresholds
    )
    return {row.text: row.licenses for row in scanned_df.collect()}


def test_classifies_held_out_examples(documents, model):
    assert (
        detect_license_families(documents, HELD_OUT_EXAMPLES, model)
        == HELD_OUT_EXAMPLES
    )


def test_held_out_precision_recall_and_calibration(model):
    names = LICENSE_NAMES | {"unknown": HELD_OUT_LICENSES}
    labels = {
        template.format(name): family
        for family in names
        for name in names[family]
        for template in HELD_OUT_TEMPLATES
    }
    detections = licenses._detect_licenses(
        pa.array(list(labels)), model, 0.5, 0.6
    ).to_pylist()
    label_pairs = [
        (finding["family"], family)
        for findings, family in zip(detections, labels.values())
        for finding in findings
    ]
    precision = np.mean(
        [
            predicted == label
            for predicted, label in label_pairs
            if predicted != "unknown"
        ]
    )
    recall = sum(predicted == label for predicted, label in label_pairs) / len(labels)
    probabilities = model.probabilities(list(labels))
    accuracy = np.mean(
        np.array(model.classes)[probabilities.argmax(axis=1)] == list(labels.values())
    )
    assert (
        precision >= 0.98
        and recall >= 0.8
        and probabilities.max(axis=1).mean() == pytest.approx(accuracy, abs=0.15)
    )


def test_unconfirmed_prediction_falls_back_to_unknown(documents, model):
    text = "Licensed under the Frobnitz License. Redistribution and use in source and binary forms are permitted, BSD"
    assert detect_license_families(documents, [text], model) == {text: ["unknown"]}
    mit_notice = "Released under the MIT License."
    assert detect_license_families(
        documents, [mit_notice], model, min_probability=1.01
    ) == {mit_notice: ["unknown"]}


def test_detects_line_wrapped_notices_at_any_position(documents, model):
    wrapped_notice = textwrap.fill(LICENSE_PASSAGES["mit"][0], 60)
    footer = "All rights reserved."
    text = f"{prose(1, 30)}\n\n{wrapped_notice}\n\n{prose(2, 100_000)}\n{footer}"
    row = licenses.scan_licenses(documents([(1, text)]), model).first()
    actual = [
        (finding.family, text[finding.start : finding.start + finding.length])
        for finding in row.license_findings
    ]
    assert actual == [
        ("mit", wrapped_notice),
        ("proprietary", footer),
    ] and row.licenses == ["mit", "proprietary"]


def test_calibration_corrects_overconfidence_and_prior_shift():
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=(20_000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    scale, biases = license_model._calibrate(3 * (logits - [0, 0, 0, 1]), labels, [3])
    assert [scale, *biases] == pytest.approx([1 / 3, 0, 0, 0, 1], abs=0.06)


def test_detects_licenses_in_stored_documents(spark, tables, stored_texts):
    family_by_keyword = {
        "Apache": "apache",
        "BY-NC": "cc-by-nc",
        "GNU General": "gpl",
        "MIT Lic": "mit",
    }
    family_by_keyword["All rights"] = "proprietary"
    expected = {
        doc_id: [
            family for keyword, family in family_by_keyword.items() if keyword in text
        ]
        for doc_id, text in stored_texts.items()
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.license_findings(spark, tables).collect()
    } == expected


def test_handles_edge_case_rows(documents, model):
    rows = licenses.scan_licenses(
        documents(EDGE_CASE_ROWS).withColumnRenamed("row", "licenses"), model
    ).collect()
    assert [(row.licenses, row.license_findings) for row in rows] == [([], [])] * len(
        EDGE_CASE_ROWS
    )
    assert (
        licenses.scan_licenses(
            documents([]), licenses.train_license_model(documents([]))
        ).collect()
        == []
    )
