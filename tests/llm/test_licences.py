import random

import pytest

from minutetally.llm.licences import fit_licence_model, scan_licences
from minutetally.llm.queries import licence_scan
from minutetally.llm.tables import read_table
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_documents,
    random_text,
    table,
    collect_tuples,
)

# Notices written for this test, with wording that does not appear in the training data.
HELD_OUT_NOTICES = {
    "This library is distributed under the terms of the MIT licence; see COPYING.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "The engine is published under the GNU General Public License v3 or later.": "GPL",
    "Our bindings are available under the GNU Lesser General Public License, too.": "LGPL",
    "The server code is released under the GNU Affero General Public License.": "AGPL",
    "Photo by a reader, licensed under CC BY-SA 4.0, cropped.": "CC-BY-SA",
    "Slides are licensed under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "Figures and tables are available under CC BY 4.0": "CC-BY",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "© 2024 Sample Shop. ALL RIGHTS RESERVED.": "proprietary",
    "Do as you please: this work is dedicated to the public domain.": "public-domain",
    "He lost his driving license under the new rules.": "unknown",
    "Licensed under the Sample Shop Customer Agreement.": "unknown",
    "MIT opened a new campus, and an Apache helicopter flew by.": "unknown",
    "All seats are reserved for those with voting rights.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(
        table(spark, make_edge_case_documents(random.Random(1), "plain words"))
    )


def test_classifies_held_out_notices(spark, model):
    scanned_df = scan_licences(table(spark, list(enumerate(HELD_OUT_NOTICES))), model)
    assert dict(collect_tuples(scanned_df, "doc_id", "licence")) == dict(
        enumerate(HELD_OUT_NOTICES.values())
    )


def test_scans_every_paragraph_of_edge_case_documents(spark, model):
    rng = random.Random(2)
    text = f"{random_text(rng, 9)}\nReleased under the MIT License.\r\n\r\nx\nAll rights reserved."
    docs = make_edge_case_documents(rng, text)
    scanned_df = scan_licences(table(spark, docs), model)
    assert collect_tuples(
        scanned_df, "doc_id", "licences", "notices.paragraph"
    ) == sort_rows(
        (
            (doc_id, ["MIT", "proprietary"], [1, 3])
            if "MIT" in (text or "")
            else (doc_id, [], [])
        )
        for doc_id, text in docs
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model, sample_dir, capsys):
    scan_licences(read_table(spark, sample_dir, "documents"), model).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))


def test_empty_table(spark):
    docs = table(spark, [])
    assert scan_licences(docs, fit_licence_model(docs)).collect() == []


def test_query_detects_sample_licences_within_error_tolerance(spark, sample_dir):
    markers = {
        "Apache": "under the Apache License",
        "CC-BY-NC": "under CC BY-NC 4.0",
        "GPL": "under the GNU General Public License",
        "MIT": "under the MIT License",
        "proprietary": "All rights reserved",
    }
    actual = dict(collect_tuples(licence_scan(spark, sample_dir), "doc_id", "licences"))
    docs = collect_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = {
        doc_id: [name for name in markers if markers[name] in text]
        for doc_id, text in docs
    }
    mismatched_ids = [
        doc_id for doc_id in expected if actual[doc_id] != expected[doc_id]
    ]
    assert len(mismatched_ids) <= 0.05 * sum(map(bool, expected.values()))
