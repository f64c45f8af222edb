"""Tests that licence detection generalises to unseen wordings and ignores incidental mentions."""

import pytest

from delaylens.llm.documents import read_corpus_table
from delaylens.llm.licence_notices import NOTICES
from delaylens.llm.licences import UNKNOWN, fit_licence_model, scan_licences
from tests.llm.corpora import (
    collect_multiset,
    documents,
    prose,
    uses_python_worker,
    read_sample_rows,
)

# Licence statements in the sample tables, mapped to their licence family.
SAMPLE_LINES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "Proprietary",
}


@pytest.fixture(scope="module")
def model(spark, sample):
    return fit_licence_model(read_corpus_table(spark, sample, "documents"))


def predict_licences(spark, model, texts, **options):
    scanned_df = scan_licences(documents(spark, enumerate(texts)), model, **options)
    licences_by_doc = dict(scanned_df.select("doc_id", "licences").collect())
    return [licences_by_doc[doc_id] for doc_id in range(len(texts))]


def test_detects_all_sample_statements_without_python_worker(spark, sample, model):
    scanned_df = scan_licences(read_corpus_table(spark, sample, "documents"), model)
    actual = {
        (doc_id, family)
        for doc_id, families in collect_multiset(scanned_df, "doc_id", "licences")
        for family in families
    }
    rows = read_sample_rows(sample, "documents", ["doc_id", "text"])
    exact_matches = {
        (doc_id, family)
        for doc_id, text in rows
        for line, family in SAMPLE_LINES.items()
        if line in text
    }
    assert (
        len(exact_matches) > 20
        and exact_matches <= actual
        and len(actual - exact_matches) <= 2
    )
    assert not uses_python_worker(scanned_df)


def test_each_notice_matches_only_its_own_licence_family(spark, model):
    notices = {
        notice: [family] for family, texts in NOTICES.items() for notice in texts
    }
    assert dict(zip(notices, predict_licences(spark, model, list(notices)))) == notices


def test_detects_unseen_wordings_and_ignores_incidental_mentions(spark, model):
    # These statements are synthetic.
    cases = {
        "Copyright (c) 2031 Example Corp. ALL RIGHTS RESERVED": ["Proprietary"],
        "# This tool is licensed under the GNU Lesser General Public License, version 3": [
            "LGPL"
        ],
        "Photo by A. Person, licensed under CC BY-SA 4.0, cropped.": ["CC-BY-SA"],
        "Code: licensed under the MIT license\nText: licensed under CC BY 4.0": [
            "CC-BY",
            "MIT",
        ],
        "They studied at MIT and hold a driving license.": [],
        "The Apache helicopter was shown to the general public.": [],
        "All seats are reserved, and human rights matter.": [],
    }
    assert dict(zip(cases, predict_licences(spark, model, list(cases)))) == cases


def test_detects_notice_in_line_wrapped_paragraph(spark, model):
    wrapped_text = "Intro\n\n" + NOTICES["BSD"][-1].replace(" ", "\n")
    assert predict_licences(
        spark, model, [wrapped_text], paragraph_break=r"\n\s*\n"
    ) == [["BSD"]]


def test_model_fitted_on_empty_table_handles_edge_case_rows(spark):
    empty_corpus_model = fit_licence_model(documents(spark, []))
    long_text = f"{prose(1, 150_000)}\n\nAll rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "All rights reserved."),
        (None, "All rights reserved."),
    ]
    assert collect_multiset(
        scan_licences(documents(spark, rows), empty_corpus_model),
        "doc_id",
        "licence",
        "findings.paragraph",
    ) == {
        (1, UNKNOWN, ()): 1,
        (2, UNKNOWN, ()): 1,
        (3, "Proprietary", (2,)): 1,
        (None, "Proprietary", (0,)): 2,
    }
    assert scan_licences(documents(spark, []), empty_corpus_model).collect() == []
