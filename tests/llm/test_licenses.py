"""Tests for the license scanner on synthetic sentences that are not in its training data."""

import random

import pytest

from heatboard.llm import jobs
from heatboard.llm.licenses import fit_license_model, scan_licenses
from tests.compare import collect_rows
from tests.llm.corpus import make_document, make_df, generate_prose

UNSEEN_LICENSE_TEXTS = {
    "Our library ships under the Apache License, Version 2.0 (the 'License').": "Apache",
    "Code: BSD 3-clause licence": "BSD",
    "Photo by a friend, CC BY 4.0": "CC-BY",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Text may be shared according to CC-BY-SA 3.0; additional terms may apply.": "CC-BY-SA",
    "The server is covered by the GNU Affero General Public License v3.": "AGPL",
    "You should have received a copy of the GNU General Public License along with it.": "GPL",
    "It is offered under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "THIS PROJECT USES THE MIT LICENSE": "MIT",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "© 1999 Example Ltd. All Rights Reserved.": "proprietary",
    "He lost his license after the public hearing.": "unknown",
    "Seats are reserved for all members of the general assembly.": "unknown",
    "Researchers at MIT released version 3 of the atlas.": "unknown",
    "Licensed under the Imaginary Corporation Agreement.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_license_model(make_df(spark, corpus["documents"]))


def test_classifies_unseen_license_texts(spark, model):
    rng = random.Random(4)
    texts = [
        f"{generate_prose(rng, 40)}\n{line}\n{generate_prose(rng, 20)}"
        for line in UNSEEN_LICENSE_TEXTS
    ]
    docs_df = make_df(spark, [make_document(i, text) for i, text in enumerate(texts)])
    rows = collect_rows(scan_licenses(docs_df, model).sort("doc_id"))
    assert (
        dict(zip(UNSEEN_LICENSE_TEXTS, (row["license"] for row in rows), strict=True))
        == UNSEEN_LICENSE_TEXTS
    )
    assert [notice["paragraph"] for notice in rows[0]["notices"]] == [3]


def test_detects_all_notices_in_long_text(spark, model):
    body = generate_prose(random.Random(5), 60_000)
    text = f"All rights reserved.\n{body} Released under the MIT License."
    rows = collect_rows(
        scan_licenses(make_df(spark, [make_document(None, text)] * 2), model)
    )
    assert [row["families"] for row in rows] == [["MIT", "proprietary"]] * 2


def test_prediction_without_template_match_is_unknown(spark, model):
    docs_df = make_df(
        spark, [make_document(1, "Apache 2.0 style Apache License ideas")]
    )
    (row,) = collect_rows(scan_licenses(docs_df, model))
    assert row["license"] == "unknown" and row["notices"][0]["family"] == "Apache"


def test_texts_without_notices_have_unknown_license(
    spark, corpus, corpus_dir, no_corpus_dir
):
    rows = collect_rows(jobs.document_licenses(spark, corpus_dir))
    predictions = [
        (row["license"], row["probability"], row["families"]) for row in rows
    ]
    assert predictions == [("unknown", None, [])] * len(corpus["documents"])
    assert jobs.document_licenses(spark, no_corpus_dir).count() == 0
