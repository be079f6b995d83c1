import textwrap

import pytest

from skyloom.llm import queries
from skyloom.llm.datasets import read_corpus_table
from skyloom.llm.license_notices import TEMPLATES
from skyloom.llm.licenses import (
    generate_default_examples,
    scan_licenses,
    train_license_model,
)
from tests.helpers import assert_rows, make_df, get_physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Synthetic paragraphs whose wording does not appear in the training data.
HELD_OUT_EXAMPLES = {
    "Our toolkit is LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (see the enclosed file).": [
        "apache"
    ],
    "(c) Acme Ltd - all rights reserved worldwide": ["proprietary"],
    "Everything here was released under the MIT license in May.": ["mit"],
    "Photos licensed under CC BY-SA 4.0 unless noted.": ["cc-by-sa"],
    "Photos licensed under CC BY-NC 4.0 unless noted.": ["cc-by-nc"],
    "Available under the GNU Lesser General Public License version 3 or later.": [
        "lgpl"
    ],
    "Available under the GNU General Public License version 3 or later.": ["gpl"],
    "She studied at MIT before she got her pilot's license.": [],
    "Licensed under the Quux Research License, version 7.": [],
    "Wir gehen mit dem Hund.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    background_docs = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            *((seed, generate_text(seed)) for seed in range(80)),
        ],
    )
    return train_license_model(generate_default_examples(background_docs))


def test_classifies_templates_and_held_out_examples(spark, model):
    expected = HELD_OUT_EXAMPLES | {
        text: [family] for family, texts in TEMPLATES.items() for text in texts
    }
    assert (
        dict(
            rows(
                scan_licenses(make_documents_df(spark, enumerate(expected)), model),
                "text",
                "licenses",
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("width", "margin", "line_end"),
    [(72, "# ", "\n"), (79, " * ", "\r\n"), (100, "", "\n")],
)
def test_line_wrapped_notice_is_one_paragraph(spark, model, width, margin, line_end):
    def embed_wrapped_notice(notice):
        lines = textwrap.wrap(
            notice, width, initial_indent=margin, subsequent_indent=margin
        )
        return line_end.join([generate_text(1), *lines, "", "All rights reserved."])

    families = ("agpl", "bsd", "gpl", "lgpl", "mit", "mpl")
    scanned = scan_licenses(
        make_documents_df(
            spark,
            enumerate(embed_wrapped_notice(TEMPLATES[name][1]) for name in families),
        ),
        model,
    )
    expected = [
        (doc_id, [family, "proprietary"], [1, 3])
        for doc_id, family in enumerate(families)
    ]
    assert_rows(scanned, expected, "doc_id", "licenses", "notices.paragraph")


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    scanned = scan_licenses(
        make_documents_df(spark, [(1, "All rights reserved.")]),
        model,
        {"proprietary": ["Keep out now"]},
    )
    assert rows(scanned, "licenses", "notices.family", "notices.confirmed") == [
        ([], ["proprietary"], [False])
    ]


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    long_text = "\n".join(
        [
            *(generate_text(seed) for seed in range(400)),
            *["All rights reserved.", TEMPLATES["mit"][0]] * 2,
        ]
    )
    data = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    scanned = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, data), "licenses", "notices"),
        model,
    )
    long_text_findings = (["mit", "proprietary"], [400, 401, 402, 403])
    expected = [
        (doc_id, "mine", *(long_text_findings if doc_id is None else ([], [])))
        for doc_id, _ in data
    ]
    assert_rows(scanned, expected, "doc_id", "row", "licenses", "notices.paragraph")
    assert scan_licenses(make_documents_df(spark, []), model).isEmpty()


def test_model_without_valid_examples_detects_no_notices(spark):
    empty_model = train_license_model(
        make_df(
            spark, "paragraph string, family string", [(None, "mit"), ("text", None)]
        )
    )
    assert rows(
        scan_licenses(
            make_documents_df(spark, [(1, "All rights reserved.")]), empty_model
        ),
        "notices",
    ) == [([],)]


def test_scans_corpus_without_python_udfs_or_shuffles(spark, medium_data):
    family_by_phrase = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General": "gpl",
        "MIT License": "mit",
    }
    family_by_phrase["All rights reserved"] = "proprietary"
    texts = rows(read_corpus_table(spark, medium_data, "documents"), "doc_id", "text")
    findings = queries.license_findings(spark, medium_data)
    expected = [
        (
            doc_id,
            [family for phrase, family in family_by_phrase.items() if phrase in text],
        )
        for doc_id, text in texts
    ]
    assert_rows(findings, expected, "doc_id", "licenses")
    assert_native_plan(findings)
    assert "Exchange" not in get_physical_plan(findings)
