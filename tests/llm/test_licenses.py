from __future__ import annotations

import textwrap

import pytest

from cohortspark.llm import licenses
from cohortspark.llm.license_templates import TEMPLATES, LicenseTemplate
from cohortspark.llm.licenses import with_licenses
from cohortspark.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    random_text,
    read_input_table,
    with_clashing_columns,
)


def test_detects_and_distinguishes_all_templates_in_wrapped_comments(spark):
    comments = [
        textwrap.indent(textwrap.fill(" ".join(t.wording.upper().split()), 50), " * ")
        for t in TEMPLATES
    ]
    texts = [
        f"{random_text(seed, 90)}\n{comment}\n{random_text(-seed, 90)}"
        for seed, comment in enumerate(comments)
    ]
    for template, row in zip(
        TEMPLATES,
        collect_sorted_by_id(with_licenses(make_documents(spark, texts))),
        strict=True,
    ):
        (notice,) = row["notices"]
        assert (row["license"], notice["similarity"]) == (
            template.license,
            1,
        ) and notice["saved_bytes"] > 0


def test_reports_minor_wording_differences_and_rejects_significant_ones(spark):
    expected = {
        "é This file is licensed under the MIT licence.": [
            ("MIT", "under the MIT licence", ["released"], [])
        ],
        "Licensed under the good Apache License, Version 2": [
            (
                "Apache-2.0",
                "Licensed under the good Apache License, Version 2",
                [],
                ["good"],
            )
        ],
        "Licensed under the Apache License, Version 1.1.": [],
        "It is not licensed under the Apache License, Version 2.0.": [],
        "Released under the Zlib License.": [],
        "// SPDX-License-Identifier: MIT": [
            ("MIT", "SPDX-License-Identifier: MIT", [], [])
        ],
        "// SPDX-License-Identifier: Zlib": [],
        "Distributed under the terms of the GNU General Public License v3.0": [
            (
                "GPL-3.0",
                "Distributed under the terms of the GNU General Public License v3.0",
                ["version"],
                [],
            )
        ],
        "You need a license to fish, and the rights to the river.": [],
    }
    for row in collect_sorted_by_id(
        with_licenses(make_documents(spark, list(expected)))
    ):
        text = row["text"]
        actual = [
            (
                n["license"],
                text[n["start"] : n["stop"]],
                n["missing_words"],
                n["added_words"],
            )
            for n in row["notices"]
        ]
        assert actual == expected[text]


def test_detects_terms_inserted_late_in_license_text(spark):
    full_text = max(
        (template.wording for template in TEMPLATES if template.license == "MIT"),
        key=len,
    )
    grant, rest = full_text.split(", and to")
    restricted = (
        f"{grant} for noncommercial purposes only. The Software shall not be sold"
    )
    texts = [restricted, f"{restricted}, and to{rest}", f"{grant} gladly, and to{rest}"]
    actual = collect_sorted_by_id(with_licenses(make_documents(spark, texts)))
    assert [[notice["added_words"] for notice in row["notices"]] for row in actual] == [
        [],
        [],
        [["gladly"]],
    ]


def test_keyword_and_compression_prefilters_match_exhaustive_alignment(spark):
    class ExhaustiveScanner(licenses._LicenseScanner):
        def _blocks(self, text: str) -> list[tuple[int, int]]:
            return [(0, len(text))]

    wordings = [" ".join(template.wording.split()) for template in TEMPLATES] * 2
    altered = [
        replace_random_words(wording, seed, (wording.count(" ") + seed % 8) // 20)
        for seed, wording in enumerate(wordings)
    ]
    texts = [
        f"{random_text(seed, 50)} {wording} {random_text(-seed, 50)}"
        for seed, wording in enumerate(altered)
    ]
    reference_scanner = ExhaustiveScanner(
        TEMPLATES, min_saving=-1_000, min_similarity=0.8
    )
    expected = [
        [
            (n.license, n.start, n.stop, n.added_words)
            for n in reference_scanner.notices(text)
        ]
        for text in texts
    ]
    actual = [
        row["notices"]
        for row in collect_sorted_by_id(with_licenses(make_documents(spark, texts)))
    ]
    assert [
        [(n["license"], n["start"], n["stop"], n["added_words"]) for n in notices]
        for notices in actual
    ] == expected
    assert sum(map(bool, expected)) > 0.8 * len(texts)


def test_detects_adjacent_notices_even_after_negated_notice(spark):
    notice = "licensed under the Apache License, Version 2.0"
    texts = [
        f"Part A is {notice}. Part B is {notice}. So is C: {notice}.",
        f"The data are not {notice}. The code is {notice}.",
    ]
    adjacent_row, negated_row = collect_sorted_by_id(
        with_licenses(make_documents(spark, texts))
    )
    assert [
        adjacent_row["text"][n["start"] : n["stop"]] for n in adjacent_row["notices"]
    ] == [notice] * 3
    assert [(n["license"], n["start"]) for n in negated_row["notices"]] == [
        ("Apache-2.0", texts[1].rindex(notice))
    ]


def test_detects_all_notices_in_long_text_with_many_keywords(spark):
    filler = " ".join(f"{random_text(seed, 30)} rights" for seed in range(1_500))
    text = f"All rights reserved. {filler} This work is licensed under the GNU General Public License, version 3."
    (row,) = collect_sorted_by_id(with_licenses(make_documents(spark, [text])))
    assert (
        row["licenses"] == ["GPL-3.0", "LicenseRef-All-Rights-Reserved"]
        and row["license"] == "GPL-3.0"
    )


def test_handles_edge_cases_duplicates_clashing_columns_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, *["Licensed under CC BY 4.0"] * 3]
    actual = collect_sorted_by_id(
        with_licenses(
            with_clashing_columns(
                make_documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 9, 9, None])
            )
        )
    )
    assert [row["license"] for row in actual] == [None] * len(EDGE_CASE_TEXTS) + [
        "CC-BY-4.0"
    ] * 3
    assert actual[0]["licenses"] == actual[0]["notices"] == []
    assert_preserves_other_columns(actual, ["license"])
    assert collect_sorted_by_id(with_licenses(make_documents(spark, []))) == []


def test_breaks_template_ties_by_license_name(spark):
    templates = [
        LicenseTemplate(name, "Shared under the Example License.") for name in "BA"
    ]
    assert collect_sorted_by_id(
        with_licenses(make_documents(spark, [templates[0].wording]), templates)
    )[0]["licenses"] == ["A"]
    with pytest.raises(ValueError, match="no cue word"):
        with_licenses(
            make_documents(spark, []), [LicenseTemplate("X", "Do as you please.")]
        )


def test_detects_licenses_quoted_in_sample_documents(spark, data_root):
    texts = read_input_table(data_root / "sf0.1")["text"].to_pylist()
    expected = [
        sorted({template.license for template in TEMPLATES if template.wording in text})
        for text in texts
    ]
    assert [
        row["licenses"]
        for row in collect_sorted_by_id(
            document_licenses(spark, str(data_root / "sf0.1"))
        )
    ] == expected
