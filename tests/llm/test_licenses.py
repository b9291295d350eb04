"""Tests for license detection, using synthetic notices and documents."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillfold.llm.license_templates import LicenseTemplate, build_default_templates
from tillfold.llm.licenses import TemplateIndex, scan_licenses
from tillfold.llm.texts import TextBlock

DEFAULT_INDEX = TemplateIndex(build_default_templates(), 0.8)
FULL_TEXTS = {
    template.license_id: template.text
    for template in reversed(build_default_templates())
}


def detect_license_ids(text):
    return [match.license_id for match in DEFAULT_INDEX.scan(TextBlock([text]))[0]]


def dice(left, right):
    left, right = (Counter(zip(words, words[1:])) for words in (left, right))
    return 2 * (left & right).total() / (left.total() + right.total())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=12), min_size=1, max_size=4),
    st.text("abcd", max_size=25),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_size_pruning_has_no_false_negatives(templates, words, threshold):
    index = TemplateIndex(
        [LicenseTemplate(template, " ".join(template)) for template in templates],
        threshold,
    )
    matches = index.scan(TextBlock(["a b", " ".join(words)]))[1]
    spans = [words[start:end] for end in range(len(words) + 1) for start in range(end)]
    assert bool(matches) == any(
        dice(span, text) >= threshold for span in spans for text in templates
    )
    for match in matches:
        assert match.dice == dice(
            " ".join(words)[match.start : match.end].split(), match.license_id
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under the MIT License.", ["MIT"]),
        ("// LICENCED UNDER THE\n// Apache Licence, Version 2.0", ["Apache-2.0"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        (
            "licensed under the GNU Lesser General Public License, version 3",
            ["LGPL-3.0"],
        ),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
        (
            "All rights reserved. Parts released under CC0.",
            ["CC0-1.0", "LicenseRef-All-Rights-Reserved"],
        ),
        ("Licensed under the Apache License, Version 7.", []),
        ("Released under the Pretend License by a student of MIT.", []),
    ],
)
def test_detects_license_notices(text, expected):
    assert (
        detect_license_ids(f"{generate_text(1)} {text} {generate_text(2)}") == expected
    )


@pytest.mark.parametrize(
    "license_id", ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "AGPL-3.0"]
)
def test_distinguishes_edited_text_from_similar_licenses(license_id):
    assert detect_license_ids(
        FULL_TEXTS[license_id].replace(" and", " as well as", 1)
    ) == [license_id]


@pytest.mark.parametrize(
    ("name", "version", "expected"),
    [
        ("General", "2", "GPL-2.0"),
        ("General", "3", "GPL-3.0"),
        ("Lesser General", "2.1", "LGPL-2.1"),
        ("Lesser General", "3", "LGPL-3.0"),
        ("Affero General", "3", "AGPL-3.0"),
    ],
)
def test_distinguishes_single_version_gnu_headers(name, version, expected):
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
        f" {name} Public License as published by the Free Software Foundation; version {version} of the"
        " License."
    )
    assert detect_license_ids(f"{generate_text(1)} {header} {generate_text(2)}") == [
        expected
    ]


def test_header_with_reworded_name_matches_closest_template():
    assert detect_license_ids(
        FULL_TEXTS["MPL-2.0"].replace("Public License", "License")
    ) == ["MPL-2.0"]


def test_allows_words_between_license_name_and_version():
    assert detect_license_ids(
        "Licensed under the GNU General Public License (GPL), version 3."
    ) == ["GPL-3.0"]


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License"
    long_text = f"{generate_text(1, 60_000)} İ 🙂 {notice}."
    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, long_text), (1, long_text)]),
        "matches",
        "dice",
    )
    result_df = scan_licenses(docs)
    rows_by_id = collect_by_id(result_df)
    assert result_df.count() == len(EDGE_CASE_ROWS) + 2
    licensed_row = rows_by_id.pop(1)
    assert (licensed_row.license_id, licensed_row.dice) == ("MIT", 1)
    assert [long_text[match.start : match.end] for match in licensed_row.matches] == [
        notice
    ]
    assert all(
        (row.license_id, row.dice, row.matches) == (None, None, [])
        for row in rows_by_id.values()
    )


def test_breaks_ties_by_license_id(spark):
    templates = [
        LicenseTemplate("B", "free for all"),
        LicenseTemplate("A", "free for all"),
    ]
    assert (
        scan_licenses(create_documents_df(spark, [(1, "Free for all!")]), templates)
        .first()
        .license_id
        == "A"
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
