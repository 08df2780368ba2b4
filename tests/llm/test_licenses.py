"""Tests for licence detection and inheritance. The repositories and files are synthetic."""

import textwrap

import pytest

from tallyward.llm.license_matching import TemplateIndex
from tallyward.llm.license_templates import TEMPLATES
from tallyward.llm.licenses import scan_licenses
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows_equal, create_df

FILE_SCHEMA = "doc_id BIGINT, repo STRING, path STRING, text STRING"
MIT = "Released under the MIT License."
GPL = "This work is licensed under the GNU General Public License, version 3."
TEMPLATE_INDEX = TemplateIndex(TEMPLATES)


def detect_license_names(text: str) -> list[str]:
    return [notice["license"] for notice in TEMPLATE_INDEX.notices(text, 0.7, {})]


def test_detects_every_template_in_wrapped_header_comment(spark):
    rows = []
    for doc_id, (_, template) in enumerate(TEMPLATES):
        comment = textwrap.indent(
            textwrap.fill(template, 60, break_on_hyphens=False), " * "
        )
        text = f"/*\n * Copyright 2020 Ann Vale\n *\n{comment}\n */\nint main() {{ return frobnicate(argv); }}"
        rows.append((doc_id, "repo", f"{doc_id}.c", text))
    result = scan_licenses(create_df(spark, FILE_SCHEMA, rows)).select(
        "doc_id", "notices"
    )
    assert_rows_equal(
        result, [(doc_id, [name]) for doc_id, (name, _) in enumerate(TEMPLATES)]
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("This project is licensed under the MIT licence", ["MIT"]),
        ("Distributed under the GNU General Public License version 2.", ["GPL-2.0"]),
        ("Photos are licensed under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        (f"{MIT}\nzug wur dof gol\n{GPL}", ["GPL-3.0", "MIT"]),
        ("Licensed under the Mozilla Public License Version 1.1", ["MPL-1.1"]),
        ("Licensed under the Apache License, Version 1.1", ["NOASSERTION"]),
        (GPL.replace("version 3", "version 4"), ["NOASSERTION"]),
        ("Bring your driving license to the front desk.", []),
        ("Licensed under the Frobnitz License.", []),
        ("Copyright 2020 Ann Vale. All rights reserved.", []),
    ],
)
def test_detects_notice_variants_without_false_positives(text, expected):
    assert detect_license_names(text) == expected


def test_files_inherit_from_nearest_license_file(spark, nothing_is_small):
    rows = [
        (1, "one", "LICENSE", MIT),
        (2, "one", "main.c", "code"),
        (3, "one", "lib/COPYING.txt", GPL),
        (4, "one", "./lib/deep//er/util.c", "code"),
        (5, "one", "lib/own.c", f"code\n{MIT}"),
        (6, "one", "library/license_checker.py", "code"),
        (7, "one", "vendor/LICENSE.md", "Ask us first."),
        (8, "one", "vendor/blob.c", "code"),
        (9, "two", "lib/util.c", "code"),
        (10, "one", "future.c", GPL.replace("version 3", "version 4")),
    ]
    assert_rows_equal(
        scan_licenses(create_df(spark, FILE_SCHEMA, rows)).select(
            "doc_id", "license", "origin", "license_path"
        ),
        [
            (1, "MIT", "own", "LICENSE"),
            (2, "MIT", "inherited", "LICENSE"),
            (3, "GPL-3.0", "own", "lib/COPYING.txt"),
            (4, "GPL-3.0", "inherited", "lib/COPYING.txt"),
            (5, "MIT", "own", "lib/own.c"),
            (6, "MIT", "inherited", "LICENSE"),
            (7, "NOASSERTION", "own", "vendor/LICENSE.md"),
            (8, "NOASSERTION", "inherited", "vendor/LICENSE.md"),
            (9, None, "none", None),
            (10, "NOASSERTION", "own", "future.c"),
        ],
    )


def test_handles_edge_case_rows_and_license_file_ties(spark):
    rows = [
        (1, "r", "LICENSE-MIT", MIT),
        (2, "r", "LICENSE-GPL", GPL),
        (2, "r", "LICENSE-GPL", GPL),
    ]
    rows += [
        (None, "r", "a", None),
        (4, "r", "", ""),
        (5, None, "a", "x"),
        (6, "r", None, "x"),
        (7, None, None, MIT),
    ]
    rows += [
        (8, "r", "long", "zug wur dof.\n" * 100_000 + MIT),
        (9, "r", "after the long one", MIT),
    ]
    result = scan_licenses(
        with_clashing_columns(create_df(spark, FILE_SCHEMA, rows).coalesce(1))
    ).select("doc_id", "license")
    expected_licenses = [
        "MIT",
        "GPL-3.0",
        "GPL-3.0",
        "GPL-3.0",
        "GPL-3.0",
        None,
        None,
        "MIT",
        "MIT",
        "MIT",
    ]
    assert_rows_equal(
        result, [(row[0], name) for row, name in zip(rows, expected_licenses)]
    )
    assert scan_licenses(create_df(spark, FILE_SCHEMA, [])).isEmpty()
