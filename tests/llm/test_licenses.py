"""Tests for license detection and inheritance on a synthetic file tree."""

import math
import textwrap

import pytest

from clubmart.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from clubmart.llm.licenses import UNKNOWN, scan_licenses
from tests.llm.support import collect_by_id, generate_text, with_clashing_columns
from tests.support import assert_rows, make_df

FILES_SCHEMA = "doc_id long, path string, text string"


def make_license_header(name):
    notice = next(text for identifier, text in TEMPLATES if identifier == name)
    comment = textwrap.indent(textwrap.fill(notice, 70), " * ")
    return f"/*\n * Copyright (c) 2020 Some One. All rights reserved.\n *\n{comment}\n */\nint x;"


def test_detects_license_notices_anywhere_in_a_file(spark):
    cases = [
        (make_license_header(name), name)
        for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0")
    ]
    cases += [
        (make_license_header(name), name)
        for name in ("GPL-3.0", "LGPL-2.1", "AGPL-3.0", "Apache-2.0")
    ]
    cases += [
        ("# SPDX-License-Identifier: GPL-2.0-or-later\nx = 1", "GPL-2.0"),
        (
            f"{generate_text(60_000, 1)}\nLicensed under CC BY-NC 4.0.\n{generate_text(9, 2)}",
            "CC-BY-NC-4.0",
        ),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("This code is released under the MIT License.", "MIT"),
        ("Copyright 2020 Some One. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("Licensed under the Frobnitz License.", None),
        ("She got her driving license at MIT under a cloud.", None),
    ]
    rows = [
        (doc_id, f"{doc_id}/file.c", text) for doc_id, (text, _) in enumerate(cases)
    ]
    rows_by_id = collect_by_id(scan_licenses(make_df(spark, FILES_SCHEMA, rows)))
    assert [rows_by_id[doc_id].license for doc_id in range(len(cases))] == [
        name for _, name in cases
    ]
    for row in rows_by_id.values():
        assert set(row.stated) - {ALL_RIGHTS_RESERVED} <= {row.license}


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    templates = [("A", "license alpha"), ("B", "license beta")]
    files_df = make_df(spark, FILES_SCHEMA, [(1, "x", "License alpha, alpha gamma")])
    common_idf = 1
    rare_idf = 1 + math.log(3 / 2)
    unseen_idf = 1 + math.log(3)
    repeated_tf = 1 + math.log(2)
    norm_product = math.hypot(common_idf, rare_idf) * math.hypot(
        common_idf, repeated_tf * rare_idf, unseen_idf
    )
    row = scan_licenses(files_df, templates, min_similarity=0.1).first()
    assert (row.license, row.stated) == ("A", ["A"])
    assert row.similarity == pytest.approx(
        (1 + repeated_tf * rare_idf**2) / norm_product, abs=1e-6
    )


@pytest.mark.usefixtures("large_scale_plans")
def test_inherits_from_nearest_license_file(spark):
    mit = "The MIT License"
    isc = "Released under the ISC License"
    cases = [
        ("repo/LICENSE.md", mit, "MIT", "license_file", "repo/LICENSE.md"),
        *2 * [("repo/a/b/c.py", "x", "MIT", "inherited", "repo/LICENSE.md")],
        ("./repo//a/own.py", f"# {isc}", "ISC", "header", "./repo//a/own.py"),
        ("/repo/license.py", None, "MIT", "inherited", "repo/LICENSE.md"),
        ("repo/v/LICENSE-MIT", mit, "MIT", "license_file", "repo/v/LICENSE-MIT"),
        ("repo/v/COPYING", isc, "ISC", "license_file", "repo/v/COPYING"),
        ("repo/v/w/d.py", "", "ISC", "inherited", "repo/v/COPYING"),
        ("repo/vv/e.py", "x", "MIT", "inherited", "repo/LICENSE.md"),
        (
            "repo/odd/licence",
            "Ask us first.",
            UNKNOWN,
            "license_file",
            "repo/odd/licence",
        ),
        ("repo/odd/f.py", "x", UNKNOWN, "inherited", "repo/odd/licence"),
        ("repo2/g.py", "x", None, "none", None),
        ("top.py", "x", None, "none", None),
        (None, "x", None, "none", None),
        (None, mit, "MIT", "header", None),
    ]
    files_df = with_clashing_columns(
        make_df(spark, FILES_SCHEMA, [(None, *row[:2]) for row in cases])
    )
    result_df = scan_licenses(files_df).select(
        "path", "license", "origin", "license_path"
    )
    assert_rows(result_df, [(path, *expected) for path, _, *expected in cases])


def test_handles_root_license_and_empty_input(spark):
    rows = [(1, "LICENSE", "MIT License"), (2, "a", ""), (3, "b/c", ""), (4, None, "")]
    files_df = make_df(spark, FILES_SCHEMA, rows)
    result_df = scan_licenses(files_df).select("doc_id", "license")
    assert_rows(result_df, [(1, "MIT"), (2, "MIT"), (3, "MIT"), (4, None)])
    assert scan_licenses(files_df.limit(0)).count() == 0
