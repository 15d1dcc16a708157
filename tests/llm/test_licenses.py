"""Tests for license detection and inheritance. All files and authors are fictional."""

from __future__ import annotations

import random
import textwrap

import pytest

from consort.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    UNVERSIONED_PREFIX,
    load_full_license_texts,
    get_default_templates,
)
from consort.llm.licenses import UNRECOGNISED, scan_licenses
from consort.llm.queries import file_licenses, read_table
from tests.llm import plain_licenses
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)
from tests.sessions import get_physical_plan

FILES_SCHEMA = "path string, text string"

# A header with 1990s wording and line wrapping that differs from every template.
OLD_LIBRARY_HEADER = """/* frob.c -- frobnicate things
 * Copyright (C) 1999 A. Nonymous
 *
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 *
 * This library is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
 * Lesser General Public License for more details.
 *
 * You should have received a copy of the GNU Lesser General Public
 * License along with this library; if not, write to the Free Software
 * Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA  02111-1307  USA
 */
int main(void) { return 3; }
"""


def header(license_id: str) -> str:
    notice = [
        text
        for text in get_default_templates()[license_id]
        if text != load_full_license_texts().get(license_id)
    ][-1]
    lines = ["Copyright 2020 A. Nonymous. All rights reserved.", notice]
    return "".join(f" * {line}\n" for line in "\n\n".join(lines).split("\n")) + prose(
        1, 20
    )


def test_detects_headers_and_notices_anywhere_in_file(spark):
    names = [
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "MIT",
    ]
    cases = {header(name): name for name in names} | {
        "# SPDX-License-Identifier: MPL-2.0\nimport os": "MPL-2.0",
        f"{prose(2, 8000)} Released under the MIT Licence. {prose(3)}": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "LICENSED UNDER GPLv3": "GPL-3.0",
        "Released under the GPLv3.": "GPL-3.0",
        "Distributed under the terms of Apache-2.0.": "Apache-2.0",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "/* SPDX-License-Identifier: MIT */": "MIT",
        "See the GNU General Public License for more details.": f"{UNVERSIONED_PREFIX}GPL",
        OLD_LIBRARY_HEADER: "LGPL-2.1",
        "Komm mit. Mit dir.\n2.1\nApache\nBy nd.": None,
        f"{prose(4)}\nAll rights reserved.": ALL_RIGHTS_RESERVED,
        "She lost her driving license and asked for permission to walk.": None,
        prose(5): None,
        "": None,
        None: None,
    }
    files_df = with_conflicting_columns(
        table(spark, [(None, text) for text in cases] * 2, FILES_SCHEMA), "license"
    )
    result_df = scan_licenses(files_df)
    rows = result_df.collect()
    assert_conflicting_columns_preserved(rows)
    assert [row.license for row in rows] == [*cases.values()] * 2
    assert "Python" not in get_physical_plan(result_df)


def test_files_inherit_from_nearest_license_file(stressed):
    files = {
        "one/LICENSE": (header("MIT"), "MIT", "one/LICENSE"),
        "one/own.c": (header("ISC"), "ISC", "one/own.c"),
        "one/a/b/c/deep.c": (None, "MIT", "one/LICENSE"),
        "one/lib/COPYING.txt": (header("GPL-2.0"), "GPL-2.0", "one/lib/COPYING.txt"),
        "one//lib/./x/y.c": ("", "GPL-2.0", "one/lib/COPYING.txt"),
        "one/library/license.py": ("pass", "MIT", "one/LICENSE"),
        "one/odd/LICENSE": (None, UNRECOGNISED, "one/odd/LICENSE"),
        "one/odd/z.c": ("", UNRECOGNISED, "one/odd/LICENSE"),
        "dual/LICENSE-MIT": ("MIT License", "MIT", "dual/LICENSE-MIT"),
        "dual/LICENSE-ISC": ("ISC License", "ISC", "dual/LICENSE-ISC"),
        "dual/tie.c": ("", "ISC", "dual/LICENSE-ISC"),
        "two/x.c": ("", None, None),
        "": ("", None, None),
        **{f"one/busy/{n}.c": ("", "MIT", "one/LICENSE") for n in range(30)},
    }
    rows = scan_licenses(
        table(stressed, [(p, f[0]) for p, f in files.items()], FILES_SCHEMA)
    ).collect()
    assert {
        row.path: (row.text, row.license, row.license_path) for row in rows
    } == files
    assert len(rows) == len(files)
    assert all(
        row.inherited == (row.license and row.path != row.license_path) for row in rows
    )


def test_similarity_is_tf_idf_cosine(spark):
    templates = {"Red": ["red license"], "Blue": ["blue license"]}
    common_idf = 1.0
    rare_idf = 1.405465108
    unseen_idf = 2.098612289
    template_norm_sq = common_idf**2 + 2 * rare_idf**2
    [row] = scan_licenses(
        table(spark, [("x", "Big red license")], FILES_SCHEMA), templates
    ).collect()
    assert row.license == "Red"
    assert row.similarity == pytest.approx(
        (template_norm_sq / (template_norm_sq + 2 * unseen_idf**2)) ** 0.5
    )
    assert scan_licenses(table(spark, [], FILES_SCHEMA), templates).collect() == []


def test_identifies_full_license_texts_even_when_truncated_or_renamed(spark):
    files = []
    for name, text in load_full_license_texts().items():
        terms = textwrap.fill(text.partition("END OF TERMS AND CONDITIONS")[0], 50)
        files += [
            (f"{name}/COPYING", text),
            (f"{name}/src/main.c", "int main;"),
            (
                f"{name}/abridged/LICENSE.md",
                f"Frob, by A. Nonymous. All rights reserved.\n{terms}",
            ),
            (f"{name}/doc/terms", text),
        ]
    rows = scan_licenses(table(spark, files, FILES_SCHEMA)).collect()
    assert {row.path: row.license for row in rows} == {
        p: p.split("/")[0] for p, _ in files
    }
    assert [row.path for row in rows if row.inherited] == [
        path for path, _ in files[1::4]
    ]
    assert {"GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0"} < set(
        load_full_license_texts()
    )


def test_query_matches_brute_force_scan(spark, small_tables):
    rng = random.Random(4)
    templates = get_default_templates()
    texts = [row.text for row in read_table(spark, small_tables, "documents").collect()]
    # Add deliberately corrupted notices, many of which score near the similarity threshold.
    for notice in [
        text for variants in templates.values() for text in variants if len(text) < 2000
    ] * 3:
        sampled_words = [word for word in notice.split() if rng.random() < 0.85]
        noise = ["", "", "", "\n", ". ", "frob ", "see the ", "license "]
        texts.append("".join(f"{word} {rng.choice(noise)}" for word in sampled_words))
    files = {}
    for i, text in enumerate(texts):
        directories = rng.choices("abcd", k=rng.randint(1, 4))
        files["/".join([*directories, f"{'LICENSE-' * (i % 12 == 0)}{i}"])] = text

    rows = file_licenses(table(spark, list(files.items()), FILES_SCHEMA)).collect()
    expected = plain_licenses.scan(files, templates)
    assert len(rows) == len(files) and sum(bool(row.own_license) for row in rows) > 100
    for row in rows:
        assert (row.license, row.similarity, row.license_path) == pytest.approx(
            expected[row.path]
        )
