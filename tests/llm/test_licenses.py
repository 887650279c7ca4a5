import math
import re
from collections import Counter

import pytest

from tallyhouse.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    UNRECOGNISED,
)
from tallyhouse.llm.licenses import UNKNOWN_IDF, scan_licenses
from tests.llm.corpus import collect_by_id, generate_text

FILE_SCHEMA = "doc_id long, source string, path string, text string"
# The copyright holders and projects in these notices are fictional.
APACHE_HEADER = """# Copyright 2020 Example Widgets.
# All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
import os"""
GPL_HEADER = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details. */"""
BSD_HEADER = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# * Redistributions of source code must retain the above copyright
# notice, this list of conditions and the following disclaimer.
# * Redistributions in binary form must reproduce the above
# copyright notice, this list of conditions and the following disclaimer
# in the documentation and/or other materials provided with the
# distribution.
# * Neither the name of Example Widgets nor the names of its
# contributors may be used to endorse or promote products derived from
# this software without specific prior written permission."""
BSD_DISCLAIMER = """#
# THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
# "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
# LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
# A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
# OWNER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
# SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
# LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
# DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
# THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
# (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
# OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ISC_HEADER = """# Permission to use, copy, modify, and/or distribute this software for any
# purpose with or without fee is hereby granted, provided that the above
# copyright notice and this permission notice appear in all copies.
#
# THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
# WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
# MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
# ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
# WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
# ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
# OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
MPL_HEADER = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
CROSS_REFERENCING_LICENSE_TEXT = """GNU LESSER GENERAL PUBLIC LICENSE
Version 3, 29 June 2007, as amended

Copies may also be
distributed under the terms of the GNU General Public License, version 3."""
MIT_TEXT = "Copyright (c) Nobody\n\n" + max(
    (text for name, text in TEMPLATES if name == "MIT"), key=len
)


def test_files_use_own_license_or_inherit_from_nearest_directory(spark):
    cases = [
        ("one", "LICENSE", MIT_TEXT, "MIT", "license_file", "LICENSE"),
        ("one", "a.py", "print(1)", "MIT", "inherited", "LICENSE"),
        ("one", "src/deep/er/b.py", None, "MIT", "inherited", "LICENSE"),
        ("one", "src/c.py", APACHE_HEADER, "Apache-2.0", "header", "src/c.py"),
        ("one", "src/license.py", "", "MIT", "inherited", "LICENSE"),
        (
            "one",
            "vendor/COPYING.txt",
            GPL_HEADER,
            "GPL-2.0",
            "license_file",
            "vendor/COPYING.txt",
        ),
        (
            "one",
            "./vendor//lib/d.c",
            "We sell software licenses.",
            "GPL-2.0",
            "inherited",
            "vendor/COPYING.txt",
        ),
        ("one", "vendored/e.c", "x", "MIT", "inherited", "LICENSE"),
        (
            "one",
            "odd/LICENCE",
            "Ask us first.",
            UNRECOGNISED,
            "license_file",
            "odd/LICENCE",
        ),
        ("one", "odd/f.c", "x", UNRECOGNISED, "inherited", "odd/LICENCE"),
        ("two", "a.py", "x", None, "none", None),
        (
            "two",
            "g.txt",
            generate_text(1, 60_000) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "g.txt",
        ),
        ("two", "h.txt", "ALL RIGHTS RESERVED", ALL_RIGHTS_RESERVED, "header", "h.txt"),
        (
            "two",
            "j.md",
            "This project is licensed under the Foo License; see the LICENSE file.",
            None,
            "none",
            None,
        ),
        (
            "three",
            "COPYING",
            CROSS_REFERENCING_LICENSE_TEXT,
            "LGPL-3.0",
            "license_file",
            "COPYING",
        ),
        ("one", None, "x", None, "none", None),
        (None, "LICENSE", MIT_TEXT, "MIT", "license_file", "LICENSE"),
        (None, "i.py", "x", None, "none", None),
    ]
    rows = [(n, *case[:3], "x", "y") for n, case in enumerate(cases)]
    actual = collect_by_id(
        scan_licenses(
            spark.createDataFrame(rows, f"{FILE_SCHEMA}, license string, file string")
        )
    )
    assert [
        (actual[n].license, actual[n].origin, actual[n].license_path)
        for n in range(len(cases))
    ] == [case[3:] for case in cases]


def test_header_scoring_includes_lines_without_license_keywords(spark):
    two_clause_header = "\n".join(BSD_HEADER.splitlines()[:-3])
    cases = [
        (BSD_HEADER, "BSD-3-Clause"),
        (MPL_HEADER, "MPL-2.0"),
        (f"{generate_text(1, 200)}\n{MPL_HEADER}\n{generate_text(2, 200)}", "MPL-2.0"),
        (
            f"# Copyright Example Widgets.\n# All rights reserved.\n#\n{BSD_HEADER}\n{BSD_DISCLAIMER}",
            "BSD-3-Clause",
        ),
        (f"{two_clause_header}\n{BSD_DISCLAIMER}", "BSD-2-Clause"),
        (ISC_HEADER, "ISC"),
        (f"{GPL_HEADER}\n{generate_text(3, 200)}\nimport permissions", "GPL-2.0"),
    ]
    rows = [(n, "s", f"{n}.c", text) for n, (text, _) in enumerate(cases)]
    actual = collect_by_id(scan_licenses(spark.createDataFrame(rows, FILE_SCHEMA)))
    assert [actual[n].license for n in range(len(cases))] == [name for _, name in cases]
    assert all(actual[n].similarity > 0.9 for n in range(3))


def test_similarity_matches_reference_tfidf_cosine(spark):
    def count_terms(text):
        return Counter(re.findall(r"\d+(?:\.\d+)*|[a-z][a-z\d]*", text.lower()))

    doc_frequencies = Counter(
        term for _, text in TEMPLATES for term in count_terms(text)
    )
    idf = {
        term: math.log((len(TEMPLATES) + 1) / count)
        for term, count in doc_frequencies.items()
    }

    def to_unit_vector(text):
        vector = {
            term: (1 + math.log(count)) * idf.get(term, UNKNOWN_IDF)
            for term, count in count_terms(text).items()
        }
        return {
            term: value / math.hypot(*vector.values()) for term, value in vector.items()
        }

    lines = [
        "Released under the MIT License, the MIT.",
        "Now licensed under the GNU General Public License, version 3",
    ]
    actual = collect_by_id(
        scan_licenses(
            spark.createDataFrame(
                [(n, "s", None, line) for n, line in enumerate(lines)], FILE_SCHEMA
            )
        )
    )
    for n, line in enumerate(lines):
        term_weights = to_unit_vector(line).items()
        cosines = [
            (
                sum(
                    to_unit_vector(text).get(term, 0) * value
                    for term, value in term_weights
                ),
                name,
            )
            for name, text in TEMPLATES
        ]
        assert (actual[n].similarity, actual[n].license) == (
            pytest.approx(max(cosines)[0], abs=1e-6),
            max(cosines)[1],
        )


def test_handles_ties_duplicate_rows_and_empty_input(spark):
    rows = [(1, "s", "LICENSE-MIT", "Released under the MIT License.")] * 2 + [
        (None, "s", "a.c", "x")
    ] * 2
    files_df = spark.createDataFrame(
        [*rows, (2, "s", "LICENSE-ISC", "Released under the ISC License.")], FILE_SCHEMA
    )
    actual = Counter(
        (row.doc_id, row.license, row.similarity)
        for row in scan_licenses(files_df).collect()
    )
    assert actual == {(1, "MIT", 1.0): 2, (2, "ISC", 1.0): 1, (None, "MIT", 1.0): 2}
    assert scan_licenses(files_df.limit(0)).count() == 0
