"""Licence statements and their inheritance. The files are made up for the test."""

from pathlib import Path

import pytest

from shelfwise.llm.licences import Matcher, find_licences


def test_nearest_directory_applies(spark):
    rows = [
        ("LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("a/b/LICENCE.txt", "Licensed under the Apache License, Version 2.0"), ("a/b/c/d/x.py", "print(1)"),
        ("a/x.py", None), ("top.py", ""), ("a/b/own.py", "# some file\n# Released under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.\ncode"),
        ("a/bb/y", "The driver's license was old and it rained on the permission slip."), ("a/b/c/d/x.py", "print(1)"), (None, "MIT License"),
        ("g/copying", "word " * 30_000), ("g/z", "x"),
    ]
    files = spark.createDataFrame([(*r, "k") for r in rows], "path string, text string, licence string")
    found = {r.path: (r.licence, r.source) for r in find_licences(files).collect()}
    assert found == {
        "LICENSE": ("MIT", "LICENSE"), "a/b/LICENCE.txt": ("Apache-2.0", "a/b/LICENCE.txt"), "a/b/c/d/x.py": ("Apache-2.0", "a/b"),
        "a/x.py": ("MIT", ""), "top.py": ("MIT", ""), "a/b/own.py": ("CC-BY-NC-4.0", "a/b/own.py"), "a/bb/y": ("MIT", ""),
        "g/copying": ("MIT", ""), "g/z": ("MIT", "")}
    assert find_licences(files.limit(0)).count() == 0


MIT = """MIT License

Copyright (c) 2021 Some Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""

BSD_2 = """Copyright (c) 2021, Some Person

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""

CLAUSE_3 = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


@pytest.mark.parametrize("others", [10, 5000])
def test_complete_licences_headers_and_long_lines(spark, others):
    """However rare its words are among the files, a statement is found in a text of any length."""
    apache = Path(__file__).with_name("apache_2_licence.txt").read_text()
    rows = [
        ("mit/LICENSE", MIT), ("apache/LICENSE", apache), ("two/LICENSE", BSD_2.format("")), ("three/LICENSE", BSD_2.format(CLAUSE_3)),
        ("h/a.py", "# SPDX-License-Identifier: MIT\nimport os"), ("h/b.c", "/* SPDX-License-Identifier: (GPL-2.0-only OR ISC) */"),
        ("h/c.py", "x = 1  # this long line of code is, as all in this folder, licensed under the Apache License, Version 2.0 (the License), see there"),
        ("h/d.c", " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy was not given"),
        ("h/e.txt", "Released under the licence of the farm."), ("mit/x/y.py", "print(1)"), ("apache/z", None),
        *((f"o/{i}", f"some words {i} and others") for i in range(others))]
    found = {r.path: r.licence for r in find_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {path: licence for path, licence in found.items() if not path.startswith("o/")} == {
        "mit/LICENSE": "MIT", "apache/LICENSE": "Apache-2.0", "two/LICENSE": "BSD-2-Clause", "three/LICENSE": "BSD-3-Clause",
        "h/a.py": "MIT", "h/b.c": "(GPL-2.0-only OR ISC)", "h/c.py": "Apache-2.0", "h/d.c": "MPL-2.0", "h/e.txt": None,
        "mit/x/y.py": "MIT", "apache/z": "Apache-2.0"}
    assert {licence for path, licence in found.items() if path.startswith("o/")} == {None}


def test_statements_stay_with_their_text():
    """Texts are compared side by side, and one that begins with a statement lends nothing to the one before."""
    found = Matcher({}, 10).best(["nothing here", "GNU General Public License Version 3, 29 June 2007", ""])
    assert [best and best[2] for best in found] == [None, "GPL-3.0", None]
