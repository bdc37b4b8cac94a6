"""License notices against hand-written expectations (texts made up for this test)."""

import pkgutil

import pytest

from quarry.llm.licenses import TEXTS, find_licenses, scan


def test_notices_are_told_apart(spark):
    texts = ["Hello\nLicensed under CC BY 4.0.", "Licensed under CC BY-NC 4.0.", "a driving license", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.line_no, r.license) for r in scan(df).collect()) == [(0, 1, "CC-BY-4.0"), (1, 0, "CC-BY-NC-4.0")]


def test_notices_in_long_texts_repeated_rows_and_versions(docs, spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    text = "word " * 50_000 + f"\n\n{notice}\n" + "word " * 50_000
    df = spark.createDataFrame([(1, text, 5), (1, text, 5), (None, notice.replace("3", "2"), None)], "doc_id long, text string, line int")
    assert sorted((r.doc_id or 0, r.line_no, r.license, r.changed_words) for r in scan(df).collect()) == [
        (0, 0, "GPL-2.0-only", 0), (1, 2, "GPL-3.0-only", 0), (1, 2, "GPL-3.0-only", 0)]
    assert scan(docs).collect() == []


@pytest.mark.parametrize("text, license", [
    ('Licensed under the Apache License, Version 2.0 (the "License");', "Apache-2.0"),
    ("You may use all of this, which is released under the MIT License, as you like.", "MIT"),
    ("MIT License", "MIT"),
    ("Released under the BSD License.", "LicenseRef-BSD"),
    ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0-only"),
    ("GPLv3+", "GPL-3.0-or-later"),
    ("# under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 2 of the\n"
     "# License, or (at your option) any later version.", "GPL-2.0-or-later"),
])
def test_names_and_headers_inside_lines_and_across_them(text, license):
    assert [x[1] for x in find_licenses(text)] == [license]


@pytest.mark.parametrize("license", TEXTS)
def test_full_texts_are_found_once_with_small_changes(license):
    text = pkgutil.get_data("quarry.llm", f"license_texts/{license}.txt").decode()
    changed = text.replace("warranties", "guarantees").replace("\n", "\n * ")
    assert [x[1] for x in find_licenses(f"İ code before\n{changed}\ncode after")] == [license]
