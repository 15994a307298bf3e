"""Licence scans against a plain computation of likeness, on texts made up for the test."""

import math
import re
from collections import Counter

import pytest

from fintally.llm import licenses

MIT = licenses.TEMPLATES["MIT"][1]


def plain_vector(text, templates):
    """TF-IDF weights of a text, scaled to length one."""
    cut = [set(re.findall("[a-z]+|[0-9]+", t.lower())) for t in templates]
    weights = {term: (1 + math.log(n)) * (1 + math.log((1 + len(cut)) / (1 + sum(term in c for c in cut))))
               for term, n in Counter(re.findall("[a-z]+|[0-9]+", text.lower())).items()}
    size = math.sqrt(sum(w * w for w in weights.values()))
    return {term: w / size for term, w in weights.items()}


def test_likeness_equals_the_plain_cosine(spark):
    texts = [(name, text) for name, some in licenses.TEMPLATES.items() for text in some]
    every = [text for _, text in texts]
    vectors = [(name, plain_vector(text, every)) for name, text in texts]
    notices = ["released under the mit license", "this work is under the gnu general public license version 3 as of 2020",
               "unknown words beside a license of the software foundation", re.sub("[^a-z]+", " ", MIT.lower())[:600].strip()]
    rows = spark.createDataFrame([(str(i), words) for i, words in enumerate([*notices, "zzz qqq"])], "notice string, words string")
    found = {r.notice: r for r in licenses.likeliest_templates(rows, licenses.known_templates(spark)).collect()}
    assert set(found) == {str(i) for i in range(len(notices))}
    for i, words in enumerate(notices):
        own = plain_vector(words, every)
        best = max((round(sum(w * vector.get(t, 0) for t, w in own.items()), 9), name) for name, vector in vectors)
        assert found[str(i)].license == best[1]
        assert found[str(i)].score == pytest.approx(best[0], abs=2e-6)


def test_whole_texts_and_headers_with_changes(spark):
    gpl = licenses.TEMPLATES["GPL-2.0"][-1].replace("\n", "\n * ").replace("This program", "Foo")
    apache = licenses.TEMPLATES["Apache-2.0"][2]
    bsd = {name: "Copyright 2020, The Authors\n\n" + licenses.TEMPLATES[name][1].replace("copyright holder", "Foo project")
           for name in ("BSD-2-Clause", "BSD-3-Clause")}
    texts = {"a/gpl.c": (f"/*\n * foo.c: does things\n *\n * {gpl}\n */\nint license = 3;", "GPL-2.0"),
             "a/apache.py": ("#!/bin/python\n# Copyright 2020 Foo\n#\n# " + apache.replace("\n", "\n# ") + "\nimport os", "Apache-2.0"),
             "a/README": ("Foo does things.\n\n" + MIT.replace("subject to", "subject\nto"), "MIT"),
             "a/wrapped.txt": ("Some words come first. This text is released under the\nMIT license. More words follow.", "MIT"),
             "two/COPYING": (bsd["BSD-2-Clause"], "BSD-2-Clause"), "three/LICENSE.txt": (bsd["BSD-3-Clause"], "BSD-3-Clause"),
             "a/gpl3.c": (f"/* {licenses.TEMPLATES['GPL-3.0'][-1]} */".replace("GNU General Public License", "\nGNU General Public License\n"),
                          "GPL-3.0"),
             "a/unversioned.c": ("// Foo is licensed under the GNU Lesser General Public License.", "LGPL"),
             "b/none.txt": ("A driver needs a licence to drive a bus in this city, and so does a pilot.", None),
             "b/long.txt": ("word " * 300_000 + ".\n" + "line\n" * 50_000 + "Licensed under CC BY 4.0.\n", "CC-BY-4.0")}
    rows = [(path, text) for path, (text, _) in texts.items()]
    out = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.license for r in out} == {path: name for path, (_, name) in texts.items()}


def test_repeated_rows_clashing_columns_and_no_rows(spark):
    rows = [("x/LICENSE", "Released under the MIT License.", "old", 5, 1, "n")] + 2 * [("x/y/a", None, "old", 5, 1, "n")]
    files = spark.createDataFrame(rows, "path string, text string, License string, `row` int, folder int, `a.b` string")
    out = licenses.file_licenses(files)
    assert out.columns == ["path", "row", "folder", "a.b", "license", "license_score", "license_from"]
    assert sorted(map(tuple, out.collect())) == [("x/LICENSE", 5, 1, "n", "MIT", 1.0, "own")] + 2 * [("x/y/a", 5, 1, "n", "MIT", 1.0, "x")]
    assert licenses.file_licenses(files.limit(0)).count() == 0


def test_own_templates(spark):
    own = spark.createDataFrame([("Foo-1", "The Foo license lets you do as you please"), ("Bar", None)], "license string, text string")
    files = spark.createDataFrame([("f", "The Foo license lets you do as you please.")], "path string, text string")
    assert licenses.file_licenses(files, templates=own).first().license == "Foo-1"
