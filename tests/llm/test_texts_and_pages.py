"""Page text, url verdicts, licences, benchmark items, quality and neighbours on small rows made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from fintally.llm import decontaminate, licenses, main_text, neighbours, quality, urls


def test_main_text_keeps_the_article_only():
    page = ("<body><nav><a href=x>Home</a></nav><div class='ad'>Buy, buy, buy now!</div><article><h1>A &amp; B</h1>"
            "<p>First,\n part. <b>Bold</b><p>Second part.</article><div id=comments>Nice, really.</div></body>")
    assert main_text.main_text(page) == "A & B\nFirst, part. Bold\nSecond part."
    assert main_text.main_text("") == main_text.main_text("<script>var t='</p>'</script>") == ""


PARTS = ["Long sentences, one after another, make up most of it. " * 5 + str(i) for i in range(60)]


def test_main_text_keeps_short_parts_of_a_long_article():
    long = "".join(f"<p>{p}</p>" for p in PARTS)
    parts = ("<ul><li>One item</li></ul><blockquote><p>Quoted</p></blockquote>"
             "<table><tr><td>Cell</td></tr></table>")
    text = "\n".join(["The heading", *PARTS, "One item", "Quoted", "Cell"])
    aside = "<div class='related'><p>Another article.</p></div><div><a href=x>More</a></div>"
    for page in (f"<article><h1>The heading</h1><div>{long}{parts}</div></article>{aside}",
                 f"<article><h1>The heading</h1><div>{long}</div><div>{parts}</div></article>{aside}",
                 f"<div><h1>The heading</h1></div><div>{long}{parts}</div>{aside}"):
        assert main_text.main_text(f"<body>{page}</body>") == text


def test_main_text_looks_into_marked_wrappers():
    article = "<h1>Title</h1>" + "".join(f"<p>{p}</p>" for p in PARTS[:3])
    text = "\n".join(["Title", *PARTS[:3]])
    around = "<div class='sidebar'><p>Elsewhere, too.</p></div><select><option>Choice</select><button>Send</button>"
    for start, end in (("<div class='has-sidebar'>", "</div>"), ("<div id='page' class='no-comments'>", "</div>"),
                       ("<form action='page.aspx'>", "</form>"), ("<div class='has-sidebar'><article>", "</article></div>")):
        assert main_text.main_text(f"<body>{start}{article}{around}{end}</body>") == text
    titled = f"<div class='has-sidebar'><article>{article}</article></div>"
    comments = "<div class='comments'>" + "".join(f"<p>{p}</p>" for p in PARTS[3:9]) + "</div>"
    for page in (f"<div>{article}</div>", titled):
        assert main_text.main_text(f"<body>{page}{comments}</body>") == text


def test_url_rules(spark):
    rows = [(1, "http://A.example.NET/en/1?q"), (2, "http://b.net"), (3, None), (4, "x.net/"), (5, "https://net/")]
    empty = spark.createDataFrame([], "url string, blocked int")
    out = urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), empty,
                          {"net/": "block", "example.net/en/": "allow"}).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in out] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.net", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("net", "/", "net/", "block")]


def test_nearest_licence_file_is_inherited(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/LICENSE", "Licensed under CC BY-NC 4.0."),
            ("a/b/x.py", ""), ("c/y.py", None), (None, None)]
    out = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.license for r in out} == {"LICENSE": "MIT", "a/LICENSE": "CC-BY-NC-4.0", "a/b/x.py": "CC-BY-NC-4.0",
                                                "c/y.py": "MIT", None: None}


def test_whole_headers_and_licence_files_are_read(spark):
    gpl = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version %d of the License, or
 * (at your option) any later version. */"""
    title = "                    GNU %s PUBLIC LICENSE\n                       Version %s\n\n Copyright (C) Free Software Foundation"
    texts = {"GPL-2.0": [title % ("GENERAL", "2, June 1991"), gpl % 2, "// SPDX-License-Identifier: GPL-2.0-or-later"],
             "GPL-3.0": [title % ("GENERAL", "3, 29 June 2007"), gpl % 3, "# SPDX-License-Identifier: GPL-3.0-only\nimport os"],
             "LGPL-2.1": [title % ("LESSER GENERAL", "2.1, February 1999")], "MIT": ["/* SPDX-License-Identifier: MIT */"],
             "MIT OR Apache-2.0": ["# SPDX-License-Identifier: MIT OR Apache-2.0"]}
    rows = [(f"{name}/{i}", text) for name, some in texts.items() for i, text in enumerate(some)]
    rows += [("old/COPYING", texts["GPL-2.0"][0]), ("old/src/a.c", "int a;")]
    found = {r.path: r.license for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: path.rsplit("/", 1)[0] for path, _ in rows[:-2]} | {"old/COPYING": "GPL-2.0", "old/src/a.c": "GPL-2.0"}


def test_deep_elements_are_weighed_by_their_whole_path():
    deep, text = "<div>" * 70, "A long sentence of the article, with its commas, goes on and on. " * 20
    page = f"<body><section>{deep}<p>{text}</p>{'</div>' * 70}</section><table><td>{deep}<p>All rights reserved</p></table>"
    assert main_text.main_text(page) == text.strip()
    assert main_text.main_text("<div>" * 20_000 + "Some text.") == "Some text."


def test_items_with_other_values_are_found(spark):
    item = "A train leaves with 12 people and 12 bags, then Anna adds 5 more bags; how many bags does the train carry now?"
    texts = [f"Well. {item}", item.replace("12", "31").replace("Anna", "Omar"), item.replace("12", "9", 1), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(7, item), (8, None)], "item_id int, text string")
    found = decontaminate.contaminated_documents(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7)}


def test_renamed_sentence_starts_and_short_items_are_found(spark):
    item = "Tom has 5 apples in a bag. Tom buys 3 more apples. The bag holds 20 apples. How many more fit in?"
    texts = [f"Hello. {item}", item.replace("Tom", "Anna").replace("20", "30"), item.replace("Tom", "Anna", 1),
             item.replace("The bag", "A bag"), "Name the largest planet of all.", "Name the largest ocean of all.",
             "It is 7 km.", "It is 8 km.", "Tom has a bag. The apples are in it.", None]
    docs = spark.createDataFrame([*enumerate(texts), (1, texts[1])], "doc_id int, text string")
    items = spark.createDataFrame([(1, item), (2, "the largest planet"), (3, "7 km"), (4, "")], "item_id int, text string")
    found = decontaminate.contaminated_documents(docs, items).collect()
    # With one name or article changed (2, 3) a text is still a near copy.
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 2), (6, 3)]
    assert decontaminate.contaminated_documents(docs.limit(0), items).count() == 0
    assert decontaminate.contaminated_documents(docs, items.limit(0)).count() == 0


def test_quality_without_labels_is_constant(spark):
    docs = spark.createDataFrame([(1, None), (2, "Some words.")], "doc_id int, text string")
    model = quality.learn(docs, spark.createDataFrame([], "doc_id int, quality int"))
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5, 0.5]


def test_neighbours_of_few_rows_are_exact(spark):
    data = np.random.default_rng(2).normal(size=(60, 4)).tolist()
    rows = [*enumerate(data), (60, None), (61, [0.0] * 4), (62, [float("nan")] * 4), (63, data[0])]
    out = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    unit = np.array([*data, data[0]]) / np.linalg.norm([*data, data[0]], axis=1, keepdims=True)
    ids = np.array([*range(60), 63])
    best = ids[np.argsort(-(unit @ unit[0]), kind="stable")]
    assert [r.vec_id for r in out.orderBy("rank").collect()] == [i for i in best if i != 0][:5]
