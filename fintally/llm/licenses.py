"""Licences of files, by likeness to templates and by the directories above them.

The header of a file, its paragraphs and sentences on licensing, and the whole text of
a licence file are each compared with whole licence texts, standard headers and short
statements, by the cosine of sparse TF-IDF vectors. An SPDX identifier in the text
counts first. A file without a licence of its own takes that of the licence file in its
nearest ancestor directory. Everything is built from Spark column functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.common import store

LIKENESS = 0.6
SPREAD = 16  # tasks among which the rows of one join key are dealt

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """
BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
# Whole texts of short licences, standard headers and titles of long ones, and statements that name a licence.
TEMPLATES = {
    "MIT": ["Released under the MIT License", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. """ + WARRANTY],
    "ISC": ["Released under the ISC License", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License", BSD_2 + BSD_WARRANTY],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License", BSD_2 + BSD_3 + BSD_WARRANTY],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
                   """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""],
    "MPL-1.1": ["Mozilla Public License Version 1.1", """The contents of this file are subject to the Mozilla Public License
Version 1.1 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the
License at http://www.mozilla.org/MPL/"""],
    "MPL-2.0": ["Mozilla Public License Version 2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""],
    "CC-BY-4.0": ["Licensed under the Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "CC-BY-SA-4.0": ["Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License",
                     "Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License",
                     "Licensed under CC BY-NC 4.0"],
}
# GNU licences share their wordings: name, version and date go into each of these.
GNU = {"GPL-1.0": ("General", "1", "February 1989"), "GPL-2.0": ("General", "2", "June 1991"),
       "GPL-3.0": ("General", "3", "29 June 2007"), "LGPL-2.0": ("Library General", "2", "June 1991"),
       "LGPL-2.1": ("Lesser General", "2.1", "February 1999"), "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
       "AGPL-3.0": ("Affero General", "3", "19 November 2007")}
GNU_TERMS = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} Public
License as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later
version. """
GNU_TEXTS = ["GNU {0} Public License Version {1}", "GNU {0} Public License Version {1}, {2}",
             "Licensed under the GNU {0} Public License, version {1}", "Released under the {3} v{1} license",
             GNU_TERMS, GNU_TERMS + """This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public
License for more details. You should have received a copy of the GNU {0} Public License along with this program. If not, see
<https://www.gnu.org/licenses/>."""]
TEMPLATES |= {key: [text.format(*named, key.split("-")[0]) for text in GNU_TEXTS] for key, named in GNU.items()}
# Without a version these count only where nothing else in the file does.
FAMILIES = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
TEMPLATES |= {key: [text.format(name, key) for text in (
    "GNU {0} Public License", "Licensed under the GNU {0} Public License", "See the GNU {0} Public License for more details",
    "Released under the {1} license")] for key, name in FAMILIES.items()}

SPDX = r"SPDX-License-Identifier:[ \t]*((?:\(*[A-Za-z0-9.+-]+\)*)(?: (?:AND|OR|WITH) \(*[A-Za-z0-9.+-]+\)*)*)"
CUE = r"(?i)licen[cs]e|permission\s+(is\s+hereby|to\s+use)|redistribution\s+and\s+use"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
COMMENT = r"^[ \t]*(?:/?\*+/?|//+|#+|--+|;+|%+|<!--)[ \t]*"
SENTENCE_END = r"(?<=[\p{L}\d)])[.!?;]\s"


def known_templates(spark: SparkSession, texts: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """The templates as rows (license, text)."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, some in texts.items() for text in some]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _words(text: Column) -> Column:
    """Lower-case words and numbers, each after one space."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+|(?<=[a-z])(?=[0-9])|(?<=[0-9])(?=[a-z])", " "))


def _notices(text: Column, whole: Column) -> Column:
    """The words of each part of a text that can state its licence: the whole text where ``whole`` is
    true, the comment that it starts with, and paragraphs, sentences and lines on licensing."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(rf"{COMMENT}|^\s*$")), False)
    header = F.array_join(F.when(code > 0, F.slice(lines, 1, F.greatest(code - 1, F.lit(0)).cast("int"))).otherwise(lines), "\n")
    bare = F.regexp_replace(text, f"(?m){COMMENT}", "")
    paragraphs = F.filter(F.split(bare, r"\n[ \t\r]*\n"), lambda p: p.rlike(CUE))
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.concat(F.split(p, SENTENCE_END), F.split(p, rf"\n|{SENTENCE_END}"))))
    parts = F.concat(F.array(F.when(whole, text).otherwise(""), header), paragraphs, sentences)
    return F.array_distinct(F.transform(F.filter(parts, lambda part: part.rlike(CUE)), _words))


def _term_weights(templates: DataFrame) -> tuple[DataFrame, float]:
    """For each term its inverse document frequency and its share in each template's unit vector; and the count of templates."""
    words = templates.select("license", _words(F.col("text")).alias("words")).where("words != ''")
    counted = store(words.select("license", F.md5("words").alias("template"), F.explode(F.split("words", " ")).alias("term"))
                    .groupBy("license", "template", "term").agg(F.count("*").alias("n")), "license-terms")
    total = counted.select("license", "template").distinct().count()
    weighted = counted.selectExpr("*", f"1 + ln({1 + total} / (1 + count(*) over (partition by term))) as idf").selectExpr(
        "*", "(1 + ln(n)) * idf as weight").selectExpr(
        "term", "idf", "license", "template", "weight / sqrt(sum(weight * weight) over (partition by license, template)) as weight")
    return store(weighted.groupBy("term").agg(F.first("idf").alias("idf"), F.collect_list(
        F.struct("license", "template", "weight")).alias("places")), "license-weights"), total


def likeliest_templates(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """The licence whose template is most like each notice: (notice, score, license).

    ``notices`` has notice, a key that does not repeat, and words. Of equally like
    templates the licence with the later name counts; a notice that shares no term with
    any template has no row.
    """
    weights, total = _term_weights(templates)
    terms = (notices.select("notice", F.explode(F.split("words", " ")).alias("term"))
             .groupBy("notice", "term").agg(F.count("*").alias("n")).join(weights, "term", "left")
             .selectExpr("notice", "places", f"(1 + ln(n)) * coalesce(idf, 1 + ln({1 + total})) as own"))
    # The product of a notice with itself is summed along with those with the templates.
    itself = "array(struct('' as license, '' as template, own as weight))"
    sums = (terms.selectExpr("notice", "own", f"inline(concat({itself}, coalesce(places, array())))")
            .groupBy("notice", "license", "template").agg(F.sum(F.col("own") * F.col("weight")).alias("product")))
    return (sums.groupBy("notice").agg(
        F.expr("max(struct(round(product, 9) as product, license)) filter (where template != '')").alias("best"),
        F.expr("max(product) filter (where template = '')").alias("square"))
        .where("best is not null")
        .selectExpr("notice", "round(best.product / sqrt(square), 6) as score", "best.license as license"))


def _join_spread(many: DataFrame, few: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """Join with at most one row of ``few`` for each key; rows that share a key are dealt to several tasks."""
    return (many.withColumn("deal", F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int"))
            .join(few.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))), [key, "deal"], how).drop("deal"))


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", templates: DataFrame | None = None,
                  likeness: float = LIKENESS) -> DataFrame:
    """``files`` without its text, with license, license_score and license_from.

    license_from is ``own``, or the directory whose licence file applies, or null
    with the licence when there is none. ``templates`` has license and text, and is
    ``known_templates`` by default. The best likeness in a file counts, then the larger
    part, then the earlier one; a GNU licence without its version (as ``GPL``) only when
    there is no other. An SPDX expression stays whole, without the suffixes for
    "only" and "or later". Two licence files in one directory: the better likeness wins,
    then the later name. Null and empty texts have no licence of their own; a null path
    inherits nothing. Repeated rows stay, no rows give no rows, and own columns of the
    three names give way.
    """
    templates = known_templates(files.sparkSession) if templates is None else templates
    path, text = F.col(path_col), F.col(text_col)
    new = {text_col.lower(), "license", "license_score", "license_from"}
    given = [F.col(f"`{name}`") for name in files.columns if name.lower() not in new]
    names_license = F.coalesce(path.rlike(LICENSE_FILE), F.lit(False))
    spdx = F.regexp_replace(F.regexp_extract(text, SPDX, 1), r"(-only|-or-later|\+)(?=[ )]|$)", "")
    # Texts are read once; what can state a licence is stored without them.
    read = store(files.select(
        F.struct(*given).alias("file"), F.monotonically_increasing_id().alias("row"), names_license.alias("names_license"),
        F.when(path.isNotNull(), F.regexp_extract(path, r"^(?:(.*)/)?[^/]*$", 1)).alias("folder"),
        F.when(text.rlike(CUE), F.nullif(spdx, F.lit(""))).alias("spdx"),
        F.when(text.rlike(CUE), _notices(text, names_license)).alias("notices")), "license-notices")
    notices = (read.where("spdx is null").select("row", F.posexplode("notices").alias("at", "words"))
               .withColumn("notice", F.md5("words")))
    best = likeliest_templates(notices.select("notice", "words").dropDuplicates(["notice"]), templates)
    found = (_join_spread(notices.select("row", "at", "notice"), best.where(F.col("score") >= likeness), "notice", "row")
             .groupBy("row").agg(F.max(F.struct(
                 ~F.col("license").isin(*FAMILIES), "score", -F.col("at"), "license")).alias("found")))
    own = store(read.drop("notices").join(found, "row", "left").selectExpr(
        "file", "row", "names_license", "folder",
        """case when spdx is not null then struct(1.0D as score, spdx as license)
                when found is not null then struct(found.score as score, found.license as license) end as own"""), "own-licenses")

    declared = own.where("names_license and own is not null").groupBy(F.col("folder").alias("above")).agg(F.max("own").alias("given"))
    # Directories, not files, look for their ancestors.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = F.array_distinct(F.concat(F.array(F.lit("")), above))
    folders = own.select("folder").where("folder is not null").distinct().select("folder", F.explode(above).alias("above"))
    nearest = (_join_spread(folders, declared, "above", "folder")
               .groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("near")))
    return _join_spread(own, nearest, "folder", "row", "left").selectExpr(
        "file.*", "coalesce(own.license, near.given.license) as license", "coalesce(own.score, near.given.score) as license_score",
        "case when own is not null then 'own' else near.above end as license_from")
