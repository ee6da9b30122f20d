"""Licence notices inside documents, by likeness to templates.

Every sentence, line and paragraph and the whole of a text is normalised to words
and compared to licence templates by the Dice coefficient over word bigrams.  Two
texts can only be alike if their numbers of bigrams are, so a template is
listed under each number it may match and the comparison is a hash join on
that number.  The templates are a fixed short list, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PERMISSION = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
              "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
              "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
              "is furnished to do so, subject to the following conditions:")
NOTICE = ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.")
AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
         "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
         "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
         "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
BSD_TERMS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
             "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
             "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
             "disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
             "this software without specific prior written permission.")
BSD_AS_IS = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
             "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
             "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
             "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
             "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
             "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
#: Public licence notices: SPDX identifier and text.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", PERMISSION),
    ("MIT", f"{PERMISSION} {NOTICE} {AS_IS}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
                   "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law "
                   "or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
                   "limitations under the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
                         "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                         "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
                "this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
                          "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                          "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                          "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", f"{BSD_TERMS} {BSD_AS_IS}"),
    ("BSD-3-Clause", f"{BSD_TERMS} {BSD_NAMES} {BSD_AS_IS}"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
]


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  templates: list[tuple[str, str]] | None = None, least: float = 0.85) -> DataFrame:
    """One row per licence of a document: id, ``license``, ``likeness``, ``notice``.

    A part of the text (sentence, line, paragraph or all) belongs to the template it is
    most like, if their Dice coefficient is at least ``least``; ties go to the
    first identifier by name.  ``notice`` is the part most like the licence,
    the first in order among equals.  Null and empty texts have no licences,
    repeated rows count once; other columns are ignored.
    """
    text = F.col(text_column)
    parts = F.array_distinct(F.concat(F.split(text, r"\n|(?<=[.!?]) "), F.split(text, "\n"), F.split(text, r"\n[ \t\r]*\n"), F.array(text)))
    known = _by_size(docs.sparkSession, templates or TEMPLATES, least)
    longest = max(len(t) for _, t in templates or TEMPLATES) * 3
    shaped = docs.select(F.col(id_column), F.explode(parts).alias("notice")).withColumn("plain", _normal(F.col("notice"))).filter(
        F.length("plain").between(8, longest)).withColumn("words", F.split("plain", " ")).drop("plain")
    rows = shaped.withColumn("own", _bigrams("words")).withColumn("size", F.coalesce(F.size("own"), F.lit(0))).drop("words")
    met = rows.join(F.broadcast(known), "size")
    likeness = 2 * F.size(F.array_intersect("own", "bigrams")) / (F.col("size") + F.size("bigrams"))
    alike = met.select(id_column, "notice", "license", likeness.alias("likeness")).filter(F.col("likeness") >= least)
    best = alike.groupBy(id_column, "notice").agg(F.min(F.struct(-F.col("likeness"), "license")).alias("best")).select(
        id_column, "notice", F.col("best.license").alias("license"), (-F.col("best.col1")).alias("likeness"))
    return best.groupBy(id_column, "license").agg(F.min(F.struct(-F.col("likeness"), "notice")).alias("top")).select(
        id_column, "license", (-F.col("top.col1")).alias("likeness"), F.col("top.notice").alias("notice"))


def _normal(text):
    """Words of letters and digits in lower case, one space apart."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _bigrams(words: str):
    """The distinct pairs of neighbouring words, as hashes."""
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(following, words, lambda after, word: F.when(after.isNotNull(), F.xxhash64(word, after)))
    return F.array_compact(F.array_distinct(pairs))


def _by_size(spark: SparkSession, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """Each template's bigrams under every number of bigrams that can be alike enough."""
    rows = spark.createDataFrame(templates, "license string, template string")
    rows = rows.withColumn("words", F.split(_normal(F.col("template")), " ")).withColumn("bigrams", _bigrams("words"))
    n = F.size("bigrams")
    return rows.select("license", "bigrams", F.explode(F.sequence(
        F.ceil(n * (least / (2 - least))).cast("int"), F.floor(n * ((2 - least) / least)).cast("int"))).alias("size"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
