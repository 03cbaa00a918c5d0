"""Find the licence of every file: from its own notice, or from the nearest directory with a licence file.

Lines and paragraphs that speak of a licence, the comment at the head of a file, and the whole text of licence files are
compared with template notices by the cosine of sparse TF-IDF vectors, as joins on words. A file without a
notice takes the licence of its nearest ancestor directory that holds a licence file, also when that
licence is unknown, since licences of directories further up do not apply then; each
directory looks up its ancestors once, however many files it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.decontamination import plain_words
from tablesmith.llm.documents import stored

MIN_SCORE = 0.6
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-._].*)?$"
#: Names that say a file holds the licence of its directory, even if its text is not recognised: no program
#: text such as license.py, and no NOTICE, which may hold credits only.
_SURE_LICENSE_FILE = r"^(?i:licen[cs]e|copying)([-_][^.]*(\.\d+)*)?(\.(txt|md|markdown|rst|html?|[A-Z][A-Z0-9.]*))?$"
_MARKS = r"(?i)licen[cs]e|copyright|SPDX"

#: Starts a line that belongs to no comment.
_CODE_LINE = r"(?m)^(?![ \t]*(?:#|//|/\*|\*|--|;|%|<!--|$))"

#: Licences by SPDX identifier, with their usual names.
NAMES = (
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("ISC", "ISC License"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("Unlicense", "The Unlicense"),
)

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions:"""
_MIT_REST = """The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_REST = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN
NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by
the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

#: Notices by SPDX identifier: names and tags of all licences, their usual headers, and short licences in full.
NOTICES = (
    *((i, name) for i, name in NAMES),
    *((i, f"Licensed under the {name}.") for i, name in NAMES),
    *((i, f"SPDX-License-Identifier: {i}") for i, _ in NAMES),
    ("MIT", "Released under the MIT License."),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_REST}"),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_REST}"),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_THIRD} {_BSD_REST}"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", _GNU_HEADER.format("GNU General Public License", "2")),
    ("GPL-3.0", _GNU_HEADER.format("GNU General Public License", "3")),
    ("LGPL-2.1", _GNU_HEADER.format("GNU Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("GNU Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU_HEADER.format("GNU Affero General Public License", "3")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def _vectors(passages: DataFrame, key: list[str], weights: DataFrame, unknown) -> DataFrame:
    """(key, word, x): passages as unit vectors; unknown is the weight of words of no template."""
    words = passages.select(*key, F.explode(plain_words(F.col("passage"))).alias("word")).groupBy(*key, "word").count()
    weighted = words.join(weights, "word", "left").withColumn("x", F.col("count") * F.coalesce("idf", F.lit(unknown)))
    length = weighted.groupBy(*key).agg(F.sqrt(F.sum(F.col("x") ** 2)).alias("length"))
    return weighted.join(length, key).select(*key, "word", (F.col("x") / F.col("length")).alias("x"))


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, min_score: float = MIN_SCORE) -> DataFrame:
    """(path, license, score, source, directory) for every file path.

    files needs ``path`` (parts joined by /) and ``text``, templates ``license`` and ``text`` (default:
    common notices); other columns are ignored. source is "notice" for a licence found in the file's
    own text, with the cosine as score, "directory" for one taken from a licence file in directory (NULL if that
    file's licence is unknown), else NULL, with a NULL license. Of equal scores the first licence by name counts. Rows with the same path are
    one file; NULL paths are left out and NULL texts hold no notice.
    """
    spark = files.sparkSession
    templates = templates if templates is not None else spark.createDataFrame(list(NOTICES), "license string, text string")
    templates = stored(templates.where("license is not null").select("license", F.col("text").alias("passage")).distinct()
                       .withColumn("template", F.monotonically_increasing_id()), "license-templates")
    count = templates.count() + 1.0
    idf = (templates.select(F.explode(F.array_distinct(plain_words(F.col("passage")))).alias("word")).groupBy("word")
           .agg((F.log(F.lit(count) / (1 + F.count("*"))) + 1).alias("idf")))
    unknown = float(spark.range(1).select(F.log(F.lit(count)) + 1).first()[0])

    files = files.where("path is not null")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    code = F.regexp_instr("text", F.lit(_CODE_LINE))
    head = F.when(code == 0, F.col("text")).otherwise(F.substring("text", F.lit(1), code - 1))
    paragraphs = F.split("text", r"\n[^\p{L}\p{N}\n]*(?=\n)")
    notices = F.filter(F.concat(F.split("text", "\n"), paragraphs, F.array(head)), lambda x: x.rlike(_MARKS))
    whole = F.when(name.rlike(LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    passages = stored(files.select("path", F.explode(F.array_distinct(F.concat(notices, whole))).alias("passage")).distinct(), "notices")
    distinct = passages.select("passage").distinct().withColumn("id", F.xxhash64("passage"))
    found = (_vectors(distinct, ["id"], idf, unknown)
             .join(_vectors(templates, ["license", "template"], idf, unknown).withColumnRenamed("x", "y"), "word")
             .groupBy("id", "license", "template").agg(F.sum(F.col("x") * F.col("y")).alias("score")).where(F.col("score") >= min_score)
             .groupBy("id").agg(F.min(F.struct((-F.round("score", 9)).alias("s"), "license")).alias("best")))
    own = stored(passages.withColumn("id", F.xxhash64("passage")).join(found, "id").groupBy("path")
                 .agg(F.min("best").alias("best")).select("path", "best.license", (-F.col("best.s")).alias("score")), "own-licenses")

    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    licensed = (files.where(name.rlike(LICENSE_FILE)).select("path").distinct().join(own, "path", "left")
                .where(F.col("license").isNotNull() | name.rlike(_SURE_LICENSE_FILE)).groupBy(parent.alias("directory"))
                .agg(F.min(F.when(F.col("license").isNotNull(), F.struct((-F.col("score")).alias("s"), "license")))["license"].alias("inherited")))
    parts = F.split("parent", "/")
    ancestors = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    nearest = (files.select(parent.alias("parent")).distinct().select("parent", F.explode(F.array_distinct(ancestors)).alias("directory"))
               .join(licensed, "directory").groupBy("parent")
               .agg(F.max(F.struct(F.length("directory").alias("n"), "directory", "inherited")).alias("from")))
    return (files.select("path", parent.alias("parent")).distinct().join(own, "path", "left").join(nearest, "parent", "left")
            .select("path", F.coalesce("license", "from.inherited").alias("license"), "score",
                    F.when(F.col("license").isNotNull(), "notice").when(F.col("from").isNotNull(), "directory").alias("source"),
                    F.when(F.col("license").isNull(), F.col("from.directory")).alias("directory")))
