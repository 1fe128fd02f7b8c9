"""Licences of files, from notices in their text and licence files beside or above them.

Notices are compared with licence templates by the cosine of TF-IDF weights; a term's rarity is
counted over the templates, so a file's licence doesn't depend on other files. Licence files
are compared whole, and the comment or paragraph that a file begins with as one block, both with
the full texts of licences and with their standard headers. Sentences that speak of a licence,
copyright or reserved rights are compared with short declarations. The whole file counts before
the block, and that before sentences; reserved rights count only where no licence is found. A
file with no notice of its own inherits from the nearest directory on its way up that holds a
licence file.

Everything is built-in Spark functions. Equal notices are compared once, however many files
carry them. Directories are joined by their paths, each file with one row per level.

Defined results for odd input: a null or empty text has no notice; a null path has no
directory, so nothing is inherited; when several licence files lie in a directory, the one
whose notice fits best counts, then the first by name of the licence; repeated rows get the
same answer; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import math
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import saved

LIKENESS = 0.5
#: Whole texts share many common words, so they must be more alike.
TEXT_LIKENESS = 0.8
NOTICE = r"(?i)licen[sc]e|copyright|rights reserved"
#: File names that speak for their whole directory.
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)(\.[a-z]+)?$"

#: The comment that a file begins with, or else its first paragraph.
HEADER = (r"\A\s*+(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|(?:[ \t]*+(?:#|//|--|;|%)[^\r\n]*+(?:[\r\n]++|\z))++"
          r"|(?:[^\r\n]++(?:\r?\n|\z))++)")
#: A line break inside a sentence, with the comment mark after it.
WRAP = r"\s*[\r\n]\s*(?:(?:#+|//+|\*+|--|;+|%+)\s)?\s*"
SENTENCE_END = r"(?<=[.!?])\s+"
#: Lines that name the holder of the rights, which differ from file to file.
HOLDER = r"(?im)^\W*(?:copyright\b|\(c\)).*$|^\W*all rights reserved\W*$"
RESERVED = "Proprietary"

#: Short notices by which common licences are declared.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0, a Creative Commons Attribution license"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-1.0-or-later", "GNU General Public License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.0-or-later", "GNU Lesser General Public License"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
    (RESERVED, "Copyright. All rights reserved"),
)
#: Blocks that the authors of licences ask to put at the head of files.
HEADERS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
     "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
     "applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT "
     "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
     "permissions and limitations under the License."),
    *((f"GPL-{version}.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
       f"General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your "
       "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
       "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public "
       "License for more details. You should have received a copy of the GNU General Public License along with this program.")
      for version in (2, 3)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
)


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+"), F.lit(0))


def _weighted(texts: DataFrame, key: str, rarity: DataFrame, unseen: float) -> DataFrame:
    """``key, term, weight`` of ``texts`` (``key, text``), scaled to length one."""
    counted = texts.select(key, F.explode(terms(F.col("text"))).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))
    weighted = counted.join(F.broadcast(rarity), "term", "left").select(
        key, "term", (F.col("n") * F.coalesce("rarity", F.lit(unseen))).alias("weight"))
    norms = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighted.join(norms, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def match_notices(notices: DataFrame, templates: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """``text, licence, likeness`` for the distinct ``notices`` (``text``) that resemble one of
    ``templates`` (``licence, text``)."""
    notices = notices.select(F.xxhash64("text").alias("notice"), "text")
    templates = saved(templates.select(F.xxhash64("licence", "text").alias("template"), "licence", "text"))
    count = templates.count()
    rarity = saved(templates.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term")).groupBy("term")
                   .agg((F.log((count + 1) / (F.count(F.lit(1)) + 1)) + 1).alias("rarity")))
    unseen = math.log(count + 1) + 1
    left = _weighted(notices, "notice", rarity, unseen)
    right = saved(_weighted(templates, "template", rarity, unseen).withColumnRenamed("weight", "other")
                  .join(templates.select("template", "licence"), "template"))
    best = (left.join(F.broadcast(right), "term").groupBy("notice", "template", "licence")
            .agg(F.sum(F.col("weight") * F.col("other")).alias("likeness"))
            .where(F.col("likeness") >= likeness)
            .groupBy("notice").agg(F.min(F.struct((-F.col("likeness")).alias("unlike"), "licence")).alias("best")))
    return notices.join(best, "notice").select("text", F.col("best.licence").alias("licence"), (-F.col("best.unlike")).alias("likeness"))


def _notices(text: Column, path: Column) -> Column:
    """What a text is judged by: ``rank, text``, with rank 0 for a whole licence file, 1 for the
    block at the head, and 2 for sentences, within lines and across them."""
    ranked = lambda rank, part: F.struct(F.lit(rank).alias("rank"), part.alias("text"))
    block = lambda part: F.trim(F.regexp_replace(part, HOLDER, " "))
    within = F.flatten(F.transform(F.split(text, "[\r\n]+"), lambda line: F.split(line, SENTENCE_END)))
    sentences = F.filter(F.array_union(within, F.split(F.regexp_replace(text, WRAP, " "), SENTENCE_END)), lambda s: s.rlike(NOTICE))
    head = F.regexp_extract(text, HEADER, 0)
    return F.concat(
        F.when(path.rlike(LICENCE_FILE), F.array(ranked(0, block(text)))).otherwise(F.array().cast("array<struct<rank:int,text:string>>")),
        F.when(head.rlike(NOTICE), F.array(ranked(1, block(head)))).otherwise(F.array().cast("array<struct<rank:int,text:string>>")),
        F.transform(sentences, lambda s: ranked(2, s)))


def scan_licences(files: DataFrame, templates: DataFrame | None = None, texts: DataFrame | None = None, *, id_col: str = "doc_id",
                  path_col: str = "path", text_col: str = "text", likeness: float = LIKENESS,
                  text_likeness: float = TEXT_LIKENESS) -> DataFrame:
    """``doc_id, path, licence, likeness, found_in`` for every file. ``found_in`` is the file's
    own path, or the directory that the licence is inherited from. ``templates`` are short
    declarations, ``texts`` full texts and headers."""
    if templates is None:
        templates = standard_templates(files.sparkSession)
    if texts is None:
        texts = standard_texts(files.sparkSession)
    text, path = F.col(text_col), F.col(path_col)
    rows = files.select(
        F.col(id_col).alias("doc_id"), path.alias("path"),
        F.when(text.rlike(NOTICE) | path.rlike(LICENCE_FILE), _notices(text, path)).alias("notices"))
    rows = saved(rows.withColumn("file", F.xxhash64("doc_id", "path", "notices")))
    lines = rows.select("file", F.explode("notices").alias("notice")).select("file", "notice.rank", "notice.text").distinct()
    of_rank = lambda whole: lines.where((F.col("rank") < 2) == whole)
    own = (of_rank(True).join(match_notices(of_rank(True).select("text").distinct(), texts, text_likeness), "text")
           .union(of_rank(False).join(match_notices(of_rank(False).select("text").distinct(), templates, likeness), "text"))
           .groupBy("file").agg(F.min(F.struct(
               (F.col("licence") == RESERVED).alias("reserved"), "rank", (-F.col("likeness")).alias("unlike"), "licence")).alias("own")))
    rows = saved(rows.drop("notices").join(own, "file", "left"))
    parent = lambda path: F.regexp_extract(path, "^(.*)/[^/]*$", 1)
    speaking = (rows.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE))
                .groupBy(parent(F.col("path")).alias("directory")).agg(F.min("own").alias("inherited")))
    # all directories on the way up, the nearest first, down to the top one ""
    way = rows.where("own is null and path is not null").select(parent(F.col("path")).alias("home")).distinct()
    parts = F.split("home", "/")
    way = way.select("home", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("directory")))).alias("up"))
    nearest = (way.select("home", "up.depth", "up.directory").distinct().join(speaking, "directory")
               .groupBy("home").agg(F.max(F.struct("depth", "directory", "inherited")).alias("near")))
    found = rows.withColumn("home", parent(F.col("path"))).join(nearest, "home", "left")
    return found.select(
        "doc_id", "path", F.coalesce("own.licence", "near.inherited.licence").alias("licence"),
        (-F.coalesce("own.unlike", "near.inherited.unlike")).alias("likeness"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("near.directory")).alias("found_in"))


def standard_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(TEMPLATES), "licence string, text string")


def standard_texts(spark: SparkSession) -> DataFrame:
    """The full texts in ``licence_texts``, named by licence, and the standard headers."""
    full = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in resources.files("tidewater.llm").joinpath("licence_texts").iterdir()]
    return (spark.createDataFrame([*full, *HEADERS], "licence string, text string")
            .withColumn("text", F.regexp_replace("text", HOLDER, " ")))
