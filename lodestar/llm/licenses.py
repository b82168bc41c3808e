"""Find licence notices and whole licences in texts by their likeness to templates.

Lines and paragraphs are compared with each notice by the Dice coefficient of
their sets of word pairs. Two sets can't be alike enough when their sizes differ
too much, so only notices of a fitting size are compared.

Notices within longer lines, notices wrapped in comments and whole licences are
found as runs of words: a text that has enough of a template's word pairs is searched
for the runs of the template's own length that have most of them.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.tables import let, read_documents

#: Least Dice coefficient of a notice and a template.
LEAST_LIKENESS = 0.8

#: Customary notices of common licences, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "GPL-1.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 1, or (at your option) any later "
        "version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "LGPL-2.0",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
        "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
]


#: The texts of whole licences, by SPDX identifier; of the GPL and AGPL 3.0 the terms without preamble.
TEXTS = [(file.stem, file.read_text()) for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]

#: Places are scaled so that a template's length is this long, whatever the template.
_LENGTH = 1 << 32
#: Templates of up to so many word pairs are compared with a text together first.
_SHORT = 300


def _all_pairs(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words in text order, in lower case and without punctuation."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    pair = lambda w: F.transform(F.slice(w, 1, F.size(w) - 1), lambda word, i: F.xxhash64(word, F.get(w, i + 1)))
    return let(words, pair)


def word_pairs(text: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words, in lower case and without punctuation."""
    return F.array_distinct(_all_pairs(text))


def _find_runs(docs: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """Runs of words like a template, as (row, id, license, notices, likeness); docs has row, id and text.

    A run is as long as its template, and likeness is the share of its word pairs that
    the template has. Of runs that overlap by more than half, the one that explains most
    words counts.
    """
    spark = docs.sparkSession
    named = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "rank int, name string, notice string")
    pairs = _all_pairs(F.col("notice"))
    known = named.select("rank", "name", F.size(pairs).alias("size"), F.array_distinct(pairs).alias("pairs")).collect()
    # Sets with a Dice coefficient of at least this have so much of the template in common.
    needed = lambda t: int(len(t["pairs"]) * least / (2 - least))
    kind = "array<struct<rank:int,needed:int,pairs:array<bigint>>>"

    def literal(some: list) -> Column:
        return F.from_json(F.lit(json.dumps([{"rank": t["rank"], "needed": needed(t), "pairs": t["pairs"]} for t in some])), kind)

    short = [t for t in known if len(t["pairs"]) <= _SHORT]
    of_short = F.from_json(F.lit(json.dumps(sorted({p for t in short for p in t["pairs"]}))), "array<bigint>")

    def enough(templates: Column, own: Column) -> Column:
        has = lambda t: (F.size(own) >= t["needed"]) & (F.size(F.array_intersect(t["pairs"], own)) >= t["needed"])
        return F.transform(F.filter(templates, has), lambda t: t["rank"])

    def candidates(own: Column) -> Column:
        # Most texts share few pairs with any short template, so these are picked once for all of them.
        in_short = let(F.array_intersect(of_short, own), lambda few: enough(literal(short), few))
        return F.concat(in_short, enough(literal([t for t in known if len(t["pairs"]) > _SHORT]), own))

    some = docs.select("row", "id", "text", F.explode(let(word_pairs(F.col("text")), candidates)).alias("rank"))
    some = some.select("row", "id", "rank", F.posexplode(_all_pairs(F.col("text"))).alias("at", "pair"))
    parts = [(t["rank"], t["name"], t["size"], t["pairs"]) for t in known]
    table = spark.createDataFrame(parts, "rank int, license string, size int, pairs array<long>")
    table = table.select("rank", "license", "size", F.explode("pairs").alias("pair"))
    shared = some.join(F.broadcast(table), ["rank", "pair"]).dropDuplicates(["row", "rank", "at"])
    shared = shared.withColumn("place", F.expr(f"at * {_LENGTH}L div size"))

    near = Window.partitionBy("row", "rank").orderBy("place")
    runs = shared.withColumn("n", F.count("*").over(near.rangeBetween(0, _LENGTH - 2))).where(F.col("n") >= least * F.col("size"))
    # Runs that begin a few words earlier or later are alike too: keep the best, on a tie the first.
    quality = F.col("n") * _LENGTH - F.col("at")
    runs = runs.withColumn("best", F.max(quality).over(near.rangeBetween(2 - _LENGTH, _LENGTH - 2))).where(quality == F.col("best"))

    explained = (2 * F.col("n") - F.col("size")).alias("explained")
    run = F.struct(explained, (-F.col("rank")).alias("order"), "at", "size", "license", (F.col("n") / F.col("size")).alias("likeness"))
    together = runs.groupBy("row", "id").agg(F.collect_list(run).alias("runs"))
    end = lambda r: r["at"] + r["size"]
    overlap = lambda a, b: F.least(end(a), end(b)) - F.greatest(a["at"], b["at"])
    covers = lambda a, b: (a > b) & (2 * overlap(a, b) > F.least(a["size"], b["size"]))
    best = F.filter("runs", lambda r: ~F.exists("runs", lambda other: covers(other, r)))
    found = together.select("row", "id", F.inline(best)).groupBy("row", "id", "license")
    return found.agg(F.count("*").alias("notices"), F.max("likeness").alias("likeness"))


def find_licenses(
    documents: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    texts: list[tuple[str, str]] = TEXTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    least: float = LEAST_LIKENESS,
) -> DataFrame:
    """Return one row for each document and licence found in it.

    Columns: the id, ``license``, ``notices`` (lines or paragraphs that match, or runs of
    words if these are more) and ``likeness`` of the best. A notice that matches several templates counts for the
    most similar one, on a tie for the first in the list. A text without a notice, an
    empty or a null text gives no row; rows that repeat in id and text give one.
    templates: (name, notice) pairs, few enough to be part of the query; a notice has
    two words at least. texts: the same for whole licences, which are only sought as runs.
    """
    spark = documents.sparkSession
    named = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "rank int, name string, notice string")
    known = [r.asDict() for r in named.select("rank", "name", word_pairs(F.col("notice")).alias("pairs")).collect()]
    literal = lambda t: F.struct(
        F.lit(t["rank"]).alias("rank"), F.lit(t["name"]).alias("name"), F.array(*map(F.lit, t["pairs"])).alias("pairs")
    )
    sizes = [len(t["pairs"]) for t in known]
    # Dice is at most 2 * smaller / (smaller + larger).
    room = (2 - least) / least

    docs = documents.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    lines, paragraphs = F.split("text", r"\n"), F.split("text", r"\n[\x20\x09-\x0D]*\n")
    several = F.filter(paragraphs, lambda p: F.contains(F.trim(p, F.lit("\n")), F.lit("\n")))
    parts = docs.select("id", "row", F.posexplode(F.concat(lines, several)).alias("at", "part"))

    def best_template(pairs: Column) -> Column:
        fits = lambda t: F.size(t["pairs"]).between(F.size(pairs) / room, F.size(pairs) * room)
        shared = lambda t: F.size(F.array_intersect(t["pairs"], pairs))
        scored = lambda t: F.struct(
            (2 * shared(t) / (F.size(t["pairs"]) + F.size(pairs))).alias("likeness"),
            (-t["rank"]).alias("order"),
            t["name"].alias("name"),
        )
        some = F.size(pairs).between(int(min(sizes) / room), int(max(sizes) * room) + 1)
        return F.when(some, F.array_max(F.transform(F.filter(F.array(*map(literal, known)), fits), scored)))

    best = parts.select("id", "row", "at", let(word_pairs(F.col("part")), best_template).alias("best"))
    best = best.where(F.col("best.likeness") >= least)
    best = best.dropDuplicates(["row", "at"])
    found = best.groupBy("row", "id", F.col("best.name").alias("license"))
    found = found.agg(F.count("*").alias("notices"), F.max("best.likeness").alias("likeness"))
    found = found.unionByName(_find_runs(docs, templates + texts, least)).groupBy("row", "id", "license")
    found = found.agg(F.max("notices").alias("notices"), F.max("likeness").alias("likeness"))
    return found.select(F.col("id").alias(id_col), "license", "notices", "likeness")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences whose notices stand in each document."""
    return find_licenses(read_documents(spark, sf_dir))
