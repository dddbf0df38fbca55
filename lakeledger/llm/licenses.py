"""Find the licence of every file in a tree, from its own text or from the directories above it.

Passages that speak of a licence, and licence files as a whole, are compared with full licence texts
and usual notices by the cosine of their TF-IDF vectors. A passage is a run of adjoining lines or
paragraphs, so it does not matter how a notice is wrapped. Only terms that occur are stored and
joined. A file without a notice of its own takes the licence of the nearest directory above it that
has a licence file. All work is done by Spark's own column functions.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.columns import let

# Full texts by SPDX identifier.
TEXTS = {path.stem: path.read_text(encoding="utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
NONCOMMERCIAL = """ NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation.
reproduce and Share the Licensed Material, in whole or in part, for NonCommercial purposes only; produce, reproduce, and Share Adapted Material for NonCommercial purposes only."""


def variant(name: str, old: str, new: str, more: str = "") -> str:
    """The text of a licence that differs from a given one by its title and a few clauses, near enough to tell the two apart."""
    return re.sub(old, new, TEXTS[name], flags=re.IGNORECASE) + more


TEXTS |= {
    "AGPL-3.0": variant("GPL-3.0", r"GNU\s+General", "GNU Affero General", " Remote Network Interaction: users interacting with it remotely through a computer network"),
    "CC-BY-NC-4.0": variant("CC-BY-4.0", r"Attribution(?=\s+4\.0)", "Attribution-NonCommercial", NONCOMMERCIAL),
    "CC-BY-NC-ND-4.0": variant("CC-BY-4.0", r"Attribution(?=\s+4\.0)", "Attribution-NonCommercial-NoDerivatives", NONCOMMERCIAL),
    "CC-BY-NC-SA-4.0": variant("CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution-NonCommercial-ShareAlike", NONCOMMERCIAL),
    "CC-BY-ND-4.0": variant("CC-BY-4.0", r"Attribution(?=\s+4\.0)", "Attribution-NoDerivatives"),
}

GNU_HEADER = """{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.
{0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details.
You should have received a copy of the GNU {1} along with this program. If not, see <https://www.gnu.org/licenses/>."""
GNU_LICENSES = [
    ("AGPL-3.0", "Affero General Public License", "3"),
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
]

# Usual notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, either version 3 of the License, or any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
TEMPLATES = [
    *NOTICES,
    *TEXTS.items(),
    *((name, GNU_HEADER.format("This program", title, version)) for name, title, version in GNU_LICENSES),
    *((name, GNU_HEADER.format("This program", title, version).split("\n")[0]) for name, title, version in GNU_LICENSES),
    *((name, f"SPDX-License-Identifier: {name}{ending}") for name in TEXTS for ending in (("", "-only", "-or-later") if "GPL" in name else ("",))),
]
SPEAKS_OF_LICENSE = r"(?i)licen[cs]|copyright|redistribut|permission is hereby|spdx"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
# Who holds the copyright says nothing of the licence.
HOLDER = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright|\(c\)|©)\s+(?:\(c\)|©|<?year|\d{4})[^\n]*"
# Where a comment ends and something else begins on the next line.
COMMENT_END = r"(?m)^[^\S\n]*(?:#|//|--|;|%)[^\n]*\n(?![^\S\n]*(?:#|//|--|;|%))|\*/|-->|\"\"\""
BLANK_LINES = r"\n[^\p{L}\p{N}]*\n"


def terms(text: Column) -> Column:
    """Lower-cased words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def runs(parts: Column, most: int | None, before: int = 0) -> Column:
    """All runs of one to ``most`` (None: any number of) adjoining parts that begin at, or up to ``before`` ahead of, a part that speaks of a licence."""

    def around(parts):
        places = F.filter(F.sequence(F.lit(1), F.size(parts)), lambda place: F.element_at(parts, place).rlike(SPEAKS_OF_LICENSE))
        starts = F.array_distinct(F.flatten(F.transform(places, lambda place: F.array(*[F.greatest(place - step, F.lit(1)) for step in range(before + 1)]))))
        counts = (lambda start: F.sequence(F.lit(1), F.size(parts) - start + 1)) if most is None else (lambda start: F.sequence(F.lit(1), F.lit(most)))
        return F.flatten(F.transform(starts, lambda start: F.transform(counts(start), lambda count: F.array_join(F.slice(parts, start, count), "\n"))))

    return let(parts, around)


def scan_licenses(
    files: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    least_cosine: float = 0.7,
    most_lines: int | None = 4,
    most_paragraphs: int | None = 6,
) -> DataFrame:
    """Add ``own_license, cosine, license, licensed_by`` to every file, and leave its text out.

    ``files`` has ``path``, with ``/`` between directories, and ``text``; whole texts are read.
    ``own_license`` is that of the file's best passage among those whose ``cosine`` reaches
    ``least_cosine``. Long passages count for more, for many licences begin with the same words;
    ``licensed_by`` is the path of the file itself or of the directory whose licence it takes. Equal
    cosines go to the name that sorts first. Without any licence, and for rows without a path, the
    columns are null. Rows of the same path share what is found in any of them. Former columns of
    these names are replaced, all others are kept as they are.

    A notice inside other text is looked for in up to ``most_lines`` adjoining lines, and a header in up
    to ``most_paragraphs`` paragraphs. None lifts a limit: notices of any layout are then found, at a cost
    that grows with the square of a long file's lines.
    """
    spark = files.sparkSession
    known = spark.createDataFrame([(number, name, text) for number, (name, text) in enumerate(templates)], "template int, name string, body string")
    known = known.select("template", "name", F.explode(terms(F.col("body"))).alias("term")).groupBy("template", "name", "term").agg(F.count("*").alias("times"))
    weights = known.groupBy("term").agg((F.log((1 + F.lit(len(templates))) / (1 + F.count("*"))) + 1).alias("weight"))
    unknown = F.log(F.lit(1.0 + len(templates))) + 1
    known = known.join(weights, "term").withColumn("value", F.col("times") * F.col("weight"))
    known = known.withColumn("length", F.sqrt(F.sum(F.col("value") ** 2).over(Window.partitionBy("template"))))
    # One row per term, with all templates that have it; the size is that of the templates given.
    known = F.broadcast(known.groupBy("term", "weight").agg(F.collect_list(F.struct("template", "name", (F.col("value") / F.col("length")).alias("share"))).alias("uses")))

    name = F.element_at(F.split("path", "/"), -1)
    paragraphs = F.split(F.regexp_replace(F.regexp_replace("text", HOLDER, ""), COMMENT_END, "$0\n\n"), BLANK_LINES)
    parts = F.concat(runs(F.split("text", "\n"), most_lines, before=1), runs(paragraphs, most_paragraphs))
    passages = F.when(name.rlike(LICENSE_FILE), F.concat(parts, F.array("text"))).otherwise(parts)
    found = files.where(F.col("path").isNotNull() & F.col("text").rlike(SPEAKS_OF_LICENSE)).select("path", F.explode(F.array_distinct(passages)).alias("passage"))
    # Passages are dealt out once, by a key of their own; all sums over their terms then stay in their task.
    found = found.withColumn("id", F.xxhash64("path", "passage")).repartition("id")
    counts = found.select("path", "id", F.explode(terms(F.col("passage"))).alias("term")).groupBy("path", "id", "term").agg(F.count("*").alias("times"))
    joined = counts.join(known, "term", "left").withColumn("value", F.col("times") * F.coalesce("weight", unknown))
    lengths = joined.groupBy("id").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    scores = joined.select("path", "id", "value", F.explode("uses").alias("use")).groupBy("path", "id", "use.template", "use.name").agg(F.sum(F.col("value") * F.col("use.share")).alias("product"))
    scores = scores.join(lengths, "id").select("path", "name", F.round(F.col("product") / F.col("length"), 9).alias("cosine"), F.round(F.col("product") ** 2 / F.col("length"), 6).alias("weight")).where(F.col("cosine") >= least_cosine)
    own = scores.groupBy("path").agg(F.min(F.struct((-F.col("weight")).alias("order"), (-F.col("cosine")).alias("far"), "name")).alias("best")).select("path", F.col("best.name").alias("own_license"), (-F.col("best.far")).alias("cosine"))

    directory = F.regexp_replace("path", "/?[^/]*$", "")
    licensed = own.where(name.rlike(LICENSE_FILE)).groupBy(directory.alias("above")).agg(F.min(F.struct((-F.col("cosine")).alias("order"), "own_license")).alias("best")).select("above", F.col("best.own_license").alias("given"))
    directories = files.where(F.col("path").isNotNull()).select(directory.alias("directory")).distinct()
    steps = F.split("directory", "/")
    above = directories.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(steps)))).withColumn("above", F.array_join(F.slice(steps, 1, F.col("depth")), "/"))
    inherited = above.join(licensed, "above").groupBy("directory").agg(F.max(F.struct("depth", "above", "given")).alias("nearest"))

    found = {
        "own_license": F.col("own_license"),
        "cosine": F.col("cosine"),
        "license": F.coalesce("own_license", "nearest.given"),
        "licensed_by": F.when(F.col("own_license").isNotNull(), F.col("path")).otherwise(F.col("nearest.above")),
    }
    # All other columns travel in one, so that their names can't clash with those used here.
    others = [column for column in files.columns if column not in ("text", *found)]
    result = files.select(F.struct(*[F.col(f"`{column}`") for column in others]).alias("others"), "path", directory.alias("directory"))
    result = result.join(own, "path", "left").join(inherited, "directory", "left")
    return result.select(*[F.col("others").getField(column).alias(column) for column in others], *[value.alias(name) for name, value in found.items()])
