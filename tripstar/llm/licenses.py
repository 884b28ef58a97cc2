"""Licence notices, headers and texts in documents, by comparison with templates.

Documents and licence texts are cut into passages: sentences, however their lines
are wrapped. A template is compared with a whole passage, with each of its lines, and
with every stretch of the template's own length within it, by the Dice coefficient
over distinct word pairs (lower case, only letters and digits).

Two sets of sizes m and n can reach a coefficient of t only if the larger is at most
(2 - t) / t times the smaller, and then share at least t / (2 - t) of the template's
pairs. So whatever matches a template holds one of its few rarest-looking pairs, its
keys, and only passages with a key are compared.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.common import stage, text_or_empty

MIN_DICE = 0.8
# Shorter passages of a licence text, such as headings, do not tell a licence.
MIN_TEXT_PAIRS = 7

# Usual short notices and headers, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This project is licensed under the Apache License 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "This software is released under the terms of the MIT License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
]

# Licences whose text is that of another one but for a few passages.
_AFFERO = """
The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software.
The GNU General Public License permits making a modified version and letting the public access it on a server without ever releasing its source code to the public.
The GNU Affero General Public License is designed specifically to ensure that, in such cases, the modified source code becomes available to the community.
It requires the operator of a network server to provide the source code of the modified version running there to the users of that server.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some standard or customary means of facilitating copying of software.
"""
_CREATIVE_COMMONS = {
    "CC-BY-4.0": "Attribution",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
}


def license_texts() -> list[tuple[str, str]]:
    """(license, text) of whole licences, by SPDX identifier."""
    stored = files("tripstar.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in stored.iterdir() if f.name.endswith(".txt")}
    bsd, gpl, share_alike = texts["BSD-3-Clause"], texts["GPL-3.0"], texts["CC-BY-SA-4.0"]
    texts["BSD-2-Clause"] = bsd[: bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE") :]
    terms = gpl[gpl.index("0. Definitions.") : gpl.index("13. Use with")] + gpl[gpl.index("14. Revised") :]
    texts["AGPL-3.0"] = _AFFERO + terms.replace("GNU General", "GNU Affero General")
    others = share_alike[: share_alike.index("  b. ShareAlike.")] + share_alike[share_alike.index("Section 4 --") :]
    for name, title in _CREATIVE_COMMONS.items():
        texts[name] = others.replace("Attribution-ShareAlike", title)
    return sorted(texts.items())


def notice_templates(spark: SparkSession) -> DataFrame:
    """(license, text) of the built-in notices, and of each passage of the licence texts."""
    notices = spark.createDataFrame(NOTICES, "license string, text string")
    texts = spark.createDataFrame(license_texts(), "license string, text string")
    passages = texts.select("license", F.explode(_passages(F.col("text"))).alias("text"))
    return notices.union(passages.where(F.size(F.array_distinct(_pairs(F.col("text")))) >= MIN_TEXT_PAIRS)).distinct()


def _passages(text: Column) -> Column:
    """The sentences of a text; a blank line ends one too, a line break does not."""
    return F.split(text, r"(?<=[.!?])\s+|\n[ \t\r]*\n\s*")


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _pairs(text: Column) -> Column:
    """The pairs of neighbouring words in order; none if there are fewer than two words."""
    words = _words(text)
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, 1, F.size(following)), following, lambda a, b: F.concat(a, F.lit(" "), b))


def _stretch(start: Column, length: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), length.cast("int").alias("length"))


def _lines(passage: Column) -> Column:
    """The pairs that each line of a passage spans."""
    sizes = F.transform(F.split(passage, r"\n+"), lambda line: F.size(_words(line)))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("lines"))

    def add(state: Column, size: Column) -> Column:
        line = F.array(_stretch(state["at"], size - 1))
        return F.struct((state["at"] + size).alias("at"), F.concat(state["lines"], line).alias("lines"))

    return F.aggregate(F.filter(sizes, lambda n: n > 0), empty, add, lambda state: state["lines"])


def _matches(ratio: float, min_dice: float) -> Column:
    """The stretches of ``pairs`` that match ``template_pairs``, with their coefficients."""
    size, length = F.size("template_pairs"), F.size("pairs")
    windows = F.when(
        length > size, F.transform(F.sequence(F.lit(0), length - size), lambda start: _stretch(start, size))
    ).otherwise(F.array().cast("array<struct<start:int,length:int>>"))
    fitting = F.filter(
        F.concat(F.array(_stretch(F.lit(0), length)), "lines", windows),
        lambda s: (s["length"] * ratio >= size) & (s["length"] > 0),
    )

    def compare(s: Column) -> Column:
        part = F.slice("pairs", s["start"] + 1, s["length"])
        shared = F.size(F.array_intersect(part, F.col("template_pairs")))
        dice = 2 * shared / (F.size(F.array_distinct(part)) + size)
        return F.struct(dice.alias("dice"), s["start"].alias("start"), s["length"].alias("length"))

    return F.filter(F.transform(fitting, compare), lambda s: s["dice"] >= min_dice)


def _apart(found: Column) -> Column:
    """The matches that overlap no earlier one of the array."""

    def add(taken: Column, one: Column) -> Column:
        meets = F.exists(
            taken, lambda t: (t["start"] < one["start"] + one["length"]) & (one["start"] < t["start"] + t["length"])
        )
        return F.when(meets, taken).otherwise(F.concat(taken, F.array(one)))

    return F.aggregate(found, F.slice(found, 1, 0), add)


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """(key, license, dice, passages) for every licence that a document names.

    ``templates`` has ``license`` and ``text``, one passage a row, and must be small
    enough for every executor. ``dice`` is the best coefficient of a stretch of text
    with a template of the licence, and ``passages`` counts the stretches at
    ``min_dice`` or above. Where they overlap, the best match counts, then the longest.
    Licences share sentences; such a sentence goes to the licence that matches most
    passages of the document best, then to the first by name. Documents without a
    notice, NULL and empty texts have no row; documents with equal keys share theirs.
    """
    ratio = (2 - min_dice) / min_dice
    size = F.size("template_pairs")
    # A pair with a long word is rare in most texts.
    by_rarity = F.array_sort(
        F.transform(
            "template_pairs",
            lambda p: F.struct((-F.array_max(F.transform(F.split(p, " "), F.length))).alias("n"), p.alias("pair")),
        )
    )
    known = stage(
        templates.select("license", F.array_distinct(_pairs(F.col("text"))).alias("template_pairs"))
        .where(size > 0)
        .withColumn("template", F.monotonically_increasing_id())
        .withColumn("keys", F.slice(by_rarity["pair"], 1, size - F.ceil(size / ratio - 1e-9).cast("int") + 1)),
        "license-templates",
    )
    keys = known.select("template", F.explode("keys").alias("pair"))
    longer = F.array_max(F.transform(F.split("pair", " "), lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))
    key_words = keys.agg(F.collect_set(longer["word"])).first()[0]

    body = text_or_empty(text)

    def may_match(text: Column) -> Column:
        return F.exists(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word.isin(key_words))

    passages = stage(
        docs.where(may_match(body))
        .select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("doc"), body.alias("body"))
        .select("key", "doc", F.explode(_passages(F.col("body"))).alias("body"))
        .where(may_match(F.col("body")))
        .select("key", "doc", F.monotonically_increasing_id().alias("passage"), "body"),
        "license-passages",
    )
    hits = (
        passages.select("passage", F.explode(_pairs(F.col("body"))).alias("pair"))
        .join(F.broadcast(keys), "pair").select("passage", "template").distinct()
    )
    found = stage(
        hits.join(F.broadcast(known.drop("keys")), "template")
        .join(passages, "passage").withColumn("pairs", _pairs(F.col("body")))
        .where(F.size(F.array_intersect("pairs", "template_pairs")) * ratio >= size - 1e-9)
        .withColumn("lines", _lines(F.col("body")))
        .select("key", "doc", "passage", "license", F.explode(_matches(ratio, min_dice)).alias("match"))
        .select("key", "doc", "passage", "license", "match.*"),
        "license-matches",
    )
    best = (
        found.groupBy("doc", "passage", "license").agg(F.max("dice").alias("dice"))
        .withColumn("top", F.max("dice").over(Window.partitionBy("passage")))
        .where("dice = top").groupBy("doc", "license").agg(F.count("*").alias("support"))
    )
    order = F.struct(
        (-F.col("dice")).alias("distance"), (-F.col("length")).alias("shortness"),
        (-F.coalesce("support", F.lit(0))).alias("rank"), "license", "start", "length",
    )
    return (
        found.join(best, ["doc", "license"], "left")
        .groupBy("key", "passage").agg(F.array_sort(F.collect_set(order)).alias("found"))
        .select("key", F.explode(_apart(F.col("found"))).alias("match"))
        .groupBy(F.col("key").alias(key), F.col("match.license").alias("license"))
        .agg(F.max(-F.col("match.distance")).alias("dice"), F.count("*").alias("passages"))
    )
