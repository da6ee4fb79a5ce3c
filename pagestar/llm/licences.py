"""Licence notices and texts in documents, by Dice similarity of word bigrams with licence templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestar.sources.tables import read_table

LEAST_DICE = 0.8
# Words around which licences are looked for inside texts; each template has one or more of them.
TELLING_WORDS = ("license", "licensed", "redistribution", "software")

# Licence identifier and the notices or short texts that grant it.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License v3.0.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}


def normalised_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(F.slice(words, F.lit(1), F.size(following)), following, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(pairs)


def _template_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _template_bigrams(text: str) -> list[str]:
    words = _template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def _anchor_words(templates: list[list[str]], reach: float) -> list[str]:
    """Words of which every passage similar enough to a template has at least one.

    Such a passage shares at least the part `reach` of the template's bigrams. The words are chosen, long
    ones first, so that fewer bigrams than that do without them.
    """
    anchors: set[str] = set()
    for pairs in templates:
        for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (w not in anchors, -len(w), w)):
            if sum(not anchors & set(p.split()) for p in pairs) < reach * len(pairs):
                break
            anchors.add(word)
    return sorted(anchors)


def _windows(words: Column) -> Column:
    """Stretches of a text that are as long as a template and have one of its telling words in the same place."""
    places: dict[str, set[tuple[int, int]]] = {}
    for template in (_template_words(text) for texts in TEMPLATES.values() for text in texts):
        for word in set(template).intersection(TELLING_WORDS):
            places.setdefault(word, set()).add((template.index(word), len(template)))
    known = F.array(*(F.struct(F.lit(word).alias("word"), F.lit(before).alias("before"), F.lit(length).alias("length"))
                      for word in sorted(places) for before, length in sorted(places[word])))

    def around(word: Column, k: Column) -> Column:
        fitting = F.filter(known, lambda p: (p["word"] == word) & (p["before"] <= k) & (k - p["before"] + p["length"] <= F.size(words)))
        return F.transform(fitting, lambda p: F.slice(words, k - p["before"] + 1, p["length"]))

    found = F.transform(F.flatten(F.transform(words, around)), lambda w: F.struct(
        F.array_join(w, " ").alias("passage"), w.alias("words")))
    return F.when(F.arrays_overlap(words, F.lit(list(TELLING_WORDS))), found).otherwise(F.array())


def licence_notices(docs: DataFrame, least_dice: float = LEAST_DICE) -> DataFrame:
    """Licences that documents of docs (doc_id, text) state, one row per doc_id.

    doc_id, licences (sorted identifiers), licence (of the most similar passage, ties by identifier),
    dice and passage. Each line, each paragraph and each whole text is compared with every template that
    its number of bigrams can reach: a Dice similarity d of sets of sizes a and b needs
    a >= b * d / (2 - d), and the same the other way round. So are stretches inside texts that are as long as
    a template and have one of its telling words in its place; their passage is shown as normalised words.
    Documents without a licence have an empty list and nulls, as have null and empty texts.
    """
    text = F.when(F.contains("text", F.lit("\r")), F.regexp_replace("text", r"\r\n?", "\n")).otherwise(F.col("text"))
    templates = [(licence, _template_bigrams(text)) for licence, texts in TEMPLATES.items() for text in texts]
    reach = least_dice / (2 - least_dice)
    fewest, most = min(len(b) for _, b in templates) * reach, max(len(b) for _, b in templates) / reach
    anchors = _anchor_words([b for _, b in templates], reach)
    # Texts without an anchor word have no passage with one. Generators hand on the words, so that no later
    # filter works them out again.
    whole = docs.select("doc_id", F.explode(F.filter(F.array(F.struct(text.alias("text"), normalised_words(text).alias("words"))),
                                                     lambda t: F.arrays_overlap(t["words"], F.lit(anchors)))).alias("t"))
    whole = whole.select("doc_id", F.col("t.text").alias("text"), F.col("t.words").alias("all_words"))
    several = F.contains("text", F.lit("\n"))
    lines = F.when(several, F.split("text", "\n")).otherwise(F.array())
    paragraphs = F.when(several & F.col("text").rlike(r"\n\s*\n"), F.split("text", r"\n\s*\n")).otherwise(F.array())
    parts = F.transform(F.concat(lines, paragraphs), lambda p: F.struct(p.alias("passage"), normalised_words(p).alias("words")))
    likely = whole.select("doc_id", F.inline(F.concat(
        F.array(F.struct(F.col("text").alias("passage"), F.col("all_words").alias("words"))),
        F.filter(parts, lambda p: F.arrays_overlap(p["words"], F.lit(anchors))), _windows(F.col("all_words")))))
    pairs = likely.withColumn("pairs", bigrams(F.col("words"))).where(F.size("pairs").between(fewest, most))
    size = F.size("pairs")
    scores = [F.when(size.between(len(b) * reach, len(b) / reach), F.struct(
        (2 * F.size(F.array_intersect("pairs", F.lit(b))) / (size + len(b))).alias("dice"), F.lit(licence).alias("licence")))
        for licence, b in templates]
    found = pairs.select("doc_id", "passage", F.explode(F.filter(F.array(*scores), lambda s: s["dice"] >= least_dice)).alias("s"))
    best = F.min_by(F.struct("s.licence", "s.dice", "passage"), F.struct(-F.col("s.dice"), F.col("s.licence"), F.col("passage")))
    stated = found.groupBy(F.col("doc_id").alias("stated_id")).agg(
        F.sort_array(F.collect_set("s.licence")).alias("licences"), best.alias("best"))
    return docs.select("doc_id").distinct().join(stated, F.col("doc_id").eqNullSafe(F.col("stated_id")), "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "best.licence", "best.dice", "best.passage")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in the documents table; see licence_notices."""
    return licence_notices(read_table(spark, tables_dir, "documents"))
