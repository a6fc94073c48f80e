"""Finding license notices in documents by diagonal voting.

Every run of four words of a document that also stands in a template votes for a diagonal: its place in the document
less its place in the template. A notice that was copied with small changes votes for a few neighbouring diagonals, so
these are merged, and the span they cover must hold enough of the template and be about as long.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.shared import kept

#: What separates words, once A-Z are lower case: ASCII characters other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 4

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices as their licenses word them.
TEMPLATES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of
     the Software."""),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
     on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
     the specific language governing permissions and limitations under the License."""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
     option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
     WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
     General Public License for more details."""),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
     list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
     notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
     with the distribution."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
     MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
     modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
     binary, for any purpose, commercial or non-commercial, and by any means."""),
]


def template_grams(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """gram and places of each different run of GRAM words of the templates."""
    rows = []
    for number, (label, text) in enumerate(templates):
        words = re.sub(BETWEEN, " ", text.lower()).split()
        rows += [(number, label, place, len(words) - GRAM + 1, *words[place:place + GRAM])
                 for place in range(len(words) - GRAM + 1)]
    names = [f"w{i}" for i in range(GRAM)]
    table = spark.createDataFrame(rows, "template int, template_label string, place int, template_size int, "
                                  + ", ".join(f"{x} string" for x in names))
    return (table.groupBy(F.xxhash64(*names).alias("gram"))
            .agg(F.collect_list(F.struct("template", "template_label", "template_size", "place")).alias("places")))


def phrase_label(phrases: dict[str, str], words: list[Column]) -> Column:
    """Label of the phrase that starts at a place, given the words from there on."""
    label = F.lit(None).cast("string")
    for phrase, name in phrases.items():
        parts = phrase.split()
        fits = words[0] == parts[0]
        for word, part in zip(words[1:], parts[1:]):
            fits &= word == part
        label = F.when(fits, name).otherwise(label)
    return label


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
                  shift: int = 8, least: float = 0.6) -> DataFrame:
    """License labels of every document.

    `phrases` (of at most GRAM words) give base labels wherever they stand. A template gives its label if diagonals at
    most `shift` apart hold at least `least` of its word runs within a span of up to 1.5 times its length. Null and empty
    texts have no words. Rows with the same doc_id count as one document.

    Returns doc_id, n_words, n_base, first_word, last_word (of phrases), base_labels, labels and score, the largest part
    of a template found; a phrase alone scores 0.5.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    normal = F.trim(F.regexp_replace(lowered, BETWEEN, " "))
    words = documents.select("doc_id", F.filter(F.split(normal, " "), lambda x: x != "").alias("w0"))
    runs = F.arrays_zip("w0", *(F.slice("w0", F.lit(i + 1), F.size("w0")).alias(f"w{i}") for i in range(1, GRAM)))
    parts = [F.col(f"run.w{i}") for i in range(GRAM)]
    # The templates are a constant of the library, so their word runs always fit into every task.
    grams = F.broadcast(template_grams(documents.sparkSession, templates))
    votes = kept(
        words.select("doc_id", F.size("w0").cast("long").alias("n_words"), F.posexplode_outer(runs).alias("at", "run"))
        .select("doc_id", "n_words", F.col("at").cast("long").alias("at"), phrase_label(phrases, parts).alias("phrase"),
                F.when(parts[-1].isNotNull(), F.xxhash64(*parts)).alias("gram"))
        .join(grams, "gram", "left")
        .where("phrase IS NOT NULL OR places IS NOT NULL OR coalesce(at, 0) = 0").drop("gram"))

    phrase_at = F.when(F.col("phrase").isNotNull(), F.col("at"))
    base = votes.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.count(phrase_at).alias("n_base"), F.min(phrase_at).alias("first_word"),
        F.max(phrase_at).alias("last_word"), F.collect_set("phrase").alias("base_labels"))

    own = ["doc_id", "template", "template_label", "template_size"]
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    diagonals = (votes.select("doc_id", "at", F.inline("places")).withColumn("diagonal", F.col("at") - F.col("place"))
                 .groupBy(*own, "diagonal").agg(F.count("*").alias("votes"), F.min("at").alias("low"), F.max("at").alias("high"))
                 .withColumn("new", (F.col("diagonal") - F.lag("diagonal", 1, -1 << 40).over(along) > shift).cast("int"))
                 .withColumn("band", F.sum("new").over(along)))
    spans = (diagonals.groupBy(*own, "band").agg(F.sum("votes").alias("votes"), (F.max("high") - F.min("low") + 1).alias("span"))
             .withColumn("part", F.least(F.lit(1.0), F.col("votes") / F.col("template_size")))
             .where((F.col("part") >= least) & (F.col("span") <= 1.5 * F.col("template_size") + shift))
             .groupBy("doc_id").agg(F.collect_set("template_label").alias("found"), F.max("part").alias("part")))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return base.join(spans, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base_labels")).alias("base_labels"),
        joined(F.concat("base_labels", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("part", F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score"))
