"""Licence scan: which paragraphs state a licence, and of which family.

A multinomial logistic regression over word n-grams, made sparse by its penalty,
learns the families from their usual notices, and an unknown class from
paragraphs that neither name a licence nor agree with a notice, and from
sentences that merely mention one.  The unknown class is then calibrated on
further such paragraphs of the corpus.  A prediction counts as confirmed when the
paragraph agrees with a notice of that family; licence terms that agree with none
are reported as another licence instead of under a wrong name.  Everything runs as
DataFrame operations: few n-grams carry weight, so joining them drops nearly all
words of a corpus at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import cut_lineage, read_table, written

UNKNOWN = "unknown"
OTHER = "other"  # states a licence, but none of those below
# Usual notices by family; the unknown ones mention licences without granting one.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "SPDX-License-Identifier: MIT"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
             "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
             "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "boost": ["Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: BSL-1.0"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Released under the ISC License.", "SPDX-License-Identifier: ISC"],
    "public-domain": ["This is free and unencumbered software released into the public domain.",
                      "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
                      "This work is dedicated to the public domain under CC0 1.0 Universal.", "SPDX-License-Identifier: CC0-1.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Use of this source code is governed by a BSD-style license.", "SPDX-License-Identifier: BSD-3-Clause"],
    "creative-commons": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                         "This text is available under the Creative Commons Attribution-ShareAlike License"],
    "reserved": ["All rights reserved.", "Copyright 2020 The Authors. All rights reserved.",
                 "No part of this publication may be reproduced without prior written permission of the publisher."],
    UNKNOWN: ["You need a driving license to rent a car.", "The license fee is due every year.", "The version was released in general.",
              "The public was free to use the work.", "All of the rights were discussed.", "The terms of the software contract were changed.",
              "He studied at MIT.", "The Apache helicopter landed.", "It is reserved for guests."],
}
FAMILIES = list(NOTICES)
GRAMS = 3
BACKGROUND_DOCUMENTS = 400  # sampled texts that show what is no licence; half of them calibrate
FALSE_ALARMS = 0.001
AGREEMENT = 0.6
# Line breaks after a closing mark or a blank line, or before anything but a small letter or a bracket (which may
# follow a comment mark).  The other ones are inside a sentence.
BREAK = (r"[\n\r]++(?:(?<=[.!?:;\n][ \t]{0,99}(?:\r\n|[\r\n]))"
         r"|(?![ \t]*(?:(?:[#*;%]+|//+|--)[ \t]+)?[\p{Ll}(]))")


def paragraphs(documents: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text, words) of every paragraph with a word; null texts have none.

    A line is a paragraph, together with the lines that go on with its sentence: those that begin with a small letter
    or a bracket after a line without a closing mark.
    """
    lines = documents.select("doc_id", F.posexplode(F.split("text", BREAK)).alias("paragraph", "text"))
    return lines.withColumn("words", F.array_remove(F.split(F.lower("text"), "[^\\p{L}\\p{N}]+"), "")).where(F.size("words") > 0)


def grams(words: Column) -> Column:
    """Distinct runs of one to GRAMS words."""
    runs = [words]
    for n in range(2, GRAMS + 1):
        rest = F.slice(words, n, F.greatest(F.size(words) - (n - 1), F.lit(0)))
        runs.append(F.zip_with(F.slice(runs[-1], 1, F.size(rest)), rest, lambda a, b: F.concat_ws(" ", a, b)))
    return F.array_distinct(F.concat(*runs))


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(i, label, notice) for label, family in enumerate(FAMILIES) for i, notice in enumerate(NOTICES[family])]
    return (paragraphs(spark.createDataFrame(rows, "notice int, label int, text string").withColumn("doc_id", F.struct("notice", "label")))
            .select("doc_id.*", "words"))


def _agreement(a: str, b: str) -> Column:
    """Share of word runs in common, in relation to the shorter of two paragraphs."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def _without_notices(lines: DataFrame, notices: DataFrame) -> DataFrame:
    """The paragraphs that agree with no notice of a family; those too short for a full run of words all stay."""
    known = notices.where(F.col("label") != FAMILIES.index(UNKNOWN)).select(grams(F.col("words")).alias("known"))
    agrees = (F.size("words") >= GRAMS) & (_agreement("grams", "known") >= AGREEMENT)
    return lines.withColumn("grams", grams(F.col("words"))).join(F.broadcast(known), agrees, "left_anti").drop("grams")


@dataclass(frozen=True)
class LicenceModel:
    """Weights by n-gram, one per family, with the families' intercepts."""

    weights: tuple[tuple[str, tuple[float, ...]], ...]
    intercepts: tuple[float, ...]

    def scores(self, texts: DataFrame, keys: list[str]) -> DataFrame:
        """Add to ``keys`` the score of each family, for paragraphs with an n-gram that speaks for one."""
        unknown = FAMILIES.index(UNKNOWN)
        telling = [g for g, w in self.weights if max(w) > w[unknown]]
        # Each such n-gram has its longest word in the paragraph.
        anchors = sorted({max(g.split(" "), key=len) for g in telling})
        if not anchors:
            texts = texts.where(F.lit(False))
        table = texts.sparkSession.createDataFrame(
            [(g, *w) for g, w in self.weights] or [("", *self.intercepts)], "gram string, " + ", ".join(f"w{k} double" for k in range(len(FAMILIES))))
        found = (texts.where(F.arrays_overlap("words", F.array(*map(F.lit, anchors or [""]))))
                 .select(*keys, F.explode(grams(F.col("words"))).alias("gram")).join(F.broadcast(table), "gram"))
        return found.groupBy(*keys).agg(*[(F.sum(f"w{k}") + b).alias(f"s{k}") for k, b in enumerate(self.intercepts)])


def _margin() -> Column:
    """How far the best family is ahead of the unknown class."""
    unknown = FAMILIES.index(UNKNOWN)
    return F.greatest(*[F.col(f"s{k}") for k in range(len(FAMILIES)) if k != unknown]) - F.col(f"s{unknown}")


def fit(documents: DataFrame, background: int = BACKGROUND_DOCUMENTS) -> LicenceModel:
    """Fit on the notices and on paragraphs of ``background`` texts, chosen by a hash of doc_id."""
    spark, unknown = documents.sparkSession, FAMILIES.index(UNKNOWN)
    sample = documents.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(background)
    notices = _notices(spark)
    unnamed = paragraphs(sample).where(~F.col("text").rlike("(?i)licen[cs]e|copyright|rights reserved")).select("doc_id", "paragraph", "words")
    plain = cut_lineage(_without_notices(unnamed, notices))
    learn = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2)) == 0
    # A notice also counts in halves, so that a cut one is still known.
    half = F.ceil(F.size("words") / 2).cast("int")
    halves = F.array(F.col("words"), F.slice("words", 1, half), F.slice("words", half + 1, half))
    known = notices.select("label", F.explode(F.when(F.size("words") > 12, halves).otherwise(F.array("words"))).alias("words"))
    rows = cut_lineage(known.withColumn("weight", F.lit(20.0)).union(plain.where(learn).select(F.lit(unknown), "words", F.lit(1.0)))
                       .select("label", "weight", grams(F.col("words")).alias("grams")).coalesce(1))
    vectorizer = CountVectorizer(inputCol="grams", outputCol="features", binary=True, vocabSize=20_000).fit(
        rows.where(F.col("label") != unknown).select("grams"))
    fitted = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.001, elasticNetParam=1.0, standardization=False,
                                maxIter=60).fit(vectorizer.transform(rows))
    matrix = fitted.coefficientMatrix.toArray().T
    weights = tuple((g, tuple(map(float, w))) for g, w in zip(vectorizer.vocabulary, matrix) if w.any())
    model = LicenceModel(weights, tuple(map(float, fitted.interceptVector.toArray())))
    # Raise the unknown class until no more than FALSE_ALARMS of the other background paragraphs pass.
    held = plain.where(~learn)
    margins = model.scores(held, ["doc_id", "paragraph"]).select(_margin().alias("m")).where("m > 0").orderBy(F.desc("m"))
    passed = [r["m"] for r in margins.limit(int(FALSE_ALARMS * held.count()) + 1).collect()]
    raised = passed[-1] if len(passed) > FALSE_ALARMS * held.count() else 0.0
    return LicenceModel(weights, tuple(b + raised * (k == unknown) for k, b in enumerate(model.intercepts)))


def licence_paragraphs(documents: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """Paragraphs that state a licence: doc_id, paragraph (its number), family, nearest, probability, agreement, confirmed, text.

    ``nearest`` is the family that the classifier finds likeliest.  ``family`` is the same if a notice of that family
    confirms it, and 'other' if not.
    ``documents`` has doc_id (unique, not null) and text; other columns are
    ignored.  ``agreement`` is the largest share of word runs that the paragraph
    has in common with a notice of the family, in relation to the shorter of
    both.  Null and empty texts have no paragraphs; an empty table gives no rows.
    """
    model = model or fit(documents)
    lines, keys = paragraphs(documents), ["doc_id", "paragraph"]
    total = sum((F.exp(F.col(f"s{k}") - F.greatest(*[F.col(f"s{j}") for j in range(len(FAMILIES))])) for k in range(len(FAMILIES))), F.lit(0.0))
    best = F.greatest(*[F.struct(F.col(f"s{k}").alias("s"), F.lit(k).alias("label")) for k in range(len(FAMILIES))])
    found = written(model.scores(lines, keys).select(*keys, best["label"].alias("label"), (1 / total).alias("probability"))
                    .where(F.col("label") != FAMILIES.index(UNKNOWN)))
    # Few paragraphs are found, so the planner can mostly send them to the texts instead of shuffling all texts.
    texts = found.join(lines, keys).withColumn("grams", grams(F.col("words")))
    notices = _notices(documents.sparkSession).select("label", grams(F.col("words")).alias("known"))
    names = F.array(*map(F.lit, FAMILIES))
    confirmed, nearest = F.col("agreement") >= AGREEMENT, F.element_at(names, F.col("label") + 1)
    return (texts.join(F.broadcast(notices), "label").groupBy(*keys, "label", "probability", "text").agg(F.max(_agreement("grams", "known")).alias("agreement"))
            .select(*keys, F.when(confirmed, nearest).otherwise(OTHER).alias("family"), nearest.alias("nearest"), "probability", "agreement",
                    confirmed.alias("confirmed"), "text"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in all documents, with their family."""
    return licence_paragraphs(read_table(spark, root, "documents"))
