"""Licence notices in texts: word n-grams, logistic regression and a comparison with known notices.

All of it is DataFrame and SQL work. The classifier is fitted to a fixed set of notices and of
sentences that only sound like them. Its weights then become one SQL expression over each text's
paragraphs, so a corpus is scanned in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow.llm import tables

UNKNOWN = "unknown"

#: Names of each licence family, its identifiers, and other notices that are customary for it.
FAMILIES = {
    "Apache": (
        ["Apache License, Version 2.0", "Apache 2.0 license"], ["Apache-2.0"],
        ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    ),
    "MIT": (
        ["MIT License"], ["MIT"],
        ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    ),
    "ISC": (
        ["ISC License"], ["ISC"],
        ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    ),
    "GPL": (
        ["GNU General Public License, version 3", "GNU General Public License, version 2", "GPL v3", "GNU GPL"], ["GPL-3.0-or-later", "GPL-2.0-only"],
        ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    ),
    "LGPL": (
        ["GNU Lesser General Public License, version 3", "GNU Library General Public License", "LGPL v2.1", "GNU LGPL"], ["LGPL-3.0-or-later", "LGPL-2.1-only"],
        ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    ),
    "AGPL": (
        ["GNU Affero General Public License, version 3", "AGPL v3", "GNU AGPL"], ["AGPL-3.0-or-later", "AGPL-3.0-only"],
        ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    ),
    "BSD": (
        ["BSD License", "3-clause BSD license", "2-clause BSD license"], ["BSD-3-Clause", "BSD-2-Clause"],
        ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    ),
    "MPL": (
        ["Mozilla Public License 2.0"], ["MPL-2.0"], ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    ),
    "EPL": (
        ["Eclipse Public License 2.0", "Eclipse Public License v1.0"], ["EPL-2.0", "EPL-1.0"],
        ["This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    ),
    "CC BY": (["CC BY 4.0", "Creative Commons Attribution 4.0 International License"], ["CC-BY-4.0"], []),
    "CC BY-SA": (["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"], ["CC-BY-SA-4.0"], []),
    "CC BY-NC": (["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"], ["CC-BY-NC-4.0"], []),
    "CC BY-ND": (["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"], ["CC-BY-ND-4.0"], []),
    "public domain": (
        ["CC0 1.0 Universal"], ["CC0-1.0", "Unlicense"],
        ["This work has been dedicated to the public domain.", "Released into the public domain.", "This is free and unencumbered software released into the public domain."],
    ),
    "all rights reserved": (
        [], [], ["All rights reserved.", "Copyright 2024. All rights reserved.", "No part of this publication may be reproduced without prior written permission."],
    ),
}
#: How a licence is named, and how a text says that it does not apply.
PHRASES = "Licensed under {}.", "This project is licensed under the {}.", "This work is licensed under a {}.", "Released under the {}."
DENIALS = "This project is not licensed under the {}.", "It was never released under the {}.", "The code is no longer licensed under {}.", "This work is not under the {}."

#: Sentences about licences that are no notice.
OTHERS = (
    "She lost her driving license on the way to the public library.", "The license fee is due at the end of the month.",
    "A license is required to use this software in any form.", "You may not fish here without a valid license.", "Version 4 of this work was released in May.",
    "The general public is free to use the source of the river.", "He has a copyright claim under the terms of the contract.", "This file is subject to change.",
    "Permission to enter was granted to any person with a copy of the ticket.", "The work was released under the old name.", "All rights of way are marked on the map.",
    "The software license expired, so the program could not be used.", "Attribution of the painting is uncertain.", "License", "Copyright",
    "Which license should I choose for my library?", "The two licenses differ in their terms.", "The eclipse was open to the public.",
)


def notices() -> list[tuple[str, str]]:
    """Labelled notices to learn from: each family's names in customary phrases, and denials of the same as unknown."""
    rows = []
    for family, (names, identifiers, texts) in FAMILIES.items():
        rows += [(family, phrase.format(name)) for name in names for phrase in PHRASES]
        rows += [(family, f"SPDX-License-Identifier: {i}") for i in identifiers] + [(family, text) for text in texts]
        rows += [(UNKNOWN, denial.format(name)) for name in names[:2] for denial in DENIALS]
    return rows + [(UNKNOWN, text) for text in OTHERS]


#: Every notice has one of these, maybe with a line break inside; a paragraph without any is not looked at further.
CUE = r"(?i)licen[cs]|copyright|rights\W+reserved|permission|public\W+domain|redistribut|free\W+software"
#: Share of a known notice's n-grams that a paragraph must have to confirm its family.
CONFIRMED_FROM = 0.65


def ngrams(text: Column) -> Column:
    """The distinct single words and pairs of neighbouring words, in lower case."""
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, 1_000_000_000), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))


class Model:
    """Weights of each n-gram for each family, and the probability from which on a family is named."""

    def __init__(self, spark: SparkSession):
        rows = notices()
        self.families = [*FAMILIES, UNKNOWN]
        label = F.array_position(F.lit(self.families), F.col("family")) - 1
        known = spark.createDataFrame(rows, "family string, text string").coalesce(1)
        known = known.select("family", label.cast("double").alias("label"), ngrams(F.col("text")).alias("ngrams"))
        counter = CountVectorizer(inputCol="ngrams", outputCol="features", binary=True).fit(known)
        fitted = LogisticRegression(regParam=0.003, maxIter=60, family="multinomial").fit(counter.transform(known))
        matrix, start = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
        self.start = [float(x) for x in start]
        self.weights = {g: [float(x) for x in matrix[:, i]] for i, g in enumerate(counter.vocabulary)}
        self.notices = {f: [] for f in FAMILIES}
        for r in known.where(F.col("family") != UNKNOWN).collect():
            self.notices[r.family].append(r.ngrams)
        # Calibration: no sentence of the unknown kind may reach the threshold for any family.
        scored = known.where(F.col("family") == UNKNOWN).select(self.probabilities(F.col("ngrams")).alias("p"))
        others = F.array_max(F.slice("p", 1, len(self.families) - 1))
        self.threshold = max(0.5, scored.agg(F.max(others)).first()[0] * 1.01)

    def probabilities(self, grams: Column) -> Column:
        """The softmax of the summed weights, in the order of the families."""
        table = F.create_map(*(x for g, w in self.weights.items() for x in (F.lit(g), F.lit(w))))
        total = F.aggregate(
            F.filter(F.transform(grams, lambda g: table[g]), lambda w: w.isNotNull()), F.lit(self.start),
            lambda sums, w: F.zip_with(sums, w, lambda a, b: a + b),
        )
        powers = F.transform(total, lambda x: F.exp(x))
        return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))

    def resemblance(self, grams: Column, family: Column) -> Column:
        """The largest share of a notice of ``family`` that the n-grams cover."""
        known = F.create_map(*(x for f, notices in self.notices.items() for x in (F.lit(f), F.array(*map(F.lit, notices)))))
        return F.coalesce(F.array_max(F.transform(known[family], lambda n: F.size(F.array_intersect(grams, n)) / F.size(n))), F.lit(0.0))


def judged(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the paragraphs in found (first and last line, text) judged: family, probability, resemblance and sure."""
    scored = F.transform("found", lambda x: F.struct(x["first"].alias("first"), x["last"].alias("last"), ngrams(x["text"]).alias("ngrams")))
    docs = docs.withColumn("found", scored)
    scored = F.transform("found", lambda x: F.struct(x["first"].alias("first"), x["last"].alias("last"), x["ngrams"].alias("ngrams"), model.probabilities(x["ngrams"]).alias("p")))
    docs = docs.withColumn("found", scored)

    def verdict(x: Column) -> Column:
        best = F.array_max(x["p"])
        family = F.element_at(F.lit(model.families), F.array_position(x["p"], best).cast("int"))
        return F.struct(x["first"].alias("first"), x["last"].alias("last"), family.alias("family"), best.alias("probability"), model.resemblance(x["ngrams"], family).alias("resemblance"))

    docs = docs.withColumn("found", F.transform("found", verdict))
    sure = lambda x: (x["family"] != UNKNOWN) & (x["probability"] >= model.threshold) & (x["resemblance"] >= CONFIRMED_FROM)
    return docs.withColumn("found", F.transform("found", lambda x: x.withField("sure", sure(x))))


def scan(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and licenses: for each paragraph with a licence notice its first line, family, probability and resemblance.

    A paragraph is a line, or the lines up to the next one that is empty (but for comment signs) or is a
    notice itself: so a wrapped notice is found, and one that stands among other lines too. The classifier's
    family counts if its probability reaches the threshold and a known notice of that family confirms it; a
    line that only one of the two sees is reported as unknown, unless it is part of a wrapped notice. Null and
    empty texts have no notices. Repeated rows are scanned one by one.
    """
    cued = lambda found: F.filter(found, lambda x: x["text"].rlike(CUE))
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(F.col("text").rlike(CUE), F.split("text", "\n")).alias("lines"))
    single = F.transform("lines", lambda t, i: F.struct(i.alias("first"), i.alias("last"), t.alias("text")))
    found = judged(lines.withColumn("found", cued(single)), model).withColumnRenamed("found", "single")

    # Lines between which the others are put together
    own = found.withColumn("own", F.transform(F.filter("single", lambda x: x["sure"]), lambda x: x["first"]))
    ends = F.transform("lines", lambda t, i: F.when(~t.rlike(r"[\p{L}\p{N}]") | F.array_contains("own", i), i))
    ends = own.withColumn("ends", F.concat(F.array(F.lit(-1)), F.filter(ends, lambda i: i.isNotNull()), F.array(F.size("lines"))))
    runs = F.zip_with("ends", F.slice("ends", 2, 1_000_000_000), lambda a, b: F.struct((a + 1).alias("first"), (b - 1).alias("last")))
    runs = ends.withColumn("runs", F.filter(runs, lambda x: x["last"] > x["first"]))
    texts = F.transform("runs", lambda x: x.withField("text", F.array_join(F.slice("lines", x["first"] + 1, x["last"] - x["first"] + 1), " ")))
    found = judged(runs.withColumn("found", cued(texts)), model).withColumn("wrapped", F.filter("found", lambda x: x["sure"]))

    alone = lambda x: (x["family"] != UNKNOWN) & ~F.exists("wrapped", lambda w: (w["first"] <= x["first"]) & (x["first"] <= w["last"]))
    named = F.transform(
        F.array_sort(F.concat(F.filter("single", alone), "wrapped")),
        lambda x: F.struct(x["first"].alias("paragraph"), F.when(x["sure"], x["family"]).otherwise(UNKNOWN).alias("family"), x["probability"].alias("probability"), x["resemblance"].alias("resemblance")),
    )
    none = F.array().cast("array<struct<paragraph:int,family:string,probability:double,resemblance:double>>")
    return found.select("doc_id", F.coalesce(named, none).alias("licenses"))


def corpus_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document, with the distinct families named."""
    found = scan(tables.read(spark, root, "documents", "doc_id", "text"), Model(spark))
    return found.select("doc_id", F.array_sort(F.array_distinct(F.col("licenses.family"))).alias("families"), F.size("licenses").cast("long").alias("n_notices"), "licenses")
