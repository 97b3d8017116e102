"""Find licence notices in documents and name their family.

A logistic regression over sparse word n-grams, trained on the notices below and on shortened copies of
them, names the family of each line and of each few successive short lines, as notices are often wrapped. Where its
confidence doesn't reach a level that licences it never saw stay below, the family is unknown. Likeness to a notice of
the named family and the right version confirm a finding.
"""
from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Beginnings of words of which every licence notice holds one; only n-grams with such a word are features.
MARKERS = ["licen", "copyright", "warrant", "permission", "permitted", "redistribut", "domain", "reserved", "spdx"]
#: Notices wrapped by hand stand on so many lines at most, each of so many letters at most.
WRAPPED_LINES, WRAPPED_WIDTH = 8, 160
#: Usual notices of each family. "unknown" holds licences of other families, "none" other uses of the same words.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "SPDX-License-Identifier: Apache-2.0", "This project is released under the Apache 2.0 license."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later",
                "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 3 of the License, or (at your option) any later version"],
    "bsd-3-clause": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "cc-by-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "gpl-2.0": ["This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-only",
                "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
                "Foundation; either version 2 of the License, or (at your option) any later version"],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-3.0-or-later",
             "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "agpl-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-only",
                 "modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "bsd-2-clause": ["Licensed under the BSD 2-Clause License.", "SPDX-License-Identifier: BSD-2-Clause"],
    "cc-by-nd-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "public-domain": ["This work is released into the public domain.", "No rights reserved: dedicated to the public domain under CC0 license."],
    "all-rights-reserved": ["All rights reserved.", "Copyright 2020 the authors. All rights reserved."],
    "unknown": ["Licensed under the Artistic License 2.0.", "Licensed under the Eclipse Public License.", "Use is subject to license terms.",
                "This software is licensed under the terms of the license agreement in the file LICENSE.", "Released under a custom license.",
                "Licensed under the Open Font License, version 1.1.", "Licensed for internal use; see the vendor license."],
    "none": ["The driver lost his license last year.", "Copyright law differs between countries.", "She asked for permission to leave the room.",
             "The warranty covers repairs for two years.", "He works for the licensing office.", "Parking is permitted on weekends."],
}

#: What a notice must say of its version to be confirmed, among its lower-case words; and what no notice says.
VERSIONS = {"apache-2.0": "2( 0)?", "gpl-3.0": "v?3( 0)?", "gpl-2.0": "v?2( 0)?", "agpl-3.0": "v?3( 0)?", "mpl-2.0": "v?2( 0)?", "cc-by-4.0": "4 0", "cc-by-sa-4.0": "4 0",
            "cc-by-nc-4.0": "4 0", "cc-by-nd-4.0": "4 0", "bsd-3-clause": "3 clause|modification are permitted", "bsd-2-clause": "2 clause"}
DENIAL = "(not|never|no longer) (licensed|released|available|distributed) under"
#: Notices of further licences that the classifier doesn't learn from; they show how sure it is when it is wrong.
UNSEEN = ["Licensed under the Boost Software License.", "Released under the ISC license.", "Licensed under the zlib license.", "Licensed under the Academic Free License.",
          "This work is licensed under the European Union Public Licence.", "Distributed under the PostgreSQL License.", "Released under the Microsoft Public License.",
          "This font is licensed under the Ubuntu Font Licence.", "Released under the Do What You Want Public License.", "Distributed under the Vim license.",
          "Licensed under the Common Development and Distribution License.", "Released under the terms of the Python Software Foundation License."]


def plain_words(text: str) -> str:
    """SQL for the lower-case words of a text, parted by single blanks."""
    return f"regexp_replace(lower({text}), '[^a-z0-9]+', ' ')"


def n_grams(text: str) -> Column:
    """The distinct runs of one to six words that hold a marker."""
    words = f"filter(split({plain_words(text)}, ' '), x -> x <> '')"
    runs = [f"transform(sequence(1, greatest(size(w) - {n - 1}, 1)), i -> array_join(slice(w, i, {n}), ' '))" for n in range(1, 7)]
    return F.expr(f"array_distinct(filter(flatten(transform(array({words}), w -> concat({', '.join(runs)}))), g -> g rlike '{'|'.join(MARKERS)}'))")


def marked(text: Column) -> Column:
    """Whether a text holds a marker in any case."""
    low = F.lower(text)
    return reduce(Column.__or__, [low.contains(m) for m in MARKERS])


def training_notices(spark: SparkSession, copies: int = 24) -> DataFrame:
    """Each notice in full and in copies that lack about one word in eight: ``label``, ``copy`` and ``grams``."""
    rows = [(float(i), text) for i, texts in enumerate(NOTICES.values()) for text in texts]
    thinned = "array_join(filter(split(text, ' '), (x, i) -> copy = 0 or pmod(xxhash64(x, i, copy), 8) > 0), ' ')"
    return (spark.createDataFrame(rows, "label double, text string").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies))))
            .withColumn("text", F.expr(thinned)).select("label", "copy", n_grams("text").alias("grams")).coalesce(1))


def most_likely(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``family`` and ``probability`` of the likeliest class."""
    chances = vector_to_array("chances")
    return (model.transform(df).withColumn("probability", F.array_max(chances))
            .withColumn("family", F.element_at(F.lit(list(NOTICES)), F.array_position(chances, F.array_max(chances)).cast("int")))
            .drop("features", "chances", "rawPrediction", "prediction"))


def train(spark: SparkSession) -> tuple[PipelineModel, float]:
    """The classifier, and the confidence from which on it is believed: halfway between certainty and its surest
    mistake about licences that it never saw. It weighs only n-grams of the notices, so it stays small."""
    model = Pipeline(stages=[CountVectorizer(inputCol="grams", outputCol="features", binary=True),
                             LogisticRegression(regParam=0.001, maxIter=60, probabilityCol="chances")]).fit(training_notices(spark))
    unseen = spark.createDataFrame([(text,) for text in UNSEEN], "text string").select(n_grams("text").alias("grams"))
    mistaken = F.when(F.col("family").isin("unknown", "none"), 0.0).otherwise(F.col("probability"))
    level = most_likely(model, unseen).agg((F.max(mistaken) + 1) / 2).first()[0]
    return model, level


def spans(docs: DataFrame) -> DataFrame:
    """Each line with a marker, and each run of up to ``WRAPPED_LINES`` short lines with one: ``doc_id``, ``row``,
    ``paragraph`` (number of the first line), ``more`` (lines after it), ``words`` and ``grams``. Blank lines end a run."""
    text = F.col("text").cast("string")
    short = f"transform(lines, x -> if(length(x) <= {WRAPPED_WIDTH} and btrim(x, ' \\t\\r*/#;-') <> '', x, null))"
    ahead = f"transform(lines, (x, i) -> struct(x as line, if(short[i] is null, slice(short, 1, 0), slice(short, i + 2, {WRAPPED_LINES - 1})) as ahead))"
    lines = (docs.where(marked(text)).select("doc_id", F.monotonically_increasing_id().alias("row"), F.split(text, "\n").alias("lines"))
             .withColumn("short", F.expr(short)).select("doc_id", "row", F.posexplode(F.expr(ahead)).alias("paragraph", "at"))
             .select("doc_id", "row", "paragraph", "at.line", "at.ahead").where(marked(F.concat_ws(" ", "line", "ahead"))))
    reach = "coalesce(nullif(array_position(transform(ahead, x -> x is null), true), 0) - 1, size(ahead))"
    return (lines.withColumn("more", F.explode(F.expr(f"sequence(0, cast({reach} as int))")))
            .withColumn("words", F.expr("concat_ws(' ', line, slice(ahead, 1, more))")).where(marked(F.col("words")))
            .select("doc_id", "row", "paragraph", "more", F.expr(plain_words("words")).alias("words"), n_grams("words").alias("grams")))


def without_overlaps(found: DataFrame) -> DataFrame:
    """The best of findings that share lines: confirmed ones first, then the likest, the shortest and the last."""
    best_first = F.array_sort(F.collect_list(F.struct(
        (~F.col("confirmed")).alias("doubtful"), (-F.col("likeness")).alias("unlikeness"), "more", (-F.col("paragraph")).alias("place"),
        "paragraph", "family", "probability", "likeness", "confirmed")))
    kept = ("aggregate(found, filter(found, x -> false), (kept, x) -> if(exists(kept, k -> k.paragraph <= x.paragraph + x.more "
            "and x.paragraph <= k.paragraph + k.more), kept, concat(kept, array(x))))")
    return (found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), best_first.alias("found")).select("doc_id", F.explode(F.expr(kept)).alias("kept"))
            .select("doc_id", *[f"kept.{c}" for c in ("paragraph", "family", "probability", "likeness", "confirmed")]))


def find_licences(docs: DataFrame, least_likeness: float = 0.5) -> DataFrame:
    """One row for each licence notice: ``doc_id``, ``paragraph`` (number of its first line, from 0), ``family``,
    ``probability``, ``likeness`` to the nearest notice of that family and whether it is ``confirmed``.

    A notice is a line, or successive lines that only together are confirmed or are likelier than each alone.
    One that names another version of the family, or says that a licence doesn't apply, is not confirmed. Text without
    a marker word has no features and can't be a notice. Null and empty texts hold no notices.
    Repeated rows are scanned each; other columns are not read.
    """
    spark = docs.sparkSession
    model, level = train(spark)
    named = most_likely(model, spans(docs)).where("family <> 'none'")
    notices = training_notices(spark, 0).collect()
    families = list(NOTICES)

    def likeness(family: str) -> Column:
        own = [F.lit(r.grams) for r in notices if families[int(r.label)] == family and r.grams]
        return F.greatest(F.lit(0.0), *[F.size(F.array_intersect("grams", g)) / F.size(g) for g in own])

    likest = reduce(lambda rest, f: F.when(F.col("family") == f, likeness(f)).otherwise(rest), families[:-2], F.lit(0.0))
    unsure = F.col("probability") < level
    version = reduce(lambda rest, f: F.when(F.col("family") == f, F.rlike("words", F.lit(rf"\b({VERSIONS[f]})\b"))).otherwise(rest), VERSIONS, F.lit(True))
    holds = version & ~F.rlike("words", F.lit(rf"\b{DENIAL}\b"))
    found = (named.withColumn("family", F.when(unsure, "unknown").otherwise(F.col("family"))).withColumn("likeness", likest)
             .withColumn("confirmed", (F.col("family") != "unknown") & (F.col("likeness") >= least_likeness) & holds))
    return without_overlaps(found.where("more = 0 or confirmed").drop("grams", "words"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, to keep texts out of a corpus whose terms forbid their use."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
