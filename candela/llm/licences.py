"""Licence scans: which licence families a document's paragraphs state.

A logistic regression over word 1- to 3-grams reads every paragraph and gives it
a licence family, ``unknown`` (a licence of no family listed here, or a licence
to drive or fish) or no licence at all.  A family stands only if its chance
reaches a limit that whole notices kept out of the training have set, and if the
paragraph then compares well with the family's templates: its names and
identifiers, or most words of one of its notices.  Otherwise the paragraph is
``unknown``.

Every paragraph gets the class that the model gives it, but few need to be scored:
from the weights follow some words, the cues, without which no paragraph can leave
the class of prose.

Lines that were broken to fit a width are joined first, without the marks of
source comments, so a notice in a file header reads like one on a single line.

Training and scoring run in Spark ML and DataFrame functions on the JVM.
"""

from __future__ import annotations

import math
import random
import re
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, NGram, RegexTokenizer, SQLTransformer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.corpus import read_table

UNKNOWN = "unknown"
PROSE = "prose"
# Common notices of each family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Distributed under the terms of the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Available under the Apache 2.0 license or the MIT license.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
        "License: MIT",
    ],
    "bsd": [
        "Use of this source code is governed by a BSD-style license.",
        "Released under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Licensed under the terms of the BSD license.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under the GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This library is covered by the GNU Lesser General Public License (LGPL) 2.1.",
        "The server is published under the AGPL 3.0, the client library under the LGPL.",
        "Licensed under GPL v3.",
        "Released under the GNU GPL.",
        "Distributed under the LGPL, version 3.",
        "License: GPLv2",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "Released under the MPL 2.0.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in compliance with the License.",
        "This package is covered by the Mozilla Public License.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution License.",
        "Photos: CC-BY 3.0",
        "Creative Commons Attribution 3.0 Unported",
        "Creative Commons Attribution License (CC BY)",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "Available under the Creative Commons Attribution-ShareAlike License.",
        "This article is shared under CC-BY-SA 3.0.",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Pictures may be used under CC-BY-NC 3.0.",
        "Creative Commons Attribution-NonCommercial 4.0",
    ],
    "reserved": [
        "All rights reserved.",
        "Copyright the authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher; all rights reserved.",
        "Copyright 2020 by the company, all rights reserved worldwide.",
    ],
    UNKNOWN: [
        "You need a driving license to rent a car in this city.",
        "The minister revoked the fishing license of the company last year.",
        "He lost his hunting license after the trial.",
        "A licensed engineer must approve the terms and conditions of the plan.",
        "Her license to practise medicine is subject to work in a public hospital.",
        "The bar had no license to sell wine.",
        "Licensed under the Eclipse Public License 2.0.",
        "Distributed under the Boost Software License, Version 1.0.",
        "This font is licensed under the SIL Open Font License, Version 1.1.",
        "Licensed under CC BY-ND 4.0.",
        "Shared under a Creative Commons Attribution-NoDerivatives 4.0 License, CC BY-ND.",
        "Use of this product is subject to a commercial license agreement.",
        "See the LICENSE file for the license of this project.",
        "Released under the ISC license.",
        "Published under a license of our own.",
        "Each boat needs a license for the lake.",
        "They renewed the license of the radio station.",
    ],
    PROSE: [
        "The copyright debate was on the front page of the public newspaper.",
        "The court granted permission to use the general version of the form.",
        "Redistribution of income is a subject of the free press and of politics.",
        "The source of the river and all rights to its water are under dispute.",
        "Students at MIT built a boat and sailed it under the bridge.",
        "The Apache people lived in the mountains of the west.",
        "An Apache helicopter flew over the town at night.",
        "Version 2 of the program was released in 2004 and sold well.",
        "The software is free to any person who works at the public library.",
        "The software foundation published a general report about its work.",
        "Attribution of the painting to the school of the master is in doubt.",
        "The house voted on the plan of the minister.",
        "A table for four was reserved under the name of the author.",
        "All seats are reserved, and no part of the hall is open.",
        "The binary star can be seen with or without a telescope.",
        "The conditions of the road are met with care by the drivers.",
        "The terms of the peace were written by the prior of the abbey.",
        "Chapter 3 follows the work of the international team.",
        "We walked by the sea and sat under a tree.",
        "It may be used in the kitchen as well as in the garden.",
        "This file holds the notes of the project, and this page a copy of them.",
        "The distributed system was available for 4 of 5 days.",
        "for i in range(10): print(i)",
        "He said that she had not been there for years.",
        "Er kam mit dem Zug in die Stadt und ging mit dem Hund durch den Wald.",
        "Das Buch ist nicht von mir, es lag auf dem Tisch bei der Lampe.",
        "La maison est dans la rue, avec un jardin pour les enfants et une vue sur le port.",
        "El barco que salió por la tarde no es de los hombres del pueblo.",
    ],
}
# Names and identifiers that confirm a family.
NAMES = {
    "apache": r"\bApache[- ](?:Software )?(?:Licen[sc]e|v?2\b)",
    "mit": r"\bMIT[- ]Licen[sc]e|\b(?:under|licen[sc]e:?|identifier:?) (?:the )?MIT\b",
    "bsd": r"\bBSD[- ](?:style|\d|Licen[sc]e)|\d[- ]clause BSD",
    "gpl": r"\b[AL]?GPL(?:\b|v?\d)|GNU (?:\w+ )?General Public Licen[sc]e",
    "mpl": r"\bMPL[- ]?v?\d|Mozilla Public Licen[sc]e",
    "cc-by": r"\bCC[- ]BY\b(?!-)|Creative Commons Attribution\b(?!-)",
    "cc-by-sa": r"\bCC[- ]BY[- ]SA|Creative Commons Attribution[- ]Share-?Alike",
    "cc-by-nc": r"\bCC[- ]BY[- ]NC|Creative Commons Attribution[- ]Non-?Commercial",
    "reserved": r"\ball rights reserved\b",
}
# Between words; GPLv3 is gpl and 3.
SPLIT = r"(?:[^\p{L}\p{N}]|(?<=\p{L})v(?=\d))+|(?<=\p{L})(?=\d)"
LINES_PER_NOTICE = 16
PROSE_LINES = 1600
# Prose must be this many times as likely as any other class, for the evidence of a
# licence may be shared among several families.
PROSE_LEAD = 5.0
MIN_SHARE = 0.6
# Shorter notices hold little but the name.
TEMPLATE_WORDS = 15
# Share of held-out lines of no family that may be taken for one.
FALSE_FAMILIES = 0.05
# What stands around the text of a line in a source comment.
COMMENT_MARKS = (
    r"(?m)^[ \t]*+(?://+!?|/\*+!?|\*+/?|#+|;+|--+|%+|<!--+|>+)?+[ \t]*+"
    r"|(?<![ \t\r])[ \t\r]*+(?:(?:(?<!\*)\*++/|(?<!-)--++>)[ \t\r]*+)?+$"
)
# A line that goes on in the next: as long as broken lines are, without the end
# of a sentence or signs of code.  Neighbours that each name a licence, and lines
# that open a notice, stay apart.
WRAPPED = (
    r"(?m)^(?=[^\n]{31,120}\n)(?:(?!.*[Ll]icen[sc]e\b)|(?=.*\n(?:\p{Ll}|(?!.*[Ll]icen[sc]e\b))))"
    r"([^\n={}<>\[\]_|]{30,119}[^\n={}<>\[\]_|.!?])\n"
    r"(?=[^\n={}<>\[\]_|]++$)(?!Licensed|Released|Distributed|Copyright|All rights|Permission is|Redistribution|This )"
)


FAMILIES = list(NOTICES)
# Words put around notices.
FILLER = "this page was last changed by the team and holds notes about our work in many places".split()


def training_lines(seed: int = 5) -> list[tuple[str, int, str]]:
    """``(family, fold, line)``: made-up variants of each notice, and prose.

    Variants leave words out and put others around.  All variants of a notice are in
    the same of two folds.  More prose is drawn from the words of the given one;
    with a licence among them, but no family's name, such words are ``unknown``.
    Both are in fold 2, from which every model learns.
    """
    rng = random.Random(seed)
    lines = []
    for family, notices in NOTICES.items():
        for number, notice in enumerate(notices):
            lines.append((family, number % 2, notice))
            for _ in range(LINES_PER_NOTICE - 1):
                words = [w for w in notice.split() if rng.random() > 0.08]
                before, after = (rng.sample(FILLER, rng.randint(0, 6)) for _ in range(2))
                lines.append((family, number % 2, " ".join([*before, *words, *after])))
    words = " ".join(NOTICES[PROSE]).split() + FILLER
    for number in range(PROSE_LINES):
        drawn = rng.choices(words, k=rng.randint(0, 40))
        lines.append((PROSE, 2, " ".join(drawn)))
        if number % 4 == 0:
            drawn = [*drawn[:6], rng.choice(["license", "licensed", "licence"]), *drawn[6:12]]
            lines.append((UNKNOWN, 2, " ".join(drawn)))
    return lines


def plain_words() -> set[str]:
    """Words that tell nothing by themselves: the most frequent ones of four languages."""
    languages = ("english", "french", "german", "spanish")
    return {word for x in languages for word in StopWordsRemover.loadDefaultStopWords(x)} | set(FILLER)


class Classifier(NamedTuple):
    """A fitted model, and the least chance at which a family counts as known."""

    features: PipelineModel
    model: LogisticRegressionModel
    limit: float


def trained_classifier(spark: SparkSession) -> Classifier:
    """Learn from the notices.

    A model without fold 1 sees that fold.  All but ``FALSE_FAMILIES`` of the lines
    there that are of no family stay under the limit.
    """
    rows = [(FAMILIES.index(family), fold, line) for family, fold, line in training_lines()]
    lines = spark.createDataFrame(rows, "label int, fold int, paragraph string").coalesce(1)
    stages = [
        RegexTokenizer(inputCol="paragraph", outputCol="words", pattern=SPLIT),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        NGram(n=3, inputCol="words", outputCol="triples"),
        SQLTransformer(statement="SELECT *, concat(words, pairs, triples) AS grams FROM __THIS__"),
    ]
    grams = Pipeline(stages=stages).fit(lines).transform(lines)
    plain = plain_words()
    terms = CountVectorizer(inputCol="grams", minDF=6).fit(grams).vocabulary
    telling = [term for term in terms if any(x.isalpha() and x not in plain for x in term.split())]
    vectors = CountVectorizerModel.from_vocabulary(sorted(telling), "grams", "features").setBinary(True)
    ready = vectors.transform(grams).select("label", "fold", "features").cache()
    learner = LogisticRegression(regParam=0.001, elasticNetParam=0.5, maxIter=40, thresholds=_leads())
    seen = classified(learner.fit(ready.where("fold != 1")), ready.where("fold = 1"))
    other = [UNKNOWN, PROSE]
    chance = F.when(F.col("predicted").isin(other), 0.0).otherwise(F.col("chance"))
    strange = seen.where(F.col("label").isin([FAMILIES.index(x) for x in other]))
    limit = strange.agg(F.percentile(chance, 1 - FALSE_FAMILIES)).first()[0]
    model = learner.fit(ready)
    ready.unpersist()
    return Classifier(PipelineModel([*stages, vectors]), model, limit)


def _leads() -> list[float]:
    return [PROSE_LEAD if family == PROSE else 1.0 for family in FAMILIES]


def classified(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Add the class ``predicted``, and its ``chance`` if the row isn't prose."""
    names, chances = F.array(*[F.lit(x) for x in FAMILIES]), vector_to_array("probability")
    chance = F.get(chances, F.col("prediction").cast("int")) / (1 - F.get(chances, F.lit(FAMILIES.index(PROSE))))
    return (
        model.transform(rows)
        .withColumn("predicted", F.get(names, F.col("prediction").cast("int")))
        .withColumn("chance", F.when(F.col("predicted") != PROSE, chance))
    )


def cue_words(classifier: Classifier) -> list[str]:
    """Words of which a paragraph has at least one, unless it is prose.

    Without them, all other features together can't lift any class above prose.
    Words that prose has too are taken last, so that most prose has no cue.
    """
    plain, common = plain_words(), {word for text in NOTICES[PROSE] for word in re.split(r"\W+", text.lower())}
    weights, base = classifier.model.coefficientMatrix.toArray(), classifier.model.interceptVector.toArray()
    prose = FAMILIES.index(PROSE)
    terms = [term.split() for term in classifier.features.stages[-1].vocabulary]
    cues: list[str] = []
    for lead, gap in zip(weights - weights[prose], base[prose] - base - math.log(PROSE_LEAD)):
        if lead.any():  # not prose itself
            left = {i: x for i, x in enumerate(lead) if x > 0 and not set(terms[i]) & set(cues)}
            while left and sum(left.values()) >= gap - 1e-6:
                gains: dict[str, float] = {}
                for i, x in left.items():
                    for word in set(terms[i]) - plain:
                        if word.isalpha():
                            gains[word] = gains.get(word, 0.0) + x
                cues.append(max(sorted(gains), key=lambda word: (word not in common, gains[word])))
                left = {i: x for i, x in left.items() if cues[-1] not in terms[i]}
            if not left and gap <= 0:
                raise ValueError("a paragraph without known words isn't prose")
    return cues


def _notice_share() -> Column:
    """Largest share of a long notice's words that the paragraph has, by family."""
    share = F.lit(0.0)
    for family, notices in NOTICES.items():
        shares = [F.lit(0.0), F.lit(0.0)]
        for notice in notices:
            if len(notice.split()) >= TEMPLATE_WORDS:
                words = F.array_distinct(F.filter(F.split(F.lower(F.lit(notice)), SPLIT), lambda w: w != ""))
                shares.append(F.size(F.array_intersect("words", words)) / F.size(words))
        share = F.when(F.col("predicted") == family, F.greatest(*shares)).otherwise(share)
    return share


def _named() -> Column:
    """Whether the paragraph has a name of the predicted family."""
    found = F.lit(False)
    for family, names in NAMES.items():
        found = F.when(F.col("predicted") == family, F.col("paragraph").rlike(f"(?i){names}")).otherwise(found)
    return found


def paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, paragraph_no, paragraph)`` of every text.

    Paragraphs are lines, wrapped ones joined, and counted from 0; blank ones
    count but are left out.
    """
    joined = F.regexp_replace(F.regexp_replace("text", COMMENT_MARKS, ""), WRAPPED, "$1 ")
    parts = docs.select("doc_id", F.posexplode(F.split(joined, "\n")).alias("paragraph_no", "paragraph"))
    return parts.where("paragraph != ''").withColumn("paragraph_no", F.col("paragraph_no").cast("long"))


def statements(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """All :func:`paragraphs` that the classifier doesn't take for mere prose."""
    by_letter: dict[str, list[str]] = {}
    for word in cue_words(classifier):
        by_letter.setdefault(word[0], []).append(word[1:])
    # Grouped by first letter, most words of a text fail at once.
    words = "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in by_letter.items())
    cue = rf"(?<![\p{{L}}\p{{N}}])(?:{words})(?=v?(?:\P{{L}}|$))"
    found = paragraphs(docs.where(F.lower("text").rlike(cue))).where(F.lower("paragraph").rlike(cue))
    return classified(classifier.model, classifier.features.transform(found)).where(F.col("predicted") != PROSE)


def licence_paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, paragraph_no, family, chance, notice_share)`` of licence statements.

    Paragraphs are numbered as in :func:`paragraphs`.  ``chance`` and ``notice_share``
    are those of the likeliest family, also where it isn't confirmed.  Null, empty and
    blank texts have none; very long texts are read whole, paragraph by paragraph;
    repeated rows give repeated results; columns other than ``doc_id`` and ``text``
    are left out.
    """
    classifier = trained_classifier(docs.sparkSession)
    found = statements(docs, classifier).withColumn("notice_share", _notice_share())
    known = (F.col("chance") >= classifier.limit) & (_named() | (F.col("notice_share") >= MIN_SHARE))
    return found.select(
        "doc_id",
        "paragraph_no",
        F.when(known, F.col("predicted")).otherwise(UNKNOWN).alias("family"),
        "chance",
        "notice_share",
    )


def licence_paragraphs_at(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in ``documents`` and their families."""
    return licence_paragraphs(read_table(spark, folder, "documents"))
