"""Licence scans: statements found, families named, and what the classifier leaves out."""

import pytest
from pyspark.sql import functions as F

from candela.llm import licences


@pytest.fixture(scope="module")
def classifier(spark):
    return licences.trained_classifier(spark)


@pytest.fixture(autouse=True)
def learned_once(monkeypatch, classifier):
    monkeypatch.setattr(licences, "trained_classifier", lambda spark: classifier)


def test_licences(spark):
    text = "Some prose.\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0.\nHe lost his fishing license."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = licences.licence_paragraphs(docs).collect()
    assert {(r.paragraph_no, r.family) for r in rows} == {(1, "mit"), (2, "apache"), (3, "unknown")}


WRAPPED = {
    "mit": """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "bsd": """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "gpl": """
This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
}


def test_wrapped_licence_headers(spark):
    styles = ["{}", "# {}", " * {}", "// {}"]
    texts = [
        (family, "\n".join(style.format(line) for line in f"{notice}\n\nint x;".split("\n")))
        for family, notice in WRAPPED.items()
        for style in styles
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    rows = licences.licence_paragraphs(docs).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in rows) == [(i, 1, f) for i, (f, _) in enumerate(texts)]


def test_licence_notices_unlike_the_learned_ones(spark):
    families = {
        "Distributed under GPLv3.": "gpl",
        "Released under the LGPL, version 2.1.": "gpl",
        "Available under CC-BY-SA 4.0.": "cc-by-sa",
        "Creative Commons Attribution 4.0 International": "cc-by",
        "Dual MIT / Apache-2.0": "apache",
        "You may share this under CC BY-ND 4.0.": "unknown",
    }
    texts = [*families, "Researchers at MIT flew an Apache over the town."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licences.licence_paragraphs(docs).collect()
    assert {texts[r.doc_id]: r.family for r in rows} == families


# Made up for the test; none of these sentences is among the learned ones.
UNSEEN = {
    "The code is under the MIT license, see the readme.": "mit",
    "You can use the library under the Apache License 2.0.": "apache",
    "Our tools are released under a 2-clause BSD license.": "bsd",
    "Free software under the GNU General Public License.": "gpl",
    "These files are covered by the Mozilla Public License, version 2.0.": "mpl",
    "Maps are licensed under Creative Commons Attribution-ShareAlike 3.0.": "cc-by-sa",
    "(c) 2021 The Harbour Press. All rights reserved.": "reserved",
    "Licensed under the European Union Public License 1.2.": "unknown",
    "She renewed her fishing license in spring.": "unknown",
    "A pilot without a license must not fly.": "unknown",
    "The fonts are under the MPL, the code is under the GPL.": "gpl",
    "This data set is published under CC BY 4.0.": "cc-by",
    "Songs on this page: CC BY-NC 4.0": "cc-by-nc",
    "The public may use the version of the map in the hall.": None,
    "Wir fuhren mit dem Boot und mit den Kindern.": None,
    "A general spoke about the rights of the people.": None,
}


def test_unseen_sentences(spark):
    texts = list(UNSEEN)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r.doc_id]: r.family for r in licences.licence_paragraphs(docs).collect()}
    right = sum(found.get(text) == family for text, family in UNSEEN.items())
    assert right >= 0.9 * len(UNSEEN), {t: found.get(t) for t, f in UNSEEN.items() if found.get(t) != f}


def test_cues_leave_out_prose_alone(spark, classifier):
    lines = [line for _, _, line in licences.training_lines(seed=11)]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")
    every = licences.classified(classifier.model, classifier.features.transform(licences.paragraphs(docs)))
    expected = {(r.doc_id, r.predicted) for r in every.where(F.col("predicted") != "prose").collect()}
    assert {(r.doc_id, r.predicted) for r in licences.statements(docs, classifier).collect()} == expected
    assert len(expected) > 500


def test_odd_texts(spark):
    long = "\n".join(["word " * 40 + "end."] * 20000)
    spaces = "x" + " " * 200000 + "y" + "*" * 200000 + "\nAll rights reserved.\n" + "-" * 200000
    rows = [(1, long + "\nReleased under the MIT License.", "a"), (2, spaces, None), (None, "All rights reserved.", "b")]
    rows += [(3, "", None), (4, " \n\t\n", None), (5, None, None), *[(6, "License: MIT", "c")] * 2]
    docs = spark.createDataFrame(rows, "doc_id long, text string, features string")
    found = [(r.doc_id, r.paragraph_no, r.family) for r in licences.licence_paragraphs(docs).collect()]
    expected = [(1, 20000, "mit"), (2, 1, "reserved"), (None, 0, "reserved"), (6, 0, "mit"), (6, 0, "mit")]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert licences.licence_paragraphs(docs.where("false")).count() == 0
