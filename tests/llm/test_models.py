"""Trained models by their accuracy on texts that they have not seen."""

from __future__ import annotations

import random

import pytest

from cohortlens.llm import language, licences, toxicity
from llm.texts import documents_frame, made_up_documents

# Invented word parts stand for languages and for insults.
PARTS = {"aa": ["kal", "um", "tor", "ine"], "bb": ["sch", "öd", "ung", "ver"], "cc": ["ção", "lha", "eiro", "um"]}
INSULTS = ["grumblor", "snarfnik", "blotzhead"]


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(4)
    rows = []
    for i in range(600):
        lang = rng.choice(list(PARTS))
        words = ["".join(rng.choices(PARTS[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(8, 60))]
        toxic = i % 4 == 0
        if toxic:
            words[:: 12] = [rng.choice(INSULTS) for _ in words[:: 12]]
        rows.append((i, " ".join(words), lang if i % 50 else None, int(toxic)))
    return rows


def test_language(spark, documents):
    table = spark.createDataFrame(documents, "doc_id long, text string, lang string, toxic int")
    model = language.train(table.filter("doc_id < 400"), steps=300)
    found = {r.doc_id: r for r in language.identify(table, model).collect()}
    held = [row for row in documents if row[0] >= 400 and row[2]]
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in held) > 0.97 * len(held)
    odd = {r.doc_id: r for r in language.identify(documents_frame(spark, [(1, None), (2, ""), (3, "123 …!"), (4, "kal" * 9000)]), model).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in [*found.values(), *odd.values()])
    untaught = language.train(table.filter("false"))
    assert language.identify(table, untaught).filter("lang_pred <> 'und'").count() == 0


def test_toxicity(spark, documents):
    table = spark.createDataFrame(documents, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(table, table.filter("doc_id < 400").select("doc_id", "toxic"))
    found = {r.doc_id: r.score for r in toxicity.score(table, model).collect()}
    held = [row for row in documents if row[0] >= 400]
    assert sum((found[i] >= 0.3) == bool(toxic) for i, _, _, toxic in held) > 0.95 * len(held)
    misspelt = spark.createDataFrame([(1, "kal um grumbl0r tor ine snarfnikk um"), (2, "kal um tor ine um kalum"), (3, None)],
                                     "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(misspelt, model).collect()}
    assert scores[1] > 0.5 > scores[2] and 0 <= scores[3] <= 1
    untaught = toxicity.train(table, table.filter("false"))
    assert toxicity.score(table, untaught).filter("score > 0.01").count() == 0


def test_licences(spark):
    rows = made_up_documents()
    notices = {2001: ("intro\nLicensed under the Apache License, Version 2.0.\nend", ["Apache-2.0"]),
               2002: ("Released under the MIT License.", ["MIT"]),
               2003: ("x\n\nThis work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
               2004: ("LICENSED UNDER CC BY-NC 4.0\nReleased under the MIT License", ["CC-BY-NC-4.0", "MIT"]),
               2005: ("This work is licensed under the terms of our own agreement.", []),
               2006: ("Licensed under\nthe Apache\nLicense", []),
               2007: ("# This work is licensed under the GNU\n# General Public License,\n#   version 3.\n#\n# code", ["GPL-3.0"]),
               2008: ("Released under the MIT License. Licensed under CC BY 4.0.", ["MIT", "CC-BY-4.0"]),
               2009: ("Licensed under CC BY 4.0 and, for the code, released under the MIT License.", ["CC-BY-4.0", "MIT"]),
               2010: ("This work is licensed\n\nunder the GNU General\n\nPublic License, version 3.", []),
               2011: (None, []), 2012: ("", []),
               2013: ("Released under the MIT License.\n\nother words\n\nReleased under the MIT License.", ["MIT", "MIT"]),
               2014: ("word " * 50_000 + "Licensed under the Apache License, Version 2.0." + " word" * 50_000, ["Apache-2.0"])}
    table = documents_frame(spark, rows + [(i, x) for i, (x, _) in notices.items()])
    found = {r.doc_id: r.notices for r in licences.licence_notices(table).collect()}
    assert {i: [x.family for x in found[i]] for i in notices} == {i: x for i, (_, x) in notices.items()}
    assert [x.line for x in found[2001]] == [1] and [x.line for x in found[2003]] == [2]
    assert not any(found[i] for i, _ in rows)


def test_published_licence_header(spark):
    """A header as many source files have it, wrapped over comment lines."""
    header = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version. */"""
    table = spark.createDataFrame([(2, header.format(2)), (3, header.format(3))], "doc_id long, text string")
    found = {r.doc_id: [x.family for x in r.notices] for r in licences.licence_notices(table).collect()}
    assert found == {2: ["GPL-2.0"], 3: ["GPL-3.0"]}


def test_licences_of_an_empty_table(spark):
    assert licences.licence_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
