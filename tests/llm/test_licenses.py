"""Licence phrases and notices against a plain search."""

import random
import re

from regstack.llm import licenses


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def _documents():
    made = random.Random(4)
    text = lambda n: " ".join(made.choices(["the", "license", "under", "mit", "cc", "by", "nc", "version", "é", "2"], k=n))
    notices = [t.text for t in licenses.TEMPLATES]
    rows = [text(made.randrange(80)) for _ in range(80)] + [f"{text(30)}. {n.upper()}! {text(20)}" for n in notices]
    return list(enumerate([*rows, None, "", "under the MIT", "License", "cc-by_nc", "x " * 50_000 + notices[0]]))


def test_phrases_and_notices(spark):
    documents = _documents()
    rows = spark.createDataFrame([(i, t, "-") for i, t in documents], "doc_id bigint, text string, labels string")
    found = {r.doc_id: r for r in licenses.scan_licenses(rows).collect()}
    assert len(found) == len(documents)
    for i, text in documents:
        words = _words(text)
        places = [
            (at, label)
            for phrase, label in licenses.PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        assert found[i].n_words == len(words)
        assert [(p.word, p.label) for p in found[i].phrases] == sorted(places)
        assert {label for _, label in places} <= set(found[i].labels)
        assert found[i].score == max(found[i].labels.values(), default=0.0)
    for i, template in enumerate(licenses.TEMPLATES, 80):
        assert found[i].labels[template.label] == 1.0
    assert found[len(documents) - 1].labels == {"mit": 1.0}
    assert licenses.scan_licenses(rows.limit(0)).count() == 0


def test_a_similar_notice_is_another_licence(spark):
    rows = [(1, "This work is licensed under the GNU General Public License, version 3."), (2, "Licensed under nobody's public work")]
    found = {r.doc_id: set(r.labels) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: {"gpl-3"}, 2: set()}


def test_every_notice_of_a_file_is_found(spark):
    notices = [t.text for t in licenses.TEMPLATES]
    long_mit, gpl_3 = notices[1], notices[3]
    rows = [(1, f"{long_mit}. {gpl_3}."), (2, "\n\n".join(notices)), (3, "\n\n".join(reversed(notices)))]
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    everything = {t.label: 1.0 for t in licenses.TEMPLATES}
    assert found == {1: {"mit": 1.0, "gpl-3": 1.0}, 2: everything, 3: everything}


def test_usual_headers_and_titles(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public"
        " License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    )
    cases = {
        header.format("", 3): {"gpl-3"},
        header.format("", 2): {"gpl-2"},
        header.format("Affero ", 3): {"agpl-3"},
        header.format("Lesser ", 3): {"lgpl"},
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright": {"gpl-3"},
        "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007": {"agpl-3"},
        "MIT License\n\nCopyright (c) 2024 Nobody": {"mit"},
        "under a Creative Commons Attribution-ShareAlike 4.0 International License": {"cc-by-sa"},
        "under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License": {"cc-by-nc-sa"},
        "under a Creative Commons Attribution 4.0 International License": {"cc-by"},
        "The General Public wants a License, version 3, of creative attribution in common": set(),
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")
    found = {r.doc_id: set(r.labels) for r in licenses.scan_licenses(rows).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
