"""Licence notices in documents, found by their rarest words.

Every template's words are indexed with their positions. For each template whose
mandatory words a file contains, its rarest words over the whole corpus are
looked up there. Each hit says where in the file the template would begin, and a
template is reported where hits agree and its mandatory phrases stand.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.llm.words import ALPHANUMERIC, hash_phrase, hash_words, in_parts

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Template:
    """A notice as it usually reads, and the phrases without which it is another one."""

    label: str
    text: str
    mandatory: tuple[str, ...]


#: Common public licence notices.
TEMPLATES = (
    Template("mit", "Released under the MIT License", ("mit license",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction",
        ("permission is hereby granted free of charge", "deal in the software without restriction"),
    ),
    Template("apache-2", "Licensed under the Apache License, Version 2.0", ("apache license version 2",)),
    Template(
        "gpl-3",
        "This work is licensed under the GNU General Public License, version 3",
        ("gnu general public license version 3",),
    ),
    Template(
        "gpl-2",
        "This work is licensed under the GNU General Public License, version 2",
        ("gnu general public license version 2",),
    ),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        ("gnu lesser general public license",),
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2 0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        ("redistribution and use in source and binary forms", "are permitted provided that"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        ("permission to use copy modify", "with or without fee is hereby granted"),
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Template("cc-by", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    Template("mit", "MIT License", ("mit license",)),
    *(
        Template(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software"
            f" Foundation, either version {version} of the License, or (at your option) any later version",
            (f"{name} as published by the free software foundation", f"either version {version} of the license"),
        )
        for label, name, version in (
            ("gpl-2", "GNU General Public License", "2"),
            ("gpl-3", "GNU General Public License", "3"),
            ("agpl-3", "GNU Affero General Public License", "3"),
        )
    ),
    *(
        Template(label, f"{name} {version}, {date}", (f"{name} {version}",))
        for label, name, version, date in (
            ("gpl-2", "GNU General Public License", "Version 2", "June 1991"),
            ("gpl-3", "GNU General Public License", "Version 3", "29 June 2007"),
            ("agpl-3", "GNU Affero General Public License", "Version 3", "19 November 2007"),
            ("lgpl", "GNU Lesser General Public License", "Version 2.1", "February 1999"),
            ("lgpl", "GNU Lesser General Public License", "Version 3", "29 June 2007"),
        )
    ),
    *(
        Template(label, f"Creative Commons {name} {version}", (f"creative commons {name} {version}",))
        for label, name in (
            ("cc-by", "Attribution"),
            ("cc-by-sa", "Attribution-ShareAlike"),
            ("cc-by-nc", "Attribution-NonCommercial"),
            ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
            ("cc-by-nd", "Attribution-NoDerivatives"),
            ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
        )
        for version in ("3.0", "4.0")
    ),
)
#: Words looked up in a file for each template, the rarest first.
WORDS_LOOKED_UP = 12
#: Share of a template's words that must stand at their places, a few words more or less apart.
LEAST_SHARE = 0.6
SLACK_WORDS = 3


def _find(hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand consecutively."""
    n = len(hashes) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(hashes[:n] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[hashes[at + k] == phrase[k]]
    return at


class TemplateIndex:
    """Postings (word, position) of every template, with the words' corpus frequencies."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[int, int] | None = None):
        self.templates = templates
        self.words = [hash_phrase(t.text) for t in templates]
        self.mandatory = [[hash_phrase(p) for p in t.mandatory] for t in templates]
        self.vocabulary = np.unique(np.concatenate(self.words))
        self.postings = [np.searchsorted(self.vocabulary, words) for words in self.words]
        counts = np.array([(frequency or {}).get(w, 0) for w in self.vocabulary.tolist()])
        self.rank = np.argsort(np.argsort(counts, kind="stable"))
        self.required = np.array([np.isin(self.vocabulary, np.concatenate(m)) for m in self.mandatory])
        # Two words of a mandatory phrase agree wherever it stands, however much the rest of the notice was changed.
        first = [np.unique(np.searchsorted(self.vocabulary, m[0])) for m in self.mandatory]
        self.anchors = [slots[np.argsort(self.rank[slots])][:2] for slots in first]

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of licence words, and which words of the vocabulary they are."""
        slot = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        at = np.flatnonzero(self.vocabulary[slot] == hashes)
        return at, slot[at]

    def possible(self, texts: np.ndarray, slots: np.ndarray, n: int) -> np.ndarray:
        """Which of n texts hold every word of some template's mandatory phrases, from their licence words."""
        absent = np.ones((n, len(self.vocabulary)), np.float32)
        absent[texts, slots] = 0
        return ((absent @ self.required.T.astype(np.float32)) == 0).any(axis=1)

    def match(self, hashes: np.ndarray, at: np.ndarray, slots: np.ndarray) -> dict[str, float]:
        """Labels of the templates found in one file, each with the share of its words in place."""
        present = np.zeros(len(self.vocabulary), bool)
        present[slots] = True
        found: dict[str, float] = {}
        for template, begin in self._begins(at, slots, present):
            label, words = self.templates[template].label, self.words[template]
            if found.get(label) == 1.0:
                continue
            low, high = max(0, begin - SLACK_WORDS), begin + len(words) + SLACK_WORDS
            near = hashes[low:high]
            if all(len(_find(near, phrase)) for phrase in self.mandatory[template]):
                share = float(np.mean([w in near[max(0, begin + i - low - SLACK_WORDS) :][: 2 * SLACK_WORDS + 1] for i, w in enumerate(words)]))
                if share >= LEAST_SHARE:
                    found[label] = max(share, found.get(label, 0.0))
        return found

    def _begins(self, at: np.ndarray, slots: np.ndarray, present: np.ndarray) -> Iterator[tuple[int, int]]:
        """Templates whose mandatory words are present, and where two of their rarest words or more let them begin."""
        for template in np.flatnonzero(~(self.required & ~present).any(axis=1)).tolist():
            own = np.unique(self.postings[template])
            own = own[present[own]]
            rare = np.union1d(own[np.argsort(self.rank[own])][:WORDS_LOOKED_UP], self.anchors[template])
            places = {slot: at[slots == slot] for slot in rare.tolist()}
            hits = [places[slot] - position for position, slot in enumerate(self.postings[template].tolist()) if slot in places]
            begins, n = np.unique(np.concatenate(hits), return_counts=True)
            yield from ((template, begin) for begin in begins[n > 1].tolist())


def word_frequencies(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[int, int]:
    """In how many documents each licence word occurs. There are as many entries as the templates have words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        total = np.zeros(len(index.vocabulary), np.int64)
        for batch in in_parts(batches):
            hashes, bounds = hash_words(batch["text"], ALPHANUMERIC)
            at, slots = index.places(hashes)
            text = np.searchsorted(bounds, at, "right")
            pairs = np.unique(text * len(total) + slots)
            total += np.bincount(pairs % len(total), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(index.vocabulary.view(np.int64)), pa.array(total)], ["word", "n"])

    counted = documents.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word % (1 << 64): r.n for r in counted.collect()}


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Per document: doc_id, n_words, phrases, labels, and score.

    `phrases` lists the places of PHRASES in the text (label and first word,
    in order). `labels` maps each licence label to how much of its notice is
    there; a phrase by itself counts fully. `score` is the greatest of these,
    or 0. Null and empty texts have no words. Columns other than doc_id and
    text are ignored, and repeated rows are judged one by one.
    """
    frequency = word_frequencies(documents, templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, frequency)
        phrases = [(label, hash_phrase(phrase)) for phrase, label in PHRASES.items()]
        for batch in in_parts(batches):
            hashes, bounds = hash_words(batch["text"], ALPHANUMERIC)
            at, slots = index.places(hashes)
            cuts = np.searchsorted(at, bounds)
            possible = index.possible(np.repeat(np.arange(batch.num_rows), np.diff(cuts)), slots, batch.num_rows)
            places = defaultdict(list)
            for label, phrase in phrases:
                for place in _find(hashes, phrase).tolist():
                    text = int(np.searchsorted(bounds, place, "right")) - 1
                    if place + len(phrase) <= bounds[text + 1]:
                        places[text].append((place - int(bounds[text]), label))
            labels = []
            for text in range(batch.num_rows):
                own, begin, found = slice(cuts[text], cuts[text + 1]), bounds[text], {}
                if possible[text]:
                    found = index.match(hashes[begin : bounds[text + 1]], at[own] - begin, slots[own])
                labels.append(sorted((found | {label: 1.0 for _, label in places[text]}).items()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array(
                        [[{"label": label, "word": word} for word, label in sorted(places[i])] for i in range(batch.num_rows)],
                        pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())])),
                    ),
                    pa.array(labels, pa.map_(pa.string(), pa.float64())),
                    pa.array([max((share for _, share in found), default=0.0) for found in labels], pa.float64()),
                ],
                ["doc_id", "n_words", "phrases", "labels", "score"],
            )

    schema = "doc_id bigint, n_words bigint, phrases array<struct<label:string,word:bigint>>, labels map<string,double>, score double"
    return documents.select("doc_id", "text").mapInArrow(run, schema)
