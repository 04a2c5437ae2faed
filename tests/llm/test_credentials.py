"""Secrets found by pattern and by format. All credentials here are made up for the test."""

import random
import re

from regstack.llm import credentials as c


def _brute(text):
    word = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in word.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def _documents():
    made = random.Random(6)
    text = lambda n: " ".join("".join(made.choices("aeinorst", k=made.randrange(2, 18))) for _ in range(n))
    key = lambda n: "".join(made.choices("0123456789abcdef", k=n))
    rows = [f'{text(20)} Api_Key: "{key(32)}" {text(9)}' for _ in range(60)]
    rows += ["token = token = 'abcdefghijklmnop'", "é\U0001f600 SECRET=" + key(40) + "g", "AKIA" + "AB12" * 4 + " AKIAAKIA", "", None, text(4000)]
    rows += ["".join(made.choices("GHIJghij+/", k=2_000_000)), f"{key(20)} " * 20_000]
    rows += ["passwd'  :  'short", "tolKen=" + key(20), "a" * 500_000, f"id {key(8).upper()}-{key(4).upper()}-{key(20).upper()} end"]
    return list(enumerate(rows))


def test_patterns_stay_and_formats_are_added(spark):
    documents = _documents()
    rows = spark.createDataFrame([(i, t, "-") for i, t in documents], "doc_id bigint, text string, secrets string")
    order = [*c.PATTERNS, c.LEARNED_KIND]
    texts, added = dict(documents), 0
    for row in c.find_secrets(rows).collect():
        spans = [(s.start, order.index(s.kind), s.end) for s in row.secrets]
        assert spans == sorted(spans)
        assert [s for s in spans if s[1] < 3] == _brute(texts[row.doc_id] or "")
        added += sum(s[1] == 3 for s in spans)
    assert added <= 3
    assert c.find_secrets(rows.limit(0)).count() == 0


def test_many_keys_without_a_keyword_are_found(spark):
    made = random.Random(8)
    key = lambda: "".join(made.choices("0123456789abcdef", k=15))
    word = lambda: "".join(made.choices("abcdefghijklmnopqrstuvwxyz", k=made.randrange(12, 18)))
    rows = [(i, f"{word()} {word()} {word()} token={key()} {word()} {word()}") for i in range(300)]
    rows += [(i, f"{word()} {key()} {word()}") for i in range(300, 400)]
    found = {r.doc_id: r.secrets for r in c.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    hits = [[text[s.start : s.end] for s in found[i] if s.kind == c.LEARNED_KIND] for i, text in rows]
    assert sum(hit == [text.split()[1]] for hit, (_, text) in zip(hits[300:], rows[300:], strict=True)) >= 95
    assert sum(map(len, hits[:300])) <= 3


def test_automata_tell_formats_apart():
    made = random.Random(9)
    keys = ["".join(made.choices("0123456789abcdef", k=32)) for _ in range(600)]
    names = ["".join(made.choices("abcdefghijklmnopqrstuvwxyz", k=made.randrange(12, 20))) for _ in range(600)]
    formats = c.Formats([c.Automaton.infer(keys[:500])], c.Automaton.infer(names[:500]), c.LEAST_RATIO)
    assert min(map(formats.ratio, keys[500:])) > c.LEAST_RATIO > max(map(formats.ratio, names[500:]))


def test_automaton_is_a_distribution():
    automaton = c.Automaton.infer(["a1", "a1", "g", "a1b2"] * 30)
    for state in {0, *automaton.to[0].values()}:
        assert automaton.ends[state] + sum(automaton.taken[state].values()) == automaton.visits[state]


def test_formats_are_learned_from_all_examples(spark):
    made = random.Random(10)
    key = lambda: "".join(made.choices("0123456789abcdef", k=15))
    word = lambda: "".join(made.choices("abcdefghijklmnopqrstuvwxyz", k=14))
    rows = spark.createDataFrame([(f"{word()} token={key()} {word()} a{'-' * 60}1",) for _ in range(3000)] * 2, "text string")
    formats = c.learn_formats(rows)
    assert [sum(automaton.ends) for automaton in formats.credentials] == [3000]
    assert sum(formats.ordinary.ends) == 2 * 6001  # in small letters and in capitals
