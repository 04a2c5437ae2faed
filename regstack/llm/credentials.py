"""Secrets in text: known patterns, and strings whose format looks like a secret.

Three patterns find the usual forms. What they find in a corpus also serves as
labelled examples: probabilistic automata are inferred from them by merging
the states of a prefix tree that behave alike. Any other string that a
credential automaton explains far better than one learned from ordinary words
is reported too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.llm.storage import stored

_EITHER_CASE = "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
#: Patterns by kind; the second number is the least length of the last group.
PATTERNS = {
    "assign": (re.compile(rf"({_EITHER_CASE})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 12),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
#: Strings whose format is judged.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
LEARNED_KIND = "format"
#: Length from which a string is an embedded file, such as an image. It is judged, but is no example of a credential or word.
LONG = 512
#: A beginning that fewer than one in DETAIL examples share, or longer than DEPTH, gets no state of its own. Two states
#: are told apart as if there were DETAIL examples at most, so that more of them make the counts exact and not the automaton big.
DETAIL, DEPTH = 4_000, 64
#: Significance of a difference between two states, and visits below which none is tested.
ALPHA, LEAST_VISITS = 0.05, 20
#: Log-likelihood ratio per character that a secret's format must reach at least.
LEAST_RATIO = 0.5
#: Words that are surely ordinary: small letters, perhaps after a capital, with punctuation between.
PLAIN = r"^[A-Z]?[a-z]+(?:[+/_.=-]+[A-Z]?[a-z]+)*[+/_.=-]*$"
#: Share of the known credentials that may be less typical of their kind than a string that counts as one of them.
LESS_TYPICAL = 0.01

# A character's class, and how many characters share it.
_CLASSES = {"d": "0123456789", "x": "abcdef", "l": "ghijklmnopqrstuvwxyz", "X": "ABCDEF", "U": "GHIJKLMNOPQRSTUVWXYZ", "p": "+/_.=-"}
_CLASS_OF = str.maketrans({c: name for name, members in _CLASSES.items() for c in members})
_END = "$"
_UNSEEN = math.log(1e-4)


def base_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of what PATTERNS find, each kind leftmost and without overlaps."""
    found = []
    for kind, (pattern, least) in PATTERNS.items():
        if kind == "assign" and ":" not in text and "=" not in text:
            continue
        for match in pattern.finditer(text):
            if len(match[match.lastindex]) >= least:
                found.append((match.start(), match.end(), kind, match[match.lastindex]))
    return found


def beginnings(symbols: str) -> Iterator[str]:
    """All beginnings of a string up to DEPTH, and the whole string with a mark of its end if it isn't longer."""
    for size in range(min(len(symbols), DEPTH) + 1):
        yield symbols[:size]
    if len(symbols) <= DEPTH:
        yield symbols + _END


@dataclass
class Automaton:
    """A probabilistic automaton over character classes."""

    visits: list[int] = field(default_factory=lambda: [0])
    ends: list[int] = field(default_factory=lambda: [0])
    taken: list[dict[str, int]] = field(default_factory=lambda: [{}])
    to: list[dict[str, int]] = field(default_factory=lambda: [{}])

    @classmethod
    def infer(cls, examples: list[str]) -> Automaton:
        """An automaton for the formats of the examples."""
        formats = [example.translate(_CLASS_OF) for example in examples]
        made = cls.merge(Counter(beginning for symbols in formats for beginning in beginnings(symbols)))
        return made.recounted(Counter(step for symbols in formats for step in made.steps(symbols)))

    @classmethod
    def merge(cls, counts: dict[str, float]) -> Automaton:
        """The prefix tree of counted beginnings, with compatible states merged, the often visited ones first."""
        tree, places = cls(), {"": 0}
        for beginning, n in sorted(counts.items(), key=lambda x: (len(x[0]), x[0])):
            if not beginning:
                tree.visits[0] = n
                continue
            parent, symbol = places[beginning[:-1]], beginning[-1]
            if symbol == _END:
                tree.ends[parent] = n
                continue
            places[beginning] = tree.to[parent][symbol] = len(tree.to)
            tree.taken[parent][symbol] = n
            for column, first in ((tree.visits, n), (tree.ends, 0), (tree.taken, {}), (tree.to, {})):
                column.append(first)
        settled = [0]
        while True:
            open_ = [(tree.visits[t], -t, s, c) for s in settled for c, t in tree.to[s].items() if t not in settled]
            if not open_:
                return tree
            _, state, parent, symbol = max(open_)
            for known in settled:
                if tree._alike(known, -state):
                    tree.to[parent][symbol] = known
                    tree._fold(known, -state)
                    break
            else:
                settled.append(-state)

    def steps(self, symbols: str) -> Iterator[str]:
        """The state and symbol of every step on the way through a string. What has no state of its own starts anew."""
        state = 0
        for c in symbols:
            yield f"{state} {c}"
            state = self.to[state].get(c, 0)
        yield f"{state} {_END}"

    def recounted(self, counts: dict[str, int]) -> Automaton:
        """The same states with the counts of these steps."""
        n = len(self.to)
        made = Automaton([0] * n, [0] * n, [{} for _ in range(n)], [{} for _ in range(n)])
        for step, times in sorted(counts.items()):
            state, symbol = step.split(" ")
            state = int(state)
            made.visits[state] += times
            if symbol == _END:
                made.ends[state] = times
            else:
                made.taken[state][symbol] = times
                made.to[state][symbol] = self.to[state].get(symbol, 0)
        return made

    def _alike(self, a: int, b: int) -> bool:
        """Whether no symbol, end or later state differs by more than chance (Hoeffding's bound)."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            if min(n, m) < LEAST_VISITS:
                continue
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            shares = [(self.ends[a] / n, self.ends[b] / m)]
            shares += [(self.taken[a].get(c, 0) / n, self.taken[b].get(c, 0) / m) for c in self.taken[a].keys() | self.taken[b].keys()]
            if any(abs(p - q) > bound for p, q in shares):
                return False
            pairs += [(self.to[a][c], self.to[b][c]) for c in self.to[a].keys() & self.to[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a state and all below it to a settled state."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for c, n in self.taken[b].items():
                self.taken[a][c] = self.taken[a].get(c, 0) + n
                if c in self.to[a]:
                    pairs.append((self.to[a][c], self.to[b][c]))
                else:
                    self.to[a][c] = self.to[b][c]

    def likelihood(self, symbols: str) -> float:
        """Log-likelihood of a string of character classes that ends here."""
        state, total = 0, 0.0
        for c in symbols:
            taken = self.taken[state].get(c)
            if taken is None:
                total += _UNSEEN
                continue
            total += math.log(taken / self.visits[state])
            state = self.to[state][c]
        return total + (math.log(self.ends[state] / self.visits[state]) if self.ends[state] else _UNSEEN)

    def typical(self, symbols: str) -> float:
        """Log-likelihood per character."""
        return self.likelihood(symbols) / len(symbols)


@dataclass
class Formats:
    """Automata of credential kinds and of ordinary words, and the ratio that tells them apart."""

    credentials: list[Automaton]
    ordinary: Automaton
    least: float

    def ratio(self, value: str) -> float:
        """How much better a credential format explains the value, per character."""
        return self.ratio_of(value.translate(_CLASS_OF))

    def ratio_of(self, symbols: str) -> float:
        """The same for a string of character classes."""
        if not self.credentials:
            return -math.inf
        best = max(automaton.likelihood(symbols) for automaton in self.credentials)
        return (best - self.ordinary.likelihood(symbols)) / len(symbols)


def _candidates(text: str, known: list[tuple[int, int, str, str]]) -> Iterator[re.Match]:
    """The strings to judge: those that overlap no known secret."""
    known, at, reach = sorted(known), 0, 0
    for match in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < match.end():
            reach, at = max(reach, known[at][1]), at + 1
        if reach <= match.start():
            yield match


def count_keys(examples: DataFrame, keys: Callable[[str], Iterable[str]]) -> DataFrame:
    """How often each key comes up among all examples: key and n. `examples` has the columns symbols and n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for symbols, n in zip(batch["symbols"].to_pylist(), batch["n"].to_pylist(), strict=True):
                for key in keys(symbols):
                    found[key] += n
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["key", "n"])

    return examples.select("symbols", "n").mapInArrow(run, "key string, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def learn_automaton(examples: DataFrame) -> Automaton | None:
    """An automaton for the formats of all examples, or None if there are none."""
    total = examples.agg(F.sum("n")).first()[0]
    if not total:
        return None
    common = count_keys(examples, beginnings).where(F.col("n") * DETAIL >= total).collect()
    made = Automaton.merge({r.key: r.n * min(1, DETAIL / total) for r in common})
    return made.recounted({r.key: r.n for r in count_keys(examples, made.steps).collect()})


def score_at(examples: DataFrame, score: Callable[[str], float], share: float, up: bool) -> float:
    """The score that this share of all examples stays below, rounded up or down to a thousandth."""
    whole = math.ceil if up else math.floor
    counts = sorted((int(r.key), r.n) for r in count_keys(examples, lambda symbols: [str(whole(1000 * score(symbols)))]).collect())
    left = int(share * (sum(n for _, n in counts) - 1))
    for thousandths, n in counts:
        left -= n
        if left < 0:
            return thousandths / 1000
    return -math.inf


def format_examples(documents: DataFrame) -> DataFrame:
    """The formats of all different strings shorter than LONG: kind (or `ordinary`), symbols, plain, and n strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch["text"]:
                text = text.as_py() or ""
                known = base_spans(text)
                found.update((kind, value) for _, _, kind, value in known if len(value) < LONG)
                found.update(("ordinary", m[0]) for m in _candidates(text, known) if m.end() - m.start() < LONG)
            kinds, values = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())], ["kind", "value"])

    found = documents.select("text").mapInArrow(run, "kind string, value string").distinct()
    symbols = F.translate("value", "".join(_CLASSES.values()), "".join(name * len(members) for name, members in _CLASSES.items()))
    return found.groupBy("kind", symbols.alias("symbols"), F.col("value").rlike(PLAIN).alias("plain")).agg(F.count("*").alias("n"))


def learn_formats(documents: DataFrame) -> Formats:
    """Infer the formats from all of the documents' own credentials and ordinary long words.

    Strings outside the patterns hold credentials without a keyword too,
    perhaps many. Those as typical of a kind as its known examples say nothing
    about ordinary words, so only the rest is learned from and sets the ratio
    that hardly any ordinary word reaches.
    """
    examples = stored(format_examples(documents))
    automata, floors = [], []
    for kind in PATTERNS:
        own = examples.where(F.col("kind") == kind)
        automaton = learn_automaton(own)
        if automaton:
            automata.append(automaton)
            floors.append(score_at(own, automaton.typical, LESS_TYPICAL, up=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["symbols"].to_pylist(), batch["plain"].to_pylist(), strict=True)
            stays = [plain or all(a.typical(symbols) < floor for a, floor in zip(automata, floors, strict=True)) for symbols, plain in rows]
            yield batch.select(["symbols", "n"]).filter(pa.array(stays, pa.bool_()))

    words = examples.where("kind = 'ordinary'").select("symbols", "plain", "n").mapInArrow(run, "symbols string, n bigint")
    # Any word may also stand in capitals.
    words = stored(words.union(words.select(F.translate("symbols", "xl", "XU"), "n")))
    made = Formats(automata, learn_automaton(words) or Automaton(), LEAST_RATIO)
    if automata:
        made.least = max(LEAST_RATIO, score_at(words, made.ratio_of, 0.998, up=True))
    return made


def find_secrets(documents: DataFrame) -> DataFrame:
    """Per document: doc_id and secrets, an array of (kind, start, end, score) by start and kind.

    Kinds are those of PATTERNS, whose spans always stay, and `format` for
    strings that only resemble credentials. Positions count characters. Null
    and empty texts hold none. Other columns are ignored, and repeated rows
    are searched one by one.
    """
    formats = learn_formats(documents)
    order = [*PATTERNS, LEARNED_KIND]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in pc.fill_null(batch["text"], ""):
                text = text.as_py()
                known = base_spans(text)
                found = [(start, order.index(kind), end, formats.ratio(value)) for start, end, kind, value in known]
                for match in _candidates(text, known):
                    ratio = formats.ratio(match[0])
                    if ratio > formats.least:
                        found.append((match.start(), len(PATTERNS), match.end(), ratio))
                rows.append([{"kind": order[k], "start": s, "end": e, "score": r} for s, k, e, r in sorted(found)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "secrets"])

    schema = "doc_id bigint, secrets array<struct<kind:string,start:int,end:int,score:double>>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)
