"""Find passwords, keys and tokens left in texts, by pattern and by learned format.

Three patterns are certain enough to stand alone:

- ``assign``: a name such as ``password`` or ``api_key``, ``:`` or ``=``, and a value of 6 or more characters;
- ``access``: ``AKIA`` and capitals or digits, 20 or more characters in all;
- ``hex``: 24 or more lower-case hexadecimal digits.

What they find in the corpus also teaches what credentials look like. For each
kind, the character classes of a sample of its values form a prefix tree, whose
states are merged where their statistics agree, which gives a small
probabilistic automaton of the format. Every other long token that mixes
letters and digits is then scored by these automata, and reported as ``format`` if
it fits one as well as nearly all of that kind's own values do.

Matches of one kind do not overlap; one that is too short is dropped as a whole.
Offsets count characters, the end exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.llm.tables import sample_by_label
from cinelytics.llm.words import slices

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# One of these stands in every assignment.
NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# All access keys and hexadecimal runs lie within such tokens.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# Character classes of formats with the number of characters in each. Hexadecimal digits are one
# class: their order is random, and two classes would spread a sample too thin to learn lengths.
CLASSES = {"x": 16, "g": 20, "A": 26, "+": 6}
CLASS_OF = {ord(c): k for k, chars in (("x", "0123456789abcdef"), ("g", "ghijklmnopqrstuvwxyz"),
                                       ("A", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("+", "+/_=-.")) for c in chars}
END = "$"


class Format(NamedTuple):
    """States of a probabilistic automaton: log probability and target by class, and the least score accepted."""

    scores: list[dict[str, float]]
    targets: list[dict[str, int]]
    least: float


class PrefixTree:
    """Counts of strings by prefix; merging states turns it into an automaton."""

    def __init__(self, strings: list[str]):
        self.counts: list[dict[str, int]] = [{}]
        self.targets: list[dict[str, int]] = [{}]
        for string in strings:
            state = 0
            for symbol in string:
                self.counts[state][symbol] = self.counts[state].get(symbol, 0) + 1
                if symbol not in self.targets[state]:
                    self.targets[state][symbol] = len(self.targets)
                    self.targets.append({})
                    self.counts.append({})
                state = self.targets[state][symbol]
            self.counts[state][END] = self.counts[state].get(END, 0) + 1

    def alike(self, a: int, b: int, doubt: float) -> bool:
        """Whether both states and all that follow them could have the same distribution (Hoeffding's bound)."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            one, two = self.counts[a], self.counts[b]
            n, m = sum(one.values()), sum(two.values())
            bound = math.sqrt(0.5 * math.log(2 / doubt)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in {*one, *two}:
                if abs(one.get(symbol, 0) / n - two.get(symbol, 0) / m) > bound:
                    return False
                if symbol in self.targets[a] and symbol in self.targets[b]:
                    pairs.append((self.targets[a][symbol], self.targets[b][symbol]))
        return True

    def fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to the states that ``into`` leads to."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            for symbol, n in self.counts[state].items():
                self.counts[into][symbol] = self.counts[into].get(symbol, 0) + n
            for symbol, target in self.targets[state].items():
                if symbol in self.targets[into]:
                    pairs.append((self.targets[into][symbol], target))
                else:
                    self.targets[into][symbol] = target

    def merge(self, doubt: float) -> list[int]:
        """Merge states that are alike; returns those that remain, the first state first."""
        kept = [0]
        while True:
            edge = max(((self.counts[s][c], -s, c) for s in kept for c, t in self.targets[s].items() if t not in kept),
                       default=None)
            if edge is None:
                return kept
            source, symbol = -edge[1], edge[2]
            state = self.targets[source][symbol]
            match = next((k for k in kept if self.alike(k, state, doubt)), None)
            if match is None:
                kept.append(state)
            else:
                self.targets[source][symbol] = match
                self.fold(match, state)


def infer_format(values: list[str], doubt: float = 0.05, accepted: float = 0.95) -> Format:
    """The automaton of a kind's values; it accepts the given share of them."""
    strings = [value.translate(CLASS_OF) for value in values]
    tree = PrefixTree(strings)
    number = {state: i for i, state in enumerate(tree.merge(doubt))}
    scores = []
    for state in number:
        total = sum(tree.counts[state].values()) + 0.1 * (len(CLASSES) + 1)
        scores.append({c: math.log((tree.counts[state].get(c, 0) + 0.1) / total / CLASSES.get(c, 1))
                       for c in (*CLASSES, END)})
    targets = [{c: number[t] for c, t in tree.targets[state].items()} for state in number]
    found = Format(scores, targets, -math.inf)
    own = sorted((likelihood(found, s) for s in strings), reverse=True)
    return found._replace(least=own[int(accepted * (len(own) - 1))])


def likelihood(form: Format, string: str) -> float:
    """Mean log probability of each character and of the end; -inf if the automaton has no such path."""
    state, total = 0, 0.0
    for symbol in string:
        total += form.scores[state][symbol]
        if symbol not in form.targets[state]:
            return -math.inf
        state = form.targets[state][symbol]
    return (total + form.scores[state][END]) / (len(string) + 1)


def find_spans(text: str, formats: list[Format]) -> list[tuple[int, int, int, str]]:
    """(start, number of the kind, end, value) in order."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    taken = [(a, b) for a, _, b, _ in found]
    for token in TOKEN.finditer(text):
        a, b = token.span()
        certain = [(m.start(), kind, m.end(), m[0]) for kind, pattern in ((1, ACCESS), (2, HEX))
                   for m in pattern.finditer(text, a, b) if kind == 2 or len(m[0]) >= 20]
        found += certain
        if formats and not certain and not any(x < b and a < y for x, y in taken):
            value = token[0]
            if any(c in "0123456789" for c in value) and any(c.isalpha() for c in value):
                string = value.translate(CLASS_OF)
                if any(likelihood(form, string) >= form.least for form in formats):
                    found.append((a, 3, b, value))
    return sorted(found)


def spans_of(docs: DataFrame, text_column: str, formats: list[Format], with_values: bool) -> DataFrame:
    docs = docs.drop("spans")
    shared = docs.sparkSession.sparkContext.broadcast([tuple(form) for form in formats])
    at = docs.columns.index(text_column)
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]
    span = pa.struct(fields if with_values else fields[:3])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Format(*form) for form in shared.value]
        for batch in batches:
            for part in slices(batch, at):
                rows = [[{"kind": KINDS[k], "start": a, "end": b, "value": value} for a, k, b, value in find_spans(text, known)]
                        if text else [] for text in part.column(at).to_pylist()]
                if not with_values:
                    rows = [[{c: s[c] for c in ("kind", "start", "end")} for s in row] for row in rows]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, pa.list_(span))],
                                                 names=[*part.schema.names, "spans"])

    kinds = {"kind": T.StringType(), "start": T.IntegerType(), "end": T.IntegerType(), "value": T.StringType()}
    inner = T.StructType([T.StructField(f.name, kinds[f.name]) for f in span])
    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("spans", T.ArrayType(inner))]))


def learn_formats(docs: DataFrame, text_column: str = "text", per_kind: int = 1000, longest: int = 200) -> list[Format]:
    """Infer a format for each kind from about ``per_kind`` of its distinct values of up to ``longest`` characters."""
    found = (spans_of(docs.select(text_column), text_column, [], True).select(F.explode("spans").alias("span"))
             .select("span.kind", "span.value").where((F.length("value") <= longest) & (F.length("value") >= 16)))
    values: dict[str, list[str]] = {}
    for kind, value in sample_by_label(found, "kind", "value", per_kind):
        values.setdefault(kind, []).append(value)
    return [infer_format(values[kind]) for kind in sorted(values) if len(values[kind]) >= 20]


def find_credentials(docs: DataFrame, formats: list[Format], text_column: str = "text") -> DataFrame:
    """Add ``spans``: array of (kind, start, end) by start, then by kind in the order of ``KINDS``.

    An existing column ``spans`` is replaced; every input row gives one row.
    """
    return spans_of(docs, text_column, formats, False)
