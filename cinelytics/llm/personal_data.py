"""Find personal data in texts by expanding the cues that announce it.

Most of a text holds no personal data, so it is first searched for cues in one
pass of an Aho-Corasick automaton: at-signs, digits, plus signs, address schemes
and words that introduce an account. Around each cue a small parser finds where
the item begins and ends and checks it.

Kinds of spans, with offsets in characters and the end exclusive:

- ``email``: local part, ``@`` and a domain with a dot;
- ``ip``: four numbers up to 255 joined by dots;
- ``card``: 14 to 19 digits, single blanks or hyphens between them, that pass the Luhn check;
- ``phone``: a plus sign and 10 to 15 digits;
- ``login``: the user name, with any password, in an address such as ``ftp://name:word@host``;
- ``account``: the number after a word such as IBAN, account or passport, if it
  has at least six digits. It goes on over a blank only to a group that holds a
  digit. An IBAN must pass its check and is as long as its country's are.

Items of one kind do not overlap. A candidate that fails its check is dropped as
a whole and not tried again in part. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.llm.words import slices

KINDS = ("email", "ip", "card", "phone", "login", "account")
Span = tuple[int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/@:?#]+(?::[^\s/@?#]*)?)@[A-Za-z0-9]")
ACCOUNT = re.compile(r"(?:[ ]?(?:number|no\.?|nr\.?|id))?[ ]?[:=#]?[ ]?"
                     r"([A-Z]{0,3}[0-9](?:-?[A-Z0-9]|[ ](?=[A-Z]*[0-9])[A-Z0-9])+)(?![A-Za-z0-9])", re.I | re.A)
# Words that introduce an account or identity number.
ACCOUNT_CUES = ("iban", "account", "acct", "passport", "social security", "ssn")
# Characters of an IBAN by country, from the registry of ISO 13616.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
IBANS = {country: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?:[ -]?[A-Z0-9]){{{length - 4}}}(?![A-Z0-9])", re.I | re.A)
         for country, length in IBAN_LENGTHS.items()}


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_iban(text: str) -> bool:
    code = re.sub("[ -]", "", text).upper()
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def emails(text: str, signs: list[int]) -> list[Span]:
    found, free = [], 0
    for at in signs:
        if at >= free and (domain := DOMAIN.match(text, at)):
            start = at
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                free = domain.end()
                found.append((start, free))
    return found


def numbers(text: str, digits: list[int], pattern: re.Pattern) -> list[Span]:
    """Matches from the first digit of each run; a run without a match has none further in."""
    found, free = [], 0
    for at in digits:
        if at >= free:
            match = pattern.match(text, at)
            if match:
                found.append(match.span())
            free = (match or DIGITS.match(text, at)).end()
    return found


def phones(text: str, signs: list[int]) -> list[Span]:
    found = [m.span() for at in signs if (m := PHONE.match(text, at))]
    return [(a, b) for a, b in found if 10 <= sum(c in "0123456789" for c in text[a:b]) <= 15]


def accounts(text: str, cues: list[tuple[int, str]]) -> list[Span]:
    found, free = [], 0
    for end, cue in cues:
        before = end - len(cue)
        if before < free or (before and text[before - 1].isalnum()):
            continue
        match = ACCOUNT.match(text, end)
        if not match:
            continue
        start, stop = match.span(1)
        pattern = IBANS.get(text[start : start + 2].upper())
        iban = pattern and pattern.match(text, start)
        checked = bool(iban) and passes_iban(iban[0])
        if checked:
            stop = iban.end()
        if sum(c.isdigit() for c in text[start:stop]) >= 6 and (checked or cue != "iban" or passes_iban(match[1])):
            free = stop
            found.append((start, stop))
    return found


def build_automaton() -> ahocorasick.Automaton:
    cues = ahocorasick.Automaton()
    for cue in ("@", "+", "://", *"0123456789"):
        cues.add_word(cue, cue)
    for word in ACCOUNT_CUES:
        for form in {word, word.upper(), word.capitalize(), word.title()}:
            cues.add_word(form, word)
    cues.make_automaton()
    return cues


def find_spans(text: str, cues: ahocorasick.Automaton) -> dict[str, list[Span]]:
    """The spans of each kind, from left to right."""
    places: dict[str, list[int]] = {"@": [], "+": [], "://": [], "digit": []}
    words = []
    for end, cue in cues.iter(text):
        if cue in places:
            places[cue].append(end + 1 - len(cue))
        elif len(cue) == 1:
            places["digit"].append(end)
        else:
            words.append((end + 1, cue))
    spans = {
        "email": emails(text, places["@"]),
        "ip": [(a, b) for a, b in numbers(text, places["digit"], ADDRESS)
               if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text[a:b].split("."))],
        "card": [(a, b) for a, b in numbers(text, places["digit"], CARD)
                 if 14 <= len(digits := re.sub("[ -]", "", text[a:b])) <= 19 and passes_luhn(digits)],
        "phone": phones(text, places["+"]),
        "login": [m.span(1) for at in places["://"] if (m := LOGIN.match(text, at))],
        "account": accounts(text, words),
    }
    return {kind: found for kind, found in spans.items() if found}


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``spans``: array of (kind, start, end) by start, then by kind in the order of ``KINDS``.

    An existing column ``spans`` is replaced; every input row gives one row.
    """
    docs = docs.drop("spans")
    at = docs.columns.index(text_column)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = build_automaton()
        for batch in batches:
            for part in slices(batch, at):
                rows = []
                for text in part.column(at).to_pylist():
                    found = find_spans(text, cues) if text else {}
                    ordered = sorted((a, KINDS.index(kind), b) for kind, spans in found.items() for a, b in spans)
                    rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in ordered])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, pa.list_(span))],
                                                 names=[*part.schema.names, "spans"])

    schema = T.StructType([*docs.schema, T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType())])))])
    return docs.mapInArrow(run, schema)


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each item by its kind in angle brackets, such as ``<email>``; null stays null.

    Where items overlap, the one that begins first is replaced and the rest of the other is dropped.
    """
    found = find_personal_data(docs, text_column)
    text = F.col(text_column)
    state = F.aggregate(
        "spans", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda s, x: F.struct(
            F.when(x["start"] >= s["at"], F.concat(s["done"], F.substring(text, s["at"] + 1, x["start"] - s["at"]),
                                                   F.lit("<"), x["kind"], F.lit(">"))).otherwise(s["done"]).alias("done"),
            F.greatest(s["at"], x["end"]).alias("at")))
    masked = F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return found.withColumn(text_column, F.when(F.size("spans") > 0, masked).otherwise(text)).drop("spans")
