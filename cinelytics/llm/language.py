"""Language of each document, found by labelling its words with a conditional random field.

Texts may switch language midway, so words are labelled one by one. A word's
own evidence is a sum of learned weights of its features: the word itself
(lexicon), its beginnings and endings (affixes) and its character n-grams.
Learned transition weights say how readily one language follows another. The
forward-backward procedure turns both into the probability of each language at
each word, and a document's language is the one with the highest mean over all
its words.

A chain is a run of at most 64 words. Longer texts are several chains, and every
word of every text is labelled.

The field is trained on a bounded sample of labelled documents. Training
chains are spliced from passages of different documents, because labels are
per document and transitions can only be learned where languages change.

The field always finds the likeliest of the languages it has learned, even for a
text in none of them. Such a text is told by its strange words: those with a run
of three letters that no training text has.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.llm.words import mix, slices

UNKNOWN = "und"
CHAIN = 64
WEIGHT_ROWS = 1 << 16
WORDS_AT_ONCE = 20_000
REMEMBERED_WORDS = 100_000
LETTERS = regex.compile(r"\p{L}++")
# Words without the letters between the digits of codes and keys.
WHOLE_WORDS = regex.compile(r"(?<![\p{L}\p{N}])\p{L}++(?!\p{N})")


class LanguageField(NamedTuple):
    """Weights of hashed features, of starting in and of changing to a language."""

    languages: list[str]
    weights: np.ndarray
    start: np.ndarray
    change: np.ndarray


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weight table for words in lower case, and the number of the word that each belongs to.

    Features are the word itself, its first one to three and last one to four
    letters, and all its runs of two and three letters, its edges included.
    """
    n = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    letters = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.cumsum(sizes + 2)
    every, first, last = np.arange(n), ends - sizes - 1, ends - 2
    place, of = np.arange(len(letters)), np.repeat(every, sizes + 2)
    left = np.repeat(ends, sizes + 2) - place

    def coded(kind: int, columns: list[np.ndarray]) -> np.ndarray:
        code = np.full(len(columns[0]), kind, np.uint64)
        for column in columns:
            code = mix(code * np.uint64(0x110000) + column)
        return (code % np.uint64(WEIGHT_ROWS - 1) + np.uint64(1)).astype(np.int32)

    found = [(coded(1, [np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) + 1 for w in words), np.uint64, n)]), every)]
    for kind, start, step, longest in ((2, first, 1, 3), (3, last, -1, 4)):
        for length in range(1, longest + 1):
            has = sizes >= length
            found.append((coded(kind, [letters[start[has] + step * i] for i in range(length)]), every[has]))
    for length in (2, 3):
        at = place[left >= length]
        found.append((coded(4, [letters[at + i] for i in range(length)]), of[at]))
    rows, owners = zip(*found)
    return np.concatenate(rows), np.concatenate(owners)


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The sum of each word's weights for each language."""
    found = []
    for i in range(0, len(words), WORDS_AT_ONCE):
        rows, of = word_features(words[i : i + WORDS_AT_ONCE])
        n = min(WORDS_AT_ONCE, len(words) - i)
        found.append(np.stack([np.bincount(of, weights[rows, j], n) for j in range(weights.shape[1])], 1))
    return np.concatenate(found)


def word_probabilities(evidence: np.ndarray, lengths: np.ndarray, start: np.ndarray,
                       change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``evidence`` has the shape (chains, words, languages), not negative and
    zero beyond a chain's length. Returns the probability of each language at
    each word, and the forward and backward messages.
    """
    chains, width, _ = evidence.shape
    ahead = np.empty_like(evidence)
    behind = np.ones_like(evidence)
    now = start * evidence[:, 0]
    for t in range(width):
        if t:
            now = (now @ change) * evidence[:, t]
        now = now / np.maximum(now.sum(1, keepdims=True), 1e-30)
        ahead[:, t] = now
    inside = np.arange(width) < lengths[:, None]
    for t in range(width - 2, -1, -1):
        back = (behind[:, t + 1] * evidence[:, t + 1]) @ change.T
        back /= np.maximum(back.sum(1, keepdims=True), 1e-30)
        behind[:, t] = np.where(inside[:, t + 1, None], back, 1)
    both = ahead * behind
    both /= np.maximum(both.sum(2, keepdims=True), 1e-30)
    both *= inside[:, :, None]
    return both, ahead, behind


def expected_changes(evidence: np.ndarray, lengths: np.ndarray, change: np.ndarray, ahead: np.ndarray,
                     behind: np.ndarray) -> np.ndarray:
    """How many changes from each language to each other are expected between neighbouring words."""
    left, right = ahead[:, :-1], behind[:, 1:] * evidence[:, 1:]
    total = np.einsum("cti,ij,ctj->ct", left, change, right)
    share = (np.arange(1, evidence.shape[1]) < lengths[:, None]) / np.maximum(total, 1e-30)
    return np.einsum("cti,ct,ctj->ij", left, share, right) * change


def train(texts: list[str], labels: list[str], rounds: int = 40, seed: int = 7) -> LanguageField:
    """Fit a field to labelled texts by gradient ascent on the likelihood of the labels.

    Without a labelled word the field knows no language and labels every text ``und``.
    """
    languages = sorted(set(labels))
    order = np.random.default_rng(seed)
    passages = []
    for text, label in zip(texts, labels):
        words = LETTERS.findall(text.lower())
        at = 0
        while at < len(words):
            size = int(order.integers(8, CHAIN))
            passages.append((words[at : at + size], languages.index(label)))
            at += size
    order.shuffle(passages)
    stream = [(w, k) for words, k in passages for w in words]
    vocabulary: dict[str, int] = {}
    if not stream:
        return LanguageField([], np.zeros((WEIGHT_ROWS, 0), np.float32), np.zeros(0), np.zeros((0, 0)))
    ids = np.array([vocabulary.setdefault(w, len(vocabulary)) for w, _ in stream], np.int64)
    truth = np.array([k for _, k in stream], np.int64)
    rows, of = word_features(list(vocabulary))
    n, k = len(languages), len(stream)
    chains = -(-k // CHAIN)
    place = np.arange(k)
    lengths = np.minimum(CHAIN, k - CHAIN * np.arange(chains))
    weights, change, start = np.zeros((WEIGHT_ROWS, n)), np.zeros((n, n)), np.zeros(n)
    seen = np.zeros((len(vocabulary), n))
    np.add.at(seen, (ids, truth), 1)
    follows = place[1:] % CHAIN != 0
    moves = np.zeros((n, n))
    np.add.at(moves, (truth[:-1][follows], truth[1:][follows]), 1)
    starts = np.bincount(truth[::CHAIN], minlength=n)
    pace = [np.full_like(x, 1e-3) for x in (weights, change, start)]
    for _ in range(rounds):
        score = np.stack([np.bincount(of, weights[rows, j], len(vocabulary)) for j in range(n)], 1)
        evidence = np.zeros((chains * CHAIN, n))
        evidence[:k] = np.exp(score - score.max(1, keepdims=True))[ids]
        evidence = evidence.reshape(chains, CHAIN, n)
        found, ahead, behind = word_probabilities(evidence, lengths, np.exp(start), np.exp(change))
        moved = expected_changes(evidence, lengths, np.exp(change), ahead, behind)
        expected = np.stack([np.bincount(ids, found.reshape(-1, n)[:k, j], len(vocabulary))
                             for j in range(n)], 1)
        missing = seen - expected
        slope = np.stack([np.bincount(rows, missing[of, j], WEIGHT_ROWS) for j in range(n)], 1)
        for value, step, speed in zip((weights, change, start),
                                      (slope - 0.1 * weights, moves - moved, starts - found[:, 0].sum(0)), pace):
            speed += step * step
            value += 0.3 * step / np.sqrt(speed)
    return LanguageField(languages, weights.astype(np.float32), start, change)


def training_sample(labelled: DataFrame, text: str, label: str, per_language: int) -> tuple[list[str], list[str]]:
    """About ``per_language`` distinct whole texts of each language.

    Texts are chosen by a hash of what they say, so the same table gives the same sample.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where(
        "label is not null and text is not null")
    share = {r["label"]: min(1.0, per_language / r["n"]) for r in
             rows.groupBy("label").agg(F.approx_count_distinct("text", 0.02).alias("n")).collect()}
    if not share:
        return [], []
    limit = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("label")]
    chosen = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < limit * (1 << 20))
              .select("label", "text").distinct().toArrow())
    pairs = sorted(zip(chosen["text"].to_pylist(), chosen["label"].to_pylist()))
    return [t for t, _ in pairs], [k for _, k in pairs]


def learn_languages(labelled: DataFrame, text_column: str = "text", label_column: str = "lang",
                    per_language: int = 150) -> LanguageField:
    """Train a field on a sample of about ``per_language`` labelled rows of each language."""
    return train(*training_sample(labelled, text_column, label_column, per_language))


class Labeller:
    """Labels texts with a field; keeps the evidence of words it has met."""

    def __init__(self, field: LanguageField):
        self.field = field
        self.start = np.exp(field.start).astype(np.float32)
        self.change = np.exp(field.change).astype(np.float32)
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.evidence = np.zeros((0, len(self.field.languages)), np.float32)

    def look_up(self, text: str) -> np.ndarray:
        words = LETTERS.findall(text.lower())
        new = list(set(words).difference(self.number))
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        return np.fromiter(map(self.number.__getitem__, words), np.int32, len(words))

    def label(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text and its mean probability over the words."""
        if len(self.number) > REMEMBERED_WORDS:
            self.clear()
        known = len(self.number)
        words = [self.look_up(t) for t in texts]
        if len(self.number) > known and self.field.languages:
            score = word_scores(list(self.number)[known:], self.field.weights)
            new = np.exp(score - score.max(1, keepdims=True)).astype(np.float32)
            self.evidence = np.concatenate([self.evidence, new])
        sizes = np.array([len(w) for w in words])
        if not sizes.sum() or not self.field.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        chains = -(-sizes // CHAIN)
        first = np.cumsum(chains) - chains
        of = np.repeat(np.arange(len(texts)), chains)
        lengths = np.minimum(CHAIN, sizes[of] - CHAIN * (np.arange(len(of)) - first[of]))
        evidence = np.zeros((len(of) * CHAIN, len(self.field.languages)), np.float32)
        at = np.arange(sizes.sum()) + np.repeat(first * CHAIN - np.cumsum(sizes) + sizes, sizes)
        evidence[at] = self.evidence[np.concatenate(words)]
        found, _, _ = word_probabilities(evidence.reshape(len(of), CHAIN, -1), lengths, self.start, self.change)
        total = np.zeros((len(texts), found.shape[2]))
        np.add.at(total, of, found.sum(1))
        best = total.argmax(1)
        mean = np.clip(total.max(1) / np.maximum(sizes, 1), 0, 1)
        return ([self.field.languages[b] if n else UNKNOWN for b, n in zip(best, sizes)],
                [float(m) if n else 0.0 for m, n in zip(mean, sizes)])


def label_languages(docs: DataFrame, field: LanguageField, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; existing columns of these names are replaced.

    A text that is null or has no letter is ``und`` with a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(field))
    rows = docs.drop("lang_pred", "score")
    at = rows.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(LanguageField(*shared.value))
        for batch in batches:
            for part in slices(batch, at):
                languages, scores = labeller.label([t or "" for t in part.column(at).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(languages, pa.string()), pa.array(scores)],
                                                 names=[*part.schema.names, "lang_pred", "score"])

    schema = T.StructType([*rows.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)


class KnownLetters(NamedTuple):
    """Runs of three letters in training texts, and the share of strange words that each language's own texts reach."""

    runs: frozenset[str]
    usual: dict[str, float]


def letter_runs(word: str) -> set[str]:
    edged = f"<{word}>"
    return {edged[i : i + 3] for i in range(len(word))}


def learn_letters(texts: list[str], labels: list[str]) -> KnownLetters:
    """Each text is held out in turn: to its own words, only the runs of the other texts are known.

    Texts with nine tenths of a language's words have at most its usual share of strange ones.
    """
    words = [WHOLE_WORDS.findall(t.lower()) for t in texts]
    runs = [{w: letter_runs(w) for w in set(ws)} for ws in words]
    holders = Counter(run for of in runs for run in set().union(*of.values()))
    shares: dict[str, list[tuple[float, int]]] = {}
    for ws, of, label in zip(words, runs, labels):
        if ws:
            strange = {w for w, own in of.items() if any(holders[run] < 2 for run in own)}
            shares.setdefault(label, []).append((sum(w in strange for w in ws) / len(ws), len(ws)))
    usual = {}
    for label, found in shares.items():
        found.sort()
        upto = np.cumsum([n for _, n in found])
        usual[label] = found[int(np.searchsorted(upto, 0.9 * upto[-1]))][0]
    return KnownLetters(frozenset(holders), usual)


class StrangeWords(dict):
    """Whether a word is strange; remembers the words it has met."""

    def __init__(self, known: KnownLetters):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> bool:
        self[word] = strange = not self.known.runs.issuperset(letter_runs(word))
        return strange

    def too_many(self, text: str, language: str) -> bool:
        """Whether a text has more strange words than chance explains in a text of the language.

        Expected is twice the usual share and one word in twenty, for names and
        the like. One word never is too many, however often it is repeated.
        """
        if len(self) > REMEMBERED_WORDS // 4:
            self.clear()
        words = WHOLE_WORDS.findall(text.lower())
        expected = len(words) * (0.05 + 2 * self.known.usual.get(language, 0.0))
        strange = [w for w in words if self[w]]
        return len(strange) > (1 + expected ** 0.5) ** 2 and len(set(strange)) > 1


def label_learned(docs: DataFrame, field: LanguageField, known: KnownLetters, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, and keep only rows whose text has a word and is in learned languages, one or several."""
    shared = docs.sparkSession.sparkContext.broadcast((tuple(field), tuple(known)))

    # Only texts go to Python and only labels come back; all other columns stay where they are.
    @F.arrow_udf(T.StringType())
    def learned_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = Labeller(LanguageField(*shared.value[0]))
        strange = StrangeWords(KnownLetters(*shared.value[1]))
        for batch in batches:
            found: list[str | None] = []
            for part in slices(pa.RecordBatch.from_arrays([batch], ["text"]), "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                languages, _ = labeller.label(texts)
                found += [k if k != UNKNOWN and not strange.too_many(t, k) else None for t, k in zip(texts, languages)]
            yield pa.array(found, pa.string())

    # Declared so, it runs once a row for both the column and the filter.
    return docs.withColumn("lang_pred", learned_language.asNondeterministic()(text_column)).where("lang_pred is not null")
