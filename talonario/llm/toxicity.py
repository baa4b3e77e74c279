"""Toxic documents, found by a weighted grammar over the clauses of a text.

Words are first read as one of a few classes: insult, threat, target, negation, speech report, or
anything else. A chain of small transducers then rewrites these classes: an insult after a negation is
denied, one after a speech report is quoted, and one that comes with a target is aimed. The chain is
composed into a single machine, which reads each clause once and tells what it matched. Labelled
documents give each kind of match its weight, and extend the word lists by the word beginnings
that set toxic documents apart.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.llm.tables import read, stored

FIT_ROWS = 20_000  # labelled documents that a grammar is learned from, at most
STEM = range(4, 9)  # lengths of learned word beginnings

# Words of each class in English, German, French and Spanish; insults also match inflected forms.
INSULTS = """idiot moron stupid scum trash worthless pathetic disgusting loser clown imbecile
    dumbass bastard asshole bitch dumm trottel arschloch abschaum versager wertlos connard salaud
    débile ordure minable imbécile crétin estúpido idiota basura inútil asqueroso""".split()
CLASSES = {
    "threat": """kill murder hurt destroy shoot stab strangle töten umbringen vernichten tuer
        frapper détruire matar golpear destruir""".split(),
    "target": """you your yourself ya u du dich dir dein euch tu toi te ton vous tú ti tus usted
        ustedes""".split(),
    "negation": "not never no isn aren don didn nicht kein keine nie pas jamais nunca ni".split(),
    "report": """said says claimed reported quoted wrote called sagte schrieb nannte dit écrit
        traité dijo escribió llamó""".split(),
}
KINDS = ("insult", "aimed insult", "threat", "aimed threat", "denied", "quoted")
_SYMBOLS = ("insult", "threat", "target", "negation", "report", "word")
_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+")

# Transducers: state -> symbol -> (next state, rewritten symbol). What is not listed passes as it is
# and leads to the state under None, or leaves the state.
NEGATION = {
    0: {"negation": (3, "word")},
    3: {"insult": (2, "denied"), "threat": (2, "denied"), "negation": (0, "word"), None: 2},
    2: {"insult": (1, "denied"), "threat": (1, "denied"), "negation": (3, "word"), None: 1},
    1: {"insult": (0, "denied"), "threat": (0, "denied"), "negation": (3, "word"), None: 0},
}
REPORT = {
    0: {"report": (1, "word")},
    1: {"insult": (1, "quoted"), "threat": (1, "quoted")},
}
AIM = {
    "none": {"target": ("target", "word"), "insult": ("insult", "insult"),
             "threat": ("threat", "threat")},
    "target": {"insult": ("target", "aimed insult"), "threat": ("threat", "threat")},
    "insult": {"target": ("target", "aimed insult")},
    "threat": {"target": ("target", "aimed threat"), "insult": ("insult", "insult")},
}


def compose(*machines: dict) -> dict:
    """One transducer that does the work of a chain, each reading what the one before writes.

    Maps (state, symbol) to (next state, output); a state is a tuple of the machines' states, and
    the first state of each machine is where it starts.
    """
    start = tuple(next(iter(m)) for m in machines)
    table, todo, seen = {}, [start], {start}
    for state in todo:
        for symbol in _SYMBOLS:
            after, out = [], symbol
            for machine, at in zip(machines, state):
                following, out = machine[at].get(out, (machine[at].get(None, at), out))
                after.append(following)
            table[state, symbol] = tuple(after), out
            if (after := tuple(after)) not in seen:
                seen.add(after)
                todo.append(after)
    return table


_MACHINE = compose(NEGATION, REPORT, AIM)
_START = (0, 0, "none")
_FIXED = {w: kind for kind, words in CLASSES.items() for w in words}


@dataclass
class Grammar:
    """Beginnings of insulting words, and the weight of each kind of match in a document."""

    stems: frozenset[str] = frozenset(INSULTS)
    weights: list[float] = field(default_factory=lambda: [-2.0, 4.0, 5.0, 1.0, 4.0, 0.0, 0.0])

    def __post_init__(self):
        self.lengths = sorted({len(s) for s in self.stems})

    def symbol(self, word: str) -> str:
        """The class of a lower-case word."""
        if word in _FIXED:
            return _FIXED[word]
        return "insult" if any(word[:n] in self.stems for n in self.lengths) else "word"

    def matches(self, text: str | None) -> list[int]:
        """How many matches of each kind the clauses of a whole text hold."""
        text, counts = (text or "").lower(), Counter()
        symbols = {w: self.symbol(w) for w in set(_WORD.findall(text))}
        if not {"insult", "threat"} & set(symbols.values()):
            return [0] * len(KINDS)
        for clause in _CLAUSE.split(text):
            state = _START
            for word in _WORD.findall(clause):
                state, out = _MACHINE[state, symbols[word]]
                counts[out] += 1
        return [counts[k] for k in KINDS]

    def score(self, text: str | None) -> float:
        """The chance that a text is toxic."""
        return float(_chance(_features([self.matches(text)]) @ np.array(self.weights))[0])


def _features(counts: list[list[int]]) -> np.ndarray:
    counts = np.array(counts, float).reshape(-1, len(KINDS))
    return np.c_[np.ones(len(counts)), np.log1p(counts)]


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit_weights(counts: list[list[int]], toxic: np.ndarray) -> list[float]:
    """Logistic regression that stays near the standard weights where labels say little."""
    x, prior = _features(counts), np.array(Grammar().weights)
    w, pull = prior.copy(), np.full(len(prior), 0.5)
    for _ in range(30):
        p = _chance(x @ w)
        slope = x.T @ (toxic - p) - pull * (w - prior)
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
    return w.tolist()


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word beginning: documents and different words in them, in all and in toxic documents.

    ``before`` has a bit for each of 62 classes of words that stand before it in toxic documents.
    """
    for batch in batches:
        found: dict[str, list[int]] = {}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = _WORD.findall((text or "").lower())
            own: dict[str, list[int]] = {}
            for word, before in dict(zip(words, ["", *words])).items():
                for n in STEM:
                    if len(word) >= n:
                        own.setdefault(word[:n], []).append(before)
            for stem, other in own.items():
                x = found.setdefault(stem, [0, 0, 0, 0, 0])
                x[0] += 1
                x[1] += len(other)
                if toxic:
                    x[2] += 1
                    x[3] += len(other)
                    for word in other:
                        x[4] |= 1 << zlib.crc32(word.encode()) % 62
        yield pd.DataFrame([(k, *v) for k, v in found.items()],
                           columns=["stem", "docs", "words", "toxic_docs", "toxic_words", "before"])


def learned_stems(sample: DataFrame) -> set[str]:
    """Word beginnings that tell toxic documents from others beyond chance.

    Nearly all documents with such a beginning are toxic, and more of its words stand in toxic
    documents than would by chance for any of the beginnings tried. They also follow varied words, which
    those of a copied passage do not.
    """
    counts = stored(sample.mapInPandas(_stem_counts, "stem string, docs long, words long, "
                                                     "toxic_docs long, toxic_words long, before long")
                    .groupBy("stem").agg(*[F.sum(c).alias(c) for c in
                                           ("docs", "words", "toxic_docs", "toxic_words")],
                         F.bit_or("before").alias("before")),
                    "stem-counts")
    tried, words, toxic = counts.agg(F.count("*"), F.sum("words"), F.sum("toxic_words")).first()
    if not toxic or toxic == words:
        return set()
    surprise = -np.log(toxic / words)
    found = counts.where((F.col("toxic_docs") >= 3) & (F.col("toxic_docs") >= 0.95 * F.col("docs"))
                         & (F.col("toxic_words") * surprise > np.log(tried) + 3)
                         & (2 * F.bit_count("before") >= F.least("toxic_docs", F.lit(30))))
    docs = {row.stem: row.docs for row in found.select("stem", "docs").collect()}
    # Of beginnings that stand in the same documents only the longest is told apart from other words.
    short = {stem[:-1] for stem, n in docs.items() if n >= 0.95 * docs.get(stem[:-1], n + n)}
    return set(docs) - short


def fit(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Learn a grammar from labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``. At most about
    ``FIT_ROWS`` labelled documents are used, picked by a hash of their id. Equal texts count once, with
    the label that most of them have, or toxic at a tie. Without labels of both kinds the standard
    grammar is returned.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        "toxic is not null and doc_id is not null")
    share = min(1.0, FIT_ROWS / max(marked.count(), 1))
    chosen = marked.where(F.expr(f"pmod(xxhash64(doc_id, 1), 1000000) < {share} * 1000000"))
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id")
                    .groupBy("text").agg(F.round(F.avg("toxic")).cast("int").alias("toxic")),
                    "labelled-texts")
    stems = frozenset(INSULTS) | learned_stems(sample)
    grammar = Grammar(stems)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"],
                                "matches": batch["text"].map(grammar.matches)})

    rows = sample.mapInPandas(count, "toxic int, matches array<int>").collect()
    toxic = np.array([r.toxic for r in rows], float)
    if len(set(toxic)) < 2:
        return grammar
    return Grammar(stems, _fit_weights([r.matches for r in rows], toxic))


def score_toxicity(docs: DataFrame, grammar: Grammar, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The chance of every whole text to be toxic: ``doc_id`` and ``score``.

    A null or empty text has the score of a text without matches. Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": [grammar.score(t) for t in batch["text"]]})

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(f"`{id_column}`").alias("doc_id"),
                       F.col(f"`{text_column}`").alias("text")).mapInPandas(
        run, f"doc_id {kind}, score double")


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of ``folder``, learned from its labels outside the held-out part."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, fit(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.expr("if(score >= 0.5, 1, 0)").alias("predicted"))
