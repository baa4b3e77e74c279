"""Text quality, learned from labelled documents through vectors of hashed words and word parts.

A text is a bag of features: its words, its pairs of neighbouring words, and the runs of three to five
characters in words. Each feature has a learned vector; their mean goes through a softmax. A text needs no
language of its own, and words never seen before still have known parts.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.llm.tables import read, stored

FIT_ROWS = 6_000  # labelled documents that a model is learned from, at most
UPDATES = 20_000  # steps of learning
BITS = 16  # features are hashed to 2^BITS vectors
WIDTH = 8  # numbers in a vector
RUNS = (3, 4, 5)  # characters in a run, the space before or after a word included
PIECE = 1 << 18  # characters of a text whose features are held at once
_ODD = np.random.default_rng(7).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def features(text: str | None) -> Iterator[np.ndarray]:
    """Hashed features of a whole text, piece by piece; repeated ones come repeatedly.

    A pair of words is hashed by the difference of their hashes, so that every word that repeats at once
    makes the same pair. In texts of more than ``PIECE`` characters, a word that crosses from one piece
    into the next counts as two.
    """
    text = text or ""
    for start in range(0, len(text), PIECE):
        piece = f" {text[start:start + PIECE]} "
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        space = codes <= 32
        first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        if not len(first):
            continue
        codes[space] = 0
        place = np.arange(len(codes)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(codes)]))
        words = np.add.reduceat(codes * _ODD[place % 32] * (place // 32 + 1).astype(np.uint64), first)
        found = [words, words[1:] - words[:-1] + _ODD[62]]
        inner = np.r_[0, np.cumsum(space)]
        for n in RUNS:
            last = len(codes) - n + 1
            if last > 0:
                run = _ODD[63 - n] + sum(codes[i:i + last] * _ODD[32 + i] for i in range(n))
                found.append(run[inner[n - 1:n - 1 + last] == inner[1:1 + last]])
        hashes = np.concatenate(found)
        yield ((hashes ^ hashes >> np.uint64(29)) * _ODD[0] >> np.uint64(64 - BITS)).astype(np.int64)


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The different features of each text, and the part of all its features that each makes up."""
    for batch in batches:
        rows = []
        for text, label in zip(batch["text"], batch["label"]):
            counts = sum((np.bincount(f, minlength=1 << BITS) for f in features(text)),
                         np.zeros(1 << BITS, np.int64))
            used = np.flatnonzero(counts)
            share = counts[used] / max(counts.sum(), 1)
            rows.append((used.astype("<u2").tobytes(), share.astype("<f2").tobytes(), label))
        yield pd.DataFrame(rows, columns=["used", "share", "label"])


class Bags:
    """Labelled bags of features in a temporary file: only the one asked for is in memory."""

    def __init__(self, rows: Iterable[tuple[bytes, bytes, int]]):
        self.file, self.ends, self.labels = tempfile.TemporaryFile(), [0], []
        for used, share, label in rows:
            self.file.write(used + share)
            self.ends.append(self.file.tell())
            self.labels.append(label)

    def __len__(self) -> int:
        return len(self.labels)

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray, int]:
        self.file.seek(self.ends[i])
        used, share = np.frombuffer(self.file.read(self.ends[i + 1] - self.ends[i]), "<u2").reshape(2, -1)
        return used, share.view("<f2").astype(float), self.labels[i]


def train(bags: Bags, rate: float = 0.2, seed: int = 1) -> np.ndarray:
    """Learn from bags of features by stochastic gradient descent; return each feature's evidence.

    There are ``UPDATES`` steps for any number of bags, so few labels are gone through more often.

    The softmax of two outputs depends only on their difference, which is linear in the mean vector. So
    each feature's vector is folded with the outputs into one number, and the bias is added to all:
    a text's mean evidence is the log-odds of label 1.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BITS, WIDTH))
    outputs, bias = np.zeros((WIDTH, 2)), np.zeros(2)
    order = np.concatenate([random.permutation(len(bags)) for _ in range(-(-UPDATES // len(bags)))])
    for step, i in enumerate(order[:UPDATES]):
        used, share, label = bags[i]
        speed = rate * (1 - step / UPDATES)
        mean = share @ vectors[used]
        scores = mean @ outputs + bias
        chance = np.exp(scores - scores.max())
        slope = chance / chance.sum()
        slope[label] -= 1
        back = outputs @ slope
        outputs -= speed * np.outer(mean, slope)
        bias -= speed * 0.1 * slope
        # Shares are small where texts are long; scaled by their norm, vectors move alike at all lengths.
        vectors[used] -= speed * np.outer(share / max(share @ share, 1e-3), back)
    return (vectors @ outputs + bias) @ np.array([-1.0, 1.0])


def fit(docs: DataFrame, labels: DataFrame, column: str = "quality") -> np.ndarray:
    """Evidence of each hashed feature, learned from labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``column`` with 0 or 1. At most
    about ``FIT_ROWS`` of them are used, picked by a hash of their id. Null ids and labels are left out,
    and of repeated ids one label is taken, the larger. Without labels of both kinds nothing is
    learned, and every text with words scores one half.
    """
    marked = labels.where(f"doc_id is not null and {column} in (0, 1)") \
        .groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
    share = min(1.0, FIT_ROWS / max(marked.count(), 1))
    chosen = marked.where(F.expr(f"pmod(xxhash64(doc_id, 2), 1000000) < {share} * 1000000"))
    rows = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")
                  .mapInPandas(_bags, "used binary, share binary, label int"), "labelled-features")
    bags = Bags(rows.orderBy("used", "share", "label").toLocalIterator())
    return train(bags) if len(set(bags.labels)) > 1 else np.zeros(1 << BITS)


def score_quality(docs: DataFrame, evidence: np.ndarray, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The chance of every whole text to have label 1: ``doc_id`` and ``score``.

    A text without words, null included, has score 0. Other columns are ignored.
    """

    def score(text: str | None) -> float:
        total = n = 0
        for found in features(text):
            total, n = total + evidence[found].sum(), n + len(found)
        return float(1 / (1 + np.exp(-np.clip(total / n, -30, 30)))) if n else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [score(t) for t in batch["text"]]})

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text")) \
        .mapInPandas(run, f"doc_id {kind}, score double")


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of ``folder``, learned from its labels outside the held-out part."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return score_quality(docs, fit(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.expr("if(score >= 0.3, 1, 0)").alias("predicted"))
