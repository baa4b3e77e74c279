"""Documents that contain benchmark items, found by BM25 over an inverted index of the items.

Every passage of every document is a query. Block-max WAND skips items that cannot reach the
threshold: items are scored only where the largest weights of a passage's words, first over all items
and then over a block of items, could add up to it. What is retrieved is confirmed by the overlap
of its question and of its answer with the passage.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.llm.tables import read, stored

ITEMS = 20_000  # items of one index, which every task holds
THRESHOLD = 0.6  # of the score that an item reaches for itself
OVERLAP = 0.5  # of the word runs of the question, and of the answer
RUN = 5  # words of a run
ALIKE = 0.7  # of the words of a part that stand together, if its runs are broken
SHORTEST_PART = 4  # words, so that one changed word leaves enough of it
SHORTEST_PASSAGE = 64  # words; passages are at least as long as the longest item
_BLOCK = 8  # neighbouring items that share the largest weight of a word
_TOGETHER = 8  # passages of a text that are looked up at once
_K1, _B = 1.2, 0.75
_WORD = re.compile(r"\w+")
_ASCII = {i: " " for i in range(128) if not _WORD.match(chr(i))}  # splits plain texts alike, but faster


def _words(text: str) -> list[str]:
    text = text.lower()
    return text.translate(_ASCII).split() if text.isascii() else _WORD.findall(text)


def _runs(words: list[str]) -> set[tuple]:
    size = min(RUN, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def _alike(part: list[str], passage: list[str]) -> float:
    """One less the share of words to change, add or drop until ``part`` stands in ``passage``.

    One column of the table of edit distances is kept as bits of two numbers.
    """
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(part):
        places[word] |= 1 << i
    every, last = (1 << len(part)) - 1, 1 << (len(part) - 1)
    up, down, edits = every, 0, len(part)
    fewest = edits
    for word in passage:
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(across | up) & every, up & across
        edits += bool(more & last) - bool(less & last)
        fewest = min(fewest, edits)
        more, less = more << 1 & every, less << 1 & every
        up, down = less | ~((same | down) | more) & every, more & (same | down)
    return 1 - fewest / len(part)


class Totals(NamedTuple):
    """What the scores of an item take from all items: those of other indexes count as well."""

    items: int
    words: int
    longest: int
    found: dict[str, int]  # in how many items a word is


class ItemIndex:
    """BM25 postings of test items. Weights are shares of the score of an item for itself.

    ``totals`` is needed if there are more items than those of this index.
    """

    def __init__(self, items: list[tuple[int, str]], totals: Totals | None = None):
        self.items, counts = [], []
        for item, text in items:
            words = _words(text)
            if not words:
                continue
            # The answer is the last sentence, or the last third of a single one. A very short
            # question or answer reaches into the other.
            sentences = [s for s in re.split(r"(?<=[.?!])\s+", text) if _WORD.search(s)]
            n = len(_WORD.findall(sentences[-1])) if len(sentences) > 1 else -(-len(words) // 3)
            question = words[:max(len(words) - n, SHORTEST_PART)]
            answer = words[-max(n, SHORTEST_PART):]
            self.items.append((item, *((_runs(part), part) for part in (question, answer))))
            counts.append(Counter(words))
        sizes = [c.total() for c in counts]
        if totals is None:
            totals = Totals(len(sizes), sum(sizes), max(sizes, default=0),
                            Counter(w for c in counts for w in c))
        self.span = max(SHORTEST_PASSAGE, totals.longest)
        rare = {w: np.log(1 + (totals.items - n + 0.5) / (n + 0.5))
                for w, n in totals.found.items()}
        lists = defaultdict(list)
        for k, c in enumerate(counts):
            norm = _K1 * (1 - _B + _B * sizes[k] * totals.items / totals.words)
            own = {w: rare[w] * n * (_K1 + 1) / (n + norm) for w, n in c.items()}
            total = sum(own.values())
            for w, x in own.items():
                lists[w].append((k, x / total))
        self.terms = {w: i for i, w in enumerate(lists)}
        self.postings = [posting for own in lists.values() for posting in own]
        # For each word the blocks of neighbouring items that hold it: where its postings of the block
        # begin, and its largest weight there.
        words = np.repeat(np.arange(len(lists)), [len(own) for own in lists.values()])
        blocks = np.array([k // _BLOCK for k, _ in self.postings], np.int64)
        weights = np.array([x for _, x in self.postings])
        self.n_blocks = -(-len(self.items) // _BLOCK)
        begins = np.flatnonzero(np.diff(words * self.n_blocks + blocks, prepend=-1))
        self.begins = [*begins.tolist(), len(self.postings)]
        self.blocks = blocks[begins]
        self.maxima = np.maximum.reduceat(weights, begins) if len(begins) else weights
        self.starts = np.searchsorted(words[begins], np.arange(len(lists) + 1))
        self.most = np.zeros(len(lists))
        np.maximum.at(self.most, words, weights)

    def retrieve(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that score the threshold or more for a passage of distinct terms."""
        return [found for _, found in self._search(np.zeros(len(terms), np.int64), terms)]

    def _search(self, passages: np.ndarray, terms: np.ndarray) -> Iterator[tuple[int, tuple[int, float]]]:
        """The same for several passages, given as pairs of a passage's number and a distinct term."""
        likely = np.bincount(passages, self.most[terms]) >= THRESHOLD - 1e-6
        if not likely.any():
            return
        own = likely[passages]
        passages, terms = passages[own], terms[own]
        n = self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(self.starts[terms] - np.cumsum(n) + n, n) + np.arange(n.sum())
        places = np.repeat(passages * self.n_blocks, n) + self.blocks[at]
        for place in np.flatnonzero(np.bincount(places, self.maxima[at]) >= THRESHOLD - 1e-9).tolist():
            for found in self._within(at[places == place]):
                yield place // self.n_blocks, found

    def _within(self, lists: np.ndarray) -> list[tuple[int, float]]:
        """The items of one block: only those whose words can add up to the threshold are scored."""
        # Postings in the block that are still ahead, last first, and their largest weight.
        cursors = [(self.postings[self.begins[i]:self.begins[i + 1]][::-1], most)
                   for i, most in zip(lists.tolist(), self.maxima[lists].tolist())]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0][-1])
            bound, pivot = 0.0, None
            for ahead, most in cursors:
                bound += most
                if bound >= THRESHOLD - 1e-9:
                    pivot = ahead[-1][0]
                    break
            if pivot is None:
                break
            score = 0.0
            for ahead, _ in cursors:
                while ahead and ahead[-1][0] <= pivot:
                    item, x = ahead.pop()
                    score += x * (item == pivot)
            if score >= THRESHOLD - 1e-9:
                found.append((pivot, score))
            cursors = [c for c in cursors if c[0]]
        return found

    def matches(self, text: str) -> dict[int, tuple[float, float, float]]:
        """Confirmed items of a whole text with score, question overlap and answer overlap."""
        words = _words(text)
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        found, count = {}, max(-(-len(words) // self.span) - 1, 1)
        for first in range(0, count, _TOGETHER):
            n, start = min(_TOGETHER, count - first), first * self.span
            own = terms[start:start + (n + 1) * self.span]
            known = np.flatnonzero(own >= 0)
            # A word lies in the passage that begins in its span, and in the one before.
            keys = (known // self.span * len(self.terms) + own[known])
            keys = np.concatenate([keys, keys - len(self.terms)])
            keys = np.sort(keys[(keys >= 0) & (keys < n * len(self.terms))])
            keys = keys[np.diff(keys, prepend=-1) > 0]
            last = None
            for place, (k, score) in self._search(*np.divmod(keys, max(len(self.terms), 1))):
                item, *parts = self.items[k]
                if place != last:
                    last, a = place, start + place * self.span
                    passage = words[a:a + 2 * self.span]
                    runs = {n: {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)}
                            for n in range(1, RUN + 1)}
                shares = []
                for own_runs, part in parts:
                    share = len(own_runs & runs[len(next(iter(own_runs)))]) / len(own_runs)
                    if share < OVERLAP:
                        alike = _alike(part, passage)
                        share = alike if alike >= ALIKE else share
                    shares.append(share)
                if min(shares) >= OVERLAP:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *shares))
        return found


def _totals_by_share(items: DataFrame, shares: int) -> Iterator[Totals]:
    """The totals of all items for each share of them, with only the words that the share has."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [_words(text) for text in batch["text"]]
            yield pd.DataFrame({"share": batch["share"], "size": [len(w) for w in words],
                                "words": [sorted(set(w)) for w in words]})

    sizes = stored(items.select("share", "text").mapInPandas(
        run, "share long, size long, words array<string>").where("size > 0"), "item-words")
    n, words, longest = sizes.agg(F.count("*"), F.sum("size"), F.max("size")).first()
    found = stored(sizes.select("share", F.explode("words").alias("word")).groupBy("word")
                   .agg(F.count("*").alias("n"), F.collect_set("share").alias("shares")),
                   "item-word-counts")
    for share in range(shares):
        own = found.where(F.array_contains("shares", F.lit(share).cast("long")))
        counts = dict(map(tuple, own.select("word", "n").collect()))
        yield Totals(n, words or 0, longest or 0, counts)


def contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Documents that hold a test item, one row for each item found in them.

    ``items`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``score`` (BM25 score as
    a share of what the item scores for itself) and the shares of the word runs of its question and
    answer that the passage holds; the answer is the last sentence of an item. Where too many runs are
    broken it is the share of words that stand together, so a few changed words hide no item. Passages
    are overlapping windows twice as long as the longest item, so each item lies whole in one.

    Null or blank texts and items match nothing; repeated items are reported under each id. Other
    columns are ignored. An index holds at most ``ITEMS`` items; more items make several passes,
    with the same scores.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("doc_id"),
                        F.col(f"`{text_column}`").alias("text")).where("text is not null")
    items = items.select("item_id", "text").where("text is not null and item_id is not null")
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, item_id long, score double, question_overlap double, "
              "answer_overlap double")
    context, out = docs.sparkSession.sparkContext, None
    shares = -(-items.count() // ITEMS) or 1
    items = items.withColumn("share", F.expr(f"pmod(xxhash64(item_id), {shares})"))
    for share, totals in enumerate(_totals_by_share(items, shares) if shares > 1 else [None]):
        part = items.where(F.col("share") == share).select("item_id", "text")
        index = context.broadcast(ItemIndex([tuple(r) for r in part.collect()], totals))

        def run(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(
                    [(doc, item, *found) for doc, text in zip(batch["doc_id"], batch["text"])
                     for item, found in index.value.matches(text).items()],
                    columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = texts.mapInPandas(run, schema)
        out = found if out is None else out.unionAll(found)
    return out


def run_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of ``folder``."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
