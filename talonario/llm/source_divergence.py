"""How far the sources of a language differ in the words they use, and which words set each apart.

Texts that repeat within a language are read once: a text carries how often each source has it, and its
words count that many times. Shares of words are whole billionths, so results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talonario.llm.tables import read, stored

HELD = 500_000  # counted terms that a task holds before it passes them on
PIECE = 1 << 20  # bytes of a text whose words are held at once
CELLS = 1 << 22  # shares of terms in sources that are compared at once

# Letters, and every byte of a character beyond ASCII, belong to terms; all else parts them.
_TERMS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32
               for b in range(256))


def term_counts(text: bytes) -> Counter:
    """How often each term stands in a whole UTF-8 text; only A to Z are lower-cased."""
    text, counts, start = text.translate(_TERMS), Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term, and copies of texts that hold it, per language and source."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in held.items():
            n = len(uses)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * n, pa.string()), "source": pa.array([source] * n, pa.string()),
                "term": pa.array(list(uses), pa.binary()).cast(pa.string()),
                "uses": pa.array(list(uses.values()), pa.int64()),
                "docs": pa.array([docs[t] for t in uses], pa.int64())})
        held.clear()

    size = 0
    for batch in batches:
        for lang, text, copies in zip(*(batch[c] for c in ("lang", "text", "copies"))):
            terms = term_counts(text.as_py())
            for copy in copies.as_py():
                uses, docs = held[lang.as_py(), copy["source"]]
                size -= len(uses)
                for term, n in terms.items():
                    uses[term] += n * copy["n"]
                    docs[term] += copy["n"]
                size += len(uses)
            if size > HELD:
                yield from counted()
                size = 0
    yield from counted()


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each text of a language once, with its number of copies per source.

    Copies are counted by a digest of the text, and meet already combined by each task, so a text that
    holds a large part of all rows is moved once per task.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]) \
        .withColumn("digest", F.sha2("text", 256))
    copies = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("n")) \
        .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = rows.groupBy("lang", "digest").agg(F.any_value("text").cast("binary").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def _share(uses: str, size: str) -> str:
    """SQL for a term's smoothed share of ``size`` uses in billionths, exact at any count."""
    return f"1 + cast({uses} + 2 as decimal(28, 0)) * 1000000000 div ({size} + 2 * n_terms)"


def _pair_sums(groups: dict[str, tuple[list[str], np.ndarray]]):
    """Sums of term divergences for each pair of sources, over the terms that a task reads.

    ``groups`` has the sources of each language, and the share of a term that a source never uses. Only
    terms that one of the two sources uses are compared; all others add the same amount.
    """

    def compare(lang: str, term: np.ndarray, source: np.ndarray, share: np.ndarray, n: int):
        unused = groups[lang][1]
        shares, used = np.tile(unused, (n, 1)), np.zeros((n, len(unused)), bool)
        shares[term, source], used[term, source] = share, True
        total = np.zeros((len(unused), len(unused)), np.int64)
        either = np.zeros_like(total)
        for a in range(len(unused)):
            at = np.flatnonzero(used[:, a])
            own, others = shares[at, a, None], shares[at]
            apart = (own - others) ** 2 // (own + others)
            alone = ~used[at]  # terms that the other source never uses
            total[a] += apart.sum(0)
            total[:, a] += (apart * alone).sum(0)
            either[a] += len(at)
            either[:, a] += alone.sum(0)
        apart = (unused[:, None] - unused) ** 2 // (unused[:, None] + unused)
        return total + (n - either) * apart

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_numpy(zero_copy_only=False)
            for lang in set(langs):
                rows = batch.filter(pa.array(langs == lang))
                names = pd.Index(groups[lang][0])
                step = max(CELLS // len(names), 1)
                for i in range(0, len(rows), step):
                    cells = rows["shares"].slice(i, step)
                    flat = cells.flatten()
                    term = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
                    found = compare(lang, term, names.get_indexer(flat.field("source").to_pandas()),
                                    flat.field("share").to_numpy(), len(cells))
                    totals[lang] = totals.get(lang, 0) + found
        for lang, total in totals.items():
            names = groups[lang][0]
            for source, values in zip(names, total):
                n = len(names)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * n, pa.string()),
                    "source": pa.array([source] * n, pa.string()),
                    "item": pa.array(names, pa.string()), "value": pa.array(values, pa.int64())})

    return run


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Divergence between the sources of each language: ``lang, source, part, item, value, rank``.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty text in each, and other columns
    are ignored. A language keeps the terms that stand in ``least_docs`` of its documents, repeated
    ones included. With shares p and q of a kept term, in billionths and smoothed by two uses, the term
    diverges by ``floor((p - q)^2 / (p + q))``.

    Part ``pair`` lists for each source every other source of its language with the sum over all kept
    terms, 0 if there are none. Part ``term`` lists the ``top_terms`` terms that a source uses more than
    its language as a whole does. Larger values come first, and equal ones by item. An empty table has
    no rows.

    The pairs of sources are the size of the result, so the list of sources, which every task gets, is
    small beside it.
    """
    rows = stored(distinct_texts(docs).mapInArrow(
        _count_terms, "lang string, source string, term string, uses long, docs long")
        .repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("all_uses"),
                                     F.collect_list(F.struct("source", "uses")).alias("uses"))
        .where(F.col("docs") >= least_docs), "kept-terms")
    languages = rows.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("all_uses").alias("size"))
    sizes = rows.select("lang", F.explode("uses").alias("u")).groupBy("lang", "u.source") \
        .agg(F.sum("u.uses").alias("source_size"))
    groups = stored(
        docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
        .join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
        .fillna(0, ["source_size", "n_terms", "size"]), "source-sizes")

    by_lang = groups.groupBy("lang", "n_terms", "size").agg(F.map_from_entries(
        F.collect_list(F.struct("source", "source_size"))).alias("source_sizes"))
    shares = rows.join(F.broadcast(by_lang), "lang").select(
        "lang", "term", F.expr(_share("all_uses", "size")).alias("usual"), F.expr(
            "transform(uses, u -> struct(u.source as source, "
            f"{_share('u.uses', 'source_sizes[u.source]')} as share))").alias("shares"))

    unused: dict[str, tuple[list[str], list[int]]] = defaultdict(lambda: ([], []))
    known = groups.where("n_terms > 0").select(
        "lang", "source", F.expr(_share("0L", "source_size")).alias("share"))
    for row in known.orderBy("lang", "source").collect():
        unused[row.lang][0].append(row.source)
        unused[row.lang][1].append(row.share)
    sums = shares.select("lang", "shares").mapInArrow(
        _pair_sums({k: (names, np.array(v)) for k, (names, v) in unused.items()}),
        "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item") \
        .join(sums, ["lang", "source", "item"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item",
                F.coalesce("value", F.lit(0)).alias("value"))
    terms = shares.select("lang", "term", "usual", F.explode("shares").alias("s")) \
        .where("s.share > usual") \
        .select("lang", "s.source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(
            "(s.share - usual) * (s.share - usual) div (s.share + usual)").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between the sources of the documents in ``folder``."""
    return source_divergence(read(spark, folder, "documents"))
