"""Near-duplicate documents by MinHash with tensored table keys and exact verification.

A plain MinHash index with ``t`` tables needs ``t`` independent groups of hash values per document.
Here two collections of ``m`` small groups are computed, and each of the ``m * m`` table keys
combines one group of either collection, so the hashing work grows with the square root of the
number of tables. Two documents share a key exactly when they agree in some group of both
collections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.llm.components import connected_components
from talonario.llm.tables import read, stored

GROUPS = 18  # small hash groups per collection: 324 tables
VALUES = 3  # minimum hashes per group
PROBES = 128  # documents that a group of rows is compared with at once
SHARE = 2048  # rows of a group

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2^64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _geometric(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of the whole text, A-Z lower-cased, words cut at ASCII space."""
    global _powers, _inverses
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    if len(data) >= len(_powers):
        size = 1 << len(data).bit_length()
        _powers, _inverses = _geometric(_BASE, size), _geometric(pow(_BASE, -1, 2**64), size)
    inside = np.r_[False, ~_SPACE[data], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * _powers[:len(data)],
                                         dtype=np.uint64)]
    return _mix((sums[end] - sums[start]) * _inverses[start] + (end - start).astype(np.uint64))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    n = len(hashes) - size + 1
    runs = np.full(n, size, np.uint64)
    for k in range(size):
        runs = _mix(runs * np.uint64(_BASE) + hashes[k:k + n])
    return np.unique(runs)


def _signatures(words: int):
    seeds = np.random.default_rng(7).integers(1, 2**63, (2 * GROUPS * VALUES, 1), np.uint64)
    seeds = seeds * np.uint64(2) + np.uint64(1)

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, keys, groups = [], [], []
            for text in batch["text"]:
                found = shingles(text, words)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                if len(found):
                    low = np.concatenate([(seeds * found[i:i + 4096]).min(1, keepdims=True)
                                          for i in range(0, len(found), 4096)], 1).min(1)
                    low = _mix(low).reshape(-1, VALUES)
                    value = low[:, 0]
                    for k in range(1, VALUES):
                        value = _mix(value * np.uint64(3) + low[:, k])
                    groups.append(value.astype(np.int64))
                else:
                    groups.append(np.zeros(0, np.int64))
            yield pd.DataFrame({"doc": batch["doc"], "n_shingles": sizes, "same": keys,
                                "groups": groups})

    return compute


def _linked(words: int, percent: int):
    """Links between the probes of each group and all its rows, as far as they join new parts.

    Rows come sorted by group with the few probes first, so a group of any length is compared one
    row at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, probes, index, root = None, [], None, {}

        def top(x):
            while root.get(x, x) != x:
                x = root[x]
            return x

        for batch in batches:
            links = []
            for key, probe, doc, text in zip(batch["group"], batch["probe"], batch["doc"],
                                             batch["text"]):
                if key != group:
                    group, probes, index, root = key, [], None, {}
                own = shingles(text, words)
                if probe:
                    probes.append((doc, own))
                    continue
                if index is None:  # postings of the probes' shingles
                    sizes = np.array([len(s) for _, s in probes])
                    values = np.concatenate([s for _, s in probes])
                    order = np.argsort(values, kind="stable")
                    index = values[order], np.repeat(np.arange(len(probes)), sizes)[order]
                low, high = (np.searchsorted(index[0], own, side) for side in ("left", "right"))
                n = high - low
                at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                both = np.bincount(index[1][at], minlength=len(probes))
                for k in np.flatnonzero(100 * both >= percent * (sizes + len(own) - both)):
                    x, y = top(probes[k][0]), top(doc)
                    if x != y:
                        root[max(x, y)] = min(x, y)
                        links.append((probes[k][0], doc))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _compare(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified links within groups of ``(group, probe, doc)``."""
    return stored(groups.join(texts, "doc").select("group", "probe", "doc", "text")
                  .repartition("group").sortWithinPartitions("group", F.desc("probe"))
                  .mapInPandas(_linked(words, percent), "a long, b long"), "links")


def _spread(column: str, n: str, most: int):
    """A stable share of ``column`` when ``n`` rows are dealt into shares of about ``most``."""
    return F.expr(f"pmod(xxhash64({column}), cast(ceil({n} / {most}) as bigint))")


def _candidates(signed: DataFrame) -> DataFrame:
    """Links from each document to the smallest document of every table key that they share."""
    slots = signed.select("doc", F.posexplode("groups").alias("slot", "value"))
    shared = slots.groupBy("slot", "value").agg(F.count("*").alias("n")).where("n > 1")
    left = (slots.join(shared.drop("n"), ["slot", "value"]).groupBy("doc")
            .agg(F.collect_list(F.struct("slot", "value")).alias("slots")))
    side = "filter(slots, s -> s.slot {} %d)" % GROUPS
    keys = (left.select("doc", F.explode(F.expr(side.format("<"))).alias("x"),
                        F.expr(side.format(">=")).alias("ys"))
            .select("doc", "x", F.explode("ys").alias("y"))
            .select("doc", F.xxhash64("x.slot", "x.value", "y.slot", "y.value").alias("key")))
    keys = stored(keys, "table-keys")
    first = stored(keys.groupBy("key").agg(F.min("doc").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "table-heads")
    return keys.join(first, "key").where("doc != first").select("first", "doc").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the group of near duplicates that it belongs to.

    Two documents are linked when ``100 * intersection >= percent * union`` of their sets of runs
    of ``words`` words. Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id
    reachable over links) and ``kept`` (whether the document is that smallest one).

    Documents with equal sets are represented by one of them. Documents that share a table key
    with others are compared with the smallest document of that key on their full sets. What is
    then still apart but connected by shared keys is compared in blocks, all but the largest part
    against everything, so a very large group costs about one comparison per document.

    A null or blank text has an empty set and is linked with nothing. Ids must be whole numbers;
    a null id gives a null component that is not kept. Other columns are ignored.
    """
    docs = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc"),
                       F.col(f"`{text_column}`").alias("text"))
    signed = stored(docs.mapInPandas(_signatures(words), "doc long, n_shingles long, same binary, "
                                                         "groups array<long>"), "signatures")
    real = signed.where("n_shingles > 0 and doc is not null")
    heads = stored(real.groupBy("same").agg(F.min("doc").alias("head")), "equal-sets")
    edges = stored(_candidates(real.join(heads.select(F.col("head").alias("doc")), "doc",
                                         "left_semi")), "candidates")

    regions = stored(connected_components(edges).toDF("doc", "region"), "regions")
    texts = stored(docs.join(regions, "doc", "left_semi").dropDuplicates(["doc"]), "texts")

    # Each document against the first ones of its keys; a first one with many partners is
    # repeated for every share of them.
    many = stored(edges.groupBy("first").agg(F.count("*").alias("n")), "partners")
    pairs = edges.join(many, "first").select(
        "first", "doc", F.xxhash64("first", _spread("doc", "n", SHARE)).alias("group"))
    groups = pairs.select("group", F.lit(False).alias("probe"), "doc").unionAll(
        pairs.select("group", F.lit(True), "first").distinct())
    links = connected_components(_compare(groups, texts, words, percent))

    # What a region still holds apart: all but its largest part, each against the documents of the
    # region whose sets are near in size. Only sizes of the same or the next class can be alike.
    size_class = F.expr(f"cast(floor(ln(n_shingles) / ln({100 / percent})) as int)")
    parts = stored(regions.join(links.toDF("doc", "part"), "doc", "left")
                   .join(signed.select("doc", size_class.alias("size")), "doc")
                   .withColumn("part", F.coalesce("part", "doc")), "parts")
    open_regions = (parts.groupBy("region", "part").agg(F.count("*").alias("n"))
                    .groupBy("region").agg(F.max_by("part", "n").alias("largest"),
                                           F.count("*").alias("n")).where("n > 1").drop("n"))
    apart = stored(parts.join(open_regions, "region"), "apart")
    rows = apart.select(F.xxhash64("region", "size").alias("cell"), "doc")
    probes = stored(apart.where("part != largest")
                    .select("region", "doc", F.explode(F.expr("sequence(size - 1, size + 1)"))
                            .alias("size"))
                    .select(F.xxhash64("region", "size").alias("cell"), "doc"), "probes")
    cells = stored(rows.groupBy("cell").agg(F.count("*").alias("n"))
                   .join(probes.groupBy("cell").agg(F.count("*").alias("n_probes")), "cell"),
                   "cells")
    every = "sequence(0L, cast(ceil({} / {}) as bigint) - 1)"
    groups = (rows.join(cells, "cell")
              .select("cell", "doc", _spread("doc", "n", SHARE).alias("share"),
                      F.explode(F.expr(every.format("n_probes", PROBES))).alias("probes"))
              .select(F.xxhash64("cell", "probes", "share").alias("group"),
                      F.lit(False).alias("probe"), "doc")
              .unionAll(probes.join(cells, "cell")
                        .select("cell", "doc", _spread("doc", "n_probes", PROBES).alias("probes"),
                                F.explode(F.expr(every.format("n", SHARE))).alias("share"))
                        .select(F.xxhash64("cell", "probes", "share"), F.lit(True), "doc")))
    links = links.unionAll(_compare(groups, texts, words, percent))

    heads = heads.join(connected_components(links).toDF("head", "component"), "head", "left")
    return (signed.join(heads, "same", "left")
            .select(F.col("doc").alias("doc_id"), F.col("n_shingles").cast("long"),
                    F.expr("if(n_shingles > 0, coalesce(component, head), doc)")
                    .alias("component_id"))
            .withColumn("kept", F.expr("coalesce(doc_id = component_id, false)")))


def run_near_duplicates(spark: SparkSession, folder: str, words: int = 2) -> DataFrame:
    """Groups of near duplicates among all documents of ``folder``."""
    return near_duplicates(read(spark, folder, "documents"), words=words)
