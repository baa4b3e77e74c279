"""Source divergence and clusters against brute force, and text quality on held-out documents."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from talonario.llm import clustering, source_divergence, text_quality


def plain_divergence(rows, least, top):
    """The same figures in exact Python integers, every term and pair in turn."""
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    docs, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in [tuple(v or "" for v in row) for row in rows]:
        terms = Counter(t.translate(lower) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text))
        sources[lang].add(source)
        docs[lang].update(terms.keys())
        uses[lang, source].update(terms)
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(counts):
            size = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // size for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: shares(uses[lang, s]) for s in names}
        usual = shares(sum((uses[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode()) for o in names - {s}]
            terms = [(-apart(own[s][t], usual[t]), t.encode()) for t in kept
                     if uses[lang, s][t] and own[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, r) for r, (v, item) in enumerate(found, 1)]
    return sorted(out)


def test_source_divergence(spark):
    random = np.random.default_rng(3)
    words = ["Öl", "öl", "it", "IT", "straße", "x", "漢字", "word", "end", "\x00"]
    rows = [(" ".join(random.choice(words, random.integers(1, 30))), random.choice(["en", "de"]),
             random.choice(["a", "b", "ü", "c"])) for _ in range(150)]
    rows = [(str(t), str(a), str(b)) for t, a, b in rows]
    rows += rows[:40] + [("it is it", "en", s) for s in "aaaab"] + [("w " * 700_000, "en", "a")] * 2
    rows += [(None, None, None), ("", "fr", "a"), ("alone", "fr", None), ("it", None, "a")]
    docs = spark.createDataFrame([(*r, 1, "t", 0) for r in rows],
                                 "text string, lang string, source string, n int, term string, digest int")
    got = source_divergence.source_divergence(docs.repartition(5), 4, 3)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, 4, 3)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_hot_source_and_copied_text(spark):
    rows = [("the same words again", "en", "hot")] * 400 + [(f"other words {i % 7}", "en", f"s{i % 9}")
                                                            for i in range(800)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    distinct = source_divergence.distinct_texts(docs).collect()
    assert len(distinct) == len({r[0] for r in rows})
    assert sum(c.n for row in distinct for c in row.copies) == len(rows)
    got = source_divergence.source_divergence(docs)
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, 10, 10)


def plain_clusters(rows, k, rounds, size):
    """Every vector against every centroid in each round."""
    kept = [(i, tuple(int(np.floor(256 * x)) for x in v)) for i, v in rows
            if i is not None and v is not None and len(v) == size
            and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    vectors = np.array([v for _, v in kept], object)
    centroids = vectors[:k].copy()
    for step in range(rounds + 1):
        squares = ((vectors[:, None] - centroids) ** 2).sum(2)
        cluster = squares.argmin(1)
        for c in set(cluster) if step < rounds else ():
            centroids[c] = vectors[cluster == c].sum(0) // (cluster == c).sum()
    distance = squares.min(1)
    return sorted((i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()),
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for (i, _), c, d in zip(kept, cluster, distance))


@pytest.mark.parametrize("scale", [1.0, 50_000.0])
def test_clusters(spark, scale):
    random = np.random.default_rng(5)
    middles = random.normal(0, 3, (6, 4))
    rows = [(i, [float(x) * scale for x in middles[i % 6] + random.normal(0, 0.3, 4)]) for i in range(600)]
    rows += rows[:50] + [(1000 + i, [0.0] * 4) for i in range(30)]
    rows += [(None, [1.0] * 4), (2000, None), (2001, []), (2002, [1.0, None, 1.0, 1.0]),
             (2003, [float("nan")] * 4), (2004, [float("inf")] * 4), (2005, [1.0] * 5)]
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows],
                                    "vec_id long, embedding array<double>, cluster int, vector int")
    got = clustering.clusters(vectors, k=7, rounds=4, size=4)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, 7, 4, 4)
    assert clustering.clusters(vectors.limit(0), size=4).count() == 0
    few = clustering.clusters(vectors.where("vec_id < 3"), size=4)
    assert sorted(map(tuple, few.collect())) == plain_clusters(
        [r for r in rows if r[0] is not None and r[0] < 3], 40, 5, 4)


def test_centroids_come_no_nearer_than_bounded():
    random = np.random.default_rng(2)
    tighter = 0
    for _ in range(200):
        old = random.normal(0, 3, (5, 3))
        new = old + random.normal(0, 1, (5, 3))
        radius = random.uniform(0, 3, 5)
        bound = clustering.approach(old, new, radius)
        ways = np.sqrt(((new - old) ** 2).sum(1))
        for i in range(5):
            x = random.normal(0, 1, (300, 3))
            x *= (radius[i] * random.uniform(0, 1, (300, 1)) ** 0.3) / np.sqrt((x ** 2).sum(1))[:, None]
            x += old[i]
            nearer = (np.sqrt(((x[:, None] - old) ** 2).sum(2)) - np.sqrt(((x[:, None] - new) ** 2).sum(2)))
            assert np.delete(nearer, i, 1).max() <= bound[i] + 1e-9
            tighter += bound[i] < np.delete(ways, i).max() - 1e-9
    assert tighter > 100


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    scored = text_quality.run_quality(spark, folder)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    found = scored.join(labels, "doc_id").where("held_out").select("quality", "predicted").collect()
    for kind in (0, 1):
        own = [r.predicted for r in found if r.quality == kind]
        assert len(own) > 50 and own.count(kind) >= 0.97 * len(own)


def test_quality_of_odd_texts(spark):
    texts = [None, "", " \n", "a", "plain words in a row " * 30, "JUNK!! " * 50, "long " * 200_000, "漢字 🎉"]
    docs = spark.createDataFrame([(i, t, 0, "e") for i, t in enumerate(texts * 2)] + [(None, "x", 0, "e")],
                                 "doc_id long, text string, label int, used string")
    labels = spark.createDataFrame([(4, 1), (5, 0), (12, 1), (13, 0), (13, 0), (None, 1), (6, None)],
                                   "doc_id long, quality int")
    evidence = text_quality.fit(docs, labels)
    scores = text_quality.score_quality(docs, evidence).collect()
    assert len(scores) == len(texts) * 2 + 1
    by_id = {r.doc_id: r.score for r in scores}
    assert all(0 <= s <= 1 for s in by_id.values())
    assert by_id[0] == by_id[1] == by_id[2] == 0
    assert by_id[4] > 0.5 > by_id[5]
    unlabelled = text_quality.fit(docs, labels.limit(0))
    assert len({r.score for r in text_quality.score_quality(docs, unlabelled).collect()}) == 2
    assert text_quality.score_quality(docs.limit(0), evidence).count() == 0


def test_pieces_and_features():
    assert list(text_quality.features(None)) == []
    once, = text_quality.features("ab")
    assert len(once) == 1 + 2 + 1  # the word, two runs of three characters and one of four
    repeated, = text_quality.features("again again again")
    other, = text_quality.features("once once")
    assert set(repeated.tolist()) & set(other.tolist())


def test_labelled_bags_are_not_held_in_memory():
    share = np.full(50_000, 0.5, "<f2").tobytes()
    rows = ((np.full(50_000, i, "<u2").tobytes(), share, i % 2) for i in range(200))
    tracemalloc.start()
    bags = text_quality.Bags(rows)
    sums = [int(bags[i][0].sum()) for i in reversed(range(200))]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sums == [i * 50_000 for i in reversed(range(200))]
    assert len(bags) == 200 and bags[3][1].tolist() == [0.5] * 50_000 and bags[3][2] == 1
    assert most < 3 << 20  # all of them take 40 MB
