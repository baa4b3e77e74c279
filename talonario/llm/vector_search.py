"""Exact nearest neighbours by inner product, accumulated term by term."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talonario.llm.tables import read, stored

CANDIDATES = 16384  # candidate vectors whose scores one task holds at a time
QUERIES = 128  # queries scored together


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Whole-number weights, one row for each dimension; shorter vectors end in zeros."""
    sizes = vectors.map(len).to_numpy()
    out = np.zeros((max(sizes.max(initial=0), 1), len(vectors)), np.int64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        if size:
            out[:size, at] = np.stack(vectors.iloc[at].to_numpy()).T
    return out


def _search(k: int):
    """The best ``k`` candidates of each query within each share of the candidates.

    Rows come sorted by share with the candidates first. Queries then stream past them in batches.
    """

    def best(queries: pd.DataFrame, ids: np.ndarray, postings: np.ndarray) -> pd.DataFrame:
        weights = _matrix(queries["vector"])
        scores = np.zeros((len(queries), len(ids)), np.int64)
        for row, query in enumerate(weights.T):
            for term in np.flatnonzero(query[:len(postings)]):
                scores[row] += query[term] * postings[term]
        low = np.iinfo(np.int64).min
        scores[queries["vec_id"].to_numpy()[:, None] == ids] = low
        out = []
        for query, row in zip(queries["vec_id"], scores):
            # Everything at least as good as the k-th, then the smaller ids among equals.
            least = np.partition(row, -k)[-k] if len(row) > k else low
            at = np.flatnonzero((row >= least) & (row > low))
            at = at[np.lexsort((ids[at], -row[at]))][:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": row[at]}))
        return pd.concat(out)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share, held, ids, postings = None, [], None, None
        for batch in batches:
            for own, rows in batch.groupby("share"):
                if own != share:
                    share, held, ids = own, [], None
                held.append(rows[~rows["is_query"]])
                queries = rows[rows["is_query"]]
                if len(queries) and ids is None:
                    found = pd.concat(held)
                    held, ids = [], found["vec_id"].to_numpy()
                    postings = _matrix(found["vector"]) if len(found) else np.zeros((0, 0), int)
                if len(queries) and len(ids):
                    for i in range(0, len(queries), QUERIES):
                        yield best(queries.iloc[i:i + QUERIES], ids, postings)

    return run


def nearest(vectors: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` largest inner products of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; rows whose id is divisible by ``every`` are the
    queries, and all rows with another id are their candidates. A component x counts as
    ``floor(256 * x)``, so scores are exact whole numbers; ties go to the smaller id, and a query
    with fewer candidates returns them all. Rows whose id or vector is null, or whose vector holds
    a null or non-finite component, take no part. Of vectors of unequal length the missing
    components count as zero. Other columns are ignored.

    Candidates are dealt into shares of bounded size. The queries, a fixed fraction of the rows,
    are sent to every share, scatter their weighted postings into an array of scores there, and the
    shares' best are merged.
    """
    valid = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        "vec_id is not null and v is not null and forall(v, x -> x is not null and not isnan(x) "
        "and abs(x) < double('infinity'))")
    rows = stored(valid.select("vec_id", F.expr("transform(v, x -> floor(256 * x))")
                               .alias("vector")), "whole-vectors")
    shares = -(-max(rows.count(), 1) // CANDIDATES)
    candidates = rows.select(F.expr(f"pmod(xxhash64(vec_id), {shares})").alias("share"),
                             F.lit(False).alias("is_query"), "vec_id", "vector")
    queries = rows.where(F.col("vec_id") % every == 0).select(
        F.explode(F.expr(f"sequence(0L, {shares - 1}L)")).alias("share"),
        F.lit(True), "vec_id", "vector")
    found = (candidates.unionAll(queries).repartition("share")
             .sortWithinPartitions("share", "is_query")
             .mapInPandas(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector of ``folder``."""
    return nearest(read(spark, folder, "embeddings"))
