"""Streams: rows arrive in several files and two runs; results equal the batch reports."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from talonario.sources import read_table, stream_table
from talonario.streaming import jobs
from talonario.streaming.sinks import KeyedSink
from tests.compare import assert_same


def arriving(source_folder: str, table: str, parts: int) -> tuple[str, list]:
    """A folder whose ``table`` will arrive as ``parts`` files in recorded order."""
    folder = tempfile.mkdtemp(prefix="talonario-stream-")
    for other in ("books", "companies"):
        shutil.copy(os.path.join(source_folder, f"{other}.parquet"), folder)
    rows = pq.read_table(os.path.join(source_folder, f"{table}.parquet")).sort_by("recorded_at")
    step = -(-rows.num_rows // parts)
    chunks = [rows.slice(i * step, step) for i in range(parts)]
    os.makedirs(os.path.join(folder, f"{table}.parquet"))
    return folder, chunks


def deliver(folder: str, table: str, chunks, start: int, stop: int) -> None:
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(folder, f"{table}.parquet", f"part-{i:03d}.parquet"))


CASES = {
    "stream_engagement_dedup": ("engagements", jobs.engagement_dedup, False),
    "stream_company_year_counts": ("engagements", jobs.company_year_counts, False),
    "stream_monthly_fees": ("engagements", jobs.monthly_fees, False),
    "stream_company_tiers": ("engagements", None, False),
    "stream_late_fines": ("loans", None, True),
    "stream_books_on_loan": ("loans", jobs.books_on_loan_stream, False),
}


@pytest.mark.parametrize("name", list(CASES))
def test_stream_resumes_without_double_counting(spark, sf0001, name):
    table, fn, _ = CASES[name]
    folder, chunks = arriving(sf0001, table, parts=6)
    root = tempfile.mkdtemp(prefix="talonario-stream-root-")

    def run():
        source = stream_table(spark, folder, table, max_files_per_trigger=2)
        if name == "stream_company_tiers":
            return jobs.company_tiers_stream(spark, source, read_table(spark, folder, "companies"),
                                             jobs.defaults.AS_OF, root)
        if name == "stream_late_fines":
            return jobs.late_fines_stream(spark, source, read_table(spark, folder, "books"), root)
        return fn(spark, source, root)

    deliver(folder, table, chunks, 0, 3)
    run()
    deliver(folder, table, chunks, 3, 6)
    result = run()
    sql = getattr(jobs, name.upper() + "_SQL")
    assert_same(result, sf0001, sql)


def test_replayed_batch_is_skipped(spark):
    sink = KeyedSink(spark, tempfile.mkdtemp() + "/sink", jobs._schema("k bigint, n bigint"), ["k"])
    batch = spark.createDataFrame([(1, 5), (2, 7)], "k bigint, n bigint")
    sink.upsert(batch, 0)
    sink.upsert(spark.createDataFrame([(1, 6)], "k bigint, n bigint"), 1)
    sink.upsert(spark.createDataFrame([(1, 100)], "k bigint, n bigint"), 1)   # replay of batch 1
    assert sorted(tuple(r) for r in sink.read().collect()) == [(1, 6), (2, 7)]


def test_keyed_sink_removals_and_compaction(spark):
    # Keys and values made up for the test.
    sink = KeyedSink(spark, tempfile.mkdtemp() + "/sink", jobs._schema("k bigint, n bigint"), ["k"],
                     compact_every=3)
    expected = {}
    for batch_id in range(8):
        rows = [(k, batch_id * 10 + k) for k in range(batch_id % 4, 6, 2)]
        df = spark.createDataFrame(rows, "k bigint, n bigint")
        # Odd values remove their key; even values set it.
        sink.upsert(df, batch_id, keep=F.col("n") % 2 == 0)
        for k, n in rows:
            if n % 2 == 0:
                expected[k] = n
            else:
                expected.pop(k, None)
        assert sorted(tuple(r) for r in sink.read().collect()) == sorted(expected.items())
    # Compaction keeps the number of folders a read scans bounded.
    assert len(sink.table.parts()) < 3
