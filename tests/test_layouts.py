"""File layouts: partition pruning, non-overlapping sorted files, exchange-free bucketed joins."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from talonario.plans import layouts
from talonario.sources import read_table
from talonario.sinks.tables import save_bucketed


def test_year_partitions_prune(spark, sf001):
    stored = layouts.run_engagements_by_end_year_layout(spark, sf001)
    one_year = stored.where(F.col("end_year") == 2023)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(end_year" in plan and "= 2023" in plan
    files = [r[0] for r in one_year.select(F.input_file_name()).distinct().collect()]
    assert files and all("end_year=2023" in f for f in files)
    assert stored.exceptAll(read_table(spark, sf001, "engagements")
                            .withColumn("end_year", F.year("end_date"))).count() == 0


def test_range_clustered_files_do_not_overlap(spark, sf001):
    stored = layouts.run_loans_date_sorted_layout(spark, sf001)
    root = os.path.dirname(stored.inputFiles()[0].replace("file:", ""))
    ranges = []
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        t = pq.read_table(path, columns=["due_date", "returned_date"]).to_pylist()
        if not t:
            continue
        keys = [(r["due_date"], r["returned_date"] is None, r["returned_date"]) for r in t]
        assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] or k[0]))
        ranges.append((keys[0], keys[-1]))
    ranges.sort(key=lambda r: (r[0][0], r[0][1], r[0][2] or r[0][0]))
    for (_, end), (start, _) in zip(ranges, ranges[1:]):
        assert (end[0], end[1], end[2] or end[0]) <= (start[0], start[1], start[2] or start[0])
    assert len(ranges) > 1
    assert stored.count() == read_table(spark, sf001, "loans").count()


def test_bucketed_join_has_no_exchange(spark, sf001):
    engagements = layouts.run_engagements_bucketed_by_company(spark, sf001, n_buckets=8)
    companies = save_bucketed(read_table(spark, sf001, "companies"), "company_id", 8,
                              "companies_bucketed_test",
                              os.path.join(spark.conf.get("spark.checkpoint.dir"), "cb"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = engagements.join(companies, "company_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan.replace("ReusedExchange", ""), plan
        assert joined.count() == read_table(spark, sf001, "engagements") \
            .join(read_table(spark, sf001, "companies"), "company_id").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bucket_files_hold_separate_key_ranges(spark, tmp_path):
    # Rows made up for the test: eight input tasks, half of all rows of key 1, some null keys.
    rows = spark.range(8000).select(
        "id", F.expr("CASE WHEN id % 2 = 0 THEN 1 WHEN id % 101 = 0 THEN NULL ELSE id % 97 END")
        .alias("k")).repartition(8)
    stored = save_bucketed(rows, "k", 4, "bucket_ranges_test", str(tmp_path / "t"))
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 8000
    ranges, hot = {}, 0
    for path in glob.glob(str(tmp_path / "t" / "*.parquet")):
        keys = [-1 if k is None else k for k in pq.read_table(path)["k"].to_pylist()]
        assert keys == sorted(keys)
        hot += 1 in keys
        bucket = path.rsplit("_", 1)[1].split(".")[0]
        ranges.setdefault(bucket, []).append((keys[0], keys[-1]))
    assert len(ranges) == 4 and hot > 1
    assert sum(map(len, ranges.values())) <= 8 + 4
    for found in ranges.values():
        found.sort()
        assert all(end <= start for (_, end), (start, _) in zip(found, found[1:]))
