"""Validated loading: one write splits accepted and quarantined rows; schemas are enforced."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from talonario.sources import schema_of
from talonario.sources.ingest import (ACCEPTED, QUARANTINED, SchemaMismatch, engagement_checks,
                                      ingest_table, read_loaded)

D = dt.date


def write_table(spark, folder, name, rows):
    schema = schema_of(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")


def test_accepted_and_quarantined_rows_from_one_load(spark):
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Engagements made up for the test: a repeated row and one that ends before it starts.
    good = {"engagement_id": 1, "company_id": 5, "fee": 10, "start_date": D(2023, 1, 1),
            "end_date": D(2023, 2, 1)}
    bad = {"engagement_id": 2, "company_id": 5, "fee": 10, "start_date": D(2023, 3, 1),
           "end_date": D(2023, 2, 1)}
    open_row = {"engagement_id": 3, "company_id": 6, "start_date": D(2023, 3, 1)}
    write_table(spark, folder, "engagements", [good, good, bad, open_row])
    paths = ingest_table(spark, folder, "engagements", out, engagement_checks)
    accepted = read_loaded(spark, paths["loaded"], "engagements", ACCEPTED)
    assert accepted.columns == schema_of("engagements").fieldNames()
    assert sorted(r.engagement_id for r in accepted.collect()) == [1, 3]
    rejected = read_loaded(spark, paths["loaded"], "engagements", QUARANTINED).collect()
    assert [(r.engagement_id, r.reject_reason) for r in rejected] == [(2, "ends before it starts")]


def test_a_status_with_no_rows_reads_empty(spark):
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_table(spark, folder, "books", [{"book_id": 1, "title": "A", "price": 5},
                                         {"book_id": 2, "title": "B", "price": None}])
    paths = ingest_table(spark, folder, "books", out)
    assert read_loaded(spark, paths["loaded"], "books", QUARANTINED).count() == 0
    assert read_loaded(spark, paths["loaded"], "books", ACCEPTED).count() == 2


def test_a_file_with_other_types_fails_before_writing(spark):
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    spark.createDataFrame([(1, "A", "5")], "book_id long, title string, price string") \
        .write.parquet(f"{folder}/books.parquet")
    with pytest.raises(SchemaMismatch):
        ingest_table(spark, folder, "books", out)
