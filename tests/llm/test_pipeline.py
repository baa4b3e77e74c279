"""The corpus pipeline on a small table with a document of each kind that a stage drops."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline

OTHER = "doc_id long, text string, lang string, source string, n_chars int"
ITEM = "The red kettle on the northern shelf holds nine silver coins. They belong to the old miller."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The insulting word is invented."""
    path = str(tmp_path_factory.mktemp("pipeline"))
    random = np.random.default_rng(8)

    def words(n):
        return " ".join("".join(random.choice(list("aeioumnrst"), 5)) for _ in range(n))

    texts = [words(40) + (f" {words(1)} blorgo {words(1)} blorgos" if i < 30 else "") for i in range(120)]
    copied = words(100)
    texts += [copied, copied + " end", words(30) + " " + ITEM + " " + words(30), None, "", "short", "short"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, OTHER).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 30)) for i in range(110)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in docs.collect()}
    for (name, stage), gone in zip(corpus_pipeline.STAGES, (set(range(30)), {121, 126}, {122})):
        rows = stage(spark, docs, folder)
        assert rows.columns == docs.columns, name
        found = {r.doc_id for r in rows.collect()}
        assert found == kept - gone, name
        kept, docs = found, corpus_pipeline.stored(rows, name)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in tokens.collect()} == kept
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == kept


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
