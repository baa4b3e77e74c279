"""From raw documents to token ids: toxic, repeated and contaminated documents go first.

Each stage reads what the one before it stored, so a run that loses executors repeats only the
stage it is in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from talonario.llm.contamination import contaminated
from talonario.llm.near_duplicates import near_duplicates
from talonario.llm.tables import read, stored
from talonario.llm.toxicity import fit, score_toxicity
from talonario.llm.word_lexicon import encode


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are less likely toxic than not; the grammar learns from ``labels``."""
    grammar = fit(docs, read(spark, folder, "labels"))
    toxic = score_toxicity(docs, grammar).where("score >= 0.5").select("doc_id")
    return docs.join(stored(toxic, "toxic-documents"), "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    repeated = near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id")
    return docs.join(stored(repeated, "repeated-documents"), "doc_id", "left_anti").select(
        *docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    found = contaminated(docs, read(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(found, "contaminated-documents"), "doc_id", "left_anti").select(
        *docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids`` (little-endian 32-bit values)."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each stored before the next one starts."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
