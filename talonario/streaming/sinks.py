"""Exactly-once stream sinks built on versioned tables.

``foreachBatch`` may run a micro-batch again after a restart. Each commit of a keyed sink
stores the id of the batch it applied, and a batch whose id is not above the stored one is
skipped, so replays never count twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from talonario.operators import latest_versions
from talonario.sinks import VersionedTable

BATCH = "batch_id"

# Batches appended between two rewrites of a keyed sink into one folder of current rows.
COMPACT_EVERY = 16


class KeyedSink:
    """A table holding one row per key, updated by upserts of stream batches.

    An upsert writes only the rows of its batch, each tagged with the batch id and whether it
    keeps or removes its key, and adds them to the table in one commit; it never rewrites rows of
    keys the batch did not touch. A reader takes each key's row from the latest batch that
    carried it and leaves out removed keys. Every ``compact_every`` batches the current rows are
    rewritten into one folder, so a read scans at most that many small batch folders besides it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str],
                 compact_every: int = COMPACT_EVERY):
        self.schema = schema
        stored = StructType(list(schema.fields) + [StructField("_batch", LongType()),
                                                   StructField("_live", BooleanType())])
        self.table = VersionedTable(spark, root, stored)
        self.keys = list(keys)
        self.compact_every = compact_every

    def upsert(self, updates: DataFrame, batch_id: int, keep: Column | None = None) -> None:
        """Set the rows of the keys in ``updates`` (one row per key); rows failing ``keep`` remove
        their key instead."""
        number, state = self.table.head()
        if state["meta"].get(BATCH, -1) >= batch_id:
            return
        live = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))
        rows = updates.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias("_batch"),
                              live.alias("_live"))
        folder = self.table.write_folder(rows)
        number = self.table.commit(number, {f"batch-{batch_id:020d}": folder}, {BATCH: batch_id})
        if len(state["parts"]) + 1 >= self.compact_every:
            self.compact(number)

    def compact(self, based_on: int | None = None) -> None:
        """Rewrite the current rows into one folder, published by one commit."""
        number = self.table.head()[0] if based_on is None else based_on
        current = latest_versions(self.table.read(at=number), self.keys, "_batch") \
            .where(F.col("_live"))
        folder = self.table.write_folder(current)
        self.table.commit(number, {"current": folder}, replace=True)

    def read(self) -> DataFrame:
        stored = self.table.read()
        return latest_versions(stored, self.keys, "_batch").where(F.col("_live")) \
            .select(*self.schema.fieldNames())
