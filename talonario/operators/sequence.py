"""Consecutive ids in key order without moving all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talonario.session import shared_root

# ``monotonically_increasing_id`` keeps the record number inside a partition in its low 33 bits.
_POSITION_BITS = (1 << 33) - 1


def with_sequence_ids(rows: DataFrame, key: str | Sequence[str], id_column: str, start: int = 1,
                      parts: int | None = None) -> DataFrame:
    """Number ``rows`` ``start, start+1, ...`` in ascending order of ``key``, one column or several.

    Nulls come first, and rows equal in every key follow one another in any order.

    A single ordered window would put every row in one task. Instead the rows are range
    partitioned on ``key`` (Spark samples the keys, so hot key ranges are split across tasks)
    and sorted inside each partition; a row's id is the number of rows in all lower partitions
    plus its position in its own. The partition and position of every row are fixed by a
    checkpoint in the shared folder before they are counted, so a lost executor cannot move a
    row between the count and the numbering. The table of offsets has one row per partition,
    which bounds what is broadcast. To continue an existing sequence, pass ``start = max id + 1``.
    """
    spark = rows.sparkSession
    shared_root(spark)
    keys = [key] if isinstance(key, str) else list(key)
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys) \
        .withColumn("_part", F.spark_partition_id()) \
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS))) \
        .checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so the running sum over it runs in one small task.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    return tagged.join(F.broadcast(offsets), "_part") \
        .withColumn(id_column, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long")) \
        .drop("_part", "_pos", "_offset")
