"""Validated loading of raw table files into clean tables, with rejected rows quarantined.

Every file is read with its declared schema: a file whose column names or types differ fails
the job before any row is written. Exact repeats collapse to one row. Rows failing a check go
to quarantine with the reason; the rest are published unchanged. Both go out in one write
of the classified rows, partitioned by load status, so no step keeps the table in memory and a
lost executor only recomputes its own tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from talonario.sources.schemas import schema_of
from talonario.sources.tables import table_path

REASON = "reject_reason"
STATUS = "load_status"
ACCEPTED, QUARANTINED = "accepted", "quarantined"


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def read_declared(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from ``folder`` and fail unless its schema is exactly the declared one."""
    found = spark.read.parquet(table_path(folder, name))
    declared = schema_of(name)
    have = [(f.name, f.dataType.simpleString()) for f in found.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if have != want:
        raise SchemaMismatch(f"{name}: file has {have}, declared {want}")
    return found


def reject_when(rows: DataFrame, checks: Sequence[tuple[Column, str]]) -> DataFrame:
    """Add the reason of the first failing check, null for rows that pass them all."""
    reason = None
    for failed, why in checks:
        reason = F.when(failed, F.lit(why)) if reason is None else reason.when(failed, F.lit(why))
    return rows.withColumn(REASON, reason if reason is not None else F.lit(None).cast("string"))


def with_key_checks(rows: DataFrame, key: str) -> DataFrame:
    """Mark rows with a null key, or with a key shared by distinct rows (all of them rejected).

    Null keys are split off first, so they never meet in one task. Clashing keys are found by a
    grouped count, merged map-side, and joined back; adaptive execution splits a key holding a
    large share of the rows across tasks.
    """
    nulls = rows.where(F.col(key).isNull()).withColumn(REASON, F.lit("null key"))
    keyed = rows.where(F.col(key).isNotNull())
    clashes = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1) \
        .select(key, F.lit("key shared by different rows").alias(REASON))
    return keyed.join(clashes, key, "left").select(*rows.columns, REASON).unionByName(nulls)


def publish(classified: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write accepted and quarantined rows (with their reason) in one pass over the rows.

    The rows are partitioned by load status, so ``path`` holds one folder per status.
    """
    status = F.when(F.col(REASON).isNull(), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))
    classified.select(*columns, REASON, status.alias(STATUS)) \
        .write.mode("errorifexists").partitionBy(STATUS).parquet(path)


def read_loaded(spark: SparkSession, path: str, name: str, status: str = ACCEPTED) -> DataFrame:
    """The rows of one load status of table ``name`` loaded at ``path``.

    Accepted rows come back with exactly the declared columns; quarantined rows also carry
    their reason. A status with no rows reads as an empty table.
    """
    declared = schema_of(name)
    stored = StructType(list(declared.fields) + [StructField(REASON, StringType()),
                                                 StructField(STATUS, StringType())])
    rows = spark.read.schema(stored).parquet(path).where(F.col(STATUS) == F.lit(status))
    return rows.select(*declared.fieldNames(), *([REASON] if status == QUARANTINED else []))


def ingest_table(spark: SparkSession, folder: str, name: str, out: str,
                 checks_for=None) -> dict[str, str]:
    """Load one table: declared schema, exact repeats collapsed, checks applied, rows written.

    ``checks_for(rows)`` returns row checks; without it a row is rejected for a null first
    column or one shared by distinct rows. Returns the path of the raw table and of the loaded
    one, which :func:`read_loaded` reads by status.
    """
    raw = read_declared(spark, folder, name)
    distinct = raw.dropDuplicates()
    if checks_for:
        classified = reject_when(distinct, checks_for(distinct))
    else:
        classified = with_key_checks(distinct, raw.columns[0])
    loaded = f"{out}/{name}"
    publish(classified, raw.columns, loaded)
    return {"raw": table_path(folder, name), "loaded": loaded}


def engagement_checks(rows: DataFrame) -> list[tuple[Column, str]]:
    return [(F.col("end_date") < F.col("start_date"), "ends before it starts")]


def loan_checks(rows: DataFrame) -> list[tuple[Column, str]]:
    return [(F.col("due_date") < F.col("start_date"), "due before it starts"),
            (F.col("returned_date") < F.col("start_date"), "returned before it starts")]


def code_list_checks(rows: DataFrame) -> list[tuple[Column, str]]:
    return [(F.col("list_name").isNull(), "null list name"), (F.col("code").isNull(), "null code")]


def load_counts(spark: SparkSession, loaded: dict[str, dict[str, str]]) -> DataFrame:
    """Rows read, accepted and rejected per table, counted from the files themselves."""
    counts = None
    for name, paths in loaded.items():
        raw = spark.read.parquet(paths["raw"]).select(F.lit("raw").alias("_kind"))
        stored = StructType(list(schema_of(name).fields) + [StructField(STATUS, StringType())])
        written = spark.read.schema(stored).parquet(paths["loaded"]) \
            .select(F.col(STATUS).alias("_kind"))
        n = raw.unionByName(written).agg(
            F.count_if(F.col("_kind") == "raw").alias("rows_read"),
            F.count_if(F.col("_kind") == ACCEPTED).alias("rows_accepted"),
            F.count_if(F.col("_kind") == QUARANTINED).alias("rows_rejected"),
        ).select(F.lit(name).alias("table_name"), "rows_read", "rows_accepted", "rows_rejected")
        counts = n if counts is None else counts.unionByName(n)
    assert counts is not None
    return counts
