"""Creating, appending to and publishing stored tables and views, and laying out their files."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talonario.session import shared_root
from talonario.sinks.storage import VersionedTable


def create_table_as(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` as a new Parquet table at ``path`` and return the stored rows.

    Creating a table where one already exists fails, as a create-table-as-select does.
    """
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path)


def create_empty_table(spark: SparkSession, name: str, ddl: str, path: str) -> None:
    """Create catalog table ``name`` stored as Parquet at ``path`` with columns ``ddl``."""
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{path}'")


def _alias_log(spark: SparkSession, alias: str) -> VersionedTable:
    return VersionedTable(spark, f"{shared_root(spark)}/talonario/aliases/{alias}", StructType())


def save_alias(spark: SparkSession, alias: str, target: dict[str, str]) -> None:
    """Keep in the shared folder what ``alias`` stands for, so that later program runs find it."""
    log = _alias_log(spark, alias)
    log.commit(log.head()[0], {}, target)


def alias_target(spark: SparkSession, alias: str) -> dict[str, str]:
    """What ``alias`` was last saved to stand for; empty if it never was."""
    return _alias_log(spark, alias).meta()


def register_alias(spark: SparkSession, alias: str, table: str) -> None:
    """Make ``alias`` a second name of catalog table ``table`` for reads and appends."""
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    save_alias(spark, alias, {"table": table, "location": location["data_type"],
                              "schema": spark.table(table).schema.json()})
    aliased_table(spark, alias)


def aliased_table(spark: SparkSession, alias: str) -> str:
    """Name of the catalog table behind ``alias``; any other name stands for itself.

    A new program run may start with an empty catalog. The table is then entered again at its
    location, with the view through which ``alias`` reads it as it is now.
    """
    target = alias_target(spark, alias)
    if not target:
        return alias
    table = target["table"]
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, target["location"], "parquet",
                                  StructType.fromJson(json.loads(target["schema"])))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {alias} AS SELECT * FROM {table}")
    return table


def append_by_position(rows: DataFrame, alias: str, columns: Sequence[str]) -> None:
    """Append ``rows`` to the table behind ``alias``, value i going to ``columns[i]``.

    As an insert with a column list, values map by position, each is cast to the target column's
    type, and target columns left out of the list are null.
    """
    spark = rows.sparkSession
    target_name = aliased_table(spark, alias)
    target = spark.table(target_name)
    if len(rows.columns) != len(columns):
        raise ValueError(f"{len(rows.columns)} values for {len(columns)} columns")
    by_name = dict(zip(columns, rows.columns))
    types = {f.name: f.dataType for f in target.schema.fields}
    ordered = [
        (F.col(f"`{by_name[name]}`").cast(types[name]) if name in by_name
         else F.lit(None).cast(types[name])).alias(name)
        for name in target.columns
    ]
    rows.select(*ordered).write.insertInto(target_name)


def publish_view(spark: SparkSession, sql: str, name: str) -> DataFrame:
    """Publish query ``sql`` as view ``name``, replacing an earlier one, and return the view.

    The view keeps the text of the query. With tables named as ``parquet.`path```, each read lists
    their files again and so sees rows added since; a DataFrame published as a view would not.
    """
    drop_view(spark, name)
    spark.sql(f"CREATE TEMPORARY VIEW {name} AS {sql}")
    return spark.table(name)


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop view ``name`` if it exists."""
    spark.catalog.dropTempView(name)


def write_partitioned_by_year(rows: DataFrame, date_column: str, year_column: str,
                              path: str) -> DataFrame:
    """Write ``rows`` with ``year_column = year(date_column)``, one folder per year.

    A filter on the year column then reads only that year's folder.
    """
    spark = rows.sparkSession
    with_year = rows.withColumn(year_column, F.year(date_column))
    # Range partitioning on (year, first column) gives each task a slice of about one year, so
    # every task writes one or two files and a large year is spread over many tasks.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with_year.repartitionByRange(n, F.col(year_column), F.col(rows.columns[0])) \
        .write.mode("errorifexists").partitionBy(year_column).parquet(path)
    return spark.read.parquet(path)


def write_range_clustered(rows: DataFrame, columns: Sequence[str], path: str,
                          n_files: int | None = None) -> DataFrame:
    """Write ``rows`` so each file holds a contiguous, sorted range of ``columns``.

    Range partitioning samples the columns to pick boundaries, so the files' ranges do not
    overlap and their min/max statistics let date filters skip most files.
    """
    spark = rows.sparkSession
    n = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_last() for c in columns]
    rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys) \
        .write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def save_bucketed(rows: DataFrame, key: str, n_buckets: int, table: str, path: str) -> DataFrame:
    """Save ``rows`` as catalog table ``table`` in ``n_buckets`` buckets of ``key``, sorted by it.

    A join on ``key`` between two tables bucketed the same way reads each bucket pair in one task
    and needs no exchange of either side. Choose ``n_buckets`` so that a bucket of the larger table
    holds a few hundred megabytes, since a join runs that many tasks: thousands for tens of
    terabytes.

    Rows are first dealt out by ranges of bucket, key and a second column. Each file then holds one
    contiguous key range of a bucket, there are at most as many files as tasks and buckets together,
    and a key with very many rows is written by several tasks.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.hash(key), F.lit(n_buckets))  # the number that Spark gives the row's bucket
    second = next((c for c in rows.columns if c != key), key)
    rows.repartitionByRange(n, bucket, F.col(key), F.col(second)).write.mode("errorifexists").bucketBy(n_buckets, key) \
        .sortBy(key).option("path", path).format("parquet").saveAsTable(table)
    return rows.sparkSession.table(table)


def write_concurrently(writes: dict[str, Callable[[], None]], max_parallel: int = 4) -> None:
    """Run independent write actions at the same time and fail if any of them failed.

    Each action is one Spark job (or a few); submitting them from several threads lets the
    scheduler fill the cluster with tasks of all of them instead of waiting for the slowest
    stage of each in turn. All actions run to the end before the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = {name: pool.submit(action) for name, action in writes.items()}
    errors = {name: f.exception() for name, f in futures.items() if f.exception() is not None}
    if errors:
        name, error = next(iter(errors.items()))
        raise RuntimeError(f"{len(errors)} of {len(writes)} writes failed, first {name}") \
            from error
