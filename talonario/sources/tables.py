"""Reading the operational tables.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Readers pass the declared
schema, so a file is never sampled for its types, and Spark prunes columns and pushes filters
into the scan on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talonario.sources.schemas import schema_of


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


def load(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Several tables of ``folder`` by name."""
    return {name: read_table(spark, folder, name) for name in names}


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` read as a stream: every file already there and every file added later.

    The path is given as a one-file glob, which the file stream source accepts where it does not
    accept a bare file.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
