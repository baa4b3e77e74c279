"""Reading the text tables and cutting a plan by writing it to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talonario.session import run_folder
from talonario.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with the schema its files carry."""
    return spark.read.parquet(table_path(folder, name))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once below ``spark.checkpoint.dir`` and read back.

    Later steps then read files that every executor can reach, so a lost executor costs only its
    running tasks, and rows used several times are computed once.
    """
    spark = rows.sparkSession
    path = run_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
