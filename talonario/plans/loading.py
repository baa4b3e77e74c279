"""Loading jobs: validated ingestion of the raw files and incremental appends of engagements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.session import run_folder
from talonario.sinks import VersionedTable
from talonario.sinks.tables import write_concurrently
from talonario.sources import read_table, schema_of
from talonario.sources.ingest import (code_list_checks, engagement_checks, ingest_table,
                                      load_counts, loan_checks, read_loaded)

HIGH_WATER = "high_water_mark"
MERGE_AFTER = 16  # folders of about one size that are merged into one


def run_ingest_engagements(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "ingest_engagements")
    paths = ingest_table(spark, folder, "engagements", out, engagement_checks)
    return read_loaded(spark, paths["loaded"], "engagements")


def run_ingest_loans(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "ingest_loans")
    paths = ingest_table(spark, folder, "loans", out, loan_checks)
    return read_loaded(spark, paths["loaded"], "loans")


def _ingest_many(spark: SparkSession, folder: str, job: str, names, special=None) -> DataFrame:
    out = run_folder(spark, job)
    loaded: dict[str, dict[str, str]] = {}

    def loader(name: str):
        def load() -> None:
            loaded[name] = ingest_table(spark, folder, name, out, (special or {}).get(name))
        return load

    # The tables are independent, so they load at the same time.
    write_concurrently({name: loader(name) for name in names})
    return load_counts(spark, {name: loaded[name] for name in names})


def run_ingest_consulting_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_many(spark, folder, "ingest_consulting_dimensions",
                        ["professionals", "companies", "code_lists", "salary_bands"],
                        {"code_lists": code_list_checks})


def run_ingest_library_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_many(spark, folder, "ingest_library_catalog",
                        ["books", "book_copies", "students"])


def run_ingest_rental_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_many(spark, folder, "ingest_rental_tables", ["tenants", "staff", "properties"])


def incremental_load(clean: VersionedTable, source: DataFrame) -> int:
    """One run of the incremental engagement load; returns the number of the new commit.

    Takes the source rows recorded after the table's high-water mark, keeps one row per
    engagement not yet stored, writes them to a new folder, and commits that folder together
    with the new mark. A run stopped before its commit leaves no trace; the rerun starts from
    the same mark, so nothing is added twice.
    """
    number, state = clean.head()
    mark = state["meta"].get(HIGH_WATER)
    fresh = source if mark is None else \
        source.where(F.col("recorded_at") > F.lit(mark).cast("timestamp_ntz"))
    new_mark = fresh.agg(F.max("recorded_at")).first()[0]
    if new_mark is None:
        return number
    fresh = fresh.where(F.col("recorded_at") <= F.lit(new_mark.isoformat()).cast("timestamp_ntz"))
    one_each = fresh.dropDuplicates(["engagement_id"])
    if number:
        # The stored ids among the new ones first: the scan of the large stored table meets the
        # few new ids (broadcast when adaptive execution measures them small), and only that
        # small overlap is shuffled against the new rows.
        ids = one_each.select("engagement_id")
        stored = clean.read().select("engagement_id").join(ids, "engagement_id", "left_semi")
        one_each = one_each.join(stored, "engagement_id", "left_anti")
    folder = clean.write_folder(one_each)
    return clean.commit(number, {folder: folder}, {HIGH_WATER: new_mark.isoformat()})


def merge_loads(clean: VersionedTable, most: int = MERGE_AFTER) -> None:
    """Keep the number of folders small: ``most`` folders merged equally often become one.

    A row is thus rewritten once each time the number of loads has grown ``most``-fold. The table's rows
    stay the same, so a merge that stops before its commit is simply done by a later load.
    """
    number, state = clean.head()
    merged: dict[int, list[str]] = {}
    for part in state["parts"]:  # merged folders are listed as "<times merged>/<folder>"
        times = part.rpartition("/")[0]
        merged.setdefault(int(times or 0), []).append(part)
    for times, parts in sorted(merged.items()):
        if len(parts) >= most:
            folder = clean.write_folder(clean.read(parts, at=number))
            kept = {p: f for p, f in state["parts"].items() if p not in parts}
            clean.commit(number, {**kept, f"{times + 1}/{folder}": folder}, replace=True)
            return merge_loads(clean, most)


def run_incremental_engagement_load(spark: SparkSession, folder: str,
                                    root: str | None = None) -> DataFrame:
    """Run the incremental load once over the folder's engagements and return the clean table.

    With ``root`` the load resumes from the high-water mark of the table stored there; without it,
    a new table is made.
    """
    root = root or f"{run_folder(spark, 'incremental_engagements')}/engagements"
    clean = VersionedTable(spark, root, schema_of("engagements"))
    incremental_load(clean, read_table(spark, folder, "engagements"))
    merge_loads(clean)
    return clean.read()


INGEST_ENGAGEMENTS_SQL = "SELECT DISTINCT * FROM engagements WHERE end_date IS NULL OR end_date >= start_date"
INGEST_LOANS_SQL = """SELECT DISTINCT * FROM loans
WHERE NOT coalesce(due_date < start_date, false) AND NOT coalesce(returned_date < start_date, false)"""
INCREMENTAL_ENGAGEMENT_LOAD_SQL = """SELECT * FROM engagements
QUALIFY row_number() OVER (PARTITION BY engagement_id ORDER BY recorded_at) = 1"""


def _keyed_counts_sql(name: str, key: str) -> str:
    return f"""SELECT '{name}' AS table_name,
       (SELECT count(*) FROM {name}) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) d
        WHERE {key} IS NOT NULL AND {key} IN (
            SELECT {key} FROM (SELECT DISTINCT * FROM {name}) GROUP BY {key} HAVING count(*) = 1))
           AS rows_accepted,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) d
        WHERE {key} IS NULL OR {key} IN (
            SELECT {key} FROM (SELECT DISTINCT * FROM {name}) GROUP BY {key} HAVING count(*) > 1))
           AS rows_rejected"""


INGEST_CONSULTING_DIMENSIONS_SQL = "\nUNION ALL\n".join([
    _keyed_counts_sql("professionals", "professional_id"),
    _keyed_counts_sql("companies", "company_id"),
    _keyed_counts_sql("salary_bands", "band_id"),
    """SELECT 'code_lists', (SELECT count(*) FROM code_lists),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM code_lists) WHERE list_name IS NOT NULL AND code IS NOT NULL),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM code_lists) WHERE list_name IS NULL OR code IS NULL)"""])
INGEST_LIBRARY_CATALOG_SQL = "\nUNION ALL\n".join([
    _keyed_counts_sql("books", "book_id"), _keyed_counts_sql("book_copies", "copy_id"),
    _keyed_counts_sql("students", "student_id")])
INGEST_RENTAL_TABLES_SQL = "\nUNION ALL\n".join([
    _keyed_counts_sql("tenants", "id_number"), _keyed_counts_sql("staff", "staff_id"),
    _keyed_counts_sql("properties", "property_id")])
