"""Letting: the best property of each type within every tenant's means."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talonario.sources import read_table

RENT_SHARE = Decimal("0.3")  # part of an income that may go into rent


def _amount_range(amount: Column) -> Column:
    """The range, a thousandth wide, that an amount of pesos lies in; negative ones share the first."""
    return F.floor(F.log1p(F.greatest(amount, F.lit(0))) * 1000).cast("int")


def tenant_property_offers(tenants: DataFrame, properties: DataFrame, rent_share: Decimal) -> DataFrame:
    """Per tenant with a phone and each property type: how many they can afford, and the largest of them.

    Affordable is a rent of at most ``rent_share`` of the income. Of equally large properties the cheapest
    is offered, then the one with the smallest id. Types are compared exactly, null being one of them.

    No tenant is compared with every property. Properties are reduced to one row per type and rent, and
    running counts and bests are taken over ranges of rents. What a tenant can pay lies in one range, and
    only the rents of that range are looked through.
    """
    best = F.max(F.struct("area", (-F.col("rent")).alias("rent"), (-F.col("property_id")).alias("id")))
    rents = properties.where("rent is not null and area is not null").groupBy("type_code", "rent") \
        .agg(F.count("*").alias("n"), best.alias("best")).withColumn("range", _amount_range(F.col("rent")))
    lower = Window.partitionBy("type_code").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rents.groupBy("type_code", "range").agg(F.sum("n").alias("n"), F.max("best").alias("best"))
    # One row for each type and range up to the highest income, so that every limit finds its range.
    limits = tenants.where("mobile is not null and income is not null").select("id_number", F.floor(
        F.col("income").cast("decimal(20,0)") * F.lit(rent_share)).cast("long").alias("limit"))
    asked = limits.select("limit").distinct().withColumn("range", _amount_range(F.col("limit")))
    types = rents.select("type_code").distinct()
    every = asked.select("range").distinct().join(F.broadcast(types)) \
        .select("type_code", "range", F.lit(0).cast("long").alias("n"), F.lit(None).alias("best"))
    below = ranges.unionByName(every).groupBy("type_code", "range").agg(
        F.sum("n").alias("n"), F.max("best").alias("best")).select(
        F.col("type_code").alias("_type"), F.col("range").alias("_range"),
        F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("n_below"), F.max("best").over(lower).alias("best_below"))

    within = Window.partitionBy("type_code", "range").orderBy("rent", "asks")
    looked = rents.withColumn("asks", F.lit(False)).unionByName(
        asked.join(F.broadcast(types)).select("type_code", F.col("limit").alias("rent"),
                                              F.lit(0).cast("long").alias("n"), F.lit(None).alias("best"),
                                              "range", F.lit(True).alias("asks"))) \
        .withColumn("n", F.sum("n").over(within)).withColumn("best", F.max("best").over(within)).where("asks")
    found = looked.join(below, looked["type_code"].eqNullSafe(below["_type"])
                        & (F.col("range") == F.col("_range"))).select(
        F.col("rent").alias("limit"), "type_code", (F.col("n") + F.col("n_below")).alias("n_affordable"),
        F.greatest("best", "best_below").alias("best")).where("n_affordable > 0")
    return limits.join(found, "limit").select(
        "id_number", "type_code", "n_affordable", (-F.col("best.id")).alias("property_id"),
        (-F.col("best.rent")).alias("rent"), F.col("best.area").alias("area"))


def run_tenant_property_offers(spark: SparkSession, folder: str, rent_share: Decimal = RENT_SHARE) -> DataFrame:
    return tenant_property_offers(read_table(spark, folder, "tenants"),
                                  read_table(spark, folder, "properties"), rent_share)


# -- the same list in SQL, for checking against an independent engine ----------------------------

TENANT_PROPERTY_OFFERS_SQL = f"""
WITH l AS (SELECT DISTINCT CAST(floor(income * {RENT_SHARE}) AS BIGINT) AS most FROM tenants
           WHERE mobile IS NOT NULL AND income IS NOT NULL),
o AS (
    SELECT most, type_code, count(*) AS n_affordable,
           min(ROW(-area, rent, property_id)) AS best
    FROM l JOIN properties ON rent <= most WHERE area IS NOT NULL GROUP BY ALL
)
SELECT id_number, type_code, n_affordable, best[3] AS property_id, best[2] AS rent,
       CAST(-best[1] AS DECIMAL(12,2)) AS area
FROM tenants JOIN o ON most = CAST(floor(income * {RENT_SHARE}) AS BIGINT) WHERE mobile IS NOT NULL
"""
