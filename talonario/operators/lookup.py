"""Lookups into the fixed code tables.

``code_lists`` and ``salary_bands`` have a fixed number of rows (about 140 and 5) that does not
grow with the operational tables, so they are broadcast: every task gets a copy and the large
side of the join is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_names(code_lists: DataFrame, list_name: str, name_column: str,
               code_column: str = "code") -> DataFrame:
    """The distinct ``(code, name)`` pairs of one code list, ready to broadcast into a join.

    A code list row loaded twice is still one entry, so it never doubles the rows it labels.
    """
    return F.broadcast(
        code_lists.where(F.col("list_name") == F.lit(list_name))
        .select(F.col("code").alias(code_column), F.col("name").alias(name_column)).distinct()
    )


def overlapping_bands(bands: DataFrame, band_id: str = "band_id", lo: str = "lo",
                      hi: str = "hi") -> DataFrame:
    """Pairs of bands whose inclusive ranges share at least one value.

    Columns: ``band_a < band_b``, and the shared range ``overlap_lo`` to ``overlap_hi``.
    """
    a = bands.select(F.col(band_id).alias("band_a"), F.col(lo).alias("lo_a"),
                     F.col(hi).alias("hi_a"))
    b = bands.select(F.col(band_id).alias("band_b"), F.col(lo).alias("lo_b"),
                     F.col(hi).alias("hi_b"))
    pairs = a.join(F.broadcast(b), (F.col("band_a") < F.col("band_b"))
                   & (F.greatest("lo_a", "lo_b") <= F.least("hi_a", "hi_b")))
    return pairs.select("band_a", "band_b",
                        F.greatest("lo_a", "lo_b").alias("overlap_lo"),
                        F.least("hi_a", "hi_b").alias("overlap_hi"))


def band_lookup(rows: DataFrame, value: Column, bands: DataFrame, lo: str = "lo", hi: str = "hi",
                band_id: str = "band_id", keep: tuple[str, ...] = ("pct",)) -> DataFrame:
    """Attach to each row the band with ``lo <= value <= hi``; null columns when none matches.

    A value that lies in two bands makes the job fail, as a scalar lookup returning two rows
    does. Overlaps are found on the small band table, then each band carries the ranges it shares
    with others; a row whose value falls in one of them raises. Each row of ``rows`` comes out
    once, and the large side is neither shuffled nor grouped.
    """
    overlaps = overlapping_bands(bands, band_id, lo, hi)
    # Each band lists the shared ranges it is part of, on either side of the pair.
    shared = overlaps.select(F.col("band_a").alias("_band"), "overlap_lo", "overlap_hi") \
        .unionByName(overlaps.select(F.col("band_b").alias("_band"), "overlap_lo", "overlap_hi"))
    shared = shared.groupBy("_band").agg(
        F.collect_list(F.struct("overlap_lo", "overlap_hi")).alias("_shared"))
    enriched = bands.select(F.col(band_id).alias("_band"), F.col(lo).alias("_lo"),
                            F.col(hi).alias("_hi"), *[F.col(k) for k in keep]) \
        .join(shared, "_band", "left")
    joined = rows.withColumn("_value", value).join(
        F.broadcast(enriched),
        (F.col("_value") >= F.col("_lo")) & (F.col("_value") <= F.col("_hi")), "left")
    clash = F.exists(F.coalesce(F.col("_shared"), F.array()),
                     lambda r: (F.col("_value") >= r["overlap_lo"])
                     & (F.col("_value") <= r["overlap_hi"]))
    # A filter, not a column: an unused column would be pruned away with its check.
    checked = joined.where(F.when(clash, F.raise_error(F.concat(
        F.lit("value "), F.col("_value").cast("string"),
        F.lit(" lies in more than one band")))).otherwise(F.lit(True)))
    return checked.withColumnRenamed("_band", band_id).drop("_value", "_lo", "_hi", "_shared")
