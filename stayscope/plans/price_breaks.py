"""Months in which an area's prices for a property type shifted lastingly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions import is_active
from stayscope.operators.changepoints import runs_of


def area_price_breaks(fact: DataFrame) -> DataFrame:
    """Runs of months with one price level, per area and property type.

    A month counts by its median price of active listings, on a logarithmic
    scale and weighted by the number of prices. Listings are aggregated to one
    row per month first; what is then gathered per series is one entry a month.
    """
    series = ["lga_name", "property_type"]
    months = (
        fact.where(is_active("has_availability") & (F.col("price_per_night") > 0))
        .groupBy(*series, "month_year")
        .agg(F.ln(F.percentile("price_per_night", F.lit(0.5))).alias("level"), F.count("*").alias("prices"))
    )
    entries = months.groupBy(*series).agg(F.array_sort(F.collect_list(F.struct("month_year", "level", "prices"))).alias("e"))
    runs = entries.withColumn("run", runs_of("e.level", F.transform("e.prices", lambda n: n.cast("double"))))
    levels = (
        runs.select(*series, F.explode(F.arrays_zip("e", "run")).alias("z"))
        .groupBy(*series, F.col("z.run").alias("run"))
        .agg(
            F.min("z.e.month_year").alias("first_month"),
            F.max("z.e.month_year").alias("last_month"),
            F.sum("z.e.prices").alias("prices"),
            F.exp(F.sum(F.col("z.e.level") * F.col("z.e.prices")) / F.sum("z.e.prices")).alias("price_level"),
        )
    )
    before = F.lag("price_level").over(Window.partitionBy(*series).orderBy("run"))
    return levels.select(
        *series, "first_month", "last_month", "prices", "price_level", (F.col("price_level") / before - 1).alias("level_change")
    )
