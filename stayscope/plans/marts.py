"""Gold monthly marts over the listing fact.

Each mart is one grouped aggregation whose groups (area x month, type x
month, host x area x month) are far fewer than fact rows. Spark aggregates
partially inside each input task before the shuffle, so even an area holding
a third of all listings sends one partial row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions import is_active, percent

NEIGHBOURHOOD_COLUMNS = (
    "lga_name",
    "month_year",
    "total_listings",
    "active_listings",
    "min_price",
    "max_price",
    "avg_price",
    "median_price",
    "total_estimated_revenue",
    "active_listing_rate",
    "rev_per_active_listing",
    "prev_month_active_listings",
)


def decimal_mean(c: F.Column) -> F.Column:
    """Mean of a decimal column as a double: exact decimal sum over the count."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def neighbourhood_aggregates(fact: DataFrame) -> DataFrame:
    """The per area and month figures of the neighbourhood mart, before the lag."""
    active = is_active("has_availability")
    active_price = F.when(active, F.col("price_per_night"))
    return fact.groupBy("lga_name", "month_year").agg(
        F.count("listing_id").alias("total_listings"),
        F.count_if(active).alias("active_listings"),
        F.min(active_price).alias("min_price"),
        F.max(active_price).alias("max_price"),
        decimal_mean(active_price).alias("avg_price"),
        F.percentile(active_price, F.lit(0.5)).alias("median_price"),
        F.sum("estimated_revenue").cast("decimal(38,2)").alias("total_estimated_revenue"),
    )


def finish_neighbourhood(aggregates: DataFrame) -> DataFrame:
    """Rates, revenue per active listing and the previous observed month's active count."""
    previous = Window.partitionBy("lga_name").orderBy("month_year")
    return aggregates.select(
        "lga_name",
        "month_year",
        "total_listings",
        "active_listings",
        "min_price",
        "max_price",
        "avg_price",
        "median_price",
        "total_estimated_revenue",
        percent(F.col("active_listings"), F.col("total_listings")).alias("active_listing_rate"),
        F.try_divide(
            F.col("total_estimated_revenue").cast("double"), F.col("active_listings").cast("double")
        ).alias("rev_per_active_listing"),
        F.lag("active_listings").over(previous).alias("prev_month_active_listings"),
    )


def neighbourhood_mart(fact: DataFrame) -> DataFrame:
    """Per LGA and month: supply, active share, active price statistics, revenue and last month's supply.

    Prices count only for active rows; the median is exact and interpolated.
    The previous count comes from the area's latest earlier month present,
    skipping missing months.
    """
    return finish_neighbourhood(neighbourhood_aggregates(fact))


def property_type_mart(fact: DataFrame) -> DataFrame:
    """Per property type, room type, capacity and month: supply, prices, revenue, availability."""
    active = is_active("has_availability")
    return fact.groupBy("property_type", "room_type", "accommodates", "month_year").agg(
        F.count("listing_id").alias("total_listings"),
        F.count_if(active).alias("active_listings"),
        decimal_mean(F.col("price_per_night")).alias("avg_price"),
        F.sum("estimated_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.avg(F.col("availability_30").cast("double")).alias("avg_availability_30"),
    )


def host_mart(fact: DataFrame) -> DataFrame:
    """Per host, listing area and month: distinct listings and estimated revenue.

    Revenue per host divides by the group's distinct hosts, which is the
    total itself for a host and NULL for the group of listings with no host.
    """
    return (
        fact.groupBy("host_id", "lga_name", "month_year")
        .agg(
            F.count_distinct("listing_id").alias("num_listings"),
            F.sum("estimated_revenue").cast("decimal(38,2)").alias("total_estimated_revenue"),
        )
        .withColumn(
            "revenue_per_host",
            F.when(F.col("host_id").isNotNull(), F.col("total_estimated_revenue")).cast("decimal(38,2)"),
        )
    )


def revenue_reconciliation(neighbourhood: DataFrame, property_types: DataFrame, hosts: DataFrame) -> DataFrame:
    """Monthly revenue totals of the three marts side by side, and whether they agree.

    The marts are tiny (groups, not listings), so the three monthly totals
    are joined on the month.
    """
    totals = [
        neighbourhood.groupBy("month_year").agg(
            F.sum("total_estimated_revenue").cast("decimal(38,2)").alias("neighbourhood_total")
        ),
        property_types.groupBy("month_year").agg(F.sum("total_revenue").cast("decimal(38,2)").alias("property_total")),
        hosts.groupBy("month_year").agg(
            F.sum("total_estimated_revenue").cast("decimal(38,2)").alias("host_total")
        ),
    ]
    joined = totals[0].join(totals[1], "month_year", "full_outer").join(totals[2], "month_year", "full_outer")
    agree = F.col("neighbourhood_total").eqNullSafe(F.col("property_total")) & F.col("property_total").eqNullSafe(
        F.col("host_total")
    )
    return joined.select("month_year", "neighbourhood_total", "property_total", "host_total", agree.alias("agree"))
