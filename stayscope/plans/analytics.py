"""Market reports over the fact and the listing-months.

Every report is a grouped aggregation, sometimes two levels deep, followed
by window functions over the aggregated series. Windows partition by an
entity (area, listing, host, type) and never by month alone, so no task has
to hold a whole month of listings. Month-over-month comparisons are
calendar-based: a missing month makes the change NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions import is_active
from stayscope.functions.cleaning import null_if_token, parse_scrape_date
from stayscope.operators.joins import bounded_broadcast
from stayscope.operators.timeseries import growth_pct, with_previous_calendar_month
from stayscope.plans.marts import decimal_mean

NIGHTS = 30

# Upper bounds of the nightly price bands (a price below the bound falls in
# the band); prices of 800 and above fall in the last band.
PRICE_BANDS = (
    ("0-99", 100),
    ("100-199", 200),
    ("200-399", 400),
    ("400-799", 800),
)
TOP_PRICE_BAND = "800+"

PERCENTILES = (("p10", 0.10), ("p25", 0.25), ("p50", 0.50), ("p75", 0.75), ("p90", 0.90))


def _active_priced(fact: DataFrame) -> DataFrame:
    return fact.where(is_active("has_availability") & F.col("price_per_night").isNotNull())


# ---------------------------------------------------------------- growth and occupancy


def lga_month_over_month_growth(mart: DataFrame) -> DataFrame:
    """Percent change of active listings, median price and revenue from the area's previous calendar month."""
    metrics = ["active_listings", "median_price", "total_estimated_revenue"]
    with_prev = with_previous_calendar_month(mart.select("lga_name", "month_year", *metrics), ["lga_name"], metrics)
    return with_prev.select(
        "lga_name",
        "month_year",
        growth_pct("active_listings", "prev_active_listings").alias("active_listings_growth_pct"),
        growth_pct("median_price", "prev_median_price").alias("median_price_growth_pct"),
        growth_pct("total_estimated_revenue", "prev_total_estimated_revenue").alias("revenue_growth_pct"),
    )


def occupancy_by_area(fact: DataFrame, keys: Sequence[str] = ("lga_name", "month_year")) -> DataFrame:
    """Booked nights over the nights offered by active listings with known availability."""
    known = is_active("has_availability") & F.col("availability_30").isNotNull()
    return (
        fact.groupBy(*keys)
        .agg(
            F.count_if(known).alias("known_active"),
            F.coalesce(F.sum(F.when(known, F.col("booked_nights"))), F.lit(0)).cast("bigint").alias("booked_nights"),
        )
        .withColumn(
            "occupancy_rate",
            F.try_divide(F.col("booked_nights").cast("double"), (F.lit(NIGHTS) * F.col("known_active")).cast("double")),
        )
    )


def top_occupancy_areas(occupancy: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` areas with the highest occupancy in each month, ties broken by name."""
    ranking = Window.partitionBy("month_year").orderBy(F.col("occupancy_rate").desc(), F.col("lga_name").asc())
    return (
        occupancy.where(F.col("occupancy_rate").isNotNull())
        .withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("month_year", F.col("rank").cast("int").alias("rank"), "lga_name", "occupancy_rate")
    )


# ---------------------------------------------------------------- property types


def property_type_trends(fact: DataFrame) -> DataFrame:
    """Monthly mean price and availability per property and room type, with change from the previous month."""
    keys = ["property_type", "room_type"]
    monthly = fact.groupBy(*keys, "month_year").agg(
        decimal_mean(F.col("price_per_night")).alias("avg_price"),
        F.avg(F.col("availability_30").cast("double")).alias("avg_availability_30"),
    )
    with_prev = with_previous_calendar_month(monthly, keys, ["avg_price", "avg_availability_30"])
    return with_prev.select(
        *keys,
        "month_year",
        "avg_price",
        "avg_availability_30",
        (F.col("avg_price") - F.col("prev_avg_price")).alias("price_change"),
        (F.col("avg_availability_30") - F.col("prev_avg_availability_30")).alias("availability_change"),
    )


def fastest_price_growth_types(fact: DataFrame, k: int = 10) -> DataFrame:
    """Property types ranked by growth of mean price from their first to their last priced month."""
    monthly = (
        fact.where(F.col("property_type").isNotNull())
        .groupBy("property_type", "month_year")
        .agg(decimal_mean(F.col("price_per_night")).alias("mean_price"))
        .where(F.col("mean_price").isNotNull())
    )
    span = monthly.groupBy("property_type").agg(
        F.count("*").alias("months"),
        F.min("month_year").alias("first_month"),
        F.max("month_year").alias("last_month"),
        F.min_by("mean_price", "month_year").alias("first_price"),
        F.max_by("mean_price", "month_year").alias("last_price"),
    )
    ranked = span.where(F.col("months") >= 2).withColumn(
        "growth_pct", growth_pct("last_price", "first_price")
    )
    ordering = [F.col("growth_pct").desc_nulls_last(), F.col("property_type").asc()]
    # A distributed top-k first; the rank window then sees at most k rows.
    top = ranked.orderBy(*ordering).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("int")).select(
        "rank", "property_type", "first_month", "last_month", "first_price", "last_price", "growth_pct"
    )


# ---------------------------------------------------------------- hosts


def host_performance(months_with_revenue: DataFrame) -> DataFrame:
    """Per host: listings, ratings, occupancy, revenue and how often listing prices change.

    A listing-month compares its price with the listing's previous observed
    listing-month, whoever hosted it then; NULL prices compare equal.
    """
    by_listing = Window.partitionBy("listing_id").orderBy("month_year")
    known = is_active("has_availability") & F.col("availability_30").isNotNull()
    prev_exists = F.lag("month_year").over(by_listing).isNotNull()
    prev_price = F.lag("price_per_night").over(by_listing)
    flagged = months_with_revenue.select(
        "host_id",
        "listing_id",
        "review_scores_rating",
        "booked_nights",
        "estimated_revenue",
        known.alias("known"),
        prev_exists.alias("has_prev"),
        (~F.col("price_per_night").eqNullSafe(prev_price)).alias("price_changed"),
    ).where(F.col("host_id").isNotNull())
    return flagged.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("listings"),
        decimal_mean(F.col("review_scores_rating")).alias("avg_rating"),
        F.min("review_scores_rating").alias("min_rating"),
        F.try_divide(
            F.sum(F.when(F.col("known"), F.col("booked_nights"))).cast("double"),
            (F.lit(NIGHTS) * F.count_if(F.col("known"))).cast("double"),
        ).alias("occupancy_rate"),
        F.sum("estimated_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.try_divide(
            F.count_if(F.col("has_prev") & F.col("price_changed")).cast("double"),
            F.count_if(F.col("has_prev")).cast("double"),
        ).alias("price_change_share"),
    )


def host_months(months_with_revenue: DataFrame) -> DataFrame:
    """Per host and month: revenue, superhost status and whether the host runs several listings."""
    return (
        months_with_revenue.where(F.col("host_id").isNotNull())
        .groupBy("host_id", "month_year")
        .agg(
            F.coalesce(F.sum("estimated_revenue"), F.lit(0)).alias("revenue"),
            F.max(F.col("host_is_superhost").eqNullSafe(F.lit("t"))).alias("superhost"),
            F.count_distinct("listing_id").alias("listings"),
        )
        .withColumn("multi", F.col("listings") > 1)
    )


def host_revenue_consistency(months_with_revenue: DataFrame) -> DataFrame:
    """Coefficient of variation of monthly host revenue per host category."""
    revenue = F.col("revenue").cast("double")
    return (
        host_months(months_with_revenue)
        .groupBy("superhost", "multi")
        .agg(
            F.count("*").alias("host_months"),
            F.try_divide(F.sum("revenue").cast("double"), F.count("*").cast("double")).alias("mean_revenue"),
            F.stddev_samp(revenue).alias("stddev_revenue"),
        )
        .withColumn(
            "stddev_revenue",
            F.when(F.col("host_months") >= 2, F.col("stddev_revenue")),
        )
        .withColumn(
            "cv",
            F.when(F.col("mean_revenue") != 0, F.try_divide(F.col("stddev_revenue"), F.col("mean_revenue"))),
        )
    )


def host_portfolio_monthly(months: DataFrame) -> DataFrame:
    """Per month: hosts with one and with several listings, and the share of listings the latter hold."""
    portfolios = (
        months.where(F.col("host_id").isNotNull())
        .groupBy("month_year", "host_id")
        .agg(F.count_distinct("listing_id").alias("n"))
    )
    return (
        portfolios.groupBy("month_year")
        .agg(
            F.count("*").alias("hosts"),
            F.count_if(F.col("n") == 1).alias("single_hosts"),
            F.count_if(F.col("n") > 1).alias("multi_hosts"),
            F.sum("n").alias("listings"),
            F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("multi_listings"),
        )
        .select(
            "month_year",
            "hosts",
            "single_hosts",
            "multi_hosts",
            F.col("listings").cast("bigint").alias("listings"),
            F.try_divide(F.col("multi_listings").cast("double"), F.col("listings").cast("double")).alias("multi_share"),
        )
    )


def superhost_status_changes(months: DataFrame) -> DataFrame:
    """Each time a host gains or loses superhost status between the months it is observed."""
    status = (
        months.where(F.col("host_id").isNotNull())
        .groupBy("host_id", "month_year")
        .agg(
            F.max(F.col("host_is_superhost").eqNullSafe(F.lit("t"))).alias("any_t"),
            F.max(F.col("host_is_superhost").eqNullSafe(F.lit("f"))).alias("any_f"),
        )
        .select(
            "host_id",
            "month_year",
            F.when(F.col("any_t"), F.lit("t")).when(F.col("any_f"), F.lit("f")).alias("status"),
        )
        .where(F.col("status").isNotNull())
    )
    previous = F.lag("status").over(Window.partitionBy("host_id").orderBy("month_year"))
    return (
        status.withColumn("old_status", previous)
        .where(F.col("old_status").isNotNull() & (F.col("old_status") != F.col("status")))
        .select("host_id", "month_year", "old_status", F.col("status").alias("new_status"))
    )


def host_concentration_by_lga(fact: DataFrame) -> DataFrame:
    """Top host share and Herfindahl index of listing supply per area and month.

    Each listing-month has one host, so the hosts' listing counts add up to
    the area's distinct listings.
    """
    per_host = (
        fact.where(F.col("host_id").isNotNull())
        .groupBy("lga_name", "month_year", "host_id")
        .agg(F.count_distinct("listing_id").alias("n"))
    )
    totals = per_host.groupBy("lga_name", "month_year").agg(
        F.sum("n").alias("listings"),
        F.count("*").alias("hosts"),
        F.max("n").alias("top_n"),
        F.sum(F.col("n") * F.col("n")).alias("sum_sq"),
    )
    total = F.col("listings").cast("double")
    return totals.select(
        "lga_name",
        "month_year",
        F.col("listings").cast("bigint").alias("listings"),
        "hosts",
        F.try_divide(F.col("top_n").cast("double"), total).alias("top_host_share"),
        F.try_divide(F.col("sum_sq").cast("double"), total * total).alias("hhi"),
    )


# ---------------------------------------------------------------- areas


def area_demographics_rollup(fact: DataFrame) -> DataFrame:
    """Listings and mean price per suburb and per area, beside the area's census values (never summed).

    One grouping-sets aggregation serves both levels. Every fact row of an
    area carries the same set of profile values, so the largest value of a
    suburb's rows is also the area's.
    """
    grouped = fact.groupingSets(
        [["lga_name", "suburb_name"], ["lga_name"]], "lga_name", "suburb_name"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count_distinct("listing_id").alias("listings"),
        decimal_mean(F.col("price_per_night")).alias("avg_price"),
        F.max("total_population").alias("total_population"),
        F.max("median_household_income").alias("median_household_income"),
        F.max("pop_age_25_34").alias("pop_age_25_34"),
    )
    return grouped.select(
        F.when(F.col("_gid") == 0, F.lit("suburb")).otherwise(F.lit("lga")).alias("level"),
        "lga_name",
        F.when(F.col("_gid") == 0, F.col("suburb_name")).alias("suburb_name"),
        "listings",
        "avg_price",
        "total_population",
        "median_household_income",
        "pop_age_25_34",
    )


CENSUS_MEASURES = ("total_population", "median_household_income", "pop_age_25_34")


def price_census_correlation(fact: DataFrame) -> DataFrame:
    """Pearson correlation across areas between mean price and each census measure.

    NULL when fewer than two areas have both values or either side is
    constant.
    """
    points = fact.groupBy("lga_name").agg(
        decimal_mean(F.col("price_per_night")).alias("x"),
        *[F.max(m).alias(m) for m in CENSUS_MEASURES],
    )
    stacked = points.select(
        "x",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("y")) for m in CENSUS_MEASURES])
        ).alias("p"),
    ).select("x", "p.measure", "p.y")
    paired = stacked.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = paired.groupBy("measure").agg(
        F.count("*").alias("n_areas"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    all_measures = points.sparkSession.createDataFrame([(m,) for m in CENSUS_MEASURES], "measure string")
    corr = F.when(
        (F.col("n_areas") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
        F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")),
    )
    return all_measures.join(stats, "measure", "left").select(
        "measure",
        F.coalesce(F.col("n_areas"), F.lit(0)).cast("bigint").alias("n_areas"),
        corr.alias("correlation"),
    )


def review_score_trend(fact: DataFrame) -> DataFrame:
    """Mean review rating per area and month, and its change from the previous calendar month."""
    monthly = fact.groupBy("lga_name", "month_year").agg(
        F.count("review_scores_rating").alias("rated_rows"),
        decimal_mean(F.col("review_scores_rating")).alias("avg_rating"),
    )
    with_prev = with_previous_calendar_month(monthly, ["lga_name"], ["avg_rating"])
    return with_prev.select(
        "lga_name",
        "month_year",
        "rated_rows",
        "avg_rating",
        (F.col("avg_rating") - F.col("prev_avg_rating")).alias("rating_change"),
    )


def room_type_mix_by_lga(fact: DataFrame) -> DataFrame:
    """Share of each room type among an area's fact rows per month."""
    counts = fact.groupBy("lga_name", "month_year", "room_type").agg(F.count("*").alias("rows"))
    area_month = Window.partitionBy("lga_name", "month_year")
    return counts.withColumn(
        "share", F.col("rows").cast("double") / F.sum("rows").over(area_month).cast("double")
    )


def price_band(price: F.Column) -> F.Column:
    expr = F.when(price < PRICE_BANDS[0][1], F.lit(PRICE_BANDS[0][0]))
    for name, upper in PRICE_BANDS[1:]:
        expr = expr.when(price < upper, F.lit(name))
    return expr.otherwise(F.lit(TOP_PRICE_BAND))


def price_band_distribution(fact: DataFrame) -> DataFrame:
    """Active priced rows per area, month and nightly price band."""
    return (
        _active_priced(fact)
        .groupBy("lga_name", "month_year", price_band(F.col("price_per_night")).alias("band"))
        .agg(F.count("*").alias("rows"))
    )


def lga_price_percentiles(fact: DataFrame) -> DataFrame:
    """Exact interpolated 10th to 90th percentiles of active nightly prices per area and month."""
    fractions = [q for _, q in PERCENTILES]
    grouped = (
        _active_priced(fact)
        .groupBy("lga_name", "month_year")
        .agg(
            F.count("*").alias("priced_rows"),
            F.percentile(F.col("price_per_night"), F.array(*[F.lit(q) for q in fractions])).alias("_p"),
        )
    )
    return grouped.select(
        "lga_name",
        "month_year",
        "priced_rows",
        *[F.col("_p")[i].cast("double").alias(name) for i, (name, _) in enumerate(PERCENTILES)],
    )


def price_outlier_flags(fact: DataFrame) -> DataFrame:
    """Active priced rows outside their area-month's interquartile fences (1.5 IQR)."""
    priced = _active_priced(fact)
    fences = (
        priced.groupBy("lga_name", "month_year")
        .agg(F.percentile(F.col("price_per_night"), F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
        .select(
            "lga_name",
            "month_year",
            (F.col("_q")[0] - F.lit(1.5) * (F.col("_q")[1] - F.col("_q")[0])).alias("lower"),
            (F.col("_q")[1] + F.lit(1.5) * (F.col("_q")[1] - F.col("_q")[0])).alias("upper"),
        )
    )
    price = F.col("price_per_night").cast("double")
    # One fence row per area and month: broadcast, so the rows of a busy area
    # are never shuffled together.
    return (
        priced.join(bounded_broadcast(fences), ["lga_name", "month_year"], "inner")
        .where((price < F.col("lower")) | (price > F.col("upper")))
        .select("listing_id", "month_year", "lga_name", "price_per_night", "lower", "upper")
    )


def approx_median_price_by_lga(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median active price per area and month, rank error at most ``1/accuracy`` of the rows."""
    return (
        _active_priced(fact)
        .groupBy("lga_name", "month_year")
        .agg(
            F.count("*").alias("priced_rows"),
            F.percentile_approx(F.col("price_per_night").cast("double"), 0.5, accuracy).alias("approx_median"),
        )
    )


def approx_distinct_hosts_by_lga(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct hosts per area and month by HyperLogLog++, relative standard deviation ``rsd``."""
    return fact.groupBy("lga_name", "month_year").agg(
        F.approx_count_distinct("host_id", rsd).cast("bigint").alias("approx_hosts")
    )


def approx_price_quantiles_city(months: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of active nightly prices across the region per month."""
    priced = months.where(is_active("has_availability") & F.col("price_per_night").isNotNull())
    grouped = priced.groupBy("month_year").agg(
        F.count("*").alias("priced_rows"),
        F.percentile_approx(F.col("price_per_night").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return grouped.select(
        "month_year",
        "priced_rows",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def monthly_city_summary(months_with_revenue: DataFrame) -> DataFrame:
    """Whole-region monthly listings, hosts, active listings, median active price and revenue."""
    active = is_active("has_availability")
    return months_with_revenue.groupBy("month_year").agg(
        F.count("*").alias("listings"),
        F.count_distinct("host_id").alias("hosts"),
        F.count_if(active).alias("active_listings"),
        F.percentile(F.when(active, F.col("price_per_night")), F.lit(0.5)).alias("median_price"),
        F.sum("estimated_revenue").cast("decimal(38,2)").alias("total_estimated_revenue"),
    )


# ---------------------------------------------------------------- listing series


def with_previous_listing_month(months: DataFrame, values: Sequence[str]) -> DataFrame:
    """Listing-months with each value from the same listing's previous calendar month."""
    return with_previous_calendar_month(months, ["listing_id"], values)


def price_change_rate_by_area(fact_with_prev: DataFrame) -> DataFrame:
    """Share of an area's listings whose nightly price changed since the previous calendar month.

    Input: fact rows carrying ``prev_price_per_night`` from the listing's
    listing-month of the month before.
    """
    compared = F.col("price_per_night").isNotNull() & F.col("prev_price_per_night").isNotNull()
    changed = compared & (F.col("price_per_night") != F.col("prev_price_per_night"))
    per_listing = fact_with_prev.groupBy("lga_name", "month_year", "listing_id").agg(
        F.max(compared).alias("compared"), F.max(changed).alias("changed")
    )
    return (
        per_listing.groupBy("lga_name", "month_year")
        .agg(F.count_if("compared").alias("compared"), F.count_if("changed").alias("changed"))
        .withColumn("change_rate", F.try_divide(F.col("changed").cast("double"), F.col("compared").cast("double")))
    )


def review_activity_growth(fact_with_prev: DataFrame) -> DataFrame:
    """New reviews per area and month from the rise in each listing's cumulative review count.

    Input: fact rows carrying ``prev_number_of_reviews`` from the listing's
    listing-month of the month before. A falling count adds nothing.
    """
    compared = F.col("number_of_reviews").isNotNull() & F.col("prev_number_of_reviews").isNotNull()
    increase = F.greatest(F.col("number_of_reviews") - F.col("prev_number_of_reviews"), F.lit(0))
    per_listing = fact_with_prev.groupBy("lga_name", "month_year", "listing_id").agg(
        F.max(compared).alias("compared"), F.max(F.when(compared, increase)).alias("increase")
    )
    return per_listing.groupBy("lga_name", "month_year").agg(
        F.count_if("compared").alias("compared_listings"),
        F.coalesce(F.sum("increase"), F.lit(0)).cast("bigint").alias("new_reviews"),
    )


def listing_churn_by_lga(fact: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """New, continuing and dropped listings per area and month against the previous calendar month.

    Each fact row marks its listing as present in its own month and as
    present before in the next one; one aggregation per (area, month,
    listing) folds the marks, so the fact is computed once.
    """
    marks = F.array(
        F.struct(F.col("month_year"), F.lit(True).alias("now"), F.lit(False).alias("before")),
        F.struct(F.add_months("month_year", 1).alias("month_year"), F.lit(False).alias("now"), F.lit(True).alias("before")),
    )
    folded = (
        fact.select("lga_name", "listing_id", F.inline(marks))
        .where(F.col("month_year").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
        .groupBy("lga_name", "month_year", "listing_id")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    return folded.groupBy("lga_name", "month_year").agg(
        F.count_if(F.col("now") & ~F.col("before")).alias("new_listings"),
        F.count_if(F.col("now") & F.col("before")).alias("continuing"),
        F.count_if(~F.col("now") & F.col("before")).alias("dropped"),
    )


def listing_presence_gaps(months: DataFrame) -> DataFrame:
    """Per listing: first and last month seen, months present and calendar months missing between."""
    spans = months.groupBy("listing_id").agg(
        F.min("month_year").alias("first_month"),
        F.max("month_year").alias("last_month"),
        F.count("*").cast("int").alias("months_present"),
    )
    span_months = F.months_between("last_month", "first_month").cast("int") + F.lit(1)
    return spans.withColumn("months_missing", (span_months - F.col("months_present")).cast("int"))


def suburb_price_trend(fact: DataFrame) -> DataFrame:
    """Median active price per suburb and month, and its percent change from the previous calendar month.

    Keyed by area and suburb, since a suburb mapped to two areas appears in
    both.
    """
    keys = ["lga_name", "suburb_name"]
    active = is_active("has_availability")
    monthly = fact.groupBy(*keys, "month_year").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count_if(active & F.col("price_per_night").isNotNull()).alias("priced_rows"),
        F.percentile(F.when(active, F.col("price_per_night")), F.lit(0.5)).alias("median_price"),
    )
    with_prev = with_previous_calendar_month(monthly, keys, ["median_price"])
    return with_prev.select(
        *keys,
        "month_year",
        "listings",
        "priced_rows",
        "median_price",
        growth_pct("median_price", "prev_median_price").alias("median_price_change_pct"),
    )


def host_rating_consistency(months: DataFrame) -> DataFrame:
    """How steady each host's monthly mean review rating is across the months it has ratings."""
    monthly = (
        months.where(F.col("host_id").isNotNull() & F.col("review_scores_rating").isNotNull())
        .groupBy("host_id", "month_year")
        .agg(decimal_mean(F.col("review_scores_rating")).alias("rating"))
    )
    return monthly.groupBy("host_id").agg(
        F.count("*").alias("rated_months"),
        F.avg("rating").alias("avg_monthly_rating"),
        F.min("rating").alias("lowest_monthly_rating"),
        F.max("rating").alias("highest_monthly_rating"),
        F.when(F.count("*") >= 2, F.stddev_samp("rating")).alias("rating_stddev"),
    )


def host_pricing_dynamics(months: DataFrame) -> DataFrame:
    """How often and how far each host moves its listings' nightly prices.

    Each listing-month is compared with the same listing's previous observed
    listing-month when both prices are known: ``compared`` such pairs,
    ``price_changes`` those that differ, and the mean and largest absolute
    percent change (over pairs whose earlier price is above 0).
    """
    by_listing = Window.partitionBy("listing_id").orderBy("month_year")
    prev = F.lag("price_per_night").over(by_listing)
    pairs = months.select(
        "host_id", F.col("price_per_night").alias("price"), prev.alias("prev")
    ).where(F.col("host_id").isNotNull() & F.col("price").isNotNull() & F.col("prev").isNotNull())
    change_pct = F.when(
        F.col("prev") > 0,
        F.abs(F.col("price").cast("double") - F.col("prev").cast("double")) / F.col("prev").cast("double") * F.lit(100.0),
    )
    return pairs.groupBy("host_id").agg(
        F.count("*").alias("compared"),
        F.count_if(F.col("price") != F.col("prev")).alias("price_changes"),
        F.avg(change_pct).alias("avg_abs_change_pct"),
        F.max(change_pct).alias("max_abs_change_pct"),
    )


def host_listing_price_index(months: DataFrame) -> DataFrame:
    """Per host and month, a price index over the listings the host had in both months, beside its mean price.

    Listing-months without a host or a price above 0 are left out. A host's
    previous month is its latest earlier one here. The index is 100 where a
    chain starts, that is where no listing is shared with the previous month,
    and then follows the summed price of the shared listings.
    """
    by_listing = Window.partitionBy("host_id", "listing_id").orderBy("month_year")
    price = F.col("price_per_night")
    pairs = months.where(F.col("host_id").isNotNull() & (price > 0)).select(
        "host_id",
        "month_year",
        price.alias("price"),
        F.lag("month_year").over(by_listing).alias("seen"),
        F.lag(price).over(by_listing).alias("seen_price"),
    )
    # Rows are summed by the month in which their listing was last seen. Only
    # the latest such month can be the host's previous one.
    by_seen = pairs.groupBy("host_id", "month_year", "seen").agg(
        F.count("*").alias("listings"), F.sum("price").alias("price"), F.sum("seen_price").alias("seen_price")
    )
    monthly = by_seen.groupBy("host_id", "month_year").agg(
        F.sum("listings").alias("listings"),
        F.sum("price").cast("double").alias("total"),
        F.max_by(F.struct("seen", "listings", "price", "seen_price"), "seen").alias("shared"),
    )
    by_host = Window.partitionBy("host_id").orderBy("month_year")
    matched = F.col("shared.seen") == F.lag("month_year").over(by_host)
    ratio = F.col("shared.price").cast("double") / F.col("shared.seen_price").cast("double")
    linked = monthly.select(
        "host_id",
        "month_year",
        "listings",
        F.when(matched, F.col("shared.listings")).otherwise(F.lit(0)).cast("bigint").alias("matched_listings"),
        F.when(matched, ratio).otherwise(F.lit(1.0)).alias("ratio"),
        (F.col("total") / F.col("listings")).alias("avg_price"),
    )
    starts = F.when(F.col("matched_listings") == 0, F.col("month_year"))
    chained = linked.withColumn("chain_start", F.last(starts, ignorenulls=True).over(by_host))
    chain = Window.partitionBy("host_id", "chain_start").orderBy("month_year")
    return chained.select(
        "host_id",
        "month_year",
        "listings",
        "matched_listings",
        "chain_start",
        (F.lit(100.0) * F.product("ratio").over(chain)).alias("price_index"),
        "avg_price",
        (F.lit(100.0) * F.col("avg_price") / F.first("avg_price").over(chain)).alias("avg_price_index"),
    )


def review_sentiment(reviews: DataFrame, words: DataFrame, latest: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Positive and negative reviews per area and month, and the change of their balance from the month before.

    A review's score sums the scores of its words. Words are looked up where
    the comments are read and summed there too, so only scores are shuffled as
    long as the word list is small enough to be sent to every task. Copies of a
    review count once.
    """
    lexicon = bounded_broadcast(words.select(F.col("WORD").alias("word"), F.col("SCORE").cast("long").alias("score")))
    used = F.transform(F.regexp_extract_all(F.coalesce("COMMENTS", F.lit("")), F.lit(r"\p{L}+"), F.lit(0)), F.lower)
    told = reviews.select(
        "REVIEW_ID",
        F.monotonically_increasing_id().alias("row"),
        F.col("LISTING_ID").alias("listing_id"),
        F.trunc(parse_scrape_date(null_if_token("REVIEW_DATE")), "month").alias("month_year"),
        used.alias("used"),
    ).withColumn("word", F.explode_outer("used"))
    totals = told.join(lexicon, "word", "left").groupBy("REVIEW_ID", "row", "listing_id", "month_year").agg(
        F.coalesce(F.sum("score"), F.lit(0)).alias("score")
    )
    review = F.first(F.struct("listing_id", "month_year", "score")).alias("review")
    scored = totals.groupBy("REVIEW_ID").agg(review).select("review.*").where("month_year is not null")
    places = suburbs.where("suburb_name is not null and lga_name is not null").select("suburb_name", "lga_name").distinct()
    located = latest.select("listing_id", "suburb_name").join(bounded_broadcast(places), "suburb_name").drop("suburb_name")
    monthly = (
        scored.join(located, "listing_id")
        .groupBy("lga_name", "month_year")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(F.col("score") > 0).alias("positive_reviews"),
            F.count_if(F.col("score") < 0).alias("negative_reviews"),
        )
        .withColumn("net_sentiment", (F.col("positive_reviews") - F.col("negative_reviews")).cast("double") / F.col("reviews"))
    )
    return with_previous_calendar_month(monthly, ["lga_name"], ["net_sentiment"]).select(
        *monthly.columns, (F.col("net_sentiment") - F.col("prev_net_sentiment")).alias("sentiment_change")
    )


def property_type_occupancy_trend(fact: DataFrame) -> DataFrame:
    """Occupancy per property type and month, and its change from the previous calendar month."""
    occupancy = occupancy_by_area(fact, ("property_type", "month_year"))
    with_prev = with_previous_calendar_month(occupancy, ["property_type"], ["occupancy_rate"])
    return with_prev.select(
        "property_type",
        "month_year",
        "known_active",
        "booked_nights",
        "occupancy_rate",
        (F.col("occupancy_rate") - F.col("prev_occupancy_rate")).alias("occupancy_change"),
    )


def suburb_occupancy_trend(fact: DataFrame) -> DataFrame:
    """Occupancy per suburb (within its area) and month, and its change from the previous calendar month."""
    keys = ["lga_name", "suburb_name"]
    occupancy = occupancy_by_area(fact, (*keys, "month_year"))
    with_prev = with_previous_calendar_month(occupancy, keys, ["occupancy_rate"])
    return with_prev.select(
        *keys,
        "month_year",
        "known_active",
        "booked_nights",
        "occupancy_rate",
        (F.col("occupancy_rate") - F.col("prev_occupancy_rate")).alias("occupancy_change"),
    )
