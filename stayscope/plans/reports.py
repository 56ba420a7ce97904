"""Data-quality and load reports: duplicates, NULLs, late deliveries, lookup gaps, quarantine.

All of them are aggregations over the raw or staged tables; comparisons
with the small lookup tables are joins Spark can broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions import is_null_or_token, strip_code_prefix
from stayscope.functions.cleaning import source_month
from stayscope.operators.joins import bounded_broadcast
from stayscope.plans.staging import STAGED_LISTING_COLUMNS


def duplicate_key_report(staged: DataFrame) -> DataFrame:
    """Listing and month pairs that occur in more than one staged row."""
    return (
        staged.where(F.col("listing_id").isNotNull() & F.col("month_year").isNotNull())
        .groupBy("listing_id", "month_year")
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
    )


def _row_digest(df: DataFrame) -> F.Column:
    """A SHA-256 of the whole row, equal for rows that agree in every column.

    The row is written as JSON of texts: a NULL field is left out, so it
    differs from an empty text, and names and quotes keep neighbouring values
    apart. Instants are written in microseconds, free of any time zone.
    """
    fields = [
        (F.unix_micros(c) if kind == "timestamp" else F.col(c)).cast("string").alias(c) for c, kind in df.dtypes
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}), 256))


def duplicate_scrape_report(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, exact repeated rows and listings scraped more than once.

    Rows are compared on every column with NULL equal to NULL. Only a digest
    of each row is shuffled, never its long texts. The first aggregation is
    keyed by file and listing, so a large file spreads over many tasks.
    """
    rows = raw.select("SOURCE_FILE", "LISTING_ID", _row_digest(raw).alias("digest"))
    per_listing = rows.groupBy("SOURCE_FILE", "LISTING_ID").agg(
        F.count("*").alias("n"), F.count_distinct("digest").alias("d")
    )
    return per_listing.groupBy(F.col("SOURCE_FILE").alias("source_file")).agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("n") - F.sum("d")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("LISTING_ID").isNotNull() & (F.col("d") >= 2)).alias("rescraped_listings"),
    )


def null_value_report(staged: DataFrame) -> DataFrame:
    """NULL count of every staged listing column, in one pass over the rows."""
    counts = staged.agg(
        F.count("*").alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in STAGED_LISTING_COLUMNS],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in STAGED_LISTING_COLUMNS]
    )
    return counts.select(F.explode(pairs).alias("p"), "_total").select(
        "p.column_name", "p.null_rows", F.col("_total").alias("total_rows")
    )


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per month: rows delivered after the month's first delivery, listings known only from them, last arrival.

    One pass over the rows. They are counted per listing and arrival, then
    folded by the listing's first arrival; the rows and listings found at the
    month's earliest one are on time, and all others are late.
    """
    month = ["month_year"]
    per_arrival = (
        raw.select(source_month("SOURCE_FILE").alias("month_year"), "LISTING_ID", F.col("INGESTED_AT").alias("at"))
        .where("month_year is not null")
        .groupBy(*month, "LISTING_ID", "at")
        .agg(F.count("*").alias("n"))
    )
    per_listing = per_arrival.groupBy(*month, "LISTING_ID").agg(
        F.sum("n").alias("n"), F.min_by("n", "at").alias("first_n"), F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )
    per_first_arrival = per_listing.groupBy(*month, "first_at").agg(
        F.sum("n").alias("n"),
        F.sum("first_n").alias("first_n"),
        F.count("LISTING_ID").alias("listings"),
        F.max("last_at").alias("last_at"),
    )
    # The next month starts at midnight, so whole days rounded down are the
    # calendar-day difference of the dates; no time zone enters.
    return per_first_arrival.groupBy(*month).agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.min_by("first_n", "first_at")).alias("late_rows"),
        (F.sum("listings") - F.min_by("listings", "first_at")).alias("late_only_listings"),
        F.datediff(F.to_date(F.max("last_at")), F.add_months("month_year", 1)).alias("last_arrival_days"),
    )


def unmapped_suburb_report(months: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Listing suburbs the suburb map cannot place, with the listing-months and listings lost.

    The anti join keeps NULL suburbs, which never match.
    """
    known = suburbs.where(F.col("suburb_name").isNotNull()).select("suburb_name").distinct()
    return (
        months.join(known, "suburb_name", "left_anti")
        .groupBy("suburb_name")
        .agg(F.count("*").alias("listing_months"), F.count_distinct("listing_id").alias("listings"))
    )


def ambiguous_suburb_mapping(suburbs: DataFrame) -> DataFrame:
    """Suburbs that the map places in more than one LGA."""
    return (
        suburbs.where(F.col("suburb_name").isNotNull())
        .groupBy("suburb_name")
        .agg(
            F.array_sort(F.collect_set("lga_name")).alias("lga_names"),
            F.count("*").alias("map_rows"),
        )
        .where(F.size("lga_names") >= 2)
    )


def census_coverage_gaps(codes_raw: DataFrame, g01: DataFrame, g02: DataFrame) -> DataFrame:
    """Area codes missing from one of the code list and the two census tables."""
    codes = codes_raw.select(
        F.col("LGA_CODE").cast("string").try_cast("int").alias("lga_code"),
        F.col("LGA_NAME").alias("lga_name"),
        F.lit(True).alias("in_codes"),
        F.lit(False).alias("in_g01"),
        F.lit(False).alias("in_g02"),
    )
    first = g01.select(
        strip_code_prefix("LGA_CODE_2016").alias("lga_code"),
        F.lit(None).cast("string").alias("lga_name"),
        F.lit(False).alias("in_codes"),
        F.lit(True).alias("in_g01"),
        F.lit(False).alias("in_g02"),
    )
    second = g02.select(
        strip_code_prefix("LGA_CODE_2016").alias("lga_code"),
        F.lit(None).cast("string").alias("lga_name"),
        F.lit(False).alias("in_codes"),
        F.lit(False).alias("in_g01"),
        F.lit(True).alias("in_g02"),
    )
    return (
        codes.unionByName(first)
        .unionByName(second)
        .where(F.col("lga_code").isNotNull())
        .groupBy("lga_code")
        .agg(
            F.min("lga_name").alias("lga_name"),
            F.max("in_codes").alias("in_codes"),
            F.max("in_g01").alias("in_g01"),
            F.max("in_g02").alias("in_g02"),
        )
        .where(~(F.col("in_codes") & F.col("in_g01") & F.col("in_g02")))
    )


def flagged_listings(raw: DataFrame, staged_columns: list, suburbs: DataFrame) -> DataFrame:
    """Staged listing rows with their source texts and the reasons they cannot be trusted.

    Reasons: ``missing_price`` (no price given), ``bad_price`` (a price that
    is not a number), ``bad_date`` (a date no format reads), ``bad_number``
    (a count or rating that is not a number) and ``unmapped_suburb``.
    """
    known = suburbs.where(F.col("suburb_name").isNotNull()).select(
        F.col("suburb_name").alias("_known_suburb")
    ).distinct()
    staged = raw.select("*", *[c.alias(f"_stg_{i}") for i, c in enumerate(staged_columns)])
    names = dict(zip(STAGED_LISTING_COLUMNS, [f"_stg_{i}" for i in range(len(staged_columns))]))
    joined = staged.join(known, staged[names["suburb_name"]] == known["_known_suburb"], "left")

    def failed(raw_col: str, staged_col: str):
        return ~is_null_or_token(raw_col) & F.col(names[staged_col]).isNull()

    price_blank = is_null_or_token("PRICE") | (F.translate(F.col("PRICE"), "$,", "") == "")
    reasons = F.array_compact(
        F.array(
            F.when(failed("SCRAPED_DATE", "scraped_date"), F.lit("bad_date")),
            F.when(
                failed("ACCOMMODATES", "accommodates")
                | failed("AVAILABILITY_30", "availability_30")
                | failed("NUMBER_OF_REVIEWS", "number_of_reviews")
                | failed("REVIEW_SCORES_RATING", "review_scores_rating"),
                F.lit("bad_number"),
            ),
            F.when(F.col(names["price_per_night"]).isNull() & ~price_blank, F.lit("bad_price")),
            F.when(F.col(names["price_per_night"]).isNull() & price_blank, F.lit("missing_price")),
            F.when(F.col("_known_suburb").isNull(), F.lit("unmapped_suburb")),
        )
    )
    return joined.select(
        *[F.col(names[c]).alias(c) for c in STAGED_LISTING_COLUMNS],
        F.col("SOURCE_FILE").alias("source_file"),
        F.col("PRICE").alias("price_text"),
        F.col("SCRAPED_DATE").alias("date_text"),
        reasons.alias("reasons"),
    )


def quarantine_split(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flagged listing rows into clean staged rows and those held back with their reasons."""
    clean = flagged.where(F.size("reasons") == 0).select(*STAGED_LISTING_COLUMNS)
    held = flagged.where(F.size("reasons") > 0)
    return clean, held.select("listing_id", "source_file", "price_text", "date_text", "reasons")
