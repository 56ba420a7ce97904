"""What each trait of a listing adds to its nightly price, all else equal."""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIT_COLUMNS = ("accommodates", "room_type", "lga_name", "month_year")
RESULT_SCHEMA = "kind string, trait string, fact_rows bigint, price_factor double"


def amenity_names(c: str) -> F.Column:
    """The names in a JSON array of texts; NULL for any other text."""
    parsed = F.try_parse_json(c)
    return F.when(F.schema_of_variant(parsed) == "ARRAY<STRING>", F.try_variant_get(parsed, "$", "array<string>"))


def listing_month_amenities(raw: DataFrame, listing_id: F.Column, month_year: F.Column) -> DataFrame:
    """Distinct amenity names of each listing and month over all its scrapes;
    text that is not a JSON array of texts names none."""
    return (
        raw.select(listing_id.alias("of_listing"), month_year.alias("of_month"), F.explode(amenity_names("AMENITIES")).alias("amenity"))
        .where("amenity is not null")
        .groupBy("of_listing", "of_month")
        .agg(F.collect_set("amenity").alias("amenities"))
    )


def priced_traits(fact: DataFrame, amenities: DataFrame) -> DataFrame:
    """The logarithm of each priced fact row's price and its traits, as ``kind:value``."""
    same = F.col("listing_id").eqNullSafe(F.col("of_listing")) & F.col("month_year").eqNullSafe(F.col("of_month"))
    own = F.array_compact(F.array(*(F.concat(F.lit(f"{c}:"), F.col(c).cast("string")) for c in TRAIT_COLUMNS)))
    offered = F.transform(F.coalesce("amenities", F.array().cast("array<string>")), lambda a: F.concat(F.lit("amenity:"), a))
    return fact.where("price_per_night > 0").join(amenities, same, "left").select(
        F.log(F.col("price_per_night").cast("double")).alias("log_price"), F.concat(own, offered).alias("traits")
    )


def price_drivers(rows: DataFrame) -> DataFrame:
    """One row per trait: how many rows have it and the factor it puts on the price.

    Ridge regression with a penalty of 1 on each weight and none on the
    intercept. ``rows`` is read several times, so it should be stored. Only
    the traits and their weights reach Spark's driver.
    """
    spark = rows.sparkSession
    counts = rows.select(F.explode("traits").alias("trait")).groupBy("trait").count().orderBy("trait").collect()
    if not counts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    vectors = CountVectorizerModel.from_vocabulary([r["trait"] for r in counts], inputCol="traits", outputCol="features")
    # The loss is a mean over the rows, so the penalty is shared out likewise;
    # the estimator divides it by the label's deviation.
    number, deviation = rows.agg(F.count("*"), F.stddev_pop("log_price")).first()
    regression = LinearRegression(
        labelCol="log_price", regParam=deviation / number, elasticNetParam=0.0, standardization=False, tol=1e-12, maxIter=1000
    )
    weights = regression.fit(vectors.transform(rows)).coefficients
    drivers = [(*r["trait"].split(":", 1), r["count"], math.exp(w)) for r, w in zip(counts, weights)]
    return spark.createDataFrame(drivers, RESULT_SCHEMA)
