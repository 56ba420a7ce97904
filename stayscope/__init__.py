"""Short-stay rental market analytics on Spark.

Monthly listing extracts, a suburb-to-area map and census tables go through
raw (bronze), clean (silver) and business (gold) layers: typed staging,
listing-month deduplication, a fact enriched with area census values,
monthly marts, type-2 change histories, data-quality checks and market
reports, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
