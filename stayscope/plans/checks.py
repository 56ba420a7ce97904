"""The declared data checks of the staged and gold tables."""

from stayscope.operators.quality import Check

# The declared checks of the staged and gold tables.
DECLARED_CHECKS = (
    Check("stg_listings", ("listing_id",), "unique"),
    Check("stg_listings", ("listing_id",), "not_null"),
    Check("stg_listings", ("price_per_night",), "not_null"),
    Check("stg_census", ("lga_code",), "unique"),
    Check("stg_census", ("lga_code",), "not_null"),
    Check("stg_lga_codes", ("lga_code",), "unique"),
    Check("stg_lga_codes", ("lga_code",), "not_null"),
    Check("stg_lga_suburb", ("suburb_name",), "not_null"),
    Check("stg_lga_suburb", ("lga_name",), "not_null"),
    Check("dim_lga_profile", ("lga_code",), "unique"),
    Check("dim_lga_profile", ("lga_code",), "not_null"),
    Check("dim_listings", ("listing_id", "month_year"), "unique"),
    Check("dim_listings", ("listing_id",), "not_null"),
    Check("fact", ("listing_id", "month_year"), "unique"),
    Check("fact", ("listing_id",), "not_null"),
    Check("fact", ("lga_code",), "not_null"),
)
