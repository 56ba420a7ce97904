SELECT * FROM listing_months
