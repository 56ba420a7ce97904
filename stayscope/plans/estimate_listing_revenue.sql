SELECT listing_id, month_year, has_availability, availability_30, price_per_night, booked_nights, estimated_revenue
FROM revenue
