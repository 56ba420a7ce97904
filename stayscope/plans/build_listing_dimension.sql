SELECT listing_id, month_year, host_id, host_name, room_type, property_type, suburb_name, accommodates, price_per_night
FROM listing_months
