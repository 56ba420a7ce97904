SELECT listing_id, month_year, count(*) AS rows FROM staged
WHERE listing_id IS NOT NULL AND month_year IS NOT NULL GROUP BY ALL HAVING count(*) > 1
