SELECT 'Audio' AS category, coalesce(avg(price::DOUBLE), 0.0) AS avg_price
FROM enriched WHERE category = 'Audio' AND price IS NOT NULL
