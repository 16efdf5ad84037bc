SELECT category, count(*) AS product_count, sum(price)::DOUBLE AS price_sum, min(price)::DOUBLE AS price_min,
       max(price)::DOUBLE AS price_max, avg(price)::DOUBLE AS price_avg
FROM enriched WHERE price IS NOT NULL GROUP BY category
