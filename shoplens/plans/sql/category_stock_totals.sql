SELECT category, count(*) AS products, count(*) FILTER (WHERE total_stock <= 0) AS out_of_stock,
       sum(total_stock)::BIGINT AS total_units
FROM enriched GROUP BY category
