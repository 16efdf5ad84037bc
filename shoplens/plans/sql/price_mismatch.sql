SELECT p.product_id, m.base_price, p.amount, p.currency, p.amount::DOUBLE - m.base_price AS diff
FROM product_prices p JOIN meta_latest m USING (product_id)
WHERE p.amount IS NOT NULL AND (m.base_price IS NULL OR round(m.base_price::DECIMAL(38,10), 2) <> p.amount)
