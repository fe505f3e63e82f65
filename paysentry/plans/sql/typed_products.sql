-- Newest delivery per product id (ties: highest price), kept only when its price is positive.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY ingested_at DESC, price DESC NULLS LAST, category DESC, name DESC) AS rn
  FROM goods WHERE product_id IS NOT NULL)
SELECT product_id, category, CAST(price AS DECIMAL(12, 2)) AS price FROM ranked WHERE rn = 1 AND price > 0
