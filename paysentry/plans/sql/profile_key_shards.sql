-- Shard of every profile key: first 32 bits of its MD5 modulo 4.
WITH unified AS (
  SELECT transaction_id, customer_id, product_id, event_ts, amount, payment_channel, device_id, is_fraud,
         coalesce(source_batch_id, 'initial') AS source_batch_id,
         CASE WHEN source_batch_id IS NULL THEN event_ts ELSE updated_at END AS updated_at, ingested_at
  FROM payments),
rows AS (
  SELECT transaction_id, customer_id, product_id, event_ts, amount, payment_channel, device_id, is_fraud,
         source_batch_id, updated_at, max(ingested_at) AS ingested_at
  FROM unified
  GROUP BY ALL),
typed_customers AS (
  SELECT CASE WHEN regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+') THEN try_cast(trim(customer_id, ' ') AS BIGINT) END AS cid,
         country, segment, created_date, email, source_file, ingested_at
  FROM shoppers),
customers AS (
  SELECT cid AS customer_id, country, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY ingested_at DESC, source_file DESC, email DESC NULLS LAST,
                                 country DESC NULLS LAST, segment DESC NULLS LAST, created_date DESC NULLS LAST) AS rn
    FROM typed_customers WHERE cid IS NOT NULL) WHERE rn = 1),
products AS (
  SELECT product_id, category, CAST(price AS DECIMAL(12, 2)) AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY ingested_at DESC, price DESC NULLS LAST, category DESC, name DESC) AS rn
    FROM goods WHERE product_id IS NOT NULL) WHERE rn = 1 AND price > 0)
SELECT 'customer:' || customer_id AS key, ('0x' || substr(md5('customer:' || customer_id), 1, 8))::BIGINT AS hash,
       CAST(('0x' || substr(md5('customer:' || customer_id), 1, 8))::BIGINT % 4 AS INTEGER) AS shard
FROM customers
