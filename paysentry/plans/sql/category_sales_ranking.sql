-- Sales per product category from raw payments through Silver, ranked by amount.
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
    FROM goods WHERE product_id IS NOT NULL) WHERE rn = 1 AND price > 0),
typed AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(trim(transaction_id, ' '), '[+-]?[0-9]+') THEN try_cast(trim(transaction_id, ' ') AS BIGINT) END AS t_id,
    CASE WHEN regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+') THEN try_cast(trim(customer_id, ' ') AS BIGINT) END AS t_customer,
    CASE WHEN regexp_full_match(trim(product_id, ' '), '[+-]?[0-9]+') THEN try_cast(trim(product_id, ' ') AS BIGINT) END AS t_product,
    CASE WHEN regexp_full_match(trim(event_ts, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(trim(event_ts, ' '), '%Y-%m-%d %H:%M:%S') END AS t_event_ts,
    CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(amount, ' ') AS DECIMAL(12, 2)) END AS t_amount,
    CASE WHEN regexp_full_match(trim(is_fraud, ' '), '[+-]?[0-9]+') THEN try_cast(trim(is_fraud, ' ') AS INTEGER) END AS t_flag,
    CASE WHEN regexp_full_match(trim(updated_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(trim(updated_at, ' '), '%Y-%m-%d %H:%M:%S') END AS t_updated_at,
    CASE WHEN source_batch_id = 'initial' THEN '' ELSE source_batch_id END AS batch_sort
  FROM rows r),
classified AS (
  SELECT *,
    CASE WHEN t_id IS NULL THEN 'INVALID_TRANSACTION_ID'
         WHEN t_customer IS NULL THEN 'INVALID_CUSTOMER_ID'
         WHEN t_product IS NULL THEN 'INVALID_PRODUCT_ID'
         WHEN t_event_ts IS NULL THEN 'INVALID_EVENT_TS'
         WHEN t_amount IS NULL OR t_amount <= 0 THEN 'INVALID_AMOUNT'
         WHEN payment_channel IS NULL OR payment_channel NOT IN ('card', 'wallet', 'transfer') THEN 'INVALID_PAYMENT_CHANNEL'
         WHEN t_flag IS NULL OR t_flag NOT IN (0, 1) THEN 'INVALID_FRAUD_FLAG'
         WHEN t_updated_at IS NULL THEN 'INVALID_UPDATED_AT'
         WHEN t_customer NOT IN (SELECT customer_id FROM customers) THEN 'UNKNOWN_CUSTOMER'
         WHEN t_product NOT IN (SELECT product_id FROM products) THEN 'UNKNOWN_PRODUCT'
    END AS quality_reason,
    CASE WHEN t_id IS NOT NULL THEN 'id:' || t_id
         ELSE 'raw:' || concat_ws('|', coalesce(transaction_id, '<null>'), coalesce(customer_id, '<null>'),
                                  coalesce(product_id, '<null>'), coalesce(event_ts, '<null>'), coalesce(amount, '<null>'),
                                  coalesce(payment_channel, '<null>'), coalesce(device_id, '<null>'),
                                  coalesce(is_fraud, '<null>'), source_batch_id, coalesce(updated_at, '<null>')) END AS rkey
  FROM typed),
key_steps AS (SELECT DISTINCT rkey, batch_sort AS step FROM classified),
newest AS (
  SELECT * FROM (
    SELECT k.step, c.*, row_number() OVER (
      PARTITION BY k.rkey, k.step
      ORDER BY c.t_updated_at DESC NULLS LAST, c.batch_sort DESC, c.ingested_at DESC,
               c.transaction_id DESC NULLS LAST, c.customer_id DESC NULLS LAST, c.product_id DESC NULLS LAST,
               c.event_ts DESC NULLS LAST, c.amount DESC NULLS LAST, c.payment_channel DESC NULLS LAST,
               c.device_id DESC NULLS LAST, c.is_fraud DESC NULLS LAST, c.updated_at DESC NULLS LAST) AS rn
    FROM key_steps k JOIN classified c ON c.rkey = k.rkey AND c.batch_sort <= k.step)
  WHERE rn = 1),
silver AS (
  SELECT t_id AS transaction_id, t_customer AS customer_id, t_product AS product_id, t_event_ts AS event_ts,
         t_amount AS amount, payment_channel, device_id, t_flag AS is_fraud, source_batch_id, t_updated_at AS updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY rkey ORDER BY t_updated_at DESC, step ASC) AS pick
        FROM newest WHERE quality_reason IS NULL)
  WHERE pick = 1)
SELECT p.category, count(*)::BIGINT AS transactions, CAST(sum(s.amount) AS DECIMAL(18, 2)) AS total_amount,
       sum(s.is_fraud)::BIGINT AS fraud_transactions,
       CAST(row_number() OVER (ORDER BY sum(s.amount) DESC, p.category ASC) AS INTEGER) AS rank
FROM silver s JOIN customers c USING (customer_id) JOIN products p USING (product_id)
GROUP BY p.category
