-- Accepted and rejected shares of the distinct rows each batch delivered, before any version choice.
WITH unified AS (
  SELECT transaction_id, customer_id, product_id, event_ts, amount, payment_channel, device_id, is_fraud,
         coalesce(source_batch_id, 'initial') AS source_batch_id,
         CASE WHEN source_batch_id IS NULL THEN event_ts ELSE updated_at END AS updated_at
  FROM payments),
rows AS (SELECT DISTINCT * FROM unified),
known_customers AS (
  SELECT DISTINCT try_cast(trim(customer_id, ' ') AS BIGINT) AS id FROM shoppers
  WHERE regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+')),
ranked_goods AS (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY ingested_at DESC, price DESC NULLS LAST, category DESC, name DESC) AS rn
  FROM goods WHERE product_id IS NOT NULL),
known_products AS (SELECT product_id AS id FROM ranked_goods WHERE rn = 1 AND price > 0),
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
         THEN try_strptime(trim(updated_at, ' '), '%Y-%m-%d %H:%M:%S') END AS t_updated_at
  FROM rows r),
classified AS (
  SELECT source_batch_id,
    CASE WHEN t_id IS NULL THEN 'INVALID_TRANSACTION_ID'
         WHEN t_customer IS NULL THEN 'INVALID_CUSTOMER_ID'
         WHEN t_product IS NULL THEN 'INVALID_PRODUCT_ID'
         WHEN t_event_ts IS NULL THEN 'INVALID_EVENT_TS'
         WHEN t_amount IS NULL OR t_amount <= 0 THEN 'INVALID_AMOUNT'
         WHEN payment_channel IS NULL OR payment_channel NOT IN ('card', 'wallet', 'transfer') THEN 'INVALID_PAYMENT_CHANNEL'
         WHEN t_flag IS NULL OR t_flag NOT IN (0, 1) THEN 'INVALID_FRAUD_FLAG'
         WHEN t_updated_at IS NULL THEN 'INVALID_UPDATED_AT'
         WHEN t_customer NOT IN (SELECT id FROM known_customers) THEN 'UNKNOWN_CUSTOMER'
         WHEN t_product NOT IN (SELECT id FROM known_products) THEN 'UNKNOWN_PRODUCT'
    END AS quality_reason
  FROM typed)
SELECT source_batch_id, count(*)::BIGINT AS delivered,
       count(*) FILTER (WHERE quality_reason IS NULL)::BIGINT AS accepted,
       count(*) FILTER (WHERE quality_reason IS NOT NULL)::BIGINT AS rejected,
       round(CAST(count(*) FILTER (WHERE quality_reason IS NULL) AS DECIMAL(20, 0)) / count(*), 4)::DECIMAL(8, 4) AS accept_rate,
       round(CAST(count(*) FILTER (WHERE quality_reason IS NOT NULL) AS DECIMAL(20, 0)) / count(*), 4)::DECIMAL(8, 4) AS reject_rate
FROM classified GROUP BY source_batch_id
