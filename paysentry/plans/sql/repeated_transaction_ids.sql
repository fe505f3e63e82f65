-- Typed transaction ids occurring in two or more raw payment rows, with distinct raw versions.
WITH typed AS (
  SELECT CASE WHEN regexp_full_match(trim(transaction_id, ' '), '[+-]?[0-9]+')
              THEN try_cast(trim(transaction_id, ' ') AS BIGINT) END AS id,
         concat_ws('|', coalesce(transaction_id, '<null>'), coalesce(customer_id, '<null>'),
                   coalesce(product_id, '<null>'), coalesce(event_ts, '<null>'), coalesce(amount, '<null>'),
                   coalesce(payment_channel, '<null>'), coalesce(device_id, '<null>'), coalesce(is_fraud, '<null>'),
                   coalesce(source_batch_id, '<null>'), coalesce(updated_at, '<null>')) AS version
  FROM payments)
SELECT id AS transaction_id, count(*)::BIGINT AS occurrences, count(DISTINCT version)::BIGINT AS distinct_versions
FROM typed WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
