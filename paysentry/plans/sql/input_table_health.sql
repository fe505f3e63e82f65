-- Row count and first-column health of each required input table.
WITH k AS (
  SELECT 'shoppers' AS t, customer_id::VARCHAR AS v FROM shoppers
  UNION ALL SELECT 'goods', product_id::VARCHAR FROM goods
  UNION ALL SELECT 'payments', transaction_id::VARCHAR FROM payments
  UNION ALL SELECT 'app_events', event_id::VARCHAR FROM app_events
  UNION ALL SELECT 'stream_lines', line_id::VARCHAR FROM stream_lines
  UNION ALL SELECT 'order_docs', line_id::VARCHAR FROM order_docs
  UNION ALL SELECT 'profile_feed', change_id::VARCHAR FROM profile_feed
  UNION ALL SELECT 'chargeback_labels', transaction_id::VARCHAR FROM chargeback_labels),
per AS (SELECT t, v, count(*) AS n FROM k GROUP BY t, v)
SELECT t AS table_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (WHERE v IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE v IS NOT NULL)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE v IS NOT NULL AND n > 1)::BIGINT AS repeated_keys,
       sum(n) > 0 AS passed
FROM per GROUP BY t
