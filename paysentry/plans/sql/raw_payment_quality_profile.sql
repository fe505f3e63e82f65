-- Row count, distinct raw ids and values that are NULL or do not cast, over raw payments.
SELECT
  count(*)::BIGINT AS total_rows,
  count(DISTINCT transaction_id)::BIGINT AS distinct_ids,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(transaction_id, ' '), '[+-]?[0-9]+'), false)
                   OR try_cast(trim(transaction_id, ' ') AS BIGINT) IS NULL)::BIGINT AS bad_transaction_id,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+'), false)
                   OR try_cast(trim(customer_id, ' ') AS BIGINT) IS NULL)::BIGINT AS bad_customer_id,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(product_id, ' '), '[+-]?[0-9]+'), false)
                   OR try_cast(trim(product_id, ' ') AS BIGINT) IS NULL)::BIGINT AS bad_product_id,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(event_ts, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
                   OR try_strptime(trim(event_ts, ' '), '%Y-%m-%d %H:%M:%S') IS NULL)::BIGINT AS bad_event_ts,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
                   OR try_cast(trim(amount, ' ') AS DECIMAL(38, 10)) IS NULL)::BIGINT AS bad_amount,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(is_fraud, ' '), '[+-]?[0-9]+'), false)
                   OR try_cast(trim(is_fraud, ' ') AS INTEGER) IS NULL)::BIGINT AS bad_is_fraud
FROM payments
