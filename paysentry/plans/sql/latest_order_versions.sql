-- The newest usable version of each order, its typed total and whether it matches its items.
WITH parsed AS (
  SELECT line_id, raw_json FROM order_docs
  WHERE raw_json IS NOT NULL AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'),
usable AS (
  SELECT line_id, raw_json,
         try_cast(json_extract(raw_json, '$.order_id') AS BIGINT) AS order_id,
         json_extract_string(raw_json, '$.status') AS status,
         try_strptime(json_extract_string(raw_json, '$.updated_at'), '%Y-%m-%dT%H:%M:%SZ') AS updated_at,
         try_strptime(json_extract_string(raw_json, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') AS created_at,
         try_cast(json_extract(raw_json, '$.customer_id') AS BIGINT) AS customer_id,
         try_cast(trim(json_extract_string(raw_json, '$.total'), ' ') AS DECIMAL(12, 2)) AS total,
         json_extract_string(raw_json, '$.coupon') AS coupon
  FROM parsed
  WHERE json_type(raw_json, '$.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
    AND regexp_full_match(trim(json_extract_string(raw_json, '$.total'), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND try_cast(trim(json_extract_string(raw_json, '$.total'), ' ') AS DECIMAL(12, 2)) IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, line_id DESC) AS rn,
         count(*) OVER (PARTITION BY order_id) AS versions
  FROM usable),
latest AS (SELECT * FROM ranked WHERE rn = 1),
item_totals AS (
  SELECT order_id,
         sum(coalesce(try_cast(json_extract(item, '$.quantity') AS DECIMAL(20, 0))
                      * try_cast(json_extract_string(item, '$.unit_price') AS DECIMAL(20, 6)), 0)) AS t
  FROM (SELECT order_id, unnest(json_extract(raw_json, '$.items[*]')) AS item FROM latest)
  GROUP BY order_id)
SELECT l.order_id, l.line_id, l.status, l.customer_id, l.created_at, l.total,
       CAST(round(coalesce(i.t, 0), 2) AS DECIMAL(12, 2)) AS items_total,
       l.total = CAST(round(coalesce(i.t, 0), 2) AS DECIMAL(12, 2)) AS total_matches,
       l.versions::BIGINT AS versions, coalesce(length(l.coupon), 0) > 0 AS has_coupon
FROM latest l LEFT JOIN item_totals i USING (order_id)
