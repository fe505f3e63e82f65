-- Revenue and quantity per item category over the newest version of each usable paid order document.
WITH parsed AS (
  SELECT line_id, raw_json FROM order_docs
  WHERE raw_json IS NOT NULL AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'),
usable AS (
  SELECT line_id, raw_json,
         try_cast(json_extract(raw_json, '$.order_id') AS BIGINT) AS order_id,
         json_extract_string(raw_json, '$.status') AS status,
         try_strptime(json_extract_string(raw_json, '$.updated_at'), '%Y-%m-%dT%H:%M:%SZ') AS updated_at
  FROM parsed
  WHERE json_type(raw_json, '$.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
    AND regexp_full_match(trim(json_extract_string(raw_json, '$.total'), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND try_cast(trim(json_extract_string(raw_json, '$.total'), ' ') AS DECIMAL(12, 2)) IS NOT NULL),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY updated_at DESC NULLS LAST, line_id DESC) AS rn
    FROM usable) WHERE rn = 1 AND status = 'paid'),
items AS (
  SELECT l.order_id, unnest(json_extract(l.raw_json, '$.items[*]')) AS item FROM latest l)
SELECT json_extract_string(item, '$.category') AS category, count(DISTINCT order_id)::BIGINT AS orders,
       count(*)::BIGINT AS items, sum(try_cast(json_extract(item, '$.quantity') AS BIGINT))::BIGINT AS quantity,
       CAST(round(sum(try_cast(json_extract(item, '$.quantity') AS DECIMAL(20, 0))
                      * try_cast(json_extract_string(item, '$.unit_price') AS DECIMAL(20, 6))), 2) AS DECIMAL(18, 2)) AS revenue
FROM items GROUP BY 1
