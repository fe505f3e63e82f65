-- Status of each raw order line, and typed fields of the usable ones.
WITH parsed AS (
  SELECT line_id, raw_json,
         CASE WHEN raw_json IS NULL OR NOT json_valid(raw_json) THEN 'broken_json'
              WHEN json_type(raw_json) = 'NULL' THEN 'null_root'
              WHEN json_type(raw_json) = 'ARRAY' THEN 'array_root'
              WHEN json_type(raw_json) <> 'OBJECT' THEN 'not_object' END AS root
  FROM order_docs),
totals AS (
  SELECT *,
         CASE WHEN root IS NULL
                   AND json_type(raw_json, '$.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                   AND regexp_full_match(trim(json_extract_string(raw_json, '$.total'), ' '),
                                         '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN try_cast(trim(json_extract_string(raw_json, '$.total'), ' ') AS DECIMAL(12, 2)) END AS total
  FROM parsed)
SELECT line_id,
       coalesce(root, CASE WHEN total IS NULL THEN 'bad_total' ELSE 'usable' END) AS status,
       CASE WHEN root IS NULL AND total IS NOT NULL THEN try_cast(json_extract(raw_json, '$.order_id') AS BIGINT) END AS order_id,
       CASE WHEN root IS NULL AND total IS NOT NULL THEN json_extract_string(raw_json, '$.status') END AS order_status,
       CASE WHEN root IS NULL AND total IS NOT NULL THEN try_cast(json_extract(raw_json, '$.customer_id') AS BIGINT) END AS customer_id,
       CASE WHEN root IS NULL THEN total END AS total,
       CASE WHEN root IS NULL AND total IS NOT NULL
            THEN CAST(coalesce(json_array_length(raw_json, '$.items'), 0) AS INTEGER) END AS items
FROM totals
