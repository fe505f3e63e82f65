-- Absent, explicit-null, empty-text and present counts per field path over JSON object lines.
WITH objs AS (SELECT raw_json FROM order_docs WHERE json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'),
paths AS (SELECT unnest(['coupon', 'device', 'updated_at', 'customer_snapshot.loyalty_level', 'total']) AS path),
st AS (
  SELECT path,
         CASE WHEN json_type(raw_json, '$.' || path) IS NULL THEN 'absent'
              WHEN json_type(raw_json, '$.' || path) = 'NULL' THEN 'explicit_null'
              WHEN json_type(raw_json, '$.' || path) = 'VARCHAR'
                   AND json_extract_string(raw_json, '$.' || path) = '' THEN 'empty_text'
              ELSE 'present' END AS state
  FROM objs, paths)
SELECT path,
       count(*) FILTER (WHERE state = 'absent')::BIGINT AS absent,
       count(*) FILTER (WHERE state = 'explicit_null')::BIGINT AS explicit_null,
       count(*) FILTER (WHERE state = 'empty_text')::BIGINT AS empty_text,
       count(*) FILTER (WHERE state = 'present')::BIGINT AS present
FROM st GROUP BY path
