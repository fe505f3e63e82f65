-- Change rows of an update, a delete and an insert applied to the compacted profile table.
WITH once AS (
  SELECT min(change_id) AS change_id, customer_id, country, segment, email, _change_type, _commit_version
  FROM profile_feed
  GROUP BY customer_id, country, segment, email, _change_type, _commit_version, _commit_timestamp),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC, change_id DESC) AS rn
  FROM once WHERE _change_type <> 'update_preimage'),
state AS (
  SELECT customer_id, country, segment, email
  FROM ranked WHERE rn = 1 AND _change_type IN ('insert', 'update_postimage')),
updated AS (SELECT * FROM state WHERE country = 'UY' AND segment = 'regular'),
after_update AS (
  SELECT customer_id, country, CASE WHEN country = 'UY' AND segment = 'regular' THEN 'premium' ELSE segment END AS segment,
         email FROM state)
SELECT customer_id, country, segment, email, 'update_preimage' AS _change_type, 61::BIGINT AS _commit_version FROM updated
UNION ALL
SELECT customer_id, country, 'premium', email, 'update_postimage', 61 FROM updated
UNION ALL
SELECT customer_id, country, segment, email, 'delete', 62 FROM after_update WHERE email IS NULL
UNION ALL
SELECT 999999999999999, 'AR', 'new', 'new@example.test', 'insert', 63
