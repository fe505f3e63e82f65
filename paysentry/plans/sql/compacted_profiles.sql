-- The profile table rebuilt from its change feed: last non-pre-image change per customer, deletes dropped.
WITH once AS (
  SELECT min(change_id) AS change_id, customer_id, country, segment, email, _change_type, _commit_version
  FROM profile_feed
  GROUP BY customer_id, country, segment, email, _change_type, _commit_version, _commit_timestamp),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC, change_id DESC) AS rn
  FROM once WHERE _change_type <> 'update_preimage')
SELECT customer_id, country, segment, email, _commit_version AS last_version
FROM ranked WHERE rn = 1 AND _change_type IN ('insert', 'update_postimage')
