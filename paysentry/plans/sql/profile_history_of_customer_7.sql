-- Successive states of customer 7's profile through the change feed.
WITH once AS (
  SELECT min(change_id) AS change_id, customer_id, country, segment, email, _change_type, _commit_version,
         _commit_timestamp
  FROM profile_feed
  GROUP BY customer_id, country, segment, email, _change_type, _commit_version, _commit_timestamp)
SELECT CAST(row_number() OVER (ORDER BY _commit_version, change_id) AS INTEGER) AS step, _commit_version,
       _commit_timestamp, _change_type, country, segment, email
FROM once WHERE customer_id = 7 AND _change_type <> 'update_preimage'
