-- Changes per table version and change type, distinct customers, and the latest version.
WITH once AS (
  SELECT min(change_id) AS change_id, customer_id, _change_type, _commit_version, _commit_timestamp
  FROM profile_feed
  GROUP BY customer_id, country, segment, email, _change_type, _commit_version, _commit_timestamp)
SELECT _commit_version, max(_commit_timestamp) AS _commit_timestamp,
       count(*) FILTER (WHERE _change_type = 'insert')::BIGINT AS inserts,
       count(*) FILTER (WHERE _change_type = 'update_preimage')::BIGINT AS update_preimages,
       count(*) FILTER (WHERE _change_type = 'update_postimage')::BIGINT AS update_postimages,
       count(*) FILTER (WHERE _change_type = 'delete')::BIGINT AS deletes,
       count(DISTINCT customer_id)::BIGINT AS customers,
       _commit_version = (SELECT max(_commit_version) FROM profile_feed) AS is_latest
FROM once GROUP BY _commit_version
