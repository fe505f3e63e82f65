-- Change rows between the profile table at versions 30 and 60.
WITH feed AS (SELECT * FROM profile_feed WHERE _change_type <> 'update_preimage'),
state_a AS (
  SELECT customer_id, country, segment, email FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC, change_id DESC) AS rn
    FROM feed WHERE _commit_version <= 30) WHERE rn = 1 AND _change_type <> 'delete'),
state_b AS (
  SELECT customer_id, country, segment, email FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC, change_id DESC) AS rn
    FROM feed WHERE _commit_version <= 60) WHERE rn = 1 AND _change_type <> 'delete'),
j AS (
  SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, a.customer_id IS NOT NULL AS in_a,
         b.customer_id IS NOT NULL AS in_b, a.country AS ac, a.segment AS as_, a.email AS ae,
         b.country AS bc, b.segment AS bs, b.email AS be
  FROM state_a a FULL OUTER JOIN state_b b ON a.customer_id = b.customer_id)
SELECT customer_id, bc AS country, bs AS segment, be AS email, 'insert' AS _change_type, 60::BIGINT AS _commit_version
FROM j WHERE NOT in_a
UNION ALL
SELECT customer_id, ac, as_, ae, 'delete', 60 FROM j WHERE NOT in_b
UNION ALL
SELECT customer_id, ac, as_, ae, 'update_preimage', 60 FROM j
WHERE in_a AND in_b AND (ac IS DISTINCT FROM bc OR as_ IS DISTINCT FROM bs OR ae IS DISTINCT FROM be)
UNION ALL
SELECT customer_id, bc, bs, be, 'update_postimage', 60 FROM j
WHERE in_a AND in_b AND (ac IS DISTINCT FROM bc OR as_ IS DISTINCT FROM bs OR ae IS DISTINCT FROM be)
