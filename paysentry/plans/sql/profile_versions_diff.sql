-- Rows of the profile table occurring more often at version 30 than at 60, or the reverse.
WITH feed AS (SELECT * FROM profile_feed WHERE _change_type <> 'update_preimage'),
state_a AS (
  SELECT customer_id, country, segment, email, _change_type FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC, change_id DESC) AS rn
    FROM feed WHERE _commit_version <= 30) WHERE rn = 1 AND _change_type <> 'delete'),
state_b AS (
  SELECT customer_id, country, segment, email, _change_type FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC, change_id DESC) AS rn
    FROM feed WHERE _commit_version <= 60) WHERE rn = 1 AND _change_type <> 'delete'),
counts AS (
  SELECT customer_id, country, segment, email, sum(a) AS na, sum(b) AS nb FROM (
    SELECT customer_id, country, segment, email, 1 AS a, 0 AS b FROM state_a
    UNION ALL SELECT customer_id, country, segment, email, 0, 1 FROM state_b)
  GROUP BY customer_id, country, segment, email)
SELECT 'only_a' AS side, customer_id, country, segment, email, (na - nb)::BIGINT AS copies FROM counts WHERE na > nb
UNION ALL
SELECT 'only_b', customer_id, country, segment, email, (nb - na)::BIGINT FROM counts WHERE nb > na
