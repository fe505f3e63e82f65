-- Newest delivery per typed customer id, with a strictly valid creation date and a cleaned email.
WITH typed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+')
                 THEN try_cast(trim(customer_id, ' ') AS BIGINT) END AS cid
  FROM shoppers),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY ingested_at DESC, source_file DESC,
                               email DESC NULLS LAST, country DESC NULLS LAST, segment DESC NULLS LAST,
                               created_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
  FROM typed WHERE cid IS NOT NULL)
SELECT cid AS customer_id, country, segment,
       CASE WHEN regexp_full_match(trim(created_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trim(created_date, ' '), '%Y-%m-%d') AS DATE) END AS created_date,
       lower(trim(email, ' ')) AS email
FROM ranked WHERE rn = 1
