-- Outbound volume, linked replies and distinct customers replying to each brand handle.
WITH m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY row_pos DESC) AS rn
    FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1
),
vol AS (
  SELECT author_id, count(*) AS outbound, count(in_response_to_tweet_id) AS linked
  FROM m WHERE NOT inbound GROUP BY author_id
),
reach AS (
  SELECT b.author_id, count(DISTINCT c.author_id) AS customers
  FROM m c JOIN m b ON b.tweet_id = c.in_response_to_tweet_id AND NOT b.inbound
  WHERE c.inbound GROUP BY b.author_id
)
SELECT v.author_id, v.outbound::BIGINT AS outbound, v.linked::BIGINT AS linked,
       v.linked / v.outbound AS link_rate, coalesce(r.customers, 0)::BIGINT AS customers
FROM vol v LEFT JOIN reach r USING (author_id)
