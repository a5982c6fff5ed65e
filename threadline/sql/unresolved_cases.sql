-- Customer roots mentioning @NimbusHelp (any case) that no brand reply reaches.
WITH RECURSIVE m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY row_pos DESC) AS rn
    FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1
),
walk(tweet_id, cur, hops, visited) AS (
  SELECT tweet_id, tweet_id, 0, []::BIGINT[] FROM m
  UNION ALL
  SELECT w.tweet_id, m.in_response_to_tweet_id, w.hops + 1, list_append(w.visited, w.cur)
  FROM walk w JOIN m ON m.tweet_id = w.cur
  WHERE m.in_response_to_tweet_id IS NOT NULL AND NOT list_contains(w.visited, w.cur)
),
roots AS (SELECT tweet_id, arg_max(cur, hops) AS root_id FROM walk GROUP BY tweet_id),
answered AS (
  SELECT DISTINCT r.root_id
  FROM m b JOIN roots r ON r.tweet_id = b.in_response_to_tweet_id
  JOIN m c ON c.tweet_id = r.root_id AND c.inbound
  WHERE b.author_id = 'NimbusHelp'
)
SELECT tweet_id AS case_id, author_id AS customer_id, text AS customer_text, created_at,
       '' AS first_agent_reply, []::VARCHAR[] AS agent_replies, false AS is_resolved
FROM m
WHERE inbound AND in_response_to_tweet_id IS NULL AND contains(lower(text), lower('@NimbusHelp'))
  AND tweet_id NOT IN (SELECT root_id FROM answered)
