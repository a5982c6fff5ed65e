-- Resolved cases of NimbusHelp: customer root plus the brand's replies below it, cleaned.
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
replies AS (
  SELECT r.root_id, b.row_pos, b.text
  FROM m b JOIN roots r ON r.tweet_id = b.in_response_to_tweet_id
  WHERE b.author_id = 'NimbusHelp' AND b.in_response_to_tweet_id IS NOT NULL
),
grouped AS (
  SELECT root_id, (list(text ORDER BY row_pos))[1] AS first_agent_reply,
         coalesce(list(text ORDER BY row_pos) FILTER (WHERE text IS NOT NULL), []::VARCHAR[]) AS agent_replies
  FROM replies GROUP BY root_id
)
SELECT c.tweet_id AS case_id, c.author_id AS customer_id, c.text AS customer_text, c.created_at,
       g.first_agent_reply, g.agent_replies, true AS is_resolved
FROM grouped g JOIN m c ON c.tweet_id = g.root_id
WHERE c.inbound AND c.text IS NOT NULL
  AND length(regexp_replace(c.text, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) > 10
  AND NOT starts_with(regexp_replace(c.text, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), 'http')
