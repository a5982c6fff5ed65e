-- Walk each message up its parent chain until a NULL parent, a missing id or a revisited id.
WITH RECURSIVE m AS (
  SELECT tweet_id, in_response_to_tweet_id AS parent
  FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY row_pos DESC) AS rn
        FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1
),
walk(tweet_id, cur, hops, visited) AS (
  SELECT tweet_id, tweet_id, 0, []::BIGINT[] FROM m
  UNION ALL
  SELECT w.tweet_id, m.parent, w.hops + 1, list_append(w.visited, w.cur)
  FROM walk w JOIN m ON m.tweet_id = w.cur
  WHERE m.parent IS NOT NULL AND NOT list_contains(w.visited, w.cur)
)
SELECT tweet_id, root_id, hops, root_id IN (SELECT tweet_id FROM m) AS root_found
FROM (SELECT tweet_id, arg_max(cur, hops) AS root_id, max(hops)::BIGINT AS hops FROM walk GROUP BY tweet_id)
