-- One row per non-NULL tweet_id: the copy with the largest row_pos.
SELECT tweet_id, author_id, inbound, created_at, text, in_response_to_tweet_id, row_pos
FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY row_pos DESC) AS rn
  FROM tweets WHERE tweet_id IS NOT NULL
) WHERE rn = 1
