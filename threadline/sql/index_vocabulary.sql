-- The 8000 most frequent words and word pairs of the corpus (stop words removed) with df and idf.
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
  WHERE b.author_id = 'NimbusHelp'
),
grouped AS (
  SELECT root_id, (list(text ORDER BY row_pos))[1] AS first_agent_reply,
         coalesce(list(text ORDER BY row_pos) FILTER (WHERE text IS NOT NULL), []::VARCHAR[]) AS agent_replies
  FROM replies GROUP BY root_id
),
cases AS (
  SELECT c.tweet_id AS case_id, c.author_id AS customer_id, c.text AS customer_text, c.created_at,
         g.first_agent_reply, g.agent_replies, c.row_pos AS root_pos
  FROM grouped g JOIN m c ON c.tweet_id = g.root_id
  WHERE c.inbound AND c.text IS NOT NULL
    AND length(regexp_replace(c.text, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) > 10
    AND NOT starts_with(regexp_replace(c.text, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), 'http')
),
held AS (SELECT case_id FROM eval_cases UNION SELECT case_id FROM human_scores),
corpus AS (
  SELECT (row_number() OVER (ORDER BY root_pos, case_id) - 1)::BIGINT AS doc_pos, case_id,
         customer_text AS text, first_agent_reply AS reply
  FROM cases WHERE case_id NOT IN (SELECT case_id FROM held)
),
stop AS (SELECT list(pattern) AS words FROM intent_rules WHERE ruleset = 'stop_words'),
toks AS (
  SELECT doc_pos, list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}'), lambda w: NOT list_contains(stop.words, w)) AS w
  FROM corpus, stop
),
terms AS (
  SELECT doc_pos, unnest(list_concat(w, CASE WHEN len(w) > 1 THEN list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]) ELSE []::VARCHAR[] END)) AS term
  FROM toks
),
tf AS (SELECT doc_pos, term, count(*) AS tf FROM terms GROUP BY ALL),
ndocs AS (SELECT count(*)::DOUBLE AS n FROM corpus),
vocab AS (
  SELECT term, sum(tf)::BIGINT AS frequency, count(*)::BIGINT AS df,
         row_number() OVER (ORDER BY sum(tf) DESC, term)::INTEGER AS vocab_rank,
         ln((1 + (SELECT n FROM ndocs)) / (1 + count(*))) + 1 AS tfidf_idf
  FROM tf GROUP BY term QUALIFY vocab_rank <= 8000
)
SELECT term, frequency, df, vocab_rank, tfidf_idf FROM vocab
