-- Top 20 first-three-word phrases of NimbusHelp replies (leading @mention dropped).
WITH m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY row_pos DESC) AS rn
    FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1
),
w AS (
  SELECT list_filter(
           regexp_split_to_array(lower(regexp_replace(regexp_replace(text, '^@[\p{L}\p{N}_]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*', ''),
             '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')),
             '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'),
           lambda x: x <> '') AS words
  FROM m WHERE author_id = 'NimbusHelp' AND text IS NOT NULL
),
p AS (
  SELECT array_to_string(words[1:3], ' ') AS phrase, count(*) AS replies
  FROM w WHERE len(words) >= 3 GROUP BY 1
)
SELECT phrase_rank::INTEGER AS phrase_rank, phrase, replies::BIGINT AS replies FROM (
  SELECT row_number() OVER (ORDER BY replies DESC, phrase) AS phrase_rank, phrase, replies FROM p
) WHERE phrase_rank <= 20
