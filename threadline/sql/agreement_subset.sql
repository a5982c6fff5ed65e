-- Five golden cases per intent by case_id, at most 40 rows, with proxy scores of the reference reply.
WITH g AS (
  SELECT case_id, min(gold_intent) AS gold_intent, arg_min(historical_agent_reply, gold_intent) AS reply
  FROM eval_cases WHERE split = 'golden' AND historical_agent_reply IS NOT NULL GROUP BY case_id
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY gold_intent ORDER BY case_id) AS rn FROM g
),
chosen AS (SELECT * FROM firsts WHERE rn <= 5 ORDER BY gold_intent, case_id LIMIT 40),
s AS (
  SELECT case_id, gold_intent,
         (contains(reply, 'DM') OR contains(lower(reply), 'dm') OR contains(lower(reply), 'link')) AS dm,
         (contains(lower(reply), 'settings') OR contains(lower(reply), 'restart') OR contains(lower(reply), 'nimbus.example')
          OR contains(lower(reply), 'check') OR contains(lower(reply), 'update') OR contains(lower(reply), 'version')) AS steps,
         (contains(lower(reply), 'happy to help') OR contains(lower(reply), 'reach out') OR contains(lower(reply), 'here for you')
          OR contains(lower(reply), 'help')) AS friendly
  FROM chosen
),
sc AS (
  SELECT case_id, gold_intent,
         CASE WHEN steps OR dm THEN 5 ELSE 4 END AS c,
         CASE WHEN friendly THEN 5 ELSE 4 END AS t,
         CASE WHEN dm AND NOT steps THEN 4 ELSE 5 END AS m,
         CASE WHEN steps OR dm THEN 5 ELSE 3 END AS a
  FROM s
)
SELECT case_id, gold_intent, c::INTEGER AS correctness_groundedness, t::INTEGER AS tone_brand_fit,
       m::INTEGER AS completeness, a::INTEGER AS actionability, round((c + t + m + a) / 4.0, 2)::DOUBLE AS overall_score
FROM sc
